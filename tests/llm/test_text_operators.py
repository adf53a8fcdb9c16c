"""Checks against plain Python versions, exact round trips and held-out accuracy. All texts are made up for the tests."""

import collections
import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kvartal.llm import chat_format, decontamination, encoding, lattice_lm, line_dedup, line_quality, main_text, near_duplicates, packing, token_shards, words

WORDS = "ra tol mek sun vira dono pelt ost arun keld mira tova lusk bren halo quim".split()
SCHEMA = "doc_id bigint, text string, score string, ids int, bands string"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def rows(texts):
    """Documents with extra columns whose names the operators use themselves."""
    return [(i, t, "x", i, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed")
    return [base, base, near, None, "", " \n\t\n", prose(2, 6000), "short", "short", "a  b\x1c c   \n\n d", "<|endoftext|> ok", prose(3, 40), base + "\n" + prose(4, 30)]


@pytest.fixture(scope="module")
def docs(spark, odd_texts):
    return spark.createDataFrame(rows(odd_texts), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def expected_ids(odd_texts):
    t = Tokenizer.from_file(encoding.tokenizer_path())
    return [np.array([*t.encode(x or "", add_special_tokens=False).ids, 0], "<u4") for x in odd_texts]


def test_pieces_give_the_ids_of_whole_texts():
    r, encoder = random.Random(5), encoding.Encoder(encoding.tokenizer_path(), remembered=300)
    texts = ["".join(r.choices(list(" \n\tab1'.,é漢́²\x1d"), k=r.randint(0, 30))) for _ in range(4000)]
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        assert encoder.encode(part) == [encoder.whole(t) for t in part]


def test_packing_places_every_token_once(docs, empty, expected_ids):
    pieces = packing.pack_documents(docs, max_tokens=64).toPandas().sort_values(["doc_id", "start"])
    for i, ids in enumerate(expected_ids):
        own = pieces[pieces.doc_id == i]
        assert b"".join(own.ids) == ids.tobytes()
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
        assert s.length.sum() <= 64
    assert packing.pack_documents(empty).count() == 0


def test_packing_holds_all_three_limits(spark):
    r = random.Random(2)
    examples = [(i, np.arange(n, dtype="<u4").tobytes(), bytes(r.choices([0, 1], k=n))) for i in range(200) for n in [r.randint(1, 90)]]
    packed = packing.pack_examples(spark.createDataFrame(examples, "doc_id int, ids binary, mask binary"), loss_mask="mask", max_tokens=100, max_segments=4, max_loss_tokens=40).toPandas()
    by = packed.groupby("sequence_id")
    assert by.length.sum().max() <= 100 and by.size().max() <= 4 and by.loss_tokens.sum().max() <= 40
    assert packed.length.sum() == sum(len(e[2]) for e in examples) and packed.loss_tokens.sum() == sum(sum(e[2]) for e in examples)


def test_shards_give_back_all_documents(spark, docs, empty, expected_ids, scratch):
    found = token_shards.read_documents(token_shards.write_documents(docs.unionByName(docs.where("doc_id = 7")), f"{scratch}/shards"), f"{scratch}/shards").toPandas()
    twice = found[found.doc_id == 7]
    assert len(twice) == 2 and twice.ids.nunique() == 1
    start = 0
    for i, ids in enumerate(expected_ids):
        row = found[found.doc_id == i].sort_values("start").iloc[0]
        assert (row.start, row.ids) == (start, ids.tobytes())
        start += len(ids) * (2 if i == 7 else 1)
    assert token_shards.read_documents(token_shards.write_documents(empty, f"{scratch}/none"), f"{scratch}/none").count() == 0


def test_key_index_is_minimal_and_rejects_unknown_keys():
    keys = np.random.default_rng(1).choice(10**9, 20_000, replace=False)
    index = token_shards.KeyIndex.build(keys[:10_000])
    assert sorted(index.find(keys[:10_000]).tolist()) == list(range(10_000))
    assert (index.find(keys[10_000:]) == -1).mean() > 0.999


def test_quality_on_held_out_documents(spark, docs):
    texts = [(i, prose(i, 60) if i % 2 else re.sub(" ", "### $$ ", prose(i, 60)).upper()) for i in range(400)]
    made = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = made.where("doc_id < 200").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality")
    model = line_quality.train(made, labels)
    scored = line_quality.score_documents(made.where("doc_id >= 200"), model).toPandas()
    assert ((scored.score >= line_quality.THRESHOLD) == (scored.doc_id % 2 == 1)).mean() > 0.97
    assert line_quality.score_documents(docs, model).where("score between 0 and 1").count() == docs.count()
    assert line_quality.score_documents(docs, line_quality.train(docs, labels.limit(0))).where("score = 0.5").count() == docs.count()


def test_chain_marginals_match_all_labellings():
    odds = np.array([0.4, -1.2, 2.0, 0.3])
    f, b = line_quality.forward_backward(odds, np.zeros(4, int), 0.7, 1.1)
    total, good = 0.0, np.zeros(4)
    for code in range(16):
        y = np.array([code >> i & 1 for i in range(4)])
        p = np.exp((odds * y).sum() + 0.7 * ((y[1:] == 0) & (y[:-1] == 0)).sum() + 1.1 * ((y[1:] == 1) & (y[:-1] == 1)).sum())
        total, good = total + p, good + p * y
    assert np.allclose(1 / (1 + np.exp(-(f + b))), good / total)


def _key(line):
    return line.strip(" \t\n\v\f\r").translate({i: i + 32 for i in range(65, 91)})


def _without_surplus(texts):
    owner = {}
    for d, t in sorted(texts.items()):
        for line in (t or "").split("\n"):
            owner.setdefault(_key(line), d)
    return {d: "\n".join(x for x in (t or "").split("\n") if len(_key(x)) < 10 or owner[_key(x)] == d) for d, t in texts.items()}


def test_line_dedup_is_reversible(spark, scratch):
    r = random.Random(4)
    lines = [prose(i, 4) for i in range(30)] + ["éééééé", "a short", " Mixed CASE line \r", "mixed case line"]
    texts = {i: "\n".join(r.choices(lines, k=r.randint(1, 6))) for i in range(60)} | {60: None, 61: ""}
    made = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    first, second = made.where("doc_id % 2 = 1"), made.where("doc_id % 2 = 0")
    line_dedup.add_documents(first, scratch)
    line_dedup.add_documents(second, scratch)
    assert dict(line_dedup.drop_surplus_lines(made, scratch).select("doc_id", "text").collect()) == _without_surplus(texts)
    line_dedup.remove_documents(made.where("doc_id < 20"), scratch)
    rest = made.where("doc_id >= 20")
    assert dict(line_dedup.drop_surplus_lines(rest, scratch).select("doc_id", "text").collect()) == _without_surplus({d: t for d, t in texts.items() if d >= 20})


def test_line_filters_split_as_the_corpus_grows(spark, scratch, monkeypatch):
    monkeypatch.setattr(line_dedup, "LEAST_SHARDS", 2)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 40)
    common = "a line that every document holds"
    texts = {i: f"{common}\n{prose(i, 5)}\n{prose(i % 90, 6)}" for i in range(120)}
    made = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    shards = []
    for part in range(3):
        line_dedup.add_documents(made.where(f"doc_id % 3 = {part}"), scratch)
        shards.append(line_dedup._latest_filters(spark, scratch).select("shards").distinct().collect()[0][0])
    assert shards == [4, 8, 16]
    assert dict(line_dedup.drop_surplus_lines(made, scratch).select("doc_id", "text").collect()) == _without_surplus(texts)
    assert line_dedup._listed(spark, scratch).count() < 60  # single lines aren't counted exactly


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    r, texts = random.Random(6), []
    for family in range(12):
        words = prose(family, 80).split()
        for _ in range(r.randint(1, 9)):
            texts.append(" ".join(w if r.random() > 0.012 else "new" + str(r.randrange(99)) for w in words))
    sets = [set(zip(*(t.split()[k:] for k in range(5)), strict=False)) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert dict(near_duplicates.duplicate_groups(made).collect()) == dict(enumerate(group))
    found = dict(near_duplicates.duplicate_groups(docs).collect())
    assert (found[1], found[2], found[3], found[4], found[8]) == (0, 0, 3, 4, 7)
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_benchmark_items_are_found_where_they_lie(spark, docs, empty):
    items = [(1, prose(50, 30)), (2, prose(51, 18)), (3, None), (4, ""), (5, "two words")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    hidden = [f"{prose(60, 90)} {items[0][1]}, {prose(61, 400)}", f"é {items[1][1].upper()}!", prose(62, 300), items[0][1][: len(items[0][1]) // 2], "Two words."]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(hidden)), "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 1), (1, 2), (4, 5)}
    assert all(hidden[r.doc_id][r.start : r.stop].lower() == dict(items)[r.item_id] for r in found)
    assert decontamination.find_items(docs, benchmark).count() == 0
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == decontamination.find_items(empty, benchmark).count() == 0


def test_an_edited_passage_of_a_repeated_item_is_found(spark):
    words = prose(70, 59).split()
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words))], "item_id bigint, text string")
    edited = " ".join([*words[:30], "changed", *words[31:]])
    found = decontamination.find_items(spark.createDataFrame([(0, f"{prose(71, 50)} {edited} {prose(72, 50)}")], "doc_id bigint, text string"), benchmark).collect()
    assert {r.item_id: r.similarity for r in found} == {1: pytest.approx(50 / 60), 2: pytest.approx(50 / 60)}


def _best_windows(text, items):
    """Similarity of each item to the best of all windows of its length, where it is 0.8 or more."""
    found, size = {}, 5
    runs = [tuple(text.split()[k : k + size]) for k in range(len(text.split()) - size + 1)]
    for i, item in items:
        own = collections.Counter(tuple(item.split()[k : k + size]) for k in range(len(item.split()) - size + 1))
        n = own.total()
        windows = (collections.Counter(runs[max(0, a) : a + n]) for a in range(1 - n, len(runs)))
        best = max((w & own).total() / (w | own).total() for w in windows)
        if best >= 0.8:
            found[i] = pytest.approx(best)
    return found


def test_items_found_equal_a_search_of_all_windows(spark):
    r, phrase = random.Random(12), prose(80, 12)
    items = [(i, f"{phrase} {prose(100 + i, r.randint(6, 50))}" if i % 3 else prose(100 + i, r.randint(15, 60))) for i in range(40)]
    texts = []
    for _, item in items:
        words = item.split()
        for at in r.sample(range(len(words)), r.randint(0, 2)):
            words[at] = "changed"
        texts.append(" ".join([prose(r.random(), 30), phrase, *words, prose(r.random(), 60), phrase, phrase]))
    texts.append(phrase)
    found = collections.defaultdict(dict)
    for row in decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")).collect():
        found[row.doc_id][row.item_id] = row.similarity
    assert [found[d] for d in range(len(texts))] == [_best_windows(t, items) for t in texts]


def test_a_phrase_of_many_items_takes_bounded_memory():
    phrase = prose(81, 12)
    items = decontamination.read_items(list(range(2000)), [f"{phrase} {prose(i, 10 + i % 300)}" for i in range(2000)])
    index = decontamination.build_index(items)
    text = " ".join(f"{phrase} {prose(5000 + i, 8)}" for i in range(200)) + f" {phrase} {prose(7, 17)}"
    h, owner, _ = words.shingles(words.hash_words(next(words.blocks(pa.array([text])))))
    tracemalloc.start()
    found = decontamination.match_texts(h, owner, index, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [(i, similar) for _, i, similar, _, _ in found] == [(7, 1.0)]
    assert peak < 200 << 20


def test_short_items_are_found_inside_texts(spark):
    benchmark = spark.createDataFrame([(1, "two words"), (2, "exactly four short words"), (3, "never")], "item_id bigint, text string")
    texts = ["some Two  words, and two words", "two other words", "all of exactly four short words here", None, ""]
    found = decontamination.find_items(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, texts[r.doc_id][r.start : r.stop]) for r in found} == {(0, 1, "Two  words"), (2, 2, "exactly four short words")}


def test_hamming_index_misses_none():
    r = np.random.default_rng(3)
    a, b = (r.integers(0, 2**63, 300, dtype=np.uint64) for _ in range(2))
    a[:100] = b[:100] ^ r.integers(0, 2**18, 100, dtype=np.uint64)
    want = {(i, j) for i in range(300) for j in range(300) if bin(int(a[i]) ^ int(b[j])).count("1") <= decontamination.RADIUS}
    found = list(zip(*(x.tolist() for x in decontamination.within_radius(a, b)), strict=True))
    assert set(found) == want and len(found) == len(want)


def test_a_word_of_any_length_is_hashed_once():
    long = "".join(random.Random(8).choices("abcdef", k=5 * words.BLOCK // 2))
    for text in (f"one {long} two {long}", long, f"{long} {long}\n"):
        found = words.hash_words(next(words.blocks(pa.array([text]))), words.SPACED)
        assert [text[a:b] for a, b in zip(found.start, found.end, strict=True)] == text.split()
        assert len(set(found.hash.tolist())) == len(set(text.split()))


@pytest.mark.parametrize("texts", [["one"], ["one two three"], ["", "a b", "c"], ["a b c d e"]])
def test_blocks_of_few_words_have_shingles(texts):
    _, owner, first = words.shingles(words.hash_words(next(words.blocks(pa.array(texts)))))
    assert owner.tolist() == [i for i, t in enumerate(texts) if t]
    assert len(set(first.tolist())) == len(owner)


def test_lattice_sums_over_all_segmentations():
    ranks = {p.encode(): i for i, p in enumerate([" ", "a", "b", "ab", " a", "ba", "bab", " abab", "abababababababababab"])}
    pieces = lattice_lm.rank_pieces(ranks)
    weight = {p: 1 / (r + 10) for p, r in ranks.items()}
    total = sum(weight.values())

    def spellings(word):
        return [[]] if not word else [[p, *rest] for p in ranks if word.startswith(p) for rest in spellings(word[len(p) :])]

    texts = [" a", " abab", " babba", " " + "ab" * 10, " c"]
    block = next(words.blocks(pa.array(texts)))
    found = lattice_lm.forward(lattice_lm.build_lattice(block, pieces), pieces.score, block.offsets)[len(block.data) :]
    for text, score in zip(texts, found, strict=True):
        assert np.exp(score) == pytest.approx(sum(np.prod([weight[p] / total for p in s]) for s in spellings(text.encode())), rel=1e-9)
    used = lattice_lm.expected_counts(next(words.blocks(pa.array([" " + "ab" * 10]))), pieces)
    assert (used > 0).sum() == len(ranks)


def test_lattice_scores(spark, odd_texts, docs, empty):
    made = docs.withColumn("held_out", F.col("doc_id") % 4 == 0)
    scored = {r.doc_id: r for r in lattice_lm.score_documents(made).collect()}
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "\n"] for i, t in enumerate(odd_texts)}
    count = collections.Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    n, v = sum(count.values()), len(count)
    for i, ws in tokens.items():
        r = scored[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(count[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws))
        assert r.score < 0
    assert lattice_lm.score_documents(empty.withColumn("held_out", F.lit(False))).count() == 0


def test_chat_turns_survive_control_strings(spark):
    r = random.Random(1)
    parts = ["[", "/", "INST]", "</", "s>", "\\", "[INST] ", "\n", " ", "</s>", " [/INST]", "a"]  # made up to break the grammar
    turns = [(c, t, r.choice(["user", "assistant", "odd\\ro\nle", None]), r.choice(["".join(r.choices(parts, k=r.randint(0, 8))), None])) for c in range(80) for t in range(r.randint(1, 5))]
    made = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    got = {x.conv_id: x for x in chat_format.read_conversations(chat_format.format_conversations(made)).collect()}
    for c in range(80):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        said = "".join(t for role, t in own if role == "assistant")
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_main_text_by_structure_and_by_comparison(spark):
    page = '<html><head><title>t</title></head><body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two<p>x <b>y</b>z<div class="comments">no</div></article><p>Outside</p><footer>f'
    plain = "<div>Our site</div><p>Text {0}</p><script>var a='</p>';</script><div>Imprint</div>"
    pages = [(1, "https://a.example/x", page), (2, "http://b.example/p/1", plain.format(1)), (3, "http://b.example/p/2?q", plain.format(2)), (4, None, None), (5, "c.example", "plain"), (6, "c.example", "")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "A & B\nOne two\nx yz", 2: "Text 1", 3: "Text 2", 4: "", 5: "plain", 6: ""}


def test_crc32_of_ids_is_that_of_their_bytes(docs, expected_ids):
    got = dict(packing.add_ids_crc32(encoding.encode_documents(docs)).collect())
    assert got == {i: zlib.crc32(x.tobytes()) for i, x in enumerate(expected_ids)}


def test_an_article_keeps_parts_whose_names_resemble_furniture():
    parts = ['<h2 id="search">Search</h2>', '<section id="related-work">Related work</section>', '<p class="share-price">Price</p>', '<p><a href="/page?id=comments">Link</a></p>', '<div data-id="menu">Data</div>', "<p><math><mi>x</mi></math></p>"]
    page = f'<article>{"".join(parts)}<div class="box comments">no</div><ul role=navigation><li>no</ul></article>'
    assert main_text.page_lines(page) == (["Search", "Related work", "Price", "Link", "Data", "x"], True)
