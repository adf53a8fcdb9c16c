"""Collocations, source comparison and source mixing against direct calculations over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kvartal.llm import collocations, divergence, mixture, words

SCHEMA = "doc_id bigint, text string, lang string, source string, n string, rank string, size string, term string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows():
    """Invented texts with ties, repeated rows, odd white space, empty and long ones, and clashing column names."""
    rng = random.Random(5)
    vocabulary = ["New", "york", "city", "the", "été", "ÉTÉ", "a", "A", "x1", "naïve", "and", "$$", " "]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " \r\n"]) for _ in range(rng.randrange(60)))
        rows.append((i, text, rng.choice(["en", "fr", None, ""]), rng.choice(["s1", "s2", "s3", None])))
    rows += [(300, None, "en", "s9"), (301, "", "xx", "s1"), (302, " \t\n", None, None), (None, "new york city", "en", "s1"), (None, "the city", "fr", "s1")]
    rows += [rows[3]] * 3 + [(3, "another text with the same key", "en", "s2")]
    rows.append((303, "new york " * 250_000, "en", "s4"))  # longer than the blocks that tasks work in
    rows.append((304, "y. " + "z" * 2_200_000 + " new york. y", "en", "s4"))
    return [(*r, "clash", "clash", "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def expected_collocations(rows, min_count, top):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            n[lang] += len(found)
            for k in range(1, 5):
                counts[lang].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {q[i : i + k] for q, b in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * f[q[i : i + k]]}
        ranked = []
        for p, a in often.items():
            if p not in absorbed:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


@pytest.mark.parametrize(("min_count", "top"), [(5, 2000), (30, 7)])
def test_collocations_equal_direct_counts(docs, rows, min_count, top):
    got = collocations.collocations(docs, min_count, top)
    want = expected_collocations(rows, min_count, top)
    assert want
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_two_phrases_with_one_fingerprint_stop_the_job(spark):
    docs = spark.createDataFrame([(1, "en", 7, "a b"), (2, "fr", 7, "c a b")], "_key bigint, _lang string, _seed bigint, _text string")
    value = collocations.fingerprints(next(words.blocks(pa.array(["a b"]))), np.array([7], "u8"))[0][-1]
    known = spark.createDataFrame([(int(value.view("i8")), 4, 1, 1)], "fingerprint bigint, n bigint, first bigint, last bigint")
    assert [tuple(r) for r in collocations._spell(docs, known).collect()] == [("en", "a b", 4)]
    with pytest.raises(Exception, match="one fingerprint for two phrases"):
        collocations._spell(docs, known.withColumn("last", known["last"] + 1)).collect()


def expected_comparison(rows, min_documents, top):
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(found)
        holders[lang or ""].update(set(found))
    out = []
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        own = {s: c for (m, s), c in counts.items() if m == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:top]
            out += [(lang, s, part, item.decode(), -v, i) for part, x in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(x, 1)]
    return out


@pytest.mark.parametrize("min_documents", [3, 30, 10_000])
def test_source_comparison_equals_direct_shares(docs, rows, min_documents, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_A_SHARD", 3)
    got = divergence.compare_sources(docs, min_documents, 4)
    assert sorted(map(tuple, got.collect())) == sorted(expected_comparison(rows, min_documents, 4))


def test_mix_takes_each_source_to_its_target(docs, rows):
    documents, mix = mixture.mix_sources(docs, block_words=64)
    documents, parts = documents.collect(), mix.collect()
    size = Counter()
    for r in rows:
        size[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    names = sorted(s for s in size if s) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = (1.5 * sum(size.values()) - sum(target.values())) / sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] > 2 * size[s]}
        target |= {s: 2 * size[s] if full else left * weight[s] for s in full or free}
        free -= full or free
    assert len(documents) == len(rows)
    owner = {d["row"]: d for d in documents}
    taken, words_of = Counter(), Counter()
    for p in parts:
        d = owner[p["row"]]
        assert 0 <= p["start"] and p["words"] > 0 and p["start"] + p["words"] <= d["size"]
        taken[d["source"]] += p["words"]
        words_of[p["row"]] += p["words"]
    assert all(words_of[d["row"]] <= 2 * d["size"] for d in documents)
    for d in documents:
        assert d["source_size"] == size[d["source"]] and d["target"] == pytest.approx(target[d["source"]])
        assert abs(taken[d["source"]] - d["target"]) <= 0.5
    assert len({(p["position"], owner[p["row"]]["source"]) for p in parts}) == len({p["position"] for p in parts})


def test_every_stretch_of_the_mix_keeps_the_shares(spark):
    docs = spark.range(4000).selectExpr("id doc_id", "repeat('w ', 50) text", "if(id % 4 = 0, 'a', 'b') source")
    documents, mix = mixture.mix_sources(docs, block_words=100)
    slots = sorted({(p["position"], p["source"]) for p in mix.join(documents, "row").select("position", "source").collect()})
    share = documents.where("source = 'a'").first()["target"] / 300_000
    for at in range(0, len(slots) - 100, 100):
        assert abs(sum(s == "a" for _, s in slots[at : at + 100]) - 100 * share) <= 4


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(none).collect() == []
    assert divergence.compare_sources(none).collect() == []
    assert [x.collect() for x in mixture.mix_sources(none)] == [[], []]
    wordless = spark.createDataFrame([(1, None, None, None), (2, " ", None, "a")], "doc_id int, text string, lang string, source string")
    assert [(d["size"], d["target"]) for d in mixture.mix_sources(wordless)[0].collect()] == [(0, 0.0)] * 2
