"""Phrases of two to four words that occur together far more often than their parts do.

Every run of one to four words gets a Rabin-Karp fingerprint from prefix
polynomials over its words' hashes. Tasks count fingerprints within some MB of
text and send them out in sorted blocks, each with the first document that holds
it. Only fingerprints that turn out frequent are read back from text: from the
first and the last of these documents. Should the two spell different phrases,
the fingerprint stands for both and the job fails instead of mixing their counts.

Words lie between blanks, tabs and punctuation; no phrase crosses ``.,;:!?`` or
the end of a line. A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import session as sess
from kvartal.llm.words import BLOCK, Block, blocks, hash_words, mix

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15
LONGEST = 4
MIN_COUNT = 30
TOP = 2000
#: A phrase goes if a longer one that holds it has at least 80 % of its occurrences.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
HELD = 1_000_000  # fingerprints that a task gathers before it sends them out

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
INSIDE = ~BREAKS
INSIDE[list(b" \t")] = False


def _cut(block: Block) -> Iterator[Block]:
    """The block itself, or one very long text in parts that end where phrases do."""
    at, n = 0, len(block.data)
    while n - at > 2 * BLOCK:
        to = at + BLOCK
        while to < n and not BREAKS[block.data[to]]:
            ahead = np.flatnonzero(BREAKS[block.data[to : to + BLOCK]])
            to = to + int(ahead[0]) if len(ahead) else min(n, to + BLOCK)
        yield Block(block.first, np.array([0, to - at]), block.data[at:to])
        at = to
    yield Block(block.first, np.array([0, n - at]), block.data[at:]) if at else block


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.r_[_U(1), np.full(n, step, _U)]) for step in (_STEP, pow(_STEP, -1, 2**64)))


def fingerprints(block: Block, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(fingerprint, text, first byte, end byte) of each run of one to ``LONGEST`` words, and the number of words in each text.

    ``seeds``: a number for each text; texts with different seeds share no fingerprints.
    """
    words = hash_words(block, INSIDE)
    n = len(words.hash)
    pieces = np.cumsum(BREAKS[block.data], dtype=np.int32)[words.start]
    together = np.cumsum(np.r_[False, (np.diff(pieces) != 0) | (np.diff(words.text) != 0)][:n])
    power, inverse = _powers(n)
    total = np.r_[_U(0), np.cumsum(words.hash * power[:n], dtype=_U)]
    found = []
    for k in range(1, min(LONGEST, n) + 1):
        at = np.flatnonzero(together[k - 1 :] == together[: n - k + 1])
        value = (total[at + k] - total[at]) * inverse[at] + seeds[words.text[at]] + _U(k * _STEP % 2**64)
        found.append((mix(value), words.text[at], words.start[at], words.end[at + k - 1]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, _U), *[np.zeros(0, np.int64)] * 3]
    return *columns, np.bincount(words.text, minlength=len(block.offsets) - 1)


def _add_up(value: np.ndarray, count: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct fingerprints in order, with the sum of their counts, their first and their last document."""
    order = np.argsort(value)
    value = value[order]
    start = np.flatnonzero(np.r_[True, value[1:] != value[:-1]][: len(value)])
    if not len(start):
        return value, count, first, last
    return value[start], np.add.reduceat(count[order], start), np.minimum.reduceat(first[order], start), np.maximum.reduceat(last[order], start)


def _planes(values: np.ndarray) -> bytes:
    """64-bit numbers with all lowest bytes first, then all second ones and so on, so that equal high bytes compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(8, -1).T).view("<i8").ravel()


def _block(value: np.ndarray, count: np.ndarray, first: np.ndarray) -> bytes:
    """Sorted fingerprints, their counts and first documents as bytes; differences keep the numbers small."""
    low = first.min()
    return b"".join([_planes(np.diff(value, prepend=_U(0))), _planes(count), _planes(first - low), low.tobytes()])


def _from_block(data: bytes) -> tuple[np.ndarray, ...]:
    steps, count, first = (_from_planes(c) for c in np.frombuffer(data[:-8], np.uint8).reshape(3, -1))
    return np.cumsum(steps.view(_U), dtype=_U), count, first + np.frombuffer(data[-8:], "<i8")


def _count_in_tasks(docs: DataFrame, bits: int) -> DataFrame:
    """(bucket, data): counted fingerprints of some MB of text each, by their first ``bits`` bits."""

    def send(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        value, count, first = (np.concatenate(c) for c in zip(*held, strict=True))
        value, count, first, _ = _add_up(value, count, first, first)
        bucket = (value >> _U(64 - bits)).astype(np.int64)
        edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]).tolist()
        data = [_block(value[a:b], count[a:b], first[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(bucket[edges[:-1]]), pa.array(data, pa.binary())], ["bucket", "data"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, seeds = (np.array(batch.column(i), np.int64) for i in (0, 1))
            for whole in blocks(batch.column(2)):
                for block in _cut(whole):
                    to = block.first + len(block.offsets) - 1
                    key, seed = keys[block.first : to], seeds[block.first : to].view(_U)
                    value, text, _, _, n_words = fingerprints(block, seed)
                    # The phrase of no words stands for a language's number of words.
                    held.append((np.r_[value, mix(seed)], np.r_[np.ones(len(value), np.int64), n_words], np.r_[key[text], key]))
                    size += len(held[-1][0])
                    if size >= HELD:
                        yield send(held)
                        held, size = [], 0
        if held:
            yield send(held)

    return docs.select("_key", "_seed", "_text").mapInArrow(count, "bucket bigint, data binary")


def _frequent(blocks_of: DataFrame, min_count: int) -> DataFrame:
    """(fingerprint, n, first, last): fingerprints found ``min_count`` times or more, and two documents that hold them."""

    def add_up(found: pa.Table) -> pa.Table:
        parts = [_from_block(x.as_py()) for x in found.column("data")]
        value, count, first = (np.concatenate(c) for c in zip(*parts, strict=True))
        value, count, first, last = _add_up(value, count, first, first)
        often = count >= min_count
        return pa.table({"fingerprint": value[often].view(np.int64), "n": count[often], "first": first[often], "last": last[often]})

    return blocks_of.groupBy("bucket").applyInArrow(add_up, "fingerprint bigint, n bigint, first bigint, last bigint")


def _spell(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """(lang, phrase, n): frequent fingerprints as text, read from both documents of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = np.array(batch.column(0), np.int64).view(_U)
            lists = batch.column(3)
            ends = np.array(lists.offsets, np.int64)
            wanted = np.array(lists.values, np.int64)[ends[0] : ends[-1]].view(_U)
            ends = ends - ends[0]
            for whole in blocks(batch.column(2)):
                to = whole.first + len(whole.offsets) - 1
                asked = wanted[ends[whole.first] : ends[to]]
                owner = np.repeat(np.arange(to - whole.first), np.diff(ends[whole.first : to + 1]))
                empty = np.flatnonzero(asked == mix(seeds[whole.first : to])[owner])
                rows, values, phrases = [owner[empty]], [asked[empty]], [""] * len(empty)
                asked = np.unique(asked + mix(owner.astype(_U)))  # a fingerprint within its text
                for block in _cut(whole):
                    value, text, start, end, _ = fingerprints(block, seeds[block.first : block.first + len(block.offsets) - 1])
                    own, at = np.unique(value + mix(text.astype(_U)), return_index=True)
                    at = at[np.isin(own, asked, assume_unique=True)]
                    data = block.data.tobytes()
                    rows.append(text[at])
                    values.append(value[at])
                    phrases += [b" ".join(data[a:b].lower().split()).decode() for a, b in zip(start[at].tolist(), end[at].tolist(), strict=True)]
                langs = batch.column(1).take(pa.array(np.concatenate(rows) + whole.first))
                yield pa.RecordBatch.from_arrays([langs, pa.array(phrases, pa.string()), pa.array(np.concatenate(values).view(np.int64))], ["lang", "phrase", "fingerprint"])

    places = frequent.select("fingerprint", F.explode(F.array_distinct(F.array("first", "last"))).alias("_key"))
    asked = places.groupBy("_key").agg(F.collect_list("fingerprint").alias("_asked"))
    spelled = docs.join(asked, "_key").select("_seed", "_lang", "_text", "_asked").mapInArrow(read, "lang string, phrase string, fingerprint bigint")
    spelled = spelled.groupBy("fingerprint").agg(F.min(F.struct("lang", "phrase")).alias("_a"), F.max(F.struct("lang", "phrase")).alias("_b"))
    clash = F.raise_error(F.concat(F.lit("one fingerprint for two phrases: "), F.to_json("_a"), F.to_json("_b")))
    return spelled.join(frequent, "fingerprint").select(F.when(F.col("_a") == F.col("_b"), F.col("_a")).otherwise(clash.cast("struct<lang:string,phrase:string>")).alias("_p"), "n").select("_p.lang", "_p.phrase", "n")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """(lang, phrase, n): every run of one to four words found ``min_count`` times or more in a language.

    The empty phrase holds the number of words of a language that has as many.
    Words are joined by single blanks. A null text is empty, a null language is
    ``und``; repeated rows count each, also under one key or none. Other columns
    are ignored. The result lies in a table of its own below the shared folder.
    """
    spark = docs.sparkSession
    name = F.coalesce(docs[lang].cast("string"), F.lit("und"))
    body = F.coalesce(docs[text].cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(docs[key].cast("bigint"), F.xxhash64(body)).alias("_key"), name.alias("_lang"), F.xxhash64(name).alias("_seed"), body.alias("_text"))
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())
    folder = sess.run_folder(spark, "frequent_phrases")
    _frequent(_count_in_tasks(rows, (8 * partitions).bit_length()), min_count).write.parquet(f"{folder}/fingerprints")
    _spell(rows, spark.read.parquet(f"{folder}/fingerprints")).write.parquet(f"{folder}/phrases")
    return spark.read.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT, **columns: str) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    A phrase of a occurrences is cut in two at each place; with l and r occurrences
    of the two parts, the cut scores ``SCORE_SCALE`` * a / (l + r), rounded down.
    The weakest cut counts, the first of equal ones. Phrases that mostly occur within
    a longer one are left out. Ties in score go to the more frequent phrase, then
    to the first in byte order. Returns lang, rank, phrase, a, l, r, score and the
    language's number of words n; no rows where nothing is frequent enough.
    """
    found = frequent_phrases(docs, min_count, **columns)
    words = F.split("phrase", " ", -1)
    phrases = found.where("phrase != ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("_w"))
    size = F.size("_w")

    def part(first: Column, n: Column) -> Column:
        return F.array_join(F.slice("_w", first, n), " ")

    cuts = phrases.where(size > 1).select("lang", "phrase", "a", "_w", F.explode(F.sequence(F.lit(1), size - 1)).alias("_k"))
    cuts = cuts.select("lang", "phrase", "a", "_k", part(F.lit(1), F.col("_k")).alias("_left"), part(F.col("_k") + 1, size - F.col("_k")).alias("_right"))
    counts = found.select("lang", "phrase", "n")
    cuts = cuts.join(counts.toDF("lang", "_left", "l"), ["lang", "_left"]).join(counts.toDF("lang", "_right", "r"), ["lang", "_right"])
    score = F.expr(f"cast({SCORE_SCALE} as decimal(38,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + r)")
    best = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "_k", "a", "l", "r")).alias("_b")).select("lang", "phrase", "_b.*")

    places = phrases.where(size > 2).select("lang", "a", "_w", F.explode(F.sequence(F.lit(2), size - 1)).alias("_n"))
    places = places.select("lang", "a", "_w", "_n", F.explode(F.sequence(F.lit(1), size - F.col("_n") + 1)).alias("_at"))
    inside = places.select("lang", part(F.col("_at"), F.col("_n")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    absorbed = F.expr(f"cast(_longer as decimal(19,0)) * 100 >= cast(a as decimal(19,0)) * {absorbed_percent}")
    alone = best.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The firmest phrases of each language of ``documents``."""
    sess.configure(spark)
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
