"""How much the sources of each language differ in the terms they use.

Each task counts terms within its texts. A language keeps the terms that enough
of its documents hold. Every source then gets a smoothed share of each kept term,
in billionths. Sources are compared pair by pair: a task takes the two sources'
arrays of (term id, share), sorted by id, looks the shorter one's ids up in the
longer one, and adds up the differences of terms that both use, that one uses and
that neither does. Arrays are cut by ranges of term ids, so that their size doesn't
grow with the vocabulary.

Terms are runs of letters; all characters beyond ASCII count as letters, and A to Z
as a to z. Null texts, languages and sources are read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvartal import session as sess
from kvartal.llm.words import blocks

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
UNIT = 1_000_000_000
TERMS_A_SHARD = 1 << 13

LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text, number of its term) of each word, and the distinct terms."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = LETTER[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = letter[1:-1] & ~letter[:-2], letter[1:-1] & ~letter[2:]
    first[inner] |= letter[inner + 1]
    last[inner - 1] |= letter[inner]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    ends = np.r_[0, np.cumsum(end - start)]
    letters = LOWER[data[letter[1:-1]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    return np.searchsorted(offsets, start, "right") - 1, np.array(coded.indices, np.int64), coded.dictionary


def _count_in_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) within about a MB of text, from (lang, source, text)."""
    for batch in batches:
        groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], ["lang", "source"])
        _, first, group = np.unique(np.array([f"{len(x or '')} {x}{y}" for x, y in zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True)]), return_index=True, return_inverse=True)
        for block in blocks(batch.column(2)):
            text, term, terms = _terms(block.data, block.offsets)
            if not len(terms):
                continue
            in_text, n = np.unique(text * len(terms) + term, return_counts=True)
            pair = group[block.first + in_text // len(terms)] * len(terms) + in_text % len(terms)
            pairs, at, docs = np.unique(pair, return_inverse=True, return_counts=True)
            lang, source = groups.take(pa.array(first[pairs // len(terms)])).flatten()
            term = terms.take(pa.array(pairs % len(terms))).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([lang, source, term, pa.array(np.bincount(at, n).astype(np.int64)), pa.array(docs)], ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and the documents that hold it."""
    rows = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = rows.mapInArrow(_count_in_tasks, "lang string, source string, term string, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, size: str) -> Column:
    """The smoothed share of a term in billionths, from 1 up; exact beyond 64 bits."""
    return F.expr(f"1 + cast({UNIT} as decimal(38,0)) * (cast({n} as decimal(19,0)) + {SMOOTHING}) div (cast({total} as decimal(19,0)) + {SMOOTHING} * {size})")


def _price_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The summed difference of two sources' shares over a range of term ids, from both sides' sorted arrays."""
    for batch in batches:
        value = []
        for a, p, rest_a, b, q, rest_b, size in zip(*(batch.column(i) for i in range(3, 10)), strict=True):
            a, p, b, q = (np.array(x.values, np.int64) for x in (a, p, b, q))
            rest_a, rest_b, size = rest_a.as_py(), rest_b.as_py(), size.as_py()
            if len(a) > len(b):
                a, p, rest_a, b, q, rest_b = b, q, rest_b, a, p, rest_a
            at = np.searchsorted(b, a)
            both = np.flatnonzero(np.r_[b, -1][at] == a)
            shared = np.zeros(len(b), bool)
            shared[at[both]] = True
            total = np.abs(p[both] - q[at[both]]).sum() + np.abs(np.delete(p, both) - rest_b).sum() + np.abs(q[~shared] - rest_a).sum()
            value.append(int(total) + abs(rest_a - rest_b) * (size - len(a) - len(b) + len(both)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(value, pa.int64())], ["lang", "source", "item", "value"])


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, **columns: str) -> DataFrame:
    """What sets each source of a language apart: from each other source, and in which terms.

    A term's share p is 1 + floor(``UNIT`` * (n + ``SMOOTHING``) / (N + ``SMOOTHING`` * V)),
    with its n occurrences, N of all V kept terms. Returns lang, source, part, item,
    value and rank. Part ``pair``: the other sources, by the sum of |p - q| over all
    kept terms (0 without any). Part ``term``: the ``top_terms`` terms of the source
    whose share exceeds the language's, by how much. Ties go to the smaller item.
    A source without terms counts too; repeated rows count each; other columns are
    ignored; without documents there are no rows.
    """
    spark, folder = docs.sparkSession, sess.run_folder(docs.sparkSession, "compare_sources")
    term_counts(docs, **columns).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    terms = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_documents)
    terms.select("lang", "term", "n", F.monotonically_increasing_id().alias("id")).write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")  # read back, so that ids stay as they are
    shard = F.col("id") - F.col("id") % TERMS_A_SHARD
    langs = terms.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count("*").alias("size"))

    lang, source = (F.coalesce(docs[columns.get(c, c)].cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))
    kept = counts.select("lang", "source", "term", F.col("n").alias("own_n")).join(terms, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("own_n").alias("source_n"))
    sources = docs.select(lang, source).distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    sources = sources.withColumn("rest", F.when(F.col("size") > 0, _share("0", "source_n", "size"))).withColumn("rest", F.coalesce("rest", F.lit(0)))

    sources.write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    priced = kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "id", _share("own_n", "source_n", "size").alias("p"), _share("n", "lang_n", "size").alias("q")
    )
    priced.write.parquet(f"{folder}/shares")
    priced = spark.read.parquet(f"{folder}/shares")
    own = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")

    def ranked(df: DataFrame, part: str) -> DataFrame:
        return df.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(own))

    typical = ranked(priced.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value")), "term")

    shards = terms.groupBy("lang", shard.alias("shard")).agg(F.count("*").alias("in_shard"))
    arrays = priced.groupBy("lang", "source", shard.alias("shard")).agg(F.sort_array(F.collect_list(F.struct("id", "p"))).alias("x"))
    side = sources.select("lang", "source", "rest").join(shards, "lang").join(arrays, ["lang", "source", "shard"], "left")
    side = side.select("lang", "shard", "in_shard", "source", "rest", *[F.coalesce(f"x.{c}", F.array().cast("array<bigint>")).alias(c) for c in ("id", "p")])
    other = side.select("lang", "shard", *[F.col(c).alias(f"{c}_b") for c in ("source", "rest", "id", "p")])
    tasks = side.join(other, ["lang", "shard"]).where("source < source_b").select("lang", "source", "source_b", "id", "p", "rest", "id_b", "p_b", "rest_b", "in_shard")
    sums = tasks.mapInArrow(_price_pairs, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source")
    pairs = names.join(names.toDF("lang", "item"), "lang").where("source < item").join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"])
    both = pairs.unionByName(pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    columns_out = ["lang", "source", "part", "item", "value", "rank"]
    return ranked(both, "pair").select(columns_out).unionByName(typical.where(F.col("rank") <= top_terms).select(columns_out))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sources of ``documents`` compared with each other and with their language."""
    sess.configure(spark)
    return compare_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
