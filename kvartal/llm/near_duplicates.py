"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its five-word shingles with their counts. Every
shingle owns a region as wide as its weight, at which hashed darts are thrown:
the same darts in every document. Each dart has a rank and one of the
signature's coordinates, which keeps its earliest dart. The number of darts
depends on the signature's length, not on the document's, and two documents
agree on a coordinate with the probability of their weighted Jaccard
similarity.

Bands of coordinates bring candidates together. Within a band, all documents
are compared with the first one, not with each other. Only where that leaves a band in
several groups are all its documents compared, block by block inside a task,
which returns a label for each document and no pairs. Exact similarity decides
each comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.components import block_of, connected_components, every_block, spanning_labels
from kvartal.llm.words import Block, blocks, hash_words, mix, shingles, weighted_elements
from kvartal.session import run_folder

SIMILARITY = 0.8
BANDS, ROWS = 20, 5  # a pair at 0.8 shares a band with probability 1 - 4e-4
BLOCK = 1_024
COLUMNS = 4_096

_U = np.uint64
STEP = 0x9E3779B97F4A7C15


def text_elements(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Weighted shingles of each text of a block: (element, text)."""
    h, text, _ = shingles(hash_words(block))
    return weighted_elements(h, text)


def dart_signatures(elements: np.ndarray, text: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """Signature matrix (text by coordinate) of texts given by their elements; texts without elements get zeros.

    Darts hit an element one after the other at exponential distances. A first
    limit on the rank lets about ``size * (log(size) + 3)`` darts through for each
    text; where a coordinate stays empty, the limit is doubled.
    """
    best = np.full(n_texts * size, np.iinfo(np.uint64).max, _U)
    weight = np.bincount(text, minlength=n_texts)
    limit = size * (np.log(size) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    while open_texts.any():
        mine = open_texts[text]
        element, owner = elements[mine], text[mine]
        rank, throw = np.zeros(len(element)), 0
        while len(element):
            throw += 1
            dart = mix(element + _U(throw * STEP % 2**64))
            rank = rank - np.log(((dart >> _U(11)).astype(float) + 1) / 2**53)
            hit = rank <= limit[owner]
            element, owner, rank, dart = element[hit], owner[hit], rank[hit], mix(dart[hit])
            place = owner * size + (dart >> _U(32)).astype(np.int64) % size
            # ranks are positive, so their bits as 32-bit floats sort like the ranks
            np.minimum.at(best, place, rank.astype(np.float32).view(np.uint32).astype(_U) << _U(32) | dart & _U(2**32 - 1))
        full = (best.reshape(n_texts, size) != np.iinfo(np.uint64).max).all(1)
        open_texts &= ~full
        limit *= 2
    return np.where(weight[:, None] > 0, best.reshape(n_texts, size) & _U(2**32 - 1), _U(0))


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, e1, e2, bands) of each document with at least one word.

    ``e1`` and ``e2`` are equal for documents with the same weighted shingles;
    ``bands`` has one hash for each band of the signature.
    """
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch.column(0), np.int64)
            for block in blocks(batch.column(1)):
                n = len(block.offsets) - 1
                element, text = text_elements(block)
                if not len(element):
                    continue
                some = np.flatnonzero(np.bincount(text, minlength=n))
                coordinates = dart_signatures(element, text, n, BANDS * ROWS)[some].reshape(len(some), BANDS, ROWS)
                bands = np.tile(np.arange(1, BANDS + 1, dtype=_U), (len(some), 1))
                for row in range(ROWS):
                    bands = mix(bands * _U(STEP) + coordinates[:, :, row])
                first = np.searchsorted(text, some)
                whole = [np.add.reduceat(h, first).view(np.int64) for h in (element, mix(element))]
                lists = pa.ListArray.from_arrays(np.arange(0, len(some) * BANDS + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids[block.first + some]), *map(pa.array, whole), lists], ["doc_id", "e1", "e2", "bands"])

    return rows.mapInArrow(sign, "doc_id bigint, e1 bigint, e2 bigint, bands array<bigint>")


def similar_pairs(pairs: DataFrame, docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Those of ``pairs`` (a, b) whose documents have at least the given weighted Jaccard similarity.

    Each text is sent to its pairs once as ``a``; the texts of ``b``, which many pairs
    may share, come in by the last join, whose result goes straight to the comparison.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    joined = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                keys, total = [], np.zeros(part.num_rows)
                for column in part.columns[2:]:
                    for block in blocks(column):
                        element, text = text_elements(block)
                        total += np.bincount(text + block.first, minlength=part.num_rows)
                        keys.append((text + block.first).astype(_U) << _U(56) | element >> _U(8))
                keys = np.sort(np.concatenate(keys))
                common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> _U(56)).astype(np.int64), minlength=part.num_rows)
                similar = common / np.maximum(total - common, 1) >= least
                yield part.select(["a", "b"]).filter(pa.array(similar))

    return joined.mapInArrow(compare, "a bigint, b bigint")


def text_sets(docs: DataFrame) -> DataFrame:
    """(a, elements): each document's weighted shingles as 32-bit hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.offsets) - 1
                element, text = text_elements(block)
                bounds = np.searchsorted(text, np.arange(n + 1)).tolist()
                short = element.astype("<u4")
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, n), pa.array([short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["a", "elements"])

    return docs.select(F.col("doc_id").cast("bigint").alias("a"), F.col("text").cast("string").alias("text")).mapInArrow(describe, "a bigint, elements binary")


def similar_matrix(a: list[bytes], b: list[bytes], least: float) -> np.ndarray:
    """Which sets of ``a`` and ``b``, given as 32-bit elements, have at least the given Jaccard similarity."""
    sizes = [np.array([len(s) // 4 for s in side]) for side in (a, b)]
    values = [np.frombuffer(b"".join(side), "<u4") for side in (a, b)]
    both = np.intersect1d(*values)
    common = np.zeros((len(a), len(b)), np.float32)
    cells = []
    for size, value in zip(sizes, values, strict=True):
        row, column = np.repeat(np.arange(len(size)), size), np.searchsorted(both, value)
        hit = both[np.minimum(column, max(len(both) - 1, 0))] == value if len(both) else np.zeros(len(value), bool)
        order = np.argsort(column[hit], kind="stable")
        cells.append((row[hit][order], column[hit][order]))
    for at in range(0, len(both), COLUMNS):
        part = []
        for size, (row, column) in zip(sizes, cells, strict=True):
            low, high = np.searchsorted(column, (at, at + COLUMNS))
            part.append(np.zeros((len(size), min(COLUMNS, len(both) - at)), np.float32))
            part[-1][row[low:high], column[low:high] - at] = 1
        common += part[0] @ part[1].T
    return (common > 0) & (common >= least * (sizes[0][:, None] + sizes[1] - common) - 1e-3)


def link_within(banded: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """(a, b): links that connect all similar documents which share a band (columns band, a), at most one per document and pair of blocks."""
    sizes = banded.groupBy("band").agg(F.ceil(F.count("*") / BLOCK).alias("n"))
    placed = banded.join(sizes, "band").select("band", "a", "n", block_of("a", "n").alias("own"), every_block("n").alias("other"))
    sets = text_sets(docs.join(banded.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    rows = placed.where("own <= other").select("band", F.col("own").alias("i"), F.col("other").alias("j"), "a", F.lit(0).alias("side"))
    rows = rows.unionByName(placed.where("own > other").select("band", F.col("other").alias("i"), F.col("own").alias("j"), "a", F.lit(1).alias("side")))

    def link(group: pa.Table) -> pa.Table:
        ids, side, sets = np.array(group["a"], np.int64), np.array(group["side"]), group["elements"].to_pylist()
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if group["i"][0] == group["j"][0] else 1))
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        linked = similar_matrix([sets[i] for i in left], [sets[i] for i in right], least)
        low, low_right = spanning_labels(linked, ids[left], ids[right])
        own, label = np.r_[ids[left], ids[right]], np.r_[low, low_right]
        return pa.table({"a": own[own != label], "b": label[own != label]})

    return rows.join(sets, "a").groupBy("band", "i", "j").applyInArrow(link, "a bigint, b bigint").distinct()


def duplicate_groups(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id): every document with the smallest doc_id that a chain of near-duplicates leads to.

    Near-duplicates have a weighted Jaccard similarity of their five-word shingles
    of at least ``least``. Documents without words, or whose text is null, stand
    alone. Rows with the same doc_id count as one document; rows without one are
    left out.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near_duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = kept(signatures(docs), "signatures")
    classes = kept(signed.groupBy("e1", "e2").agg(F.min("doc_id").alias("first")), "classes")
    members = signed.select("doc_id", "e1", "e2").join(classes, ["e1", "e2"]).select("doc_id", "first")
    banded = signed.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(F.explode("bands").alias("band"), F.col("doc_id").alias("a"))
    shared = banded.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    crowded = kept(banded.join(shared, "band"), "crowded")
    tried = kept(crowded.where("a > b").select("a", "b").distinct(), "tried")
    links = kept(similar_pairs(tried, docs, least), "links")
    groups = connected_components(links, f"{folder}/groups")

    grouped = crowded.join(groups.withColumnRenamed("node", "a"), "a", "left").select("band", "a", F.coalesce("component", "a").alias("group"))
    split = grouped.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high and n > 2").select("band")
    apart = kept(grouped.join(split, "band").select("band", "a"), "apart")
    more = kept(link_within(apart, docs, least), "more_links")
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more), f"{folder}/all_groups")

    found = members.join(groups.withColumnRenamed("node", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("group_id"))
    every = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id")).distinct()
    return every.join(found.groupBy("doc_id").agg(F.min("group_id").alias("group_id")), "doc_id", "left").select("doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``; ``kept`` marks the one that stays of each group."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return duplicate_groups(docs).withColumn("kept", F.col("doc_id") == F.col("group_id"))
