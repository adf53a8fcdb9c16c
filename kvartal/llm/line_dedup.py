"""Reversible removal of lines that several documents share.

A folder keeps the state of a growing corpus:

- ``refs``: which document holds which line, one row per (line key, document)
  and change: 1 when the document came, -1 when it went. This is the exact
  reference count.
- ``shards``: for each shard of the line keys, a cuckoo filter of the keys
  held, and the keys that came up again. Shards are split as the corpus grows.

Every line goes past its shard's filter. Most lines are new there and stay
single; only keys that the filter knows already are listed and counted
exactly. Documents can leave again: their lines return to the next document
that holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.llm.cuckoo import CuckooFilter
from kvartal.session import run_folder
from kvartal.sources.tables import committed_versions, next_version

LEAST_CHARS = 10
LEAST_SHARDS = 64
SHARD_KEYS = 1 << 18
ASCII_SPACE = b" \t\n\v\f\r"
REFS = "key binary, doc_id bigint, change int"
SHARD_ROWS = "shards int, shard int, key binary, filter binary"


def _key(line: bytes) -> bytes | None:
    """Hash of a line without outer white space and case of A to Z; None for short lines."""
    line = line.strip(ASCII_SPACE).lower()
    if len(line) < LEAST_CHARS or len(line) < 4 * LEAST_CHARS and len(line.decode(errors="replace")) < LEAST_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def line_keys(docs: DataFrame) -> DataFrame:
    """(key, doc_id): the keys of each document's lines, once per row of ``docs``. Rows without doc_id have none."""
    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [{k for line in text.encode().split(b"\n") if (k := _key(line))} for text in part.column(1).to_pylist()]
                owner = np.repeat(np.array(part.column(0), np.int64), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array([k for f in found for k in f], pa.binary()), pa.array(owner)], ["key", "doc_id"])

    return rows.mapInArrow(keys, "key binary, doc_id bigint")


def _read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = [f"{root}/{v}" for v in committed_versions(spark, root)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _latest_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The shards' filters after the last change; every change writes those of all shards."""
    versions = committed_versions(spark, f"{folder}/shards")
    rows = spark.read.schema(SHARD_ROWS).parquet(f"{folder}/shards/{versions[-1]}") if versions else spark.createDataFrame([], SHARD_ROWS)
    return rows.where("filter is not null")


def _listed(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys that came up again at some time."""
    return _read(spark, f"{folder}/shards", SHARD_ROWS).where("key is not null").select("key").distinct()


def _distinct_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key once per batch, and whether it repeats there, so that a common line doesn't fill its shard."""
    for batch in batches:
        counted = pa.Table.from_batches([batch]).group_by("key").aggregate([("key", "count")])
        yield from pa.table({"key": counted["key"], "again": pc.greater(counted["key_count"], 1)}).to_batches()


def _update_filters(keys: DataFrame, old: DataFrame, shards: int, folder: str, remove: bool = False) -> None:
    """Take keys into the ``old`` filters, or out of them; writes the filters and the keys that came up again.

    A task holds one filter and one batch of keys at a time.
    """
    spark = keys.sparkSession
    new = keys.select("key").mapInArrow(_distinct_by_batch, "key binary, again boolean")
    new = new.select(F.expr(f"cast(pmod(xxhash64(key), {shards}) as int)").alias("shard"), "key", "again", F.lit(None).cast("binary").alias("filter"))
    rows = new.unionByName(old.select("shard", "key", F.lit(False).alias("again"), "filter"))

    def table(shard: int, keys: list[bytes | None], filters: list[bytes | None]) -> pa.RecordBatch:
        n = len(keys)
        return pa.RecordBatch.from_arrays([pa.array([shards] * n, pa.int32()), pa.array([shard] * n, pa.int32()), pa.array(keys, pa.binary()), pa.array(filters, pa.binary())], ["shards", "shard", "key", "filter"])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, known = None, CuckooFilter()
        for batch in batches:
            shard_of = np.array(batch.column(0))
            bounds = [0, *(np.flatnonzero(np.diff(shard_of)) + 1).tolist(), len(shard_of)] if len(shard_of) else []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if shard_of[a] != shard:
                    if shard is not None:
                        yield table(shard, [None], [known.to_bytes()])
                    shard, known = int(shard_of[a]), CuckooFilter.from_bytes(batch.column(3)[a].as_py())
                a += batch.column(3)[a].is_valid
                digests = batch.column(1).slice(a, b - a).to_pylist()
                hashes = np.frombuffer(b"".join(digests), "<u8")[::2]
                if remove:
                    known.remove(np.unique(hashes))
                elif len(hashes):
                    seen = known.contains(hashes)
                    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
                    again = seen | np.array(batch.column(2).slice(a, b - a), bool) | (count[group] > 1)
                    # A new key that passes for a known one isn't added, but listed. Listed keys are counted exactly for good.
                    known.add(np.unique(hashes[~seen]))
                    found = list({digests[i] for i in np.flatnonzero(again).tolist()})
                    yield table(shard, found, [None] * len(found))
        if shard is not None:
            yield table(shard, [None], [known.to_bytes()])

    out = rows.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull()).mapInArrow(update, SHARD_ROWS)
    out.write.parquet(f"{folder}/shards/{next_version(spark, f'{folder}/shards')}")


def _live(refs: DataFrame) -> DataFrame:
    """(key, doc_id) of documents that have come and not gone."""
    return refs.groupBy("key", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").drop("n")


def add_documents(docs: DataFrame, folder: str) -> None:
    """Count the lines of new documents. Rows that repeat a doc_id count as parts of one document."""
    spark = docs.sparkSession
    name = next_version(spark, f"{folder}/refs")
    line_keys(docs).withColumn("change", F.lit(1)).write.parquet(f"{folder}/refs/{name}")
    refs, old = _read(spark, f"{folder}/refs", REFS), _latest_filters(spark, folder)
    row = old.select("shards").first()
    held, shards = refs.count(), LEAST_SHARDS
    while shards * SHARD_KEYS < held:
        shards *= 2
    if row and shards > row[0]:  # more keys than the filters should hold: build new ones from all documents
        _update_filters(_live(refs), old.limit(0), shards, folder)
    else:
        _update_filters(spark.read.schema(REFS).parquet(f"{folder}/refs/{name}"), old, row[0] if row else shards, folder)


def remove_documents(ids: DataFrame, folder: str) -> None:
    """Take documents out again, by ``doc_id``. Unknown ids change nothing."""
    spark = ids.sparkSession
    refs = _read(spark, f"{folder}/refs", REFS)
    name = next_version(spark, f"{folder}/refs")
    gone = refs.join(ids.select(F.col("doc_id").cast("bigint")).distinct(), "doc_id", "left_semi")
    gone.groupBy("key", "doc_id").agg((-F.sum("change")).cast("int").alias("change")).where("change != 0").write.parquet(f"{folder}/refs/{name}")
    removed = spark.read.schema(REFS).parquet(f"{folder}/refs/{name}").select("key").distinct()
    rest = _live(_read(spark, f"{folder}/refs", REFS).join(removed, "key", "left_semi")).select("key").distinct()
    # Listed keys stay in the filters: some were never added, and taking them out could remove a key that looks alike.
    single = removed.join(rest, "key", "left_anti").join(_listed(spark, folder), "key", "left_anti")
    old = _latest_filters(spark, folder)
    row = old.select("shards").first()
    if row:
        _update_filters(single, old, row[0], folder, remove=True)


def surplus_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, key) of every line that a document with a smaller id holds too."""
    live = _live(_read(spark, f"{folder}/refs", REFS).join(_listed(spark, folder), "key", "left_semi"))
    owners = live.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    return live.join(owners.select("key", "owner"), "key").where("doc_id > owner").select("doc_id", "key")


def drop_surplus_lines(docs: DataFrame, folder: str) -> DataFrame:
    """``docs``, which were added before, without the lines that a document with a smaller id holds.

    Sets ``text`` to the remaining lines and adds ``n_lines`` (before) and
    ``n_dropped``. A null or empty text has one empty line. Rows without doc_id
    keep all lines.
    """
    surplus = surplus_lines(docs.sparkSession, folder).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("key").alias("_surplus"))
    docs = docs.drop("n_lines", "n_dropped")
    names = docs.columns
    joined = docs.join(surplus, F.col("doc_id").cast("bigint") == F.col("_of"), "left").select(*names, "_surplus")
    schema = T.StructType([*(f if f.name != "text" else T.StructField("text", T.StringType()) for f in docs.schema.fields), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = names.index("text")
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, surplus in zip(batch.column("text"), batch.column("_surplus"), strict=True):
                text = text.as_py() or ""
                n, kept = text.count("\n") + 1, text
                if surplus.is_valid:
                    keys = set(surplus.as_py())
                    lines = [line for line in text.split("\n") if _key(line.encode()) not in keys]
                    n_dropped.append(n - len(lines))
                    kept = "\n".join(lines)
                else:
                    n_dropped.append(0)
                texts.append(kept)
                n_lines.append(n)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], [*names, "n_lines", "n_dropped"])

    return joined.mapInArrow(drop, schema)


def deduplicate_lines(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``docs`` to a corpus (a new one by default) and drop their surplus lines."""
    folder = folder or run_folder(docs.sparkSession, "line_dedup")
    add_documents(docs, folder)
    return drop_surplus_lines(docs, folder)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of what remains of each of the ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return deduplicate_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
