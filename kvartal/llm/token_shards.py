"""Raw token-id shards with keyed access.

A shard holds the ids of a range of documents, back to back, and an index
that finds a document's ids from its key in constant time. The index is a
minimal perfect hash: level after level, a key takes a bit of its own or moves
on to the next level, and the rank of its bit is its slot. Keys aren't stored;
a 32-bit fingerprint in each slot tells unknown keys from known ones.

File layout, little-endian: ids (16 bits each if the vocabulary allows, else
32), then the index arrays, then a JSON footer that describes them, then the
footer's length as 8 bytes.

Writing and reading go through Arrow's file systems, so a shard can lie on any
store with a URI. A task writes under a name of its own and then renames, so
that repeated attempts leave one complete shard.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.encoding import encoder, tokenizer_path
from kvartal.llm.words import mix
from kvartal.session import run_folder

_U = np.uint64
ROOM = 2  # bits of a level for each key that reaches it
WORD = 64


def _seeded(keys: np.ndarray, seed: int) -> np.ndarray:
    return mix(keys.view(_U) + _U(seed * 0x9E3779B97F4A7C15 % 2**64))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_seeded(keys, 1 << 20) >> _U(32)).astype("<u4")


class KeyIndex:
    """Minimal perfect hash of distinct 64-bit keys to slots 0 to n - 1, with a fingerprint for each slot."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        self.rank = np.r_[0, np.cumsum(np.bitwise_count(bits).astype(np.int64))]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """``keys``: distinct signed 64-bit integers."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-len(left) * ROOM // WORD) * WORD
            at = (_seeded(left, len(sizes)) % _U(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            left = left[~alone[at]]
        index = cls(np.array(sizes, "<i8"), np.concatenate([np.zeros(0, "<u8"), *levels]), np.zeros(len(keys), "<u4"))
        index.fingerprints[index._slots(keys)] = _fingerprints(keys)
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, left, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (_seeded(keys[left], level) % _U(size)).astype(np.int64)
            word, shift = self.bits[at // WORD], (at % WORD).astype(_U)
            hit = (word >> shift & _U(1)) == 1
            below = word[hit] & ((_U(1) << shift[hit]) - _U(1))
            slots[left[hit]] = self.rank[at[hit] // WORD] + np.bitwise_count(below)
            left, base = left[~hit], base + size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for a key whose fingerprint differs."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.fingerprints[slots[known]] == _fingerprints(keys[known])
        return np.where(known, slots, -1)


def write_shard(uri: str, batches: Iterator[tuple[np.ndarray, list[bytes]]], dtype: str) -> None:
    """Write documents, given as (keys, ids as 32-bit bytes) in key order, with their index.

    Documents with equal keys must follow each other; the key finds them all.
    """
    store, path = pafs.FileSystem.from_uri(uri)
    attempt = f"{path}.{uuid.uuid4().hex}"
    keys, lengths = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    with store.open_output_stream(attempt) as out:
        for k, payloads in batches:
            keys.append(k)
            lengths.append(np.array([len(p) // 4 for p in payloads], np.int64))
            out.write(np.frombuffer(b"".join(payloads), "<u4").astype(dtype).tobytes())
        key, starts = np.concatenate(keys), np.r_[0, np.cumsum(np.concatenate(lengths))]
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
        index = KeyIndex.build(key[first])
        run = np.zeros((len(first), 2), "<i8")
        run[index.find(key[first])] = np.c_[first, np.diff(np.r_[first, len(key)])]
        arrays = {"sizes": index.sizes, "bits": index.bits, "fingerprints": index.fingerprints, "runs": run.ravel(), "starts": starts.astype("<i8")}
        footer = json.dumps({"ids": [dtype, int(starts[-1])], "index": {n: [a.dtype.str, len(a)] for n, a in arrays.items()}}).encode()
        for a in arrays.values():
            out.write(a.tobytes())
        out.write(footer + len(footer).to_bytes(8, "little"))
    store.move(attempt, path)


class Shard:
    """Keyed reads from one shard file; only the index is held in memory."""

    def __init__(self, uri: str):
        store, path = pafs.FileSystem.from_uri(uri)
        self.file = store.open_input_file(path)
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        about = json.loads(self.file.read_at(length, size - 8 - length))
        dtype, self.n_tokens = about["ids"]
        self.dtype = np.dtype(dtype)
        arrays, at = {}, self.n_tokens * self.dtype.itemsize
        for name, (kind, n) in about["index"].items():
            arrays[name] = np.frombuffer(self.file.read_at(n * np.dtype(kind).itemsize, at), kind)
            at += arrays[name].nbytes
        self.index = KeyIndex(arrays["sizes"], arrays["bits"], arrays["fingerprints"])
        self.runs, self.starts = arrays["runs"].reshape(-1, 2), arrays["starts"]

    def read(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(number of the key in ``keys``, tokens before the document in this shard, its ids) of each document found."""
        for i, slot in enumerate(self.index.find(keys).tolist()):
            if slot >= 0:
                first, n = self.runs[slot].tolist()
                for start, stop in zip(self.starts[first : first + n].tolist(), self.starts[first + 1 : first + n + 1].tolist(), strict=True):
                    width = self.dtype.itemsize
                    yield i, start, np.frombuffer(self.file.read_at((stop - start) * width, start * width), self.dtype)


def write_documents(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise documents and write them in ascending key order, one shard for each range of keys.

    Each text's ids are followed by ``end_id``; null and empty texts give that id
    alone. Repeated keys stay together, in any order among themselves. Rows without
    a key can't be found by one and are left out. Returns the catalogue that
    ``read_documents`` takes: one row per distinct key with its shard and number
    of tokens. It is also kept at ``folder``/keys.
    """
    spark, path = docs.sparkSession, tokenizer_path(tokenizer)
    rows = docs.select(docs[key].cast("bigint").alias("key"), docs[text].cast("string").alias("text")).where("key is not null")
    rows = rows.repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids, shard = encoder(path), TaskContext.get().partitionId()
        dtype = "<u2" if len(to_ids.n_bytes) <= 2**16 and end_id < 2**16 else "<u4"
        end = np.array([end_id], "<u4").tobytes()
        keys, sizes = [], []

        def parts() -> Iterator[tuple[np.ndarray, list[bytes]]]:
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    part = batch.slice(at, 256)
                    ids = [x + end for x in to_ids.encode(part.column(1).to_pylist())]
                    keys.append(np.array(part.column(0), np.int64))
                    sizes.extend(len(x) // 4 for x in ids)
                    yield keys[-1], ids

        write_shard(f"{folder}/shard-{shard:06d}.ids", parts(), dtype)
        if keys:
            key, first = np.unique(np.concatenate(keys), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.full(len(key), shard)), pa.array(np.add.reduceat(np.array(sizes), first))], ["key", "shard", "n_tokens"])

    spark._jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(folder))
    rows.mapInArrow(write, "key bigint, shard bigint, n_tokens bigint").write.parquet(f"{folder}/keys")
    return spark.read.parquet(f"{folder}/keys")


def read_documents(catalogue: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read documents back from the shards by their keys.

    Returns the key, ``start`` (ids of all documents before it in key order) and
    ``ids`` as unsigned 32-bit little-endian bytes, one row per document.
    """

    totals = catalogue.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = totals.selectExpr("shard", "sum(n) over (order by shard) - n as before")  # a row for each shard

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = -1, None
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                keys, owners, before = (np.array(c, np.int64) for c in batch.slice(at, 512).columns)
                out = []
                for own in np.unique(owners).tolist():
                    if own != number:
                        number, shard = own, Shard(f"{folder}/shard-{own:06d}.ids")
                    mine = np.flatnonzero(owners == own)
                    out += [(int(keys[mine[i]]), int(before[mine[i]]) + start, ids.astype("<u4").tobytes()) for i, start, ids in shard.read(keys[mine])]
                columns = zip(*out, strict=True) if out else [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary()], strict=True)], ["key", "start", "ids"])

    rows = catalogue.select("key", "shard").join(before, "shard").select("key", "shard", "before")
    return rows.mapInArrow(read, "key bigint, start bigint, ids binary").withColumnRenamed("key", key)


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all of ``documents`` as token shards and returns what reading them back by key finds."""
    folder = run_folder(spark, "token_shards")
    catalogue = write_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    found = read_documents(catalogue, folder)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
