"""Packs token sequences by vector bin packing.

Every sequence has three limits at once: tokens, segments (pieces of
different examples) and loss-bearing tokens. An open sequence takes the piece
whose demand vector has the largest dot product with the room left, so pieces
that use up all limits evenly go together. Where nothing fits any more, a
piece is cut to fill the rest.

Each task packs what it reads, with a bounded pool of waiting pieces: nothing
is shuffled or gathered, however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.encoding import batch_encoder, tokenizer_path

MAX_TOKENS = 1024
MAX_SEGMENTS = 64
POOL = 2048


class Piece(NamedTuple):
    """A run of an example's tokens; ``borne`` counts loss-bearing tokens before each position (None: all bear loss)."""

    key: object
    ids: np.ndarray
    borne: np.ndarray | None
    start: int
    stop: int

    def loss(self) -> int:
        return self.stop - self.start if self.borne is None else int(self.borne[self.stop] - self.borne[self.start])

    def cut(self, tokens: int, loss: int) -> tuple[Piece, Piece | None]:
        """The longest head within both limits, and the rest."""
        stop = min(self.stop, self.start + tokens)
        if self.borne is None:
            stop = min(stop, self.start + loss)
        else:
            stop = min(stop, int(np.searchsorted(self.borne, self.borne[self.start] + loss, "right")) - 1)
        return self._replace(stop=stop), self._replace(start=stop) if stop < self.stop else None


class Packer:
    """Fills sequences from a pool of pieces that each fit an empty one."""

    def __init__(self, tokens: int, segments: int, loss: int):
        self.limits = tokens, segments, loss
        self.pool: list[Piece] = []
        self.demand = np.zeros((0, 3), np.int64)

    def add(self, pieces: list[Piece]) -> None:
        self.pool += pieces
        self.demand = np.concatenate([self.demand, np.array([(p.stop - p.start, 1, p.loss()) for p in pieces], np.int64).reshape(-1, 3)])

    def _take(self, i: int) -> Piece:
        """Remove piece ``i``; the last one moves to its place."""
        piece, last = self.pool[i], self.pool.pop()
        if i < len(self.pool):
            self.pool[i], self.demand[i] = last, self.demand[-1]
        self.demand = self.demand[:-1]
        return piece

    def fill(self) -> list[Piece]:
        """One sequence. The last tokens of a pool go into sequences of a power of two, which need no padding."""
        tokens, segments, loss = self.limits
        waiting = int(self.demand[:, 0].sum()) if len(self.pool) <= 2 * segments else tokens
        if waiting < tokens:
            tokens = 1 << (waiting.bit_length() - 1)
        room, weight, out = np.array([tokens, segments, loss]), 1.0 / np.array(self.limits) ** 2, []
        while self.pool and room.min() > 0:
            fits = (self.demand <= room).all(axis=1)
            if room[1] == 1:  # the last segment should fill the sequence
                fits &= self.demand[:, 0] == room[0]
            if fits.any():
                piece = self._take(int(np.argmax(np.where(fits, self.demand @ (weight * room), -1.0))))
            else:
                piece, rest = self._take(int(np.argmax(self.demand[:, 0]))).cut(int(room[0]), int(room[2]))
                if rest:
                    self.add([rest])
            room = room - (piece.stop - piece.start, 1, piece.loss())
            out.append(piece)
        return out


def piece_schema(key_type: str) -> str:
    return f"key {key_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, loss_tokens bigint"


def batch_packer(tokens: int, segments: int, loss: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task applies to Arrow batches of (key, ids) or (key, ids, loss mask) to get packed pieces."""
    limits = tokens, segments, loss
    if min(limits) < 1:
        raise ValueError(f"limits must be positive: {limits}")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, made, key_type = Packer(*limits), TaskContext.get().partitionId() << 36, None

        def table(sequences: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal made
            out = []
            for pieces in sequences:
                at = 0
                for p in pieces:
                    out.append((p.key, p.start, p.stop - p.start, p.ids[p.start : p.stop].tobytes(), len(p.ids), made, at, p.loss()))
                    at += p.stop - p.start
                made += 1
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            columns = zip(*out, strict=True) if out else [[]] * 8
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "loss_tokens"])

        for batch in batches:
            key_type = batch.schema.field("key").type
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                full, waiting = [], []
                columns = [c.to_pylist() for c in part.columns]
                if len(columns) == 2:
                    columns.append([None] * part.num_rows)
                for k, data, bears in zip(*columns, strict=True):
                    if not data:
                        continue
                    tokens = np.frombuffer(data, "<u4")
                    borne = None if bears is None else np.r_[0, np.cumsum(np.frombuffer(bears, np.uint8) != 0)]
                    rest: Piece | None = Piece(k, tokens, borne, 0, len(tokens))
                    while rest:
                        head, rest = rest.cut(limits[0], limits[2])
                        if head.stop - head.start == limits[0]:
                            full.append([head])
                        else:
                            waiting.append(head)
                packer.add(waiting)
                while len(packer.pool) > POOL:
                    full.append(packer.fill())
                yield table(full)
        while packer.pool:
            yield table([packer.fill() for _ in range(64) if packer.pool])

    return pack


def pack_examples(examples: DataFrame, key: str = "doc_id", ids: str = "ids", loss_mask: str | None = None, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS, max_loss_tokens: int | None = None) -> DataFrame:
    """Place all tokens of all examples into sequences within the three limits.

    ``ids`` holds unsigned 32-bit little-endian ids as bytes. ``loss_mask`` names
    a column with one byte for each token, not 0 where the token bears loss;
    without the column, or where it is null, all tokens do. ``max_loss_tokens``
    defaults to ``max_tokens``.

    Returns one row per piece: the key, ``start`` (the example's tokens before
    it), ``length``, ``ids`` (the piece's own), ``doc_tokens`` (the example's),
    ``sequence_id``, ``offset`` (the piece's place in its sequence) and
    ``loss_tokens``. Null or empty ids give no row. Repeated rows are packed as
    often as they occur. ``sequence_id`` is unique, not gapless.
    """
    pack = batch_packer(max_tokens, max_segments, max_loss_tokens or max_tokens)
    mask = examples[loss_mask] if loss_mask else F.lit(None).cast("binary")
    rows = examples.select(examples[key].alias("key"), examples[ids].alias("ids"), mask.alias("mask"))
    return rows.mapInArrow(pack, piece_schema(rows.schema["key"].dataType.simpleString())).withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """Tokenise all documents, end each with ``end_id`` and pack them; every token bears loss.

    Both steps run in the same Python worker, so a task needs one worker's memory
    and ids aren't sent back and forth. Returns what ``pack_examples`` does.
    """
    encode, pack = batch_encoder(tokenizer_path(tokenizer), end_id), batch_packer(max_tokens, max_segments, max_tokens)
    rows = docs.select("doc_id", docs["text"].cast("string").alias("text"))
    pieces = rows.mapInArrow(lambda batches: pack(encode(batches)), piece_schema(rows.schema["doc_id"].dataType.simpleString()))
    return pieces.withColumnRenamed("key", "doc_id")


def add_ids_crc32(df: DataFrame) -> DataFrame:
    """Replace the payload column ``ids`` by its unsigned CRC-32."""
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs the ``documents`` table; one row per piece with a checksum of its ids."""
    return add_ids_crc32(pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")))
