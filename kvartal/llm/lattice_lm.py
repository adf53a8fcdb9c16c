"""Document probabilities from a lattice of subwords.

A word can be spelled by many sequences of pieces of an existing subword
vocabulary. A unigram model gives every piece a probability; the forward
recursion sums over all segmentations, so a word's probability doesn't depend
on one of them. A word seen in training is one more arc, from its start to its
end, weighted by its count. As pieces never cross white space, a document's
probability is the product over its words and its end.

The vocabulary brings an order of pieces but no probabilities. They start from
that order and are fitted by expectation-maximisation over all distinct
training words.

Every distinct word is scored once. Documents meet the scores of the most
frequent words in the task that reads them, and those of all others in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.encoding import tokenizer_path
from kvartal.llm.words import SPACED, Block, blocks, hash_words, mix, prefix_hashes
from kvartal.session import run_folder

FOLDS = 10
FREQUENT_WORDS = 1 << 17
EM_ROUNDS = 2
COUNTED_AT_ONCE = 16 << 20

_U = np.uint64


class Pieces(NamedTuple):
    """Subwords by ascending hash, with the natural logarithm of their probability.

    ``likely`` is a bit table of the hashes, ``lengths`` has all lengths in bytes, ascending.
    """

    hash: np.ndarray
    score: np.ndarray
    likely: np.ndarray
    lengths: np.ndarray


def read_pieces(path: str) -> Pieces:
    """Pieces of a byte-level vocabulary, scored by their place in it.

    A leading space marks a word's start. Pieces with other white space or the
    letters A to Z can't occur and are left out. All other single bytes are pieces.
    """
    from tokenizers import Tokenizer

    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    names = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    pieces = {bytes([b]): 50_000 for b in range(256) if not 65 <= b <= 90}
    for token, rank in Tokenizer.from_file(path).get_vocab(with_added_tokens=False).items():
        piece = bytes(names[c] for c in token)
        if piece == piece.lower() and not piece[1:].translate(None, bytes(range(9, 14)) + b" ") != piece[1:]:
            pieces[piece] = rank
    return rank_pieces(pieces)


def rank_pieces(pieces: dict[bytes, int]) -> Pieces:
    """Pieces with a probability that falls with their rank."""
    ordered = list(pieces)
    data, length = np.frombuffer(b"".join(ordered), np.uint8), np.array([len(p) for p in ordered])
    start = np.cumsum(length) - length
    total, inverse = prefix_hashes(data)
    h = mix((total[start + length] - total[start]) * inverse[start] + length.astype(_U))
    order = np.argsort(h)
    weight = 1.0 / (np.array(list(pieces.values()))[order] + 10.0)
    likely = np.zeros(1 << 22, bool)
    likely[(h & _U((1 << 22) - 1)).astype(np.int64)] = True
    return Pieces(h[order], np.log(weight / weight.sum()), likely, np.unique(length))


class Lattice(NamedTuple):
    """All arcs of a block of words: first byte, end byte and piece, ordered by the end's place in its word."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    place: np.ndarray


def build_lattice(block: Block, pieces: Pieces) -> Lattice:
    """``block`` holds one word per text, each with a leading space."""
    n = len(block.data)
    size = np.diff(block.offsets)
    stop = np.repeat(block.offsets[1:], size)
    begin = np.repeat(block.offsets[:-1], size)
    total, inverse = prefix_hashes(block.data)
    starts, ends, found = [], [], []
    room = np.arange(n)
    for length in pieces.lengths.tolist():
        room = room[room + length <= stop[room]]
        if not len(room):
            break
        h = mix((total[room + length] - total[room]) * inverse[room] + _U(length))
        may = pieces.likely[(h & _U((1 << 22) - 1)).astype(np.int64)]
        at, h = room[may], h[may]
        place = np.minimum(np.searchsorted(pieces.hash, h), len(pieces.hash) - 1)
        hit = pieces.hash[place] == h
        starts.append(at[hit])
        ends.append(at[hit] + length)
        found.append(place[hit])
    start, end, piece = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, found))
    place = end - begin[start] if n else end
    order = np.argsort(place * (n + 1) + end, kind="stable")
    return Lattice(start[order], end[order], piece[order], place[order])


def _sums(values: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and the logarithm of the summed exponentials of their consecutive values."""
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    return node[first], np.logaddexp.reduceat(values, first)


def forward(lattice: Lattice, score: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Log probability of all segmentations of each word up to each byte.

    A word's end shares its byte with the next word's start, so ends have nodes of
    their own, after all bytes: node ``len + i`` for word i.
    """
    n = int(offsets[-1])
    alpha = np.full(n + len(offsets) - 1, -np.inf)
    alpha[offsets[:-1]] = 0.0
    word = np.searchsorted(offsets, lattice.start, "right") - 1
    node = np.where(lattice.end == offsets[word + 1], n + word, lattice.end)
    bounds = np.searchsorted(lattice.place, np.arange(1, int(lattice.place[-1]) + 2)) if len(node) else [0]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if a < b:
            at, value = _sums(alpha[lattice.start[a:b]] + score[lattice.piece[a:b]], node[a:b])
            alpha[at] = value
    return alpha


def expected_counts(block: Block, pieces: Pieces) -> np.ndarray:
    """How often each piece is used, over all segmentations of each word by their probability."""
    lattice, offsets = build_lattice(block, pieces), block.offsets
    n, word = int(offsets[-1]), np.searchsorted(offsets, lattice.start, "right") - 1
    alpha = forward(lattice, pieces.score, offsets)
    node = np.where(lattice.end == offsets[word + 1], n + word, lattice.end)
    beta = np.full(len(alpha), -np.inf)
    beta[n:] = 0.0
    place = lattice.start - offsets[word]
    order = np.argsort(-place * (n + 1) + lattice.start, kind="stable")
    start, to, value, place = lattice.start[order], node[order], pieces.score[lattice.piece[order]], -place[order]
    bounds = np.searchsorted(place, np.arange(int(place[0]), 2)) if len(place) else [0]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if a < b:
            at, total = _sums(beta[to[a:b]] + value[a:b], start[a:b])
            beta[at] = total
    use = np.exp(alpha[lattice.start] + pieces.score[lattice.piece] + beta[node] - alpha[n + word])
    return np.bincount(lattice.piece, use, len(pieces.hash))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): all words of ``docs`` (text, held_out) in lower case, with their number in texts that aren't held out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, words, size = [], [], [], 0

        def table() -> pa.RecordBatch:
            h, n, w = np.concatenate(hashes), np.concatenate(numbers), pa.concat_arrays(words)
            _, first, group = np.unique(h, return_index=True, return_inverse=True)
            return pa.RecordBatch.from_arrays([w.take(pa.array(first)), pa.array(np.bincount(group, n).astype(np.int64))], ["word", "n"])

        for batch in batches:
            counted = ~np.array(batch.column(1).fill_null(False), bool)
            for block in blocks(batch.column(0)):
                found = hash_words(block, SPACED)
                if not len(found.hash):
                    continue
                h, first, group = np.unique(found.hash, return_index=True, return_inverse=True)
                data = block.data.tobytes()
                hashes.append(h)
                numbers.append(np.bincount(group, counted[block.first + found.text], len(h)))
                words.append(pa.array([data[a:b].lower() for a, b in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)], pa.binary()))
                size += len(data)
                if size >= COUNTED_AT_ONCE:
                    yield table()
                    hashes, numbers, words, size = [], [], [], 0
        if hashes:
            yield table()

    return docs.select("text", "held_out").mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: DataFrame) -> DataFrame:
    return words.select(F.concat(F.lit(b" "), "word").alias("spelled"), "word", "n")


def _as_text(column: pa.Array) -> pa.Array:
    """View bytes as text without a check; only the bytes are used."""
    column = column.cast(pa.large_binary())
    return pa.Array.from_buffers(pa.large_string(), len(column), column.buffers(), offset=column.offset)


def fit_pieces(words: DataFrame, pieces: Pieces, rounds: int = EM_ROUNDS) -> Pieces:
    """Fit the pieces' probabilities to the distinct training words, each counted once.

    Words that come up for the first time resemble the list of words more than the
    running text. Pieces without use keep a small probability.
    """
    for _ in range(rounds):
        now = pieces

        def expect(batches: Iterator[pa.RecordBatch], now: Pieces = now) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(now.hash))
            for batch in batches:
                for block in blocks(_as_text(batch.column(0))):
                    total += expected_counts(block, now)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        found = _spelled(words.where("n > 0")).select("spelled").mapInArrow(expect, "piece bigint, n double").groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        count = np.full(len(pieces.hash), 1e-3)
        count[found["piece"].to_numpy(np.int64)] += found["n"].to_numpy(float)
        pieces = pieces._replace(score=np.log(count / count.sum()))
    return pieces


class Corpus(NamedTuple):
    """Numbers of the training texts: tokens, distinct tokens, ends, and words that occur once."""

    tokens: int
    distinct: int
    ends: int
    single: int

    def base(self, n: np.ndarray) -> np.ndarray:
        """log10 probability of tokens by their smoothed count."""
        return np.log10((n + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def model(self, n: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 probability of tokens by their count and the log probability of spelling them.

        Spelling gets as much weight as there are words that occur once, the usual
        estimate of how many words are new.
        """
        weight = self.single + 1.0
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(n), math.log(weight) + spelled) / math.log(10) - math.log10(self.tokens + weight)


def score_words(words: DataFrame, pieces: Pieces, corpus: Corpus) -> DataFrame:
    """(hash, n, base, model) of every distinct word."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = np.array(batch.column(2), np.int64)
            for block in blocks(_as_text(batch.column(0))):
                n = count[block.first : block.first + len(block.offsets) - 1]
                spelled = forward(build_lattice(block, pieces), pieces.score, block.offsets)[len(block.data) :]
                own = next(blocks(_as_text(batch.column(1).slice(block.first, len(n))), len(block.data) + 1))
                h = hash_words(own, SPACED).hash
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n), pa.array(corpus.base(n)), pa.array(corpus.model(n, spelled))], ["hash", "n", "base", "model"])

    return _spelled(words).mapInArrow(score, "hash bigint, n bigint, base double, model double")


def score_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out) by a model of the texts that aren't held out.

    Returns one row for each row: doc_id, held_out, n_tokens (words and one end),
    n_known (those seen in training), train_tokens, base_score (smoothed word
    frequencies) and score, the model's log10 probability. A null or empty text is
    an end alone. ``held_out`` null counts as false.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "lattice_lm")
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    count_words(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    ends = docs.where("not held_out").count()
    total, distinct, single = words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long")), F.sum((F.col("n") == 1).cast("long"))).first()
    corpus = Corpus((total or 0) + ends, (distinct or 0) + (ends > 0), ends, single or 0)
    score_words(words, fit_pieces(words, read_pieces(tokenizer_path(tokenizer))), corpus).write.parquet(f"{folder}/scores")
    scores = spark.read.parquet(f"{folder}/scores")

    top = scores.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toPandas()
    key = top["hash"].to_numpy(np.int64).view(_U)
    order = np.argsort(key)
    key, seen, base, model = key[order], *(top[c].to_numpy(float)[order] for c in ("n", "base", "model"))
    end = np.array([float(ends)])
    end_base, end_model = float(corpus.base(end)[0]), math.log10((ends or 0.1) / (corpus.tokens + corpus.single + 1.0))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for block in blocks(batch.column(1)):
                n = len(block.offsets) - 1
                words = hash_words(block, SPACED)
                place = np.minimum(np.searchsorted(key, words.hash), max(len(key) - 1, 0))
                hit = key[place] == words.hash if len(key) else np.zeros(len(words.hash), bool)
                at, text = place[hit], words.text[hit]
                sums = [np.bincount(text, x, n) for x in ((seen[at] > 0).astype(float), base[at], model[at])]
                rare, owner = words.hash[~hit].view(np.int64), words.text[~hit]
                begin = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
                columns = [
                    pa.array(row + np.arange(n)), *(batch.column(i).slice(block.first, n) for i in (0, 2)), pa.array(np.bincount(words.text, minlength=n) + 1),
                    pa.array(sums[0].astype(np.int64) + (ends > 0)), pa.array(sums[1] + end_base), pa.array(sums[2] + end_model), pa.ListArray.from_arrays(begin, rare),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])
                row += n

    docs.select("doc_id", "text", "held_out").mapInArrow(meet, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, model double, rare array<bigint>").write.parquet(f"{folder}/documents")
    met = spark.read.parquet(f"{folder}/documents")
    rare = met.select("row", F.explode("rare").alias("hash")).join(scores, "hash").groupBy("row").agg(F.sum((F.col("n") > 0).cast("long")).alias("known_2"), F.sum("base").alias("base_2"), F.sum("model").alias("model_2"))
    both = met.drop("rare").join(rare, "row", "left")
    added = {c: F.col(c) + F.coalesce(f"{c}_2", F.lit(0)) for c in ("base", "model")}
    return both.select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known_2", F.lit(0))).alias("n_known"), F.lit(corpus.tokens).cast("bigint").alias("train_tokens"), added["base"].alias("base_score"), added["model"].alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all ``documents``; every tenth, by a checksum of its id, is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_documents(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0).alias("held_out")))
