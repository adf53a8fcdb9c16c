"""Document quality from a conditional random field over lines.

A linear-chain CRF labels each line of a document good or bad. A line is
described by its own make-up (letter, digit and symbol shares, repeated words,
lengths) and by that of the lines before and after it; the chain ties
neighbouring labels together. The forward-backward marginals of the lines,
weighted by line length, give the document's score.

Labels are known for documents only, so all lines of a training document
carry its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.llm.words import SPACED, Block, blocks, hash_words

TRAINING_DOCUMENTS = 6_000
CHAIN_LINES = 64
STEPS = 250
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5

_U = np.uint64
#: Character classes whose shares describe a line; all other ASCII characters are symbols (class 0).
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n", ".", ",;:", "!", "|", "'\"()-?")
_CLASS = np.zeros(256, np.int64)
for _i, _chars in enumerate(CLASSES, 1):
    _CLASS[[ord(c) for c in _chars]] = _i
_CLASS[128:] = len(CLASSES) + 1
N_CLASSES = len(CLASSES) + 2
N_OWN = N_CLASSES + 5
N_FEATURES = 3 * N_OWN + 2


class Lines(NamedTuple):
    """Lines of a block of texts: text number, length in bytes, features."""

    text: np.ndarray
    size: np.ndarray
    features: np.ndarray


class Model(NamedTuple):
    """Feature scaling, weights of the label "good", and the bonus for two bad and two good lines in a row."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bad_bad: float
    good_good: float


def describe_lines(block: Block) -> Lines:
    """Features of every line; an empty text has one empty line."""
    data, offsets = block.data, block.offsets
    newline = np.flatnonzero(data == 10)
    text = np.r_[np.arange(len(offsets) - 1), np.searchsorted(offsets, newline, "right") - 1]
    start = np.r_[offsets[:-1], newline + 1]
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    n = len(start)
    stop = np.r_[start[1:], len(data)]
    span = stop - start  # with the newline
    line = np.repeat(np.arange(n), span)
    counts = np.bincount(line * N_CLASSES + _CLASS[data], minlength=n * N_CLASSES).reshape(n, N_CLASSES)
    last = np.r_[text[1:] != text[:-1], True]
    size = span - ~last
    words = hash_words(block, SPACED)
    of = np.searchsorted(start, words.start, "right") - 1
    n_words = np.bincount(of, minlength=n)
    keys = np.sort(of.astype(_U) << _U(40) | words.hash >> _U(24))
    distinct = np.bincount((keys[np.r_[True, keys[1:] != keys[:-1]][: len(keys)]] >> _U(40)).astype(np.int64), minlength=n)
    some = np.maximum(n_words, 1)
    own = np.column_stack([counts / np.maximum(span, 1)[:, None], np.log1p(size), np.log1p(n_words), distinct / some, np.minimum(size / some, 40) / 10, size == 0])
    first = np.r_[True, last[:-1]]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return Lines(text, size, np.column_stack([own, before, after, first, last]).astype(np.float32))


def _step(odds: np.ndarray, bad_bad: float, good_good: float) -> np.ndarray:
    """Log odds that a line passes on to its neighbour."""
    return np.logaddexp(0, odds + good_good) - np.logaddexp(bad_bad, odds)


def forward_backward(odds: np.ndarray, chain: np.ndarray, bad_bad: float, good_good: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds (with the line's own) and backward log odds (without) of every line.

    ``chain`` numbers the chains, whose lines follow each other.
    """
    first = np.flatnonzero(np.r_[True, chain[1:] != chain[:-1]])
    length = np.diff(np.r_[first, len(chain)])
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    forward, backward = odds.astype(float), np.zeros(len(odds))
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")
    for t in range(1, longest):
        at = first[: active[t]] + t
        forward[at] += _step(forward[at - 1], bad_bad, good_good)
    last = first + length - 1
    for t in range(1, longest):
        at = last[: active[t]] - t
        backward[at] = _step(odds[at + 1] + backward[at + 1], bad_bad, good_good)
    return forward, backward


def _probability(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def fit(features: np.ndarray, chain: np.ndarray, good: np.ndarray, steps: int = STEPS, penalty: float = 1e-3) -> Model:
    """Maximise the penalised conditional likelihood of the line labels by gradient steps.

    Without lines of both labels, the weights stay 0 and every score is 0.5.
    """
    mean, scale = (features.mean(0), features.std(0) + 1e-3) if len(features) else (np.zeros(N_FEATURES), np.ones(N_FEATURES))
    model = Model(mean, scale, np.zeros(features.shape[1] + 1), 0.0, 0.0)
    if len(set(good.tolist())) < 2:
        return model
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    pair = np.flatnonzero(chain[1:] == chain[:-1])
    both_good, both_bad = (good[pair] & good[pair + 1]).sum(), (~good[pair] & ~good[pair + 1]).sum()
    at = np.zeros(x.shape[1] + 2)
    m, v = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        w, bad_bad, good_good = at[:-2], at[-2], at[-1]
        odds = x @ w
        f, b = forward_backward(odds, chain, bad_bad, good_good)
        after = (odds + b)[pair + 1]
        joint = np.column_stack([np.full(len(pair), bad_bad), f[pair], after, f[pair] + after + good_good])
        joint = np.exp(joint - joint.max(1, keepdims=True))
        joint /= joint.sum(1, keepdims=True)
        gradient = np.r_[(good - _probability(f + b)) @ x, both_bad - joint[:, 0].sum(), both_good - joint[:, 3].sum()] / len(x) - penalty * at
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        at = at + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model._replace(weights=at[:-2], bad_bad=float(at[-2]), good_good=float(at[-1]))


def train(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> Model:
    """Fit on labelled documents: ``labels`` has doc_id and quality (1 good, 0 bad; null is ignored).

    At most ``max_documents`` documents, chosen by a hash of their id, are used,
    and as many runs of ``CHAIN_LINES`` lines of them, so what the driver holds is
    bounded.
    """
    chosen = labels.where("quality is not null").select(F.col("doc_id").alias("key"), F.col("quality").cast("int").alias("quality")).orderBy(F.xxhash64("key"), "key").limit(max_documents)
    texts = docs.select(F.col("doc_id").alias("key"), F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(chosen), "key").select(F.xxhash64("key").alias("place"), "quality", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, quality = (batch.column(i).to_pylist() for i in (0, 1))
            for block in blocks(batch.column(2)):
                lines, out = describe_lines(block), []
                for i, (a, b) in enumerate(zip(*(np.searchsorted(lines.text, np.arange(len(block.offsets) - 1), side).tolist() for side in ("left", "right")), strict=True)):
                    for k in range(a, b, CHAIN_LINES):
                        out.append((place[block.first + i] ^ (k - a), quality[block.first + i], lines.features[k : min(b, k + CHAIN_LINES)].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)], ["place", "quality", "lines"])

    chains = rows.mapInArrow(describe, "place bigint, quality int, lines binary").orderBy("place", "quality", "lines").limit(max_documents).collect()
    parts = [np.frombuffer(r.lines, np.float32).reshape(-1, N_FEATURES) for r in chains]
    length = [len(p) for p in parts]
    return fit(np.concatenate([np.zeros((0, N_FEATURES), np.float32), *parts]), np.repeat(np.arange(len(parts)), length), np.repeat(np.array([r.quality == 1 for r in chains], bool), length))


def score_lines(model: Model, lines: Lines) -> np.ndarray:
    """Probability that each line is good."""
    odds = (lines.features - model.mean) / model.scale @ model.weights[:-1] + model.weights[-1]
    forward, backward = forward_backward(odds, lines.text, model.bad_bad, model.good_good)
    return _probability(forward + backward)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column ``score`` between 0 and 1, replacing one of that name; higher is better.

    Null texts count as empty; an empty text is scored as one empty line.
    """
    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for block in blocks(batch.column("text")):
                lines = describe_lines(block)
                weight = lines.size + 1.0
                scores.append(np.bincount(lines.text, weight * score_lines(model, lines)) / np.bincount(lines.text, weight))
            yield batch.append_column("score", pa.array(np.clip(np.concatenate(scores), 0, 1)))

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out(doc_id: str, folds: int) -> F.Column:
    """Whether a document's id falls into the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all ``documents`` with a model that learns from ``labels`` outside the held-out fold."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out("doc_id", HELD_OUT_FOLDS))
    scored = score_documents(docs, train(docs, labels)).drop("text")
    return scored.select("doc_id", held_out("doc_id", HELD_OUT_FOLDS).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
