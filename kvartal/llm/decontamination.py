"""Finds benchmark items inside documents by SimHash.

Windows as long as a benchmark item get a SimHash fingerprint of their
five-word shingles, weighted by how often they occur in the window. An index over blocks of fingerprint bits finds
the items within a Hamming radius: two fingerprints that differ in at most
``RADIUS`` bits differ in at most ``FLIPS`` bits in one of the blocks, so none
is missed. The exact weighted similarity then decides.

A window without any shingle of a benchmark has similarity 0. Windows are
therefore taken only where such a shingle lies, aligned with its place in
the item. Documents stay where they are; only hashes of the benchmark travel,
in parts of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm.words import SHINGLE_WORDS, Words, blocks, hash_words, shingles

SIMILARITY = 0.8
RADIUS = 20
BLOCKS = 8
FLIPS = RADIUS // BLOCKS
PART_SHINGLES = 1_000_000
AT_ONCE = 1 << 18

_U = np.uint64
_BYTES = np.arange(256, dtype=np.uint8)


class Items(NamedTuple):
    """Benchmark items: ids, shingle hashes in reading order, where each item's begin (one entry more than items), and words."""

    ids: np.ndarray
    shingles: np.ndarray
    start: np.ndarray
    words: np.ndarray


class Places(NamedTuple):
    """Places of shingles in the items: those of the k-th known shingle are ``at[first[k]:first[k + 1]]``."""

    at: np.ndarray
    first: np.ndarray


class Index(NamedTuple):
    """What tasks need to match windows against items."""

    items: Items
    known: np.ndarray  # distinct shingles, ascending
    places: Places
    rare: Places  # without those that a similar window may lack
    item: np.ndarray  # of each place
    marks: np.ndarray  # fingerprint of each item
    filter: np.ndarray  # bit table over the low bits of the known shingles


def read_items(ids: list, texts: list[str | None]) -> Items:
    """Shingles of benchmark items. Items without words are left out."""
    found_ids, found, lengths, sizes = [np.zeros(0, np.int64)], [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(pa.array(texts, pa.string())):
        words = hash_words(block)
        h, text, _ = shingles(words)
        n = np.bincount(text, minlength=len(block.offsets) - 1)
        found_ids.append(np.array(ids[block.first : block.first + len(n)], np.int64)[n > 0])
        found.append(h)
        lengths.append(n[n > 0])
        sizes.append(np.bincount(words.text, minlength=len(n))[n > 0])
    return Items(np.concatenate(found_ids), np.concatenate(found), np.r_[0, np.cumsum(np.concatenate(lengths))].astype(np.int64), np.concatenate(sizes))


def choose_items(items: Items, chosen: np.ndarray) -> Items:
    """The items for which ``chosen`` is true."""
    size = np.diff(items.start)
    return Items(items.ids[chosen], items.shingles[np.repeat(chosen, size)], np.r_[0, np.cumsum(size[chosen])].astype(np.int64), items.words[chosen])


def fingerprints(hashes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """64-bit SimHash of consecutive runs of shingles; ``start`` has the first of each run."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, start, axis=0, dtype=np.int32)
    return np.packbits(2 * ones > np.diff(np.r_[start, len(hashes)])[:, None], axis=1, bitorder="little").view("<u8").ravel()


def build_index(items: Items, least: float = SIMILARITY) -> Index:
    """Index for windows with a similarity of at least ``least``.

    Such a window holds at least that share of the item's shingles. So it holds one of
    the item's rarest, if one more of them is taken than it may lack.
    """
    order = np.argsort(items.shingles, kind="stable")
    known, first = np.unique(items.shingles[order], return_index=True)
    first = np.r_[first, len(order)].astype(np.int64)
    size = np.diff(items.start)
    item = np.repeat(np.arange(len(size)), size)
    count = np.zeros(len(order), np.int64)
    count[order] = np.repeat(np.diff(first), np.diff(first))
    rare = np.zeros(len(order), bool)
    rare[np.lexsort((count, item))] = np.arange(len(order)) - items.start[item] <= ((1 - least) * size + 1e-9).astype(np.int64)[item]
    table = np.zeros(1 << 22, bool)
    table[(known & _U((1 << 22) - 1)).astype(np.int64)] = True
    marks = fingerprints(items.shingles, items.start[:-1]) if len(size) else np.zeros(0, _U)
    return Index(items, known, Places(order, first), Places(order[rare[order]], np.r_[0, np.cumsum(rare[order])][first]), item, marks, table)


def within_radius(marks: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(window, item) of all pairs of fingerprints that differ in at most ``RADIUS`` bits."""
    found = []
    window_bytes, item_bytes = (x.astype("<u8").view(np.uint8).reshape(-1, BLOCKS) for x in (marks, items))
    near = np.bitwise_count(_BYTES[:, None] ^ _BYTES) <= FLIPS
    for b in range(BLOCKS):
        order = np.argsort(item_bytes[:, b], kind="stable")
        values, first, count = np.unique(item_bytes[order, b], return_index=True, return_counts=True)
        for value, start, n in zip(values.tolist(), first.tolist(), count.tolist(), strict=True):
            at = np.flatnonzero(near[value][window_bytes[:, b]])
            item = order[start : start + n]
            if b:  # an earlier block may have brought the pair already
                done = near[window_bytes[at, None, :b], item_bytes[item][None, :, :b]].any(2)
                close = ~done & (np.bitwise_count(marks[at, None] ^ items[item]) <= RADIUS)
            else:
                close = np.bitwise_count(marks[at, None] ^ items[item]) <= RADIUS
            w, i = np.nonzero(close)
            found.append((at[w], item[i]))
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2


def _similarity(window: np.ndarray, item: np.ndarray) -> float:
    """Jaccard similarity of two runs of shingles, weighted by their counts."""
    values, at = np.unique(np.r_[window, item], return_inverse=True)
    a, b = np.bincount(at[: len(window)], minlength=len(values)), np.bincount(at[len(window) :], minlength=len(values))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


def _meet(at: np.ndarray, shingle: np.ndarray, places: Places) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place in the texts, place in the items) of equal shingles, about ``AT_ONCE`` at a time."""
    n = places.first[shingle + 1] - places.first[shingle]
    total, a = np.r_[0, np.cumsum(n)], 0
    while a < len(at):
        b = max(a + 1, int(np.searchsorted(total, total[a] + AT_ONCE, "right")) - 1)
        skip = places.first[shingle[a:b]] - (total[a:b] - total[a])
        yield np.repeat(at[a:b], n[a:b]), places.at[np.repeat(skip, n[a:b]) + np.arange(total[b] - total[a])]
        a = b


def _marked(windows: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows (begin, end) with their fingerprints, of about ``AT_ONCE`` shingles at a time."""
    total, a = np.r_[0, np.cumsum(windows[:, 1] - windows[:, 0])], 0
    while a < len(windows):
        b = max(a + 1, int(np.searchsorted(total, total[a] + AT_ONCE, "right")) - 1)
        start = total[a:b] - total[a]
        inside = np.repeat(windows[a:b, 0] - start, np.diff(total[a : b + 1])) + np.arange(total[b] - total[a])
        yield windows[a:b], fingerprints(hashes[inside], start)
        a = b


def match_texts(hashes: np.ndarray, text: np.ndarray, index: Index, least: float) -> list[tuple[int, int, float, int, int]]:
    """(text, item, similarity, first shingle, shingles) of the best window for each text and item at or above ``least``.

    Only items of which the text holds a rare shingle are tried, and only windows with
    enough shingles of the benchmark, so phrases that many items share cost little.
    """
    may = np.flatnonzero(index.filter[(hashes & _U((1 << 22) - 1)).astype(np.int64)])
    shingle = np.minimum(np.searchsorted(index.known, hashes[may]), len(index.known) - 1)
    hit = index.known[shingle] == hashes[may] if len(index.known) else np.zeros(len(may), bool)
    at, shingle = may[hit], shingle[hit]
    items, n_items = index.items, len(index.items.ids)
    pairs = [np.unique(text[source] * n_items + index.item[target]) for source, target in _meet(at, shingle, index.rare)]
    if not pairs:
        return []
    wanted = np.unique(np.concatenate(pairs))
    held = np.isin(text[at], wanted // n_items)
    known = np.zeros(len(hashes) + 1, np.int64)
    known[at + 1] = 1
    known = np.cumsum(known)
    best: dict[tuple[int, int], tuple] = {}
    # one window for each place of a shingle in an item, so that the two lie on each other
    for source, target in _meet(at[held], shingle[held], index.places):
        tried = np.isin(text[source] * n_items + index.item[target], wanted)
        source, target = source[tried], target[tried]
        item = index.item[target]
        size = items.start[item + 1] - items.start[item]
        begin = source - (target - items.start[item])
        begin, end = np.maximum(begin, np.searchsorted(text, text[source], "left")), np.minimum(begin + size, np.searchsorted(text, text[source], "right"))
        windows = np.unique(np.column_stack([begin, end])[known[end] - known[begin] >= least * size - 1e-9], axis=0)
        for part, marks in _marked(windows, hashes):
            for w, i in zip(*(x.tolist() for x in within_radius(marks, index.marks)), strict=True):
                a, b = part[w].tolist()
                similar = _similarity(hashes[a:b], items.shingles[items.start[i] : items.start[i + 1]])
                key = int(text[a]), i
                if similar >= least and similar > best.get(key, (0,))[0]:
                    best[key] = similar, a, b - a
    return [(*key, *value) for key, value in best.items()]


def match_short(words: Words, items: Items) -> list[tuple[int, int, int, int]]:
    """(text, item, first word, words) of the first place in each text of items that are shorter than a shingle."""
    found = []
    for size in np.unique(items.words).tolist():
        h, text, word = shingles(words, size)
        order = np.argsort(h, kind="stable")
        for i in np.flatnonzero(items.words == size).tolist():
            a, b = (np.searchsorted(h[order], items.shingles[i], side) for side in ("left", "right"))
            at = order[a:b]
            texts, first = np.unique(text[at], return_index=True)
            found += [(t, i, w, size) for t, w in zip(texts.tolist(), word[at[first]].tolist(), strict=True)]
    return found


def _parts(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in parts of about ``PART_SHINGLES`` shingles; one part at a time is in memory."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("bigint"), F.col("text").cast("string")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += row[1].count(" ") + 1
        if size >= PART_SHINGLES:
            yield read_items(ids, texts)
            ids, texts, size = [], [], 0
    yield read_items(ids, texts)


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Which documents hold which benchmark items.

    ``benchmark`` has item_id and text. Returns one row for each document row and item
    found: doc_id, item_id, ``similarity`` and the best window's place in the text,
    ``start`` and ``stop`` in characters. Null and empty texts hold nothing. An item
    of fewer than five words is found where all its words follow each other.
    """
    rows = docs.where("text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, item_id bigint, similarity double, start bigint, stop bigint"

    def search(items: Items) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index, short = build_index(choose_items(items, items.words >= SHINGLE_WORDS), least), choose_items(items, items.words < SHINGLE_WORDS)
            for batch in batches:
                out = []
                for block in blocks(batch.column(1)):
                    words = hash_words(block)
                    h, text, word = shingles(words)
                    found = [(t, index.items.ids[i], similar, word[at], word[at + n - 1] + SHINGLE_WORDS) for t, i, similar, at, n in match_texts(h, text, index, least)]
                    found += [(t, short.ids[i], 1.0, at, at + n) for t, i, at, n in match_short(words, short)]
                    for t, item, similar, at, end in found:
                        last = min(end, np.searchsorted(words.text, t, "right")) - 1
                        data = block.data[block.offsets[t] : words.end[last]].tobytes()
                        start = len(data[: words.start[at] - block.offsets[t]].decode())
                        out.append((batch.column(0)[block.first + t].as_py(), int(item), similar, start, len(data.decode())))
                if out:
                    types = [batch.schema.field(0).type, pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["doc_id", "item_id", "similarity", "start", "stop"])

        return rows.mapInArrow(match, schema)

    found = [search(items) for items in _parts(benchmark) if len(items.ids)]
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` that hold items of ``benchmark``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
