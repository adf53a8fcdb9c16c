"""Vectorised word hashing over Arrow text columns.

Tasks see texts as Arrow batches. These helpers view the UTF-8 buffer of a
batch as a numpy array, find the words in it and hash them without creating a
Python string per word. Memory stays bounded: texts are taken in blocks of
about ``BLOCK`` bytes, and a longer text is hashed piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
SHINGLE_WORDS = 5

_U = np.uint64
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

ASCII_SPACE = np.zeros(256, bool)
ASCII_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Words between ASCII white space.
SPACED = ~ASCII_SPACE
#: Words of letters and digits; every byte of a non-ASCII character counts as a letter.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Block(NamedTuple):
    """Consecutive texts: ``offsets`` has one more entry than there are texts."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a block: hash, text number within the block, first byte and end byte."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower = np.arange(256)
    lower[65:91] += 32
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=_U)[lower]
    powers = np.multiply.accumulate(np.r_[_U(1), np.full(BLOCK, _STEP, _U)])
    inverse = np.multiply.accumulate(np.r_[_U(1), np.full(BLOCK, pow(_STEP, -1, 2**64), _U)])
    return values, powers, inverse


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK) -> Iterator[Block]:
    """Texts in order, null as empty, in blocks of at most ``size`` bytes or one longer text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if n == 0:
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield Block(at, ends[at : to + 1] - ends[at], data[ends[at] : ends[to]])
        at = to


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(total, inverse): bytes a to b hash to ``(total[b] - total[a]) * inverse[a]``, wherever they lie."""
    values, powers, inverse = _tables()
    if len(data) >= len(powers):
        powers = np.multiply.accumulate(np.r_[_U(1), np.full(len(data), _STEP, _U)])
        inverse = np.multiply.accumulate(np.r_[_U(1), np.full(len(data), pow(_STEP, -1, 2**64), _U)])
    total = np.zeros(len(data) + 1, _U)
    np.cumsum(values[data] * powers[: len(data)], out=total[1:])
    return total, inverse


def _hash_piece(data: np.ndarray, breaks: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = inside[data]
    first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    first[breaks] |= word[breaks + 1]
    last[breaks - 1] |= word[breaks]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    total, inverse = prefix_hashes(data)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(_U)), start, end


def hash_words(block: Block, inside: np.ndarray = ALNUM) -> Words:
    """Hash each word, ignoring the case of A to Z. ``inside`` tells which bytes belong to words.

    A word never spans two texts. Long texts are hashed in pieces of about
    ``BLOCK`` bytes that end between words, so a word of any length has one hash.
    """
    data, offsets = block.data, block.offsets
    parts, at = [], 0
    while at < len(data):
        to = min(at + BLOCK, len(data))
        if to < len(data):
            outside = np.flatnonzero(~inside[data[at:to]])
            if len(outside):
                to = at + int(outside[-1]) + 1
            while not len(outside) and to < len(data):  # one word fills the piece: go on to its end
                outside = np.flatnonzero(~inside[data[to : to + BLOCK]])
                to = to + int(outside[0]) if len(outside) else min(to + BLOCK, len(data))
        h, s, e = _hash_piece(data[at:to], offsets - at, inside)
        parts.append((h, s + at, e + at))
        at = to
    if not parts:
        return Words(np.zeros(0, _U), *[np.zeros(0, np.int64)] * 3)
    h, s, e = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Words(h, np.searchsorted(offsets, s, "right") - 1, s, e)


def shingles(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, text, first word) of each run of ``size`` words; a shorter text has one shingle of all its words."""
    h, text = words.hash, words.text
    n = len(h)
    if n == 0:
        return np.zeros(0, _U), np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolled = np.zeros(n, _U)
    for k in range(min(size, n)):
        rolled[: n - k] = rolled[: n - k] * _U(_STEP) + h[k:]
    whole = np.zeros(n, bool)
    whole[: max(0, n - size + 1)] = text[: max(0, n - size + 1)] == text[size - 1 :]
    at = np.flatnonzero(whole)
    out, owner = rolled[at], text[at]
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    length = np.diff(np.r_[first, n])
    few = length < size
    if few.any():
        joined = []
        for s, k in zip(first[few].tolist(), length[few].tolist(), strict=True):
            value = 0
            for x in h[s : s + k].tolist():
                value = (value * _STEP + x) % 2**64
            joined.append(value)
        out, owner, at = np.r_[out, np.array(joined, _U)], np.r_[owner, text[first[few]]], np.r_[at, first[few]]
        order = np.argsort(at, kind="stable")
        out, owner, at = out[order], owner[order], at[order]
    return mix(out), owner, at


def weighted_elements(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(element, text) such that the k-th occurrence of a shingle in a text is an element of its own.

    The Jaccard similarity of two texts' elements is then the weighted one of their
    shingle counts. Elements are ordered by text.
    """
    order = np.lexsort((hashes, text))
    h, t = hashes[order], text[order]
    n = len(h)
    first = np.flatnonzero(np.r_[True, (h[1:] != h[:-1]) | (t[1:] != t[:-1])][:n])
    rank = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    return mix(h + rank.astype(_U) * _U(_STEP)), t
