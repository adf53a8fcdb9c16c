"""Cuckoo filters over 64-bit hashes, filled and queried in whole arrays.

A filter keeps a 16-bit fingerprint of each key in one of two buckets of four
slots. It answers "certainly new" or "probably known" and, unlike a Bloom
filter, can forget a key again.
"""

from __future__ import annotations

import numpy as np

from kvartal.llm.words import mix

_U = np.uint64
SLOTS = 4
MOVES = 200


class CuckooFilter:
    """Grows by adding tables, each twice as large as the one before."""

    def __init__(self, tables: list[np.ndarray] | None = None):
        self.tables = tables or []

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        tables, at = [], 0
        while data and at < len(data):
            n = int.from_bytes(data[at : at + 8], "little")
            tables.append(np.frombuffer(data, "<u2", n * SLOTS, at + 8).reshape(n, SLOTS).copy())
            at += 8 + 2 * n * SLOTS
        return cls(tables)

    def to_bytes(self) -> bytes:
        return b"".join(len(t).to_bytes(8, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _place(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first bucket."""
        h = mix(keys)
        return (h % _U(65535)).astype("<u2") + np.uint16(1), (h >> _U(20)).astype(np.int64) & (buckets - 1)

    @staticmethod
    def _other(mark: np.ndarray, bucket: np.ndarray, buckets: int) -> np.ndarray:
        return bucket ^ (mix(mark.astype(_U)).astype(np.int64) & (buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """False: the key was certainly never added, or was removed."""
        known = np.zeros(len(keys), bool)
        for table in self.tables:
            mark, bucket = self._place(keys, len(table))
            for b in (bucket, self._other(mark, bucket, len(table))):
                known |= (table[b] == mark[:, None]).any(1)
        return known

    def add(self, keys: np.ndarray) -> None:
        """Add distinct keys that aren't in the filter yet."""
        while len(keys):
            if not self.tables:
                need = max(8, int(len(keys) / (0.8 * SLOTS)) + 1)
                self.tables.append(np.zeros((1 << (need - 1).bit_length(), SLOTS), "<u2"))
            keys = self._fill(self.tables[-1], keys)
            if len(keys):
                need = max(2 * len(self.tables[-1]), int(len(keys) / (0.8 * SLOTS)) + 1)
                self.tables.append(np.zeros((1 << (need - 1).bit_length(), SLOTS), "<u2"))

    def _fill(self, table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Put keys into one table; returns those for which there was no room."""
        buckets, free = len(table), int((table == 0).sum() * 0.95) - table.size // 20
        later, keys = keys[max(0, free) :], keys[: max(0, free)]
        mark, bucket = self._place(keys, buckets)
        spare = table.copy()
        for move in range(MOVES):
            if not len(mark):
                return later
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            rank = np.arange(len(bucket)) - np.repeat(first, np.diff(np.r_[first, len(bucket)]))
            empty = table[bucket] == 0
            fits = rank < empty.sum(1)
            slot = np.argmax(np.cumsum(empty[fits], 1) == rank[fits, None] + 1, axis=1)
            table[bucket[fits], slot] = mark[fits]
            mark, bucket = mark[~fits], bucket[~fits]
            if move % 2 and len(mark):  # both buckets are full: one newcomer for each bucket moves a fingerprint on
                chosen = np.r_[True, bucket[1:] != bucket[:-1]]
                b, slot = bucket[chosen], move // 2 % SLOTS
                mark[chosen], table[b, slot] = table[b, slot], mark[chosen]
            bucket = self._other(mark, bucket, buckets)
        table[:] = spare
        return np.r_[keys, later]

    def remove(self, keys: np.ndarray) -> None:
        """Forget distinct keys that were added."""
        for key in keys:
            for table in self.tables:
                mark, bucket = self._place(np.array([key]), len(table))
                spots = [(int(b), int(s)) for b in (bucket[0], self._other(mark, bucket, len(table))[0]) for s in np.flatnonzero(table[b] == mark[0])]
                if spots:
                    table[spots[0]] = 0
                    break
