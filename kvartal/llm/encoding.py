"""Text to token ids with an existing tokenizer file.

Byte-level BPE never merges across the start of a run of white space, so a
text can be cut there and each distinct piece encoded once. The pieces' ids
are kept as little-endian bytes: joining them gives a text's payload.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A Latin word before punctuation, white space or the end stands alone; else all up to the next white space.
PIECE = re.compile(rf"\s*[{LATIN}]+(?![^\s.,;:!?])|\s*\S+|\s+")
#: Characters that Python counts as white space and the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
REMEMBERED_PIECES = 400_000
JOINED_PIECES = 64


class Encoder(dict):
    """Maps a text piece to its ids as unsigned 32-bit little-endian bytes; remembers a bounded number."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        self.passing: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # one character stands for each byte
            self.n_bytes[i] = len(token)

    def whole(self, text: str) -> bytes:
        """The library's ids of a text, in one call."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, piece: str) -> bytes:
        return self.passing[piece]

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode new pieces, many in one call where white space keeps them apart."""
        found, apart = {}, []
        for p in pieces:
            if p[0].isspace() and not p[-1].isspace():
                apart.append(p)
            else:
                found[p] = self.whole(p)
        groups = [apart[i : i + JOINED_PIECES] for i in range(0, len(apart), JOINED_PIECES)]
        for group, coded in zip(groups, self.tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(coded.ids, "<u4")
            stops = np.searchsorted(np.cumsum(self.n_bytes[ids]), np.cumsum([len(p.encode()) for p in group])) + 1
            data, at = ids.tobytes(), 0
            for p, to in zip(group, (stops * 4).tolist(), strict=True):
                found[p], at = data[at:to], to
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """All ids of each text (null: none)."""
        pieces = [None if t and SEPARATORS.search(t) else PIECE.findall(t or "") for t in texts]
        new = set().union(*filter(None, pieces)).difference(self)
        self.passing = self.learn(new) if new else {}
        if len(self) + len(new) <= self.remembered:
            self.update(self.passing)
        return [self.whole(t) if p is None else b"".join(map(self.__getitem__, p)) for t, p in zip(texts, pieces, strict=True)]


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def batch_encoder(path: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a task applies to Arrow batches of (key, text) to get (key, ids)."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encoder(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in to_ids.encode(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["key", "ids"])

    return encode


def encode_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids): each text's ids followed by ``end_id``, as unsigned 32-bit little-endian bytes.

    A null or empty text gives the end id alone; repeated rows stay. Other
    columns are dropped. Nothing is shuffled.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(batch_encoder(tokenizer_path(tokenizer), end_id), f"key {kind}, ids binary").withColumnRenamed("key", key)
