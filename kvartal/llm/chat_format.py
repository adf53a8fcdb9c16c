"""Chat transcripts as training text that can be read back.

The grammar knows two kinds of turns: ``[INST] role``, a line break, the text
and `` [/INST]`` for what a model reads, and the text followed by ``</s>`` for
what the assistant says. Each turn is rendered and parsed again. If the parser
doesn't return the turn as it was, because the text holds control strings,
these are escaped with a backslash.

A conversation's text is the concatenation of its turns in order, so each turn
is formatted on its own, and even a very long conversation is never held in
memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
CONTROL = re.compile(r"(\[/?|</)(\\*)(INST\]|s>)")
ESCAPED = re.compile(r"(\[/?|</)\\(\\*)(INST\]|s>)")


def escape(text: str) -> str:
    """One more backslash inside each control string, whether it has some already or not."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return ESCAPED.sub(r"\1\2\3", text)


def _render(role: str, text: str) -> str:
    if role == ASSISTANT:
        return text + END
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{name}\n{text}{CLOSE}"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """Turns of a formatted conversation: role, text, and where the text lies.

    Raises ValueError if the string doesn't follow the grammar.
    """
    turns, at = [], 0
    while at < len(formatted):
        role, closing = ASSISTANT, END
        if formatted.startswith(OPEN, at):
            line = formatted.index("\n", at)
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(OPEN) : line])
            at, closing = line + 1, CLOSE
        stop = formatted.index(closing, at)
        turns.append((role, unescape(formatted[at:stop]), at, stop))
        at = stop + len(closing)
    return turns


def _survives(formatted: str, role: str, text: str) -> bool:
    try:
        return [t[:2] for t in parse(formatted)] == [(role, text)]
    except ValueError:
        return False


def format_turn(role: str | None, text: str | None) -> str:
    """One turn that parses back to the same role and text (null: empty)."""
    role, text = role or "", text or ""
    formatted = _render(role, text)
    if not _survives(formatted, role, text):
        formatted = _render(role, escape(text))
        if not _survives(formatted, role, text):
            raise ValueError(f"turn can't be formatted: {role!r}, {text[:80]!r}")
    return formatted


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text), one row for each.

    Returns conv_id, turn, ``formatted`` and the characters of it that bear loss,
    ``loss_start`` to ``loss_stop``: the assistant's words without the end mark;
    nothing (0, 0) in other turns. Null roles and texts are empty. Joining the rows
    of a conversation by turn gives its text.
    """
    rows = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    kinds = [rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted = [format_turn(r, t) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            spoken = [len(f) - len(END) if r == ASSISTANT else 0 for r, f in zip(batch.column(2).to_pylist(), formatted, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(formatted, pa.string()), pa.array([0] * len(spoken), pa.int64()), pa.array(spoken, pa.int64())], ["conv_id", "turn", "formatted", "loss_start", "loss_stop"])

    return rows.mapInArrow(render, f"conv_id {kinds[0]}, turn {kinds[1]}, formatted string, loss_start bigint, loss_stop bigint")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and summarise what they hold.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role and text, each
    followed by a line break), loss_chars and loss_sha256 (of all text that bears
    loss, unescaped) and formatted_chars. Turns with the same number are taken in
    the order of their text. Turns pass by one at a time.
    """
    kind = formatted.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_stop").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, started, turns, loss, numbers, out, key_type = None, False, hashlib.sha256(), hashlib.sha256(), [0, 0, 0], [], None

        def table() -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], columns)

        def row() -> tuple:
            return now, numbers[0], turns.hexdigest(), numbers[1], loss.hexdigest(), numbers[2]

        for batch in batches:
            key_type = batch.schema.field(0).type
            for conv, _, text, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if started and conv != now:
                    out.append(row())
                    turns, loss, numbers = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                now, started = conv, True
                for role, said, *_ in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    numbers[0] += 1
                bears = unescape(text[start:stop])
                loss.update(bears.encode())
                numbers[1] += len(bears)
                numbers[2] += len(text)
            if len(out) > 5000:
                yield table()
                out = []
        if started:
            out.append(row())
            yield table()

    return ordered.mapInArrow(read, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
