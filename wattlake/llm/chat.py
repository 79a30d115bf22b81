"""Format conversations for training, so that every turn can be read back exactly.

A turn is written as ``[INST]role[/INST]text</s>``, and a conversation is its
turns one after another.  Each turn is rendered as it is, parsed again by the
grammar, and compared to its source.  If a text holds control strings, it comes
back different; its conflicting strings are then escaped until it comes back
identical.  An escaped string has a backslash after its first character, and
reading takes one backslash away, so strings that looked escaped before survive too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLE, BODY, END = "[INST]", "[/INST]", "</s>"
_TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text, or None if it isn't made of turns alone."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            return None
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int]:
    """One formatted turn, and where its text begins."""
    parts = role, text
    while True:
        formatted = f"{ROLE}{parts[0]}{BODY}{parts[1]}{END}"
        if parse(formatted) == [(role, text)]:
            return formatted, len(formatted) - len(END) - len(parts[1])
        if parts != (role, text):
            raise ValueError("an escaped turn can't be read back")
        parts = escape(role), escape(text)


def format_turns(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Add ``formatted`` to every turn, and the span of its text that the loss covers.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    stay.  A conversation's formatted text is that of its rows in order of
    turn.  ``loss_start`` and ``loss_end`` (code points) bound the text of a
    turn by ``learned_role`` and are null for others.  A null role or text is
    an empty one.  Rows are formatted where they are, so a conversation of any
    length needs no task of its own.
    """

    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        out = []
        for role, text in zip(roles, texts, strict=True):
            whole, start = render(role, text)
            out.append((whole, start, len(whole) - len(END)) if role == learned_role else (whole, None, None))
        return pd.DataFrame(out, columns=["formatted", "loss_start", "loss_end"]).astype({"loss_start": "Int32", "loss_end": "Int32"})

    kept = [f"`{c}`" for c in conversations.columns if c.lower() not in ("formatted", "loss_start", "loss_end")]
    turn = formatted(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    return conversations.select(*kept, turn.alias("_turn")).select(*kept, "_turn.formatted", "_turn.loss_start", "_turn.loss_end")


class _Digest:
    """What is read back from one conversation, turn by turn."""

    def __init__(self):
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int | None, end: int | None) -> None:
        for role, text in parse(formatted) or []:
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            learned = unescape(formatted[start:end])
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.formatted_chars += len(formatted)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation's turns and the text that the loss covers.

    Conversations pass through a task as a sorted stream, one turn in memory at
    a time.  Turns with equal numbers are ordered by their formatted text; null
    conversation ids form one conversation.
    """
    names = [f.split()[0] for f in _DIGESTS.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, None, []
        for batch in batches:
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append(digest.row(current))
                    current, digest = conv_id, _Digest()
                digest.add(*turn)
            if done:
                yield table(done)
                done = []
        if digest is not None:
            yield table([digest.row(current)])

    rows = formatted.select(F.col("conv_id").cast("long"), "turn", "formatted", "loss_start", "loss_end")
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, _DIGESTS)
