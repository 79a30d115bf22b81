"""Rearrange documents for fill-in-the-middle training.

A document is cut twice, between lines or between characters, and its middle is
moved to the end, so that a model learns to write it from what stands before and
after.  Texts are handled as UTF-8 bytes.  To count characters, only those of
several bytes are recorded, with their place and the bytes they take beyond one;
everything between them is plain arithmetic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.llm.words import slices, utf8_column

#: What introduces the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
_LINE_END = 10


class Places:
    """Converts places in UTF-8 text between bytes and characters."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.append(0, np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64)))
        self.char_at = self.at - self.excess[:-1]

    def chars(self, byte: np.ndarray) -> np.ndarray:
        """How many characters begin before a byte."""
        return byte - self.excess[np.searchsorted(self.at, byte)]

    def bytes(self, char: np.ndarray) -> np.ndarray:
        """How many bytes come before a character."""
        return char + self.excess[np.searchsorted(self.char_at, char)]


def _line_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines per text, and the byte after as many of them as each draw leaves over, one row per draw."""
    ends = np.flatnonzero(data == _LINE_END)
    first, after = np.searchsorted(ends, offsets[:-1]), np.searchsorted(ends, offsets[1:])
    filled = offsets[1:] > offsets[:-1]
    closed = np.zeros(len(filled), dtype=bool)
    closed[filled] = data[offsets[1:][filled] - 1] == _LINE_END
    n = after - first + (filled & ~closed)
    lines = draws % (n + 1)
    stops = np.append(ends + 1, 0)
    cuts = np.where(lines > after - first, offsets[1:], stops[np.minimum(first + lines - 1, len(ends))])
    return n, np.where(lines == 0, offsets[:-1], cuts)


def _char_cuts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Characters per text, and the byte after as many of them as each draw leaves over, one row per draw."""
    places = Places(data)
    start = places.chars(offsets)
    n = np.diff(start)
    return n, places.bytes(start[:-1] + draws % (n + 1))


_UNITS = {"lines": _line_cuts, "chars": _char_cuts}


def fill_in_middle(
    docs: DataFrame, unit: str = "lines", percent: int = 100, suffix_first_percent: int = 50, seed: int = 7, marks: tuple[str, str, str] = MARKS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Cut every document at two places between ``unit`` (``lines`` or ``chars``) and move its middle to the end.

    Returns ``id_col``, ``n`` (the text's units), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix, prefix, middle) or ``plain`` for a text left as it
    is: an empty or null one, one that holds a mark, and all but ``percent`` of
    a hundred others.  Places and form follow from ``seed`` and the id alone, so
    a repeated run gives the same, and rows that share an id are cut by the same
    draws.  A null id counts as an empty one.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"_draw{i}") for i in range(4)]
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in marks)
    held = re.compile(b"|".join(re.escape(m.encode()) for m in marks))

    def rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_column(batch.column(1))
        one, two, chance, order = (batch.column(i).to_numpy() for i in range(2, 6))
        n, cuts = _UNITS[unit](data, offsets, np.stack([one, two]))
        cuts.sort(axis=0)
        places = Places(data)
        begins, prefix, middle = places.chars(offsets[:-1]), places.chars(cuts[0]), places.chars(cuts[1])
        whole, forms, out = data.tobytes(), [], []
        suffix_first = order % 100 < suffix_first_percent
        moved = (chance % 100 < percent) & (offsets[1:] > offsets[:-1])
        for i, (a, b, c, d) in enumerate(zip(offsets[:-1].tolist(), *cuts.tolist(), offsets[1:].tolist(), strict=True)):
            if not moved[i] or held.search(whole, a, d):
                moved[i] = False
                forms.append("plain")
                out.append(whole[a:d])
            elif suffix_first[i]:
                forms.append("spm")
                out.append(b"".join((suffix_mark, whole[c:d], prefix_mark, whole[a:b], middle_mark, whole[b:c])))
            else:
                forms.append("psm")
                out.append(b"".join((prefix_mark, whole[a:b], suffix_mark, whole[c:d], middle_mark, whole[b:c])))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(forms, pa.string()), pa.array(prefix - begins, pa.int64(), mask=~moved),
             pa.array(middle - prefix, pa.int64(), mask=~moved), pa.array(out, pa.binary()).cast(pa.string())],
            names=[id_col, "n", "form", "prefix_chars", "middle_chars", "output"],
        )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i, j in slices(batch.column(1)):
                yield rearrange(batch.slice(i, j - i))

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select(F.col(id_col), F.col(text_col), *draws).mapInArrow(batches, schema)


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that :func:`fill_in_middle` rearranged, from its output and form."""
    parts = F.split(output, "|".join(rf"\Q{m}\E" for m in marks), -1)
    first, second = F.when(form == "psm", 1).otherwise(2), F.when(form == "psm", 2).otherwise(1)
    return F.when(form == "plain", output).otherwise(F.concat(F.get(parts, first), F.get(parts, F.lit(3)), F.get(parts, second)))
