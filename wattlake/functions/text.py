"""Text helpers: missing-value tokens, path segments and identifier splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV readers treat as a missing value (the common pandas
# default set): the empty string and eighteen spellings of NA / NaN / NULL.
MISSING_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the cell is NULL or exactly one of ``MISSING_TOKENS``; never NULL."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column | str) -> Column:
    """The cell text, or NULL when it is a missing token."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def last_segment(c: Column | str, sep: str = "/") -> Column:
    """Text after the last ``sep``.

    The whole value when it has no separator, '' after a trailing separator,
    NULL for NULL.  Query strings are kept; nothing is decoded or trimmed.
    """
    return F.substring_index(_col(c), sep, -1)


def split_first(c: Column | str, sep: str = "/") -> tuple[Column, Column]:
    """Split at the first ``sep`` into (before, after).

    'a/b' -> ('a', 'b'); 'a/' -> ('a', ''); 'a' -> ('a', NULL); NULL -> (NULL, NULL).
    """
    c = _col(c)
    pos = F.instr(c, sep)
    before = F.when(pos > 0, F.substring_index(c, sep, 1)).otherwise(c)
    after = F.when(pos > 0, c.substr(pos + F.lit(len(sep)), F.lit(2**31 - 1)))
    return before, after


def count_char(c: Column | str, ch: str) -> Column:
    """Number of occurrences of the single character ``ch`` (NULL for NULL)."""
    c = _col(c)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
