"""Date and timestamp parsing and calendar-month tests.

Parsing is strict and partition-independent: no format is guessed from the
first value, so every row parses the same way on every executor.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-like date text: 4-digit year, 1-2 digit month and day, optionally a time
# of hh:mm, hh:mm:ss or hh:mm:ss.ffffff after a space or 'T'.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?$"

# Month-first slash dates: MM/dd/yyyy with 1-2 digit month and day.
MONTH_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

_EDGE_SPACE = r"^\s+|\s+$"
_PADDED_ISO = r"^\s*" + ISO_DATE_PATTERN[1:-1] + r"\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_timestamp_text(c: Column | str) -> Column:
    """Parse ISO-like date text to ``timestamp_ntz``; anything else gives NULL.

    Surrounding white space is dropped.  Accepted: ``yyyy-M-d`` with an
    optional ``[ T]hh:mm[:ss[.ffffff]]``; a date alone is midnight.
    Impossible dates or times (2026-02-30, month 13, hour 25), missing
    tokens, slash dates and every other form give NULL, and the row stays.

    One pattern test decides the form; Spark's own cast then builds the
    value, which rejects impossible calendar values without raising.
    """
    c = _col(c)
    return F.when(c.rlike(_PADDED_ISO), c.try_cast("timestamp_ntz"))


def parse_month_first_date(c: Column | str) -> Column:
    """Parse ``MM/dd/yyyy`` (1-2 digit month and day) to midnight; else NULL."""
    text = F.regexp_replace(_col(c), _EDGE_SPACE, "")
    p = MONTH_FIRST_PATTERN
    canonical = F.concat(
        _group(text, p, 3),
        F.lit("-"),
        F.lpad(_group(text, p, 1), 2, "0"),
        F.lit("-"),
        F.lpad(_group(text, p, 2), 2, "0"),
    )
    return F.when(text.rlike(p), canonical.try_cast("timestamp_ntz"))


def parse_date_text(c: Column | str, month_first_fallback: bool = False) -> Column:
    """ISO parse, optionally falling back to month-first slash dates."""
    iso = parse_timestamp_text(c)
    if not month_first_fallback:
        return iso
    return F.coalesce(iso, parse_month_first_date(c))


def parse_timestamp(c: Column | str, formats: list[str] | None = None) -> Column:
    """Text to ``timestamp_ntz``: the strict ISO rule, or the first of ``formats`` that parses.

    ``formats`` are Spark datetime patterns tried in order (for example
    ``["yyyy-MM-dd", "MM/dd/yyyy"]``); text that none of them parses is NULL.
    Pattern parsing goes through the session time zone, so in a zone other
    than UTC a local time inside a daylight-saving gap is shifted.
    """
    if not formats:
        return parse_timestamp_text(c)
    c = _col(c)
    text = F.regexp_replace(c, _EDGE_SPACE, "")
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)).cast("timestamp_ntz") for f in formats])


def _as_date(as_of) -> _dt.date | None:
    if as_of is None:
        return None
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of)[:10])


def month_bounds(as_of=None) -> tuple[Column, Column]:
    """Half-open ``[first day of as_of's month, first day of next month)`` as timestamp_ntz.

    ``as_of`` is a date, a datetime or ``yyyy-MM-dd`` text; ``None`` means the
    query's ``current_date()``, which Spark fixes once per query.
    """
    d = _as_date(as_of)
    if d is None:
        start = F.trunc(F.current_date(), "month")
        return start.cast("timestamp_ntz"), F.add_months(start, 1).cast("timestamp_ntz")
    start = d.replace(day=1)
    nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1))
    return (
        F.lit(start.isoformat() + " 00:00:00").cast("timestamp_ntz"),
        F.lit(nxt.isoformat() + " 00:00:00").cast("timestamp_ntz"),
    )


def in_month(c: Column | str, as_of=None) -> Column:
    """True when the timestamp lies in the calendar month of ``as_of``; NULL gives false.

    Written as a half-open range so that, on a stored column, the test reaches
    the Parquet scan as a pushed filter.
    """
    c = _col(c)
    start, end = month_bounds(as_of)
    return F.coalesce((c >= start) & (c < end), F.lit(False))


def month_label(as_of=None) -> Column:
    """``as_of`` written ``yyyy-MM``."""
    d = _as_date(as_of)
    if d is None:
        return F.date_format(F.current_date(), "yyyy-MM")
    return F.lit(f"{d.year:04d}-{d.month:02d}")
