"""Comparison helpers: rows as sortable, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9))
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (4, dt.datetime(v.year, v.month, v.day).isoformat())
    return (5, str(v))


def rows_of(records) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in records)


def spark_rows(df) -> list[tuple]:
    return rows_of(tuple(r) for r in df.collect())
