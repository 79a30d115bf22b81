"""Typed values from CSV text cells."""

from __future__ import annotations

from pyspark.sql import Column

from wattlake.functions.dates import parse_timestamp_text
from wattlake.functions.numbers import to_boolean, to_double, to_long
from wattlake.functions.text import null_if_missing


def convert_text(c: Column, target: str) -> Column:
    """Text cell to ``target`` type: missing tokens and misfits become NULL."""
    v = null_if_missing(c)
    if target == "string":
        return v
    if target == "bigint":
        return to_long(v)
    if target == "double":
        return to_double(v)
    if target == "boolean":
        return to_boolean(v)
    if target == "timestamp_ntz":
        return parse_timestamp_text(v)
    raise ValueError(f"unsupported type {target!r}")
