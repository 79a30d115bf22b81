"""Lazy data checks that fail the query at its first action.

A check sits in a ``filter`` so that Catalyst cannot prune it away with an
unused column, and it costs no extra job: the error surfaces while the rows
are produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fail_when(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Keep every row, but raise ``message`` when ``bad`` is true for any row."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(msg)).otherwise(F.lit(True)))
