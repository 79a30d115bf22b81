"""Current-row selection and duplicate detection.

Both gather equal keys first and then aggregate where the rows are, in tasks
whose number follows the table's size.  Combining whole lines before the
shuffle would hold all lines that a task reads in memory, and seldom make them fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.gather import gather


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Ties on ``order_col`` are broken by the remaining columns, so the result
    is deterministic; identical rows collapse to one.  Columns keep their
    order and types.
    """
    others = [c for c in df.columns if c not in (key, order_col)]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others]).alias("_row")
    best = gather(df, key).groupBy(key).agg(F.max(packed).alias("_row"))
    return best.select(key, *[F.col("_row." + c).alias(c) for c in [order_col] + others]).select(*df.columns)


def duplicate_groups(df: DataFrame, count_name: str = "n_copies") -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur twice or more."""
    return gather(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) >= 2)
