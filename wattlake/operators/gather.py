"""Bring the rows that belong together into one task, in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task should hold at most, on average: some 100 MB of usage lines.
ROWS_PER_TASK = 300_000


def task_count(df: DataFrame, n_rows: int) -> int:
    """Tasks for ``n_rows`` rows: as many as the session runs at a time, or more if the rows call for them."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_PER_TASK))


def gather(df: DataFrame, *keys: str, n_rows: int | None = None) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task each, NULL equal to NULL.

    Groupings and windows by these keys, or by more columns than these, then
    need no further shuffle.  The number of tasks follows the rows, so what a
    task holds doesn't grow with the table.  Rows are counted unless ``n_rows``
    tells their number; for a stored table that reads no values.
    """
    return df.repartition(task_count(df, df.count() if n_rows is None else n_rows), *keys)
