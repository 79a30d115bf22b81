"""Global data-quality checks that return one row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.dates import in_month, month_label


def any_row(df: DataFrame, cond: Column, name: str, *more: Column) -> DataFrame:
    """One row with ``name`` true when ``cond`` holds on some row, false (never NULL) otherwise, and ``more`` aggregates."""
    return df.agg(F.coalesce(F.bool_or(F.coalesce(cond, F.lit(False))), F.lit(False)).alias(name), *more)


def month_presence(df: DataFrame, ts: Column | str, as_of=None, flag: str = "has_month_data", count: str | None = None) -> DataFrame:
    """One row: as_of_month ('yyyy-MM'), ``flag`` and optionally ``count`` of rows in that month.

    Calendar-month equality, not an age limit: any day of the month counts.
    NULL timestamps, an empty table and all-NULL input give false.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    hit = in_month(ts, as_of)
    out = any_row(df, hit, flag, *([F.count_if(hit).alias(count)] if count else []))
    return out.select(month_label(as_of).alias("as_of_month"), *out.columns)


def freshness_report(df: DataFrame, ts_col: str = "Date", as_of=None) -> DataFrame:
    """One row: as_of_month, has_current_month_data, message (NULL when fresh).

    Staleness never fails the job; the message names the column and month
    checked and asks for newer rows of the checked table.
    """
    flags = month_presence(df, ts_col, as_of, flag="has_current_month_data")
    message = F.when(
        ~F.col("has_current_month_data"),
        F.concat(
            F.lit(f"Stale data: no row has a {ts_col} in "),
            F.col("as_of_month"),
            F.lit(". Load newer rows into the table that was checked and rerun."),
        ),
    )
    return flags.select("as_of_month", "has_current_month_data", message.alias("message"))
