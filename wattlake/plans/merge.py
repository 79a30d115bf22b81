"""Incremental merge of daily usage exports into the current usage table.

The lines of every export are appended to a plain Parquet table, partitioned by
export, and a second small table records which exports are complete.  Both are
written by Spark's own committer.  A run that stops before its exports are
recorded is repeated by the next one; lines appended twice change nothing, since
readers take the line with the greatest ingested_at per usage_id, and only
lines of recorded exports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.dedup import latest_per_key
from wattlake.operators.joins import bounded_broadcast
from wattlake.operators.publish import list_names
from wattlake.sources.tables import materialize

EXPORT = "export_file"


def export_order(usage: DataFrame, order_col: str = "ingested_at") -> DataFrame:
    """The exports (one of them can be NULL) with their earliest line as ``first``."""
    return usage.groupBy(EXPORT).agg(F.min(order_col).alias("first"))


def merged_exports(spark: SparkSession, target: str) -> DataFrame | None:
    """The exports that ``target`` holds, with their earliest line as ``first``; None before the first merge."""
    return spark.read.parquet(f"{target}/merged") if list_names(spark, f"{target}/merged") else None


def _only(lines: DataFrame, exports: DataFrame, how: str = "left_semi") -> DataFrame:
    """The lines from ``exports``, or with ``left_anti`` from all others; NULL is an export too."""
    names = bounded_broadcast(exports.select(F.col(EXPORT).alias("_export")))
    return lines.join(names, F.col(EXPORT).eqNullSafe(F.col("_export")), how)


def read_merged(spark: SparkSession, target: str, schema, key: str = "usage_id", order_col: str = "ingested_at") -> DataFrame:
    """The current row per ``key`` over all merged exports."""
    done = merged_exports(spark, target)
    if done is None:
        return spark.createDataFrame([], schema)
    lines = _only(spark.read.schema(schema).parquet(f"{target}/lines"), done)
    return latest_per_key(lines.select(*schema.fieldNames()), key, order_col)


def merge_exports_incrementally(
    spark: SparkSession, usage: DataFrame, target: str, max_exports: int | None = None, key: str = "usage_id", order_col: str = "ingested_at"
) -> DataFrame:
    """Merge the exports that are not yet in the target, earliest first, and return the target's current rows.

    ``max_exports`` stops after that many; the next call resumes with the
    first one left.  Merging an export again changes nothing.  A large export is
    written by several tasks, and small ones share a task.
    """
    done, pending = merged_exports(spark, target), export_order(usage, order_col)
    if done is not None:
        pending = _only(pending, done, "left_anti")
    if max_exports is not None:
        pending = pending.orderBy("first", EXPORT).limit(max_exports)
    pending = materialize(pending)
    if not pending.isEmpty():
        _only(usage, pending).hint("rebalance", EXPORT).write.mode("append").partitionBy(EXPORT).parquet(f"{target}/lines")
        pending.coalesce(1).write.mode("append").parquet(f"{target}/merged")
    return read_merged(spark, target, usage.schema, key, order_col)


def usage_export_merge_incremental(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the current usage table by merging each daily export in turn; restartable."""
    from wattlake.plans.usage import usage as read_usage
    from wattlake.sources.tables import input_output_dir

    path = target or input_output_dir(spark, data_dir, "tables", "usage_exports")
    return merge_exports_incrementally(spark, read_usage(spark, data_dir), path)
