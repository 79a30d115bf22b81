"""Jobs over the usage export alone (plus the deployment catalog)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.dates import in_month, parse_date_text
from wattlake.functions.text import is_missing, last_segment
from wattlake.operators.catalog import apply_catalog, catalog_with_keys, set_where
from wattlake.operators.dedup import duplicate_groups, latest_per_key
from wattlake.operators.joins import bounded_broadcast
from wattlake.operators.profile import profile_table
from wattlake.operators.publish import publish_table
from wattlake.operators.quality import month_presence
from wattlake.plans import DEFAULT_AS_OF
from wattlake.sources.tables import input_output_dir, read_table

USAGE = "usage_daily"
CATALOG = "model_catalog"


def usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USAGE)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOG)


def mapped_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines with Task and HF_URL overridden from the catalog."""
    return apply_catalog(usage(spark, data_dir), catalog(spark, data_dir))


def keyed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped usage lines with their join key AIE_name, the last segment of HF_URL."""
    return mapped_usage(spark, data_dir).withColumn("AIE_name", last_segment("HF_URL"))


def dated_usage(spark: SparkSession, data_dir: str, month_first_fallback: bool = False) -> DataFrame:
    """Usage lines with Date_text (as stored) and Date parsed to timestamp_ntz."""
    u = usage(spark, data_dir)
    return u.withColumn("Date_text", F.col("Date")).withColumn("Date", parse_date_text("Date", month_first_fallback))


def usage_catalog_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usage line with Task and HF_URL taken from its deployment's catalog entry."""
    return mapped_usage(spark, data_dir).select("usage_id", "ingested_at", "Model", "Task", "HF_URL")


def usage_task_override(
    spark: SparkSession,
    data_dir: str,
    deployment: str = "orca-chat-70b-128k",
    label: str = "Text_Generation",
) -> DataFrame:
    """Set ``label`` as Task on the lines whose Model is exactly ``deployment``."""
    u = usage(spark, data_dir)
    out = set_where(u, F.col("Model") == F.lit(deployment), {"Task": label})
    return out.select("usage_id", "ingested_at", "Model", "Task")


def usage_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usage line's join key after catalog mapping."""
    return keyed_usage(spark, data_dir).select("usage_id", "ingested_at", "Model", "HF_URL", "AIE_name")


def usage_dates_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage Date text parsed strictly to a timestamp; unparseable text gives NULL."""
    return dated_usage(spark, data_dir).select("usage_id", "ingested_at", "Date_text", "Date")


def usage_dates_with_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage Date text parsed as ISO first, then as a month-first slash date."""
    return dated_usage(spark, data_dir, month_first_fallback=True).select("usage_id", "ingested_at", "Date_text", "Date")


def usage_month_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per usage line, whether its parsed Date falls in the calendar month of ``as_of``."""
    d = dated_usage(spark, data_dir)
    return d.select("usage_id", "ingested_at", "Date", in_month("Date", as_of).alias("in_month"))


def usage_has_month_data(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row telling whether any usage line is dated in the month of ``as_of``."""
    d = dated_usage(spark, data_dir).select("Date")
    return month_presence(d, "Date", as_of, flag="has_month_data")


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage table's shape: one row per column with row and column counts."""
    return profile_table(usage(spark, data_dir))


def catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The validated catalog with each entry's join key (fails on NULL or repeated Model)."""
    return catalog_with_keys(catalog(spark, data_dir)).select("Model", "Task", "HF_URL", "AIE_name")


def unmapped_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deployed model names that no catalog entry maps, with line and record counts."""
    u = usage(spark, data_dir).select("Model", "usage_id")
    keys = catalog_with_keys(catalog(spark, data_dir)).select(F.col("Model").alias("_cat_model"))
    keys = bounded_broadcast(keys)
    unmapped = u.join(keys, u["Model"] == keys["_cat_model"], "left_anti")
    return unmapped.groupBy("Model").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("usage_id").alias("n_usage_ids"),
    )


def usage_date_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine usage lines whose Date text is present but does not parse.

    The rejected lines are published as a new version of the quarantine
    table at ``quarantine_path`` (by default a folder under
    ``wattlake/quarantine/usage_date_rejects`` in the shared folder that is
    specific to ``data_dir``), which then replaces the earlier version for
    readers, and returned as read back from that version.
    """
    d = dated_usage(spark, data_dir)
    rejects = d.filter(~is_missing("Date_text") & F.col("Date").isNull()).select(
        "usage_id", "ingested_at", "export_file", "Date_text"
    )
    path = quarantine_path or input_output_dir(spark, data_dir, "quarantine", "usage_date_rejects")
    return spark.read.parquet(publish_table(rejects, path))


def duplicate_usage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage lines that occur more than once, equal in every column."""
    groups = duplicate_groups(usage(spark, data_dir))
    return groups.select("usage_id", "ingested_at", "export_file", F.col("n_copies").cast("bigint"))


def late_usage_rows(spark: SparkSession, data_dir: str, lateness_days: int = 2) -> DataFrame:
    """Usage lines loaded more than ``lateness_days`` days after their usage date."""
    d = dated_usage(spark, data_dir)
    late = d.filter(
        F.col("Date").isNotNull() & (F.col("ingested_at") > F.timestamp_add("DAY", F.lit(lateness_days), F.col("Date")))
    )
    return late.select(
        "usage_id",
        "Date",
        "ingested_at",
        F.timestamp_diff("DAY", F.col("Date"), F.col("ingested_at")).cast("bigint").alias("lag_days"),
    )


def usage_export_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per usage_id: the line with the greatest ingested_at."""
    return latest_per_key(usage(spark, data_dir), "usage_id", "ingested_at")
