"""Usage totals with all their subtotals, and latency percentiles from stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.dates import parse_date_text
from wattlake.operators.publish import publish_table
from wattlake.plans.usage import usage_export_upsert
from wattlake.sources.tables import input_output_dir

#: Size of the stored quantile summaries: rank errors stay far below 1 percent, and up to so many values are kept exactly.
SUMMARY_SIZE = 2_000


def _month() -> Column:
    return F.date_format(parse_date_text("Date", False), "yyyy-MM")


def usage_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage totals for all eight ways to split the records by application, deployment and month.

    ``by_app``, ``by_model`` and ``by_month`` tell what a row is split by, and so
    a record's own NULL from a subtotal.  Records are first summed per user
    and finest level, so the eight ways multiply that smaller table only.
    """
    measures = ["requests", "prompt_tokens", "completion_tokens", "audio_seconds"]
    levels = {"app_id": "by_app", "Model": "by_model", "month": "by_month"}
    records = usage_export_upsert(spark, data_dir).withColumn("month", _month())
    finest = records.groupBy(*levels, "user_ref").agg(F.count("*").alias("n_records"), *[F.sum(m).alias(m) for m in measures])
    totals = finest.cube(*levels).agg(
        *[(F.grouping(level) == 0).alias(flag) for level, flag in levels.items()],
        F.sum("n_records").alias("n_records"), F.count_distinct("user_ref").alias("n_users"), *[F.sum(m).alias(m) for m in measures],
    )
    return totals.select(*levels.values(), *levels, "n_records", "n_users", *measures)


def latency_summaries(records: DataFrame) -> DataFrame:
    """One row per ``Model`` and ``month``: the number of latencies and a quantile summary of them.

    Summaries can be merged, so figures over several months need no usage records.
    """
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    return records.groupBy("Model", "month").agg(F.count(latency).alias("n_latencies"), F.kll_sketch_agg_double(latency, SUMMARY_SIZE).alias("summary"))


def _percentiles(summaries: DataFrame) -> DataFrame:
    found = F.when(F.col("n_latencies") > 0, F.kll_sketch_get_quantile_double("summary", F.array(*map(F.lit, (0.5, 0.95, 0.99)))))
    rows = summaries.withColumn("p", found)
    return rows.select("Model", "all_months", "month", "n_latencies", *[F.col("p")[i].alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))])


def latency_percentiles_by_deployment(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """Latency percentiles per deployment, by month and over all months.

    The monthly summaries are published as a table of their own (by default in
    the shared folder), and the overall figures are merged from it.  Each
    percentile is at most 1 percent of the latencies away from the exact one.
    """
    path = summary_path or input_output_dir(spark, data_dir, "tables", "latency_summaries")
    stored = spark.read.parquet(publish_table(latency_summaries(usage_export_upsert(spark, data_dir).withColumn("month", _month())), path))
    overall = stored.groupBy("Model").agg(F.sum("n_latencies").alias("n_latencies"), F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    both = stored.withColumn("all_months", F.lit(False)).unionByName(overall.withColumns({"all_months": F.lit(True), "month": F.lit(None).cast("string")}))
    return _percentiles(both)
