"""Usage as it was known, and scores as they were current, at earlier times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.dates import parse_date_text
from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog
from wattlake.operators.gather import gather
from wattlake.operators.joins import skew_safe_left_join
from wattlake.plans.scores import score_snapshots_stacked
from wattlake.plans.usage import catalog, usage, usage_export_upsert
from wattlake.sources.score_folder import folder_month


def revision_history(lines: DataFrame, key: str = "usage_id", order_col: str = "ingested_at") -> DataFrame:
    """Every version of each record with the time span in which it held.

    Equal lines are one version.  Adds ``version`` (from 1, in order of
    ``order_col``) and ``valid_to``, the ``order_col`` of the next version; it is NULL
    for the current one.  A version holds from its own ``order_col`` until just before ``valid_to``.
    Lines are shuffled once, by ``key``, for both steps.
    """
    versions = Window.partitionBy(key).orderBy(order_col)
    return gather(lines, key).distinct().select("*", F.row_number().over(versions).cast("bigint").alias("version"), F.lead(order_col).over(versions).alias("valid_to"))


def usage_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each usage record, so that earlier reports can be reproduced."""
    return revision_history(usage(spark, data_dir))


def usage_totals_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usage month's totals as they stood on the first day of every later month.

    A version enters the totals at the first report after it was ingested and
    leaves them at the first one after it was replaced.  These changes are
    summed per usage month and report and then added up over time, so no record
    is copied for every report that it is part of.
    """
    def report_after(ts: str):
        return F.add_months(F.trunc(F.col(ts).cast("date"), "month"), 1)

    month = F.date_format(parse_date_text("Date", False), "yyyy-MM")
    versions = usage_revision_history(spark, data_dir).select(month.alias("month"), "requests", report_after("ingested_at").alias("enters"), report_after("valid_to").alias("leaves"))
    held = versions.filter("leaves is null or enters < leaves")
    signs = F.array(F.struct(F.col("enters").alias("on"), F.lit(1).alias("sign")), F.struct(F.col("leaves").alias("on"), F.lit(-1).alias("sign")))
    changes = held.select("month", "requests", F.explode(signs).alias("at")).filter("at.on is not null")
    changes = changes.groupBy("month", F.col("at.on").alias("reported_on")).agg(
        F.sum("at.sign").alias("n_records"), F.sum(F.col("at.sign") * F.col("requests")).alias("requests"),
        F.sum(F.when(F.col("requests").isNotNull(), F.col("at.sign"))).alias("n_with_requests"),
    )
    ends = usage(spark, data_dir).agg(F.min("ingested_at").alias("first"), F.max("ingested_at").alias("last"))
    reports = ends.select(F.explode(F.sequence(report_after("first"), report_after("last"), F.expr("interval 1 month"))).alias("reported_on"))
    # From each change to the next one, every report repeats the same totals.
    order = Window.partitionBy("month").orderBy("reported_on")
    running = changes.select("month", "reported_on", F.lead("reported_on").over(order).alias("until"), *[F.sum(c).over(order).alias(c) for c in ("n_records", "requests", "n_with_requests")])
    last = reports.agg(F.max("reported_on")).first()[0]
    until = F.coalesce(F.add_months("until", -1), F.lit(last).cast("date"))
    rows = running.filter("n_records > 0").withColumn("reported_on", F.explode(F.sequence("reported_on", until, F.expr("interval 1 month"))))
    return rows.select("reported_on", "month", "n_records", F.when(F.col("n_with_requests") > 0, F.col("requests")).alias("requests"))


def scores_as_of_usage_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The energy scores that were current on each record's usage day, one row per record and task type.

    A monthly folder takes effect on the first day of its month.  A model keeps
    its latest scores of a type when later folders lack it.  Records without a
    current score have one row with NULLs.

    Scores are reduced to one row per model, holding the span in which each was
    current; usage joins that row, and a model with much usage is split over tasks.
    """
    records = apply_catalog(usage_export_upsert(spark, data_dir), catalog(spark, data_dir))
    records = records.select("usage_id", parse_date_text("Date", False).alias("Date"), last_segment("HF_URL").alias("AIE_name"), "requests")
    scores = score_snapshots_stacked(spark, data_dir).filter("model_name is not null and total_gpu_energy_wh is not null")
    since = F.concat(folder_month(F.col("folder")), F.lit("-01")).cast("timestamp_ntz")
    means = scores.groupBy("model_name", "type", "folder").agg(F.avg("total_gpu_energy_wh").alias("wh")).withColumn("since", since)
    spans = means.withColumn("until", F.lead("since").over(Window.partitionBy("model_name", "type").orderBy("since")))
    models = spans.groupBy("model_name").agg(F.collect_list(F.struct("type", "folder", "wh", "since", "until")).alias("spans"))
    joined = skew_safe_left_join(records, models, "AIE_name", "model_name", null_safe=False)
    current = F.filter("spans", lambda s: (s["since"] <= F.col("Date")) & (s["until"].isNull() | (F.col("Date") < s["until"])))
    rows = joined.select("usage_id", "Date", "AIE_name", "requests", F.explode_outer(current).alias("s"))
    return rows.select("usage_id", "Date", "AIE_name", "s.type", F.col("s.folder").alias("score_folder"), F.col("s.wh").alias("score_wh"), (F.col("requests") / 1000 * F.col("s.wh")).alias("energy_wh"))
