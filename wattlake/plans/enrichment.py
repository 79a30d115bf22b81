"""Usage enrichment with energy scores, and the reports built on it.

Left: usage lines mapped through the catalog, keyed by the last segment of
their hub URL (AIE_name), Date parsed.  Right: the stacked score rows of one
monthly folder.  Every line joins every score row whose model_name equals
its key; by default a NULL key joins the NULL model_names, as the common
dataframe merge does.  The score side is fixed-size, so it is counted and
broadcast and the usage side is never shuffled for the join; a score side
over the broadcast bound takes a salted shuffled join instead, which splits
any key (NULL included) holding many usage lines across tasks.

The per-deployment and per-key reports never build the multiplied rows:
they join usage to per-key score counts and aggregate, so their cost stays
linear in the usage lines however much a key fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.dates import parse_timestamp_text
from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog, catalog_with_keys
from wattlake.operators.joins import bounded_broadcast, skew_safe_left_join
from wattlake.operators.publish import publish_table
from wattlake.operators.quality import freshness_report
from wattlake.plans import DEFAULT_AS_OF, DEFAULT_SCORE_FOLDER
from wattlake.plans.scores import score_files, stack_scores
from wattlake.plans.usage import catalog as read_catalog
from wattlake.plans.usage import keyed_usage
from wattlake.sources.score_folder import folder_files, require_files
from wattlake.sources.tables import input_output_dir, materialize

ENRICHED_COLUMNS = [
    "usage_id",
    "Date",
    "Model",
    "Task",
    "HF_URL",
    "app_id",
    "user_ref",
    "requests",
    "prompt_tokens",
    "completion_tokens",
    "audio_seconds",
    "latency_ms",
    "export_file",
    "ingested_at",
    "AIE_name",
    "score_file_id",
    "score_row_no",
    "type",
    "model_y",
    "Company",
    "model_name",
    "total_gpu_energy_wh",
    "energy_score",
]


def folder_scores(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER, pass_through: bool = False) -> DataFrame:
    """Stacked score rows of one folder, ready to join: file_id/row_no become score_file_id/score_row_no."""
    selected = require_files(folder_files(score_files(spark, data_dir), folder), f"folder {folder!r}")
    stacked = stack_scores(selected, pass_through=pass_through).drop("folder", "file_name")
    return stacked.withColumnsRenamed({"file_id": "score_file_id", "row_no": "score_row_no"})


def enrich(usage_keyed: DataFrame, scores: DataFrame, null_safe: bool = True) -> DataFrame:
    """Left-join keyed usage lines (Date parsed) to score rows on AIE_name = model_name."""
    left = usage_keyed.withColumn("Date", parse_timestamp_text("Date"))
    return skew_safe_left_join(left, scores, "AIE_name", "model_name", null_safe=null_safe)


def enrich_usage(usage: DataFrame, scores: DataFrame, catalog: DataFrame, null_safe: bool = True) -> DataFrame:
    """Map usage lines through the catalog, key them by their URL's last segment, and attach scores.

    ``scores`` is a stacked score table with score_file_id, score_row_no and
    model_name (``folder_scores``); every matching score row is attached to
    each usage line and lines without a match stay once.
    """
    keyed = apply_catalog(usage, catalog).withColumn("AIE_name", last_segment("HF_URL"))
    return enrich(keyed, scores, null_safe)


def enriched_usage(
    spark: SparkSession,
    data_dir: str,
    folder: str = DEFAULT_SCORE_FOLDER,
    null_safe: bool = True,
    pass_through: bool = False,
) -> DataFrame:
    """The enriched table; with ``pass_through`` every score-file column is kept."""
    scores = folder_scores(spark, data_dir, folder, pass_through)
    return enrich(keyed_usage(spark, data_dir), scores, null_safe)


def usage_score_enrichment(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Every matching score row of ``folder`` attached to each usage line; NULL keys match NULL."""
    return enriched_usage(spark, data_dir, folder).select(*ENRICHED_COLUMNS)


def usage_score_enrichment_sql_nulls(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """As ``usage_score_enrichment``, but a NULL key matches nothing (SQL equality)."""
    return enriched_usage(spark, data_dir, folder, null_safe=False).select(*ENRICHED_COLUMNS)


def enriched_profile(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Every column of the complete enriched table, with the enrichment's row count.

    Rows are counted per join key, so usage lines are never multiplied.
    """
    names = enriched_usage(spark, data_dir, folder, pass_through=True).columns
    rows = score_fanout_by_key(spark, data_dir, folder).agg(F.coalesce(F.sum("n_enriched_rows"), F.lit(0)).alias("n_rows"))
    return rows.select(F.explode(F.array(*map(F.lit, names))).alias("column_name"), "n_rows")


def usage_freshness_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Whether the enriched usage holds a row dated in the month of ``as_of``, with a warning if not."""
    return freshness_report(enriched_usage(spark, data_dir, folder).select("Date"), "Date", as_of)


def _key_counts(scores: DataFrame) -> DataFrame:
    counts = scores.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_score_rows"))
    return bounded_broadcast(counts)


def score_coverage_by_deployment(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Per deployed Model: lines, lines with at least one score, and score-carrying enrichment rows."""
    u = keyed_usage(spark, data_dir).select("Model", "AIE_name")
    counts = folder_scores(spark, data_dir, folder).groupBy("model_name").agg(F.count(F.lit(1)).alias("n_score_rows"))
    joined = skew_safe_left_join(u, counts, "AIE_name", "model_name")
    k = F.coalesce(F.col("n_score_rows"), F.lit(0))
    return joined.groupBy("Model").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(k > 0).alias("n_lines_scored"),
        F.sum(k).cast("bigint").alias("n_score_rows"),
    )


def score_fanout_by_key(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Per join key: usage lines, score rows met, and the enrichment rows they give."""
    per_key = keyed_usage(spark, data_dir).groupBy("AIE_name").agg(F.count(F.lit(1)).alias("n_usage_lines"))
    counts = _key_counts(folder_scores(spark, data_dir, folder))
    joined = per_key.join(counts, per_key["AIE_name"].eqNullSafe(counts["model_name"]), "left")
    n_scores = F.coalesce(F.col("n_score_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "AIE_name",
        "n_usage_lines",
        n_scores.alias("n_score_rows"),
        (F.col("n_usage_lines") * F.greatest(n_scores, F.lit(1))).cast("bigint").alias("n_enriched_rows"),
    )


def unscored_catalog_entries(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Catalog entries whose join key finds no score row in ``folder`` (NULL matching NULL)."""
    entries = catalog_with_keys(read_catalog(spark, data_dir)).select("Model", "Task", "HF_URL", "AIE_name")
    keys = bounded_broadcast(folder_scores(spark, data_dir, folder).select("model_name").distinct())
    return entries.join(keys, entries["AIE_name"].eqNullSafe(keys["model_name"]), "left_anti")


def _usage_date(enriched: DataFrame) -> Column:
    """The usage date of the enriched table, which has a suffix if the score files have a ``Date`` too."""
    return F.col("Date" if "Date" in enriched.columns else "Date_x")


def enriched_write_by_month(
    spark: SparkSession,
    data_dir: str,
    folder: str = DEFAULT_SCORE_FOLDER,
    table_path: str | None = None,
) -> DataFrame:
    """Write the complete enriched table, one folder per usage month; report rows per month.

    Rows with a NULL Date go to the partition whose month is NULL.  Each run
    publishes a new version of the table at ``table_path``, which replaces
    the earlier partitions for readers (``read_current``) without deleting
    them.  The rows are rebalanced by month first, so AQE splits a month
    holding a large share of the rows across tasks and merges small ones,
    which bounds both skew and the number of files.  The counts are read
    back from the written version.
    """
    full = enriched_usage(spark, data_dir, folder, pass_through=True)
    full = full.withColumn("month", F.date_format(_usage_date(full), "yyyy-MM"))
    path = table_path or input_output_dir(spark, data_dir, "tables", "enriched_by_month")
    version = publish_table(full.hint("rebalance", "month"), path, partition_by=["month"])
    back = spark.read.schema(full.schema).parquet(version)
    return materialize(back.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows")))


def monthly_usage_energy_run(
    spark: SparkSession,
    data_dir: str,
    as_of=DEFAULT_AS_OF,
    folder: str = DEFAULT_SCORE_FOLDER,
    table_path: str | None = None,
) -> DataFrame:
    """The monthly job: read usage and the score folder, map, join, publish, report freshness.

    All or nothing: the catalog keys are checked and the folder's score
    files are parsed and checked (materialized once in the shared folder)
    before anything is written, and the enriched table becomes visible only
    after its write succeeded.  Running again on the same
    inputs publishes the same rows.  Returns the freshness row for ``as_of``.
    """
    catalog_with_keys(read_catalog(spark, data_dir)).select("Model").count()
    scores = materialize(folder_scores(spark, data_dir, folder, pass_through=True))
    full = enrich(keyed_usage(spark, data_dir), scores)
    date = _usage_date(full)
    base = table_path or input_output_dir(spark, data_dir, "tables", "enriched_usage")
    published = spark.read.parquet(publish_table(full, base))
    return freshness_report(published.select(date.alias("Date")), "Date", as_of)
