"""Energy use estimated from usage and published scores, and metered energy shared by it.

A score gives the energy of 1,000 requests to a model.  Usage records are
summed per key before scores are attached, so no record is ever multiplied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.dates import parse_date_text
from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog
from wattlake.operators.joins import bounded_broadcast
from wattlake.plans import DEFAULT_SCORE_FOLDER
from wattlake.plans.energy import energy_readings_by_site_month
from wattlake.plans.scores import stacked_scores
from wattlake.plans.usage import catalog, usage_export_upsert


def _requests_by(spark: SparkSession, data_dir: str, owner: str) -> DataFrame:
    """Current usage records summed per ``owner``, month ('yyyy-MM') and AIE_name."""
    records = apply_catalog(usage_export_upsert(spark, data_dir), catalog(spark, data_dir))
    month = F.date_format(parse_date_text("Date", False), "yyyy-MM")
    return records.groupBy(owner, month.alias("month"), last_segment("HF_URL").alias("AIE_name")).agg(
        F.count("*").alias("n_records"), F.count("requests").alias("n_with_requests"), F.sum("requests").alias("requests")
    )


def mean_energy(spark: SparkSession, data_dir: str, folder: str, *more: str) -> DataFrame:
    """Mean published energy of 1,000 requests per model name (and further columns)."""
    scores = stacked_scores(spark, data_dir, folder).filter("model_name is not null and total_gpu_energy_wh is not null")
    return bounded_broadcast(scores.groupBy("model_name", *more).agg(F.avg("total_gpu_energy_wh").alias("mean_wh")))


def estimated_energy() -> Column:
    """Energy in Wh of ``requests`` to a model whose mean score is ``mean_wh``."""
    return F.col("requests") / 1000 * F.col("mean_wh")


def deployment_energy_by_month(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Estimated GPU energy per deployed model, usage month and task type of the scores.

    Each current usage record counts once per type its model is scored for;
    energies of different types are alternative estimates, not parts of a
    total.  Records without a score are counted under a NULL type.
    """
    usage = _requests_by(spark, data_dir, "Model")
    scored = usage.join(mean_energy(spark, data_dir, folder, "type"), F.col("AIE_name") == F.col("model_name"), "left")
    return scored.groupBy("Model", "month", "type").agg(
        F.sum("n_records").alias("n_records"), F.sum("requests").alias("requests"), F.sum(estimated_energy()).alias("energy_wh")
    )


def application_footprint_by_month(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """Each month's metered facility energy and carbon, shared among the calling applications.

    An application's share is its estimated energy over that of all
    applications in the month.  A record's estimate takes the mean of all
    scores of its model; records without one are counted in ``n_unestimated``.
    """
    usage = _requests_by(spark, data_dir, "app_id")
    scored = usage.join(mean_energy(spark, data_dir, folder), F.col("AIE_name") == F.col("model_name"), "left")
    unknown = F.when(F.col("mean_wh").isNull(), F.col("n_records")).otherwise(F.col("n_records") - F.col("n_with_requests"))
    apps = scored.groupBy("app_id", "month").agg(
        F.sum("n_records").alias("n_records"), F.sum(unknown).alias("n_unestimated"), F.sum(estimated_energy()).alias("estimated_wh")
    )
    metered = energy_readings_by_site_month(spark, data_dir).groupBy("month").agg(F.sum("facility_kwh").alias("_facility"), F.sum("carbon_kg").alias("_carbon"))
    months = apps.groupBy("month").agg(F.sum("estimated_wh").alias("_all")).join(metered, "month")
    share = F.try_divide("estimated_wh", "_all")
    shared = apps.join(months, "month", "left")
    return shared.select("app_id", "month", "n_records", "n_unestimated", "estimated_wh", (share * F.col("_facility")).alias("facility_kwh"), (share * F.col("_carbon")).alias("carbon_kg"))
