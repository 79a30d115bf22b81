"""Energy estimates for models without a published score, from the parameter count in their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.plans import DEFAULT_SCORE_FOLDER
from wattlake.plans.footprint import deployment_energy_by_month
from wattlake.plans.scores import stacked_scores

# A number directly before a b that ends a word: 70 in 'chat-70b-128k'.
_SIZE = r"([0-9]+(?:\.[0-9]+)?)[bB](?![A-Za-z0-9])"


def size_in_billions(name: Column) -> Column:
    """The parameter count that a model name gives, in billions; NULL without one or at 0."""
    size = F.regexp_extract(name, _SIZE, 1).try_cast("double")
    return F.when(size > 0, size)


def energy_lines(scores: DataFrame) -> DataFrame:
    """Per ``type`` the least-squares line of ln(energy) against ln(size): ``n_scores``, ``slope`` and ``intercept``.

    Scores without a size or with no energy above 0 don't count, and a type
    whose models are all of one size has no line.
    """
    sized = scores.withColumn("size", size_in_billions(F.col("model_name"))).filter("size is not null and total_gpu_energy_wh > 0")
    x, y = F.ln("size"), F.ln("total_gpu_energy_wh")
    lines = sized.groupBy("type").agg(
        F.count("*").alias("n_scores"), F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"), (F.min("size") < F.max("size")).alias("varied")
    )
    return lines.filter("varied").drop("varied")


def energy_estimates_by_model_size(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """What 1,000 requests to each deployment without a published score would need, per task type.

    Larger models need more energy by about a power of their size, so each
    type's published models give a straight line between the logarithms.
    The lines, one per score file at most, travel as a single value.
    """
    lines = energy_lines(stacked_scores(spark, data_dir, folder))
    deployments = deployment_energy_by_month(spark, data_dir, folder).filter("Model is not null").groupBy("Model").agg(F.count("type").alias("n_scored"))
    sized = deployments.filter("n_scored = 0").select("Model", size_in_billions(F.col("Model")).alias("size_b")).filter("size_b is not null")
    every_line = lines.agg(F.collect_list(F.struct("type", "n_scores", "slope", "intercept"))).scalar()
    estimate = F.exp(F.col("line.intercept") + F.col("line.slope") * F.ln("size_b"))
    return sized.select("Model", "size_b", F.explode(every_line).alias("line")).select("Model", "line.type", "size_b", "line.n_scores", estimate.alias("estimated_wh"))
