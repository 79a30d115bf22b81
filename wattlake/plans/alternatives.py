"""Find published models: candidates for deployments without a catalog entry, and more frugal ones for a task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog
from wattlake.operators.joins import bounded_broadcast
from wattlake.plans import DEFAULT_SCORE_FOLDER
from wattlake.plans.scores import stacked_scores
from wattlake.plans.usage import catalog, unmapped_deployments, usage_export_upsert
from wattlake.sources.tables import materialize

_GRAM = 3


def reduced_name(name: Column) -> Column:
    """ASCII letters, in lower case, and digits of the text after the last '/'."""
    return F.lower(F.regexp_replace(last_segment(name), "[^A-Za-z0-9]", ""))


def _with_grams(names: DataFrame) -> DataFrame:
    """One row per distinct three-character piece of ``reduced``, with their number as ``size``; shorter names have none."""
    starts = F.sequence(F.lit(1), F.length("reduced") - (_GRAM - 1))
    grams = F.when(F.length("reduced") >= _GRAM, F.array_distinct(F.transform(starts, lambda i: F.substring("reduced", i, _GRAM))))
    return names.withColumn("grams", grams).select(*names.columns, F.size("grams").alias("size"), F.explode("grams").alias("gram"))


def similar_names(names: DataFrame, candidates: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` candidates that share the largest part of their three-character pieces with each name.

    Both inputs have one column, of names; case, white space and punctuation
    don't count, nor does what comes before the last '/'.  Returns ``name``, ``rank``,
    ``candidate`` and ``similarity`` (pieces in both over pieces in either).
    Candidates without a common piece are left out, and ties go to the one
    that sorts first.

    Names meet only over an index of pieces, and spellings that reduce to the
    same text are compared once.  The distinct names are written first: otherwise
    Spark would test the pieces of every input row before it looks for distinct ones.
    """
    names = materialize(names.toDF("name").filter("name is not null").distinct()).withColumn("reduced", reduced_name(F.col("name")))
    candidates = candidates.toDF("candidate", "part").distinct()
    index = _with_grams(candidates.select("candidate", reduced_name(F.col("part")).alias("reduced")))
    index = bounded_broadcast(index.select("candidate", F.col("size").alias("candidate_size"), "gram"))
    asked = _with_grams(names.select("reduced").distinct())
    shared = asked.join(index, "gram").groupBy("reduced", "candidate", "size", "candidate_size").agg(F.count("*").alias("shared"))
    similarity = F.col("shared") / (F.col("size") + F.col("candidate_size") - F.col("shared"))
    order = Window.partitionBy("reduced").orderBy(F.desc("similarity"), "candidate")
    best = shared.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return names.join(best, "reduced").select("name", "rank", "candidate", "similarity")


def catalog_match_suggestions(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """The three published models whose names resemble each deployment that the catalog misses."""
    published = stacked_scores(spark, data_dir, folder).filter("model_name is not null").select("model", "model_name")
    found = similar_names(unmapped_deployments(spark, data_dir).select("Model"), published)
    return found.select(F.col("name").alias("Model"), "rank", F.col("candidate").alias("suggested_model"), "similarity")


def frugal_models(scores: DataFrame, most: int) -> DataFrame:
    """The few models per type among which the ``most`` lowest are found whichever model name is left out.

    ``scores`` has ``type``, ``model``, ``model_name`` and ``total_gpu_energy_wh``.
    At most ``most`` models of each of ``most + 1`` names can be needed, so what
    is returned doesn't grow with the number of published models.
    """
    models = scores.filter("model is not null").groupBy("type", "model", "model_name").agg(F.avg("total_gpu_energy_wh").alias("wh"))
    within = Window.partitionBy("type", "model_name").orderBy("wh", "model")
    models = models.withColumn("place", F.row_number().over(within)).filter(F.col("place") <= most)
    leading = models.filter("place = 1").withColumn("turn", F.row_number().over(Window.partitionBy("type").orderBy("wh", "model")))
    leading = leading.filter(F.col("turn") <= most + 1).select(F.col("type").alias("_type"), F.col("model_name").alias("_name"))
    return models.join(leading, F.col("type").eqNullSafe(F.col("_type")) & F.col("model_name").eqNullSafe(F.col("_name")), "left_semi").drop("place")


def greener_model_alternatives(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER, most: int = 3) -> DataFrame:
    """For each model in use and task type, the published models of that type that need the least energy.

    Energies are means over a model's score rows of the type, in Wh for 1,000
    requests; ``saving_wh`` is what the requests of all usage would have saved.
    Only models that need less than the one in use are listed.
    """
    records = apply_catalog(usage_export_upsert(spark, data_dir), catalog(spark, data_dir))
    used = records.groupBy(last_segment("HF_URL").alias("AIE_name")).agg(F.sum("requests").alias("requests"))
    scores = stacked_scores(spark, data_dir, folder).filter("total_gpu_energy_wh is not null")
    own = scores.groupBy("model_name", "type").agg(F.avg("total_gpu_energy_wh").alias("energy_wh"))
    measured = used.join(bounded_broadcast(own), F.col("AIE_name") == F.col("model_name")).select("AIE_name", "type", "requests", "energy_wh")
    others = frugal_models(scores, most).select(F.col("type").alias("_type"), F.col("model").alias("alternative"), "model_name", F.col("wh").alias("alternative_wh"))
    differs = F.col("model_name").isNull() | (F.col("model_name") != F.col("AIE_name"))
    pairs = measured.join(bounded_broadcast(others), (F.col("type") == F.col("_type")) & differs & (F.col("alternative_wh") < F.col("energy_wh")))
    order = Window.partitionBy("AIE_name", "type").orderBy("alternative_wh", "alternative")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    saving = F.col("requests") / 1000 * (F.col("energy_wh") - F.col("alternative_wh"))
    return ranked.select("AIE_name", "type", "rank", "requests", "energy_wh", "alternative", "alternative_wh", saving.alias("saving_wh"))
