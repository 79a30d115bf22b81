from __future__ import annotations

from pyspark.sql import functions as F

from wattlake.llm.language import identify_languages, learn_profiles

from .rows import ODD, documents


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = docs.filter("doc_id % 3 = 0")
    found = identify_languages(held, learn_profiles(docs.filter("doc_id % 3 > 0")))
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD + [(20, "12 34 !?"), (21, "the thing")]).withColumn("Score", F.lit("theirs"))
    found = {r.doc_id: r for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {1, 2, 3, 20}
    assert all(r.score == 0 for r in found.values() if r.lang_pred == "und") and found[21].lang_pred == "en"


def test_without_languages(spark):
    docs = documents(spark, [(1, "text")], lang=None)
    assert identify_languages(docs, learn_profiles(docs)).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), learn_profiles(docs.limit(0))).collect() == []
