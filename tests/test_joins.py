"""Skew-safe joins: the salted shuffled join returns exactly the plain left join's rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattlake.operators.joins import broadcast_fits, hot_keys, left_join, salted_left_join, skew_safe_left_join
from wattlake.plans.enrichment import folder_scores
from wattlake.plans.usage import keyed_usage


def _left(spark):
    # Key "a" holds most rows, NULL keys are many, rows repeat whole, "z" has no match.
    rows = [(i, "a", i % 3) for i in range(40)]
    rows += [(100 + i, None, 1) for i in range(12)]
    rows += [(200, "b", 0), (200, "b", 0), (201, "z", 5)]
    return spark.createDataFrame(rows, "id int, k string, v int")


def _right(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5), ("c", 6)]
    return spark.createDataFrame(rows, "k string, w int")


def _same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("null_safe", [True, False])
def test_salted_equals_plain_left_join(spark, null_safe):
    left, right = _left(spark), _right(spark)
    expected = left_join(left, right, "k", "k", null_safe)
    salted = salted_left_join(left, right, "k", "k", null_safe, rows_per_task=4)
    _same(salted, expected)
    assert salted.count() == expected.count() == 40 * 2 + (12 * 2 if null_safe else 12) + 2 + 1


def test_hot_keys_count_null_and_salts(spark):
    hot = {r[0]: r[1] for r in hot_keys(_left(spark), "k", rows_per_task=10).collect()}
    assert hot == {"a": 4, None: 2}


def test_skew_safe_broadcasts_small_side_and_salts_large(spark):
    left, right = _left(spark), _right(spark)
    expected = left_join(left, right, "k", "k")
    small = skew_safe_left_join(left, right, "k", "k")
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    _same(small, expected)
    large = skew_safe_left_join(left, right, "k", "k", max_broadcast_rows=2, rows_per_task=4)
    _same(large, expected)


@pytest.mark.parametrize("which,rows_per_task", [("sf0.01", 500), ("odd", 2)])
@pytest.mark.parametrize("null_safe", [True, False])
def test_salted_enrichment_equals_broadcast_enrichment(spark, data_root, which, rows_per_task, null_safe):
    d = os.path.join(data_root, which)
    usage = keyed_usage(spark, d)
    scores = folder_scores(spark, d)
    assert hot_keys(usage, "AIE_name", rows_per_task).count() > 0
    expected = left_join(usage, F.broadcast(scores), "AIE_name", "model_name", null_safe)
    salted = salted_left_join(usage, scores, "AIE_name", "model_name", null_safe, rows_per_task)
    _same(salted, expected)


def test_salted_join_with_map_column(spark):
    left = _left(spark).withColumn("m", F.create_map(F.lit("v"), F.col("v")))
    right = _right(spark)
    salted = salted_left_join(left, right, "k", "k", rows_per_task=4)
    plain = left_join(left, right, "k", "k")
    # Set operations cannot compare maps, so compare them as JSON text.
    _same(salted.withColumn("m", F.to_json("m")), plain.withColumn("m", F.to_json("m")))


def test_broadcast_fits_bounds_rows_and_bytes(spark):
    df = spark.createDataFrame([("abcdefghij", 1), ("klmnopqrst", None), (None, 22)], "s string, n int")
    # 20 bytes of text and 1 + 2 bytes of numbers as text; NULLs take none.
    assert broadcast_fits(df, max_rows=3, max_bytes=23)
    assert not broadcast_fits(df, max_rows=3, max_bytes=22)
    assert not broadcast_fits(df, max_rows=2)
    assert broadcast_fits(df.limit(0), max_rows=0, max_bytes=0)


def test_skew_safe_salts_a_side_too_large_in_bytes(spark):
    left, right = _left(spark), _right(spark)
    joined = skew_safe_left_join(left, right, "k", "k", rows_per_task=4, max_broadcast_bytes=1)
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString()
    _same(joined, left_join(left, right, "k", "k"))
