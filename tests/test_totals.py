"""Subtotals and latency percentiles, against separate groupings and sorted latencies."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wattlake.plans import totals, usage


def records(spark, d):
    months = usage.usage_dates_parsed(spark, d).select("usage_id", "ingested_at", F.date_format("Date", "yyyy-MM").alias("month")).distinct()
    return usage.usage_export_upsert(spark, d).join(months, ["usage_id", "ingested_at"])


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_each_level_equals_its_own_grouping(spark, request, which):
    d = request.getfixturevalue(which)
    got, known = totals.usage_totals_by_level(spark, d).cache(), records(spark, d).cache()
    for flags in itertools.product([True, False], repeat=3):
        names = [n if f else F.lit(None).cast("string").alias(n) for n, f in zip(("app_id", "Model", "month"), flags)]
        keys = [n for n, f in zip(("app_id", "Model", "month"), flags) if f]
        own = known.groupBy(*keys).agg(F.count("*").alias("n_records"), F.count_distinct("user_ref").alias("n_users"), *[F.sum(c).alias(c) for c in ("requests", "prompt_tokens", "completion_tokens")], F.round(F.sum("audio_seconds"), 4).alias("audio"))
        level = got.filter((F.col("by_app") == flags[0]) & (F.col("by_model") == flags[1]) & (F.col("by_month") == flags[2]))
        level = level.withColumn("audio", F.round("audio_seconds", 4)).drop("by_app", "by_model", "by_month", "audio_seconds")
        assert spark_rows(level) == spark_rows(own.select(*names, "n_records", "n_users", "requests", "prompt_tokens", "completion_tokens", "audio"))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_percentiles_are_near_the_exact_ones(spark, request, which, scratch):
    d = request.getfixturevalue(which)
    latencies = defaultdict(list)
    for r in records(spark, d).select("Model", "month", "latency_ms").collect():
        for key in ((r.Model, False, r.month), (r.Model, True, None)):
            latencies[key] += [r.latency_ms] if r.latency_ms is not None and not math.isnan(r.latency_ms) else []
    rows = totals.latency_percentiles_by_deployment(spark, d, scratch).collect()
    assert len(rows) == len(latencies)
    for r in rows:
        values = sorted(latencies[r.Model, r.all_months, r.month])
        assert r.n_latencies == len(values)
        for share, found in ((50, r.p50_ms), (95, r.p95_ms), (99, r.p99_ms)):
            if not values:
                assert found is None
                continue
            at, error = -(-share * len(values) // 100) - 1, -(-len(values) // 100)
            assert values[max(0, at - error)] <= found <= values[min(len(values) - 1, at + error)]
