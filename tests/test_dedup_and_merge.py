"""Current-row selection, duplicates and the restartable incremental merge."""

from __future__ import annotations

from pathlib import Path

import pandas as pd

from tests.helpers import spark_rows
from wattlake.operators.dedup import latest_per_key
from wattlake.plans import usage
from wattlake.plans.merge import export_order, merge_exports_incrementally, merged_exports, read_merged


def test_upsert_matches_pandas(spark, odd):
    got = usage.usage_export_upsert(spark, odd).toPandas().sort_values("usage_id").reset_index(drop=True)
    u = pd.read_parquet(f"{odd}/usage_daily.parquet")
    exp = u.sort_values("ingested_at").groupby("usage_id").tail(1).sort_values("usage_id").reset_index(drop=True)
    assert len(got) == len(exp) == u["usage_id"].nunique()
    assert (got["ingested_at"].values == exp["ingested_at"].values).all()


def test_latest_per_key_is_deterministic_on_ties(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 3, "z")], "k int, t int, v string")
    assert [tuple(r) for r in latest_per_key(df, "k", "t").collect()] == [(1, 5, "b")]


def merged(spark, target):
    return [r.export_file for r in merged_exports(spark, target).orderBy("first", "export_file").collect()]


def test_incremental_merge_resumes_and_is_idempotent(spark, sf0001, scratch):
    u = usage.usage(spark, sf0001)
    target = f"{scratch}/current"
    order = [r.export_file for r in export_order(u).orderBy("first", "export_file").collect()]
    first = merge_exports_incrementally(spark, u, target, max_exports=3)
    assert merged(spark, target) == order[:3]
    part = spark_rows(latest_per_key(u.filter(u.export_file.isin(order[:3])), "usage_id", "ingested_at"))
    assert spark_rows(first) == part
    # A job that stops between its two writes leaves lines that nobody reads, and its exports are merged again.
    u.filter(u.export_file.isin(order[3:6])).write.mode("append").partitionBy("export_file").parquet(f"{target}/lines")
    assert spark_rows(read_merged(spark, target, u.schema)) == part
    expected = spark_rows(usage.usage_export_upsert(spark, sf0001))
    for _ in range(2):
        assert spark_rows(merge_exports_incrementally(spark, u, target)) == expected
        assert merged(spark, target) == order


def test_incremental_merge_keeps_rows_without_an_export_name(spark, scratch):
    rows = [(1, 10, "a", 1.0), (2, 11, None, 2.0), (1, 12, None, 3.0), (3, 13, "7", 4.0)]
    u = spark.createDataFrame(rows, "usage_id long, ingested_at long, export_file string, amount double")
    found = merge_exports_incrementally(spark, u, f"{scratch}/current")
    assert merged(spark, f"{scratch}/current") == ["a", None, "7"]
    assert sorted((r.usage_id, r.amount, r.export_file) for r in found.collect()) == [(1, 3.0, None), (2, 2.0, None), (3, 4.0, "7")]
    assert merge_exports_incrementally(spark, u.limit(0), f"{scratch}/other").count() == 0


def test_one_large_export_is_written_by_several_tasks(spark, scratch):
    u = spark.range(20_000).selectExpr("id as usage_id", "id as ingested_at", "'a' as export_file", "repeat(uuid(), 9) as note").repartition(8)
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        assert merge_exports_incrementally(spark, u, f"{scratch}/current").count() == 20_000
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)
    assert len(list(Path(scratch).glob("current/lines/export_file=a/*.parquet"))) > 1
