"""Writing jobs: all-or-nothing publication, partition replacement, quarantine."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wattlake.operators.publish import current_version, read_current
from wattlake.plans import enrichment, usage


def copy_tables(spark, src: str, dst: str, catalog_rows_extra: list | None = None) -> None:
    for t in ["usage_daily", "score_files", "energy_readings"]:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}.parquet")
    cat = spark.read.parquet(f"{src}/model_catalog.parquet")
    if catalog_rows_extra:
        cat = cat.unionByName(spark.createDataFrame(catalog_rows_extra, cat.schema))
    cat.write.parquet(f"{dst}/model_catalog.parquet")


def test_failed_validation_publishes_nothing(spark, sf0001, scratch):
    data = f"{scratch}/data"
    # A made-up repeated catalog entry.
    copy_tables(spark, sf0001, data, [("veloxreason20b", "Reasoning", "https://hub.example/x/y")])
    target = f"{scratch}/enriched"
    with pytest.raises(Exception, match="NULL or repeated"):
        enrichment.monthly_usage_energy_run(spark, data, table_path=target)
    assert current_version(spark, target) is None


def test_monthly_run_republishes_same_rows(spark, sf0001, scratch):
    target = f"{scratch}/enriched"
    first = enrichment.monthly_usage_energy_run(spark, sf0001, table_path=target).collect()
    v1 = current_version(spark, target)
    second = enrichment.monthly_usage_energy_run(spark, sf0001, table_path=target).collect()
    v2 = current_version(spark, target)
    assert first == second and v1 != v2
    n = enrichment.usage_score_enrichment(spark, sf0001).count()
    assert spark.read.parquet(v1).count() == spark.read.parquet(v2).count() == n


def test_write_by_month_rerun_replaces_partitions(spark, sf0001, scratch):
    path = f"{scratch}/by_month"
    a = {r.month: r.n_rows for r in enrichment.enriched_write_by_month(spark, sf0001, table_path=path).collect()}
    b = {r.month: r.n_rows for r in enrichment.enriched_write_by_month(spark, sf0001, table_path=path).collect()}
    assert a == b and None in a
    assert sum(a.values()) == enrichment.usage_score_enrichment(spark, sf0001).count()
    back = read_current(spark, path)
    assert back.filter(F.col("month").isNull()).count() == a[None]


def test_quarantine_holds_only_unparseable_present_dates(spark, sf0001, scratch):
    rejects = usage.usage_date_rejects(spark, sf0001, quarantine_path=f"{scratch}/q")
    texts = {r.Date_text for r in rejects.select("Date_text").distinct().collect()}
    assert "not-a-date" in texts and "NA" not in texts and "" not in texts and None not in texts


def test_score_files_may_have_a_date(spark, sf0001, scratch):
    """Made-up score files with a Date column; usage keeps its own for the report and the partitions."""
    from wattlake.plans import enrichment

    for name in ("usage_daily", "model_catalog"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    rows = [(1, "energy_score_data_02_26", "t.csv", "model,total_gpu_energy_wh,Date\na/b,1,yesterday\n")]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, body string").write.parquet(f"{scratch}/score_files.parquet")
    assert enrichment.monthly_usage_energy_run(spark, scratch, table_path=f"{scratch}/run").first().has_current_month_data
    months = enrichment.enriched_write_by_month(spark, scratch, table_path=f"{scratch}/months").collect()
    assert sum(r.n_rows for r in months) == spark.read.parquet(f"{scratch}/usage_daily.parquet").count()
