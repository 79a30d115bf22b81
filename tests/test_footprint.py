"""Estimated and metered energy reports, against pandas."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wattlake.operators.union import union_by_name
from wattlake.plans import energy, footprint, scores, usage


def current_records(spark, data_dir) -> pd.DataFrame:
    """Current usage records with month and join key, each found by another job."""
    now = usage.usage_export_upsert(spark, data_dir).select("usage_id", "ingested_at", "Model", "app_id", "requests")
    keys = usage.usage_join_keys(spark, data_dir).select("usage_id", "ingested_at", "AIE_name").distinct()
    dates = usage.usage_dates_parsed(spark, data_dir).select("usage_id", "ingested_at", F.date_format("Date", "yyyy-MM").alias("month")).distinct()
    return now.join(keys, ["usage_id", "ingested_at"]).join(dates, ["usage_id", "ingested_at"]).toPandas()


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_deployment_energy(spark, request, which):
    d = request.getfixturevalue(which)
    table = scores.stacked_scores(spark, d).toPandas().dropna(subset=["total_gpu_energy_wh", "model_name"])
    mean = table.groupby(["model_name", "type"])["total_gpu_energy_wh"].mean().reset_index()
    rows = current_records(spark, d).merge(mean, left_on="AIE_name", right_on="model_name", how="left")
    rows["energy"] = rows["requests"] / 1000 * rows["total_gpu_energy_wh"]
    exp = rows.groupby(["Model", "month", "type"], dropna=False).agg(n=("usage_id", "size"), requests=("requests", "sum"), energy=("energy", "sum"))
    exp = {tuple(None if pd.isna(v) else v for v in k): r for k, r in zip(exp.index, exp.itertuples(index=False))}
    got = footprint.deployment_energy_by_month(spark, d).collect()
    assert len(got) == len(exp)
    for r in got:
        e = exp[r.Model, r.month, r.type]
        assert r.n_records == e.n and (r.requests or 0) == e.requests and (r.energy_wh or 0) == pytest.approx(e.energy)
        assert r.type is not None or r.energy_wh is None


def test_application_shares_add_up_to_the_meters(spark, sf0001):
    got = footprint.application_footprint_by_month(spark, sf0001).toPandas()
    sites = energy.energy_readings_by_site_month(spark, sf0001).toPandas()
    assert sites["n_readings"].sum() == energy.energy(spark, sf0001).count()
    assert got["n_records"].sum() == usage.usage_export_upsert(spark, sf0001).count()
    shared = got.groupby("month")[["facility_kwh", "carbon_kg"]].sum()
    metered = sites.groupby("month")[["facility_kwh", "carbon_kg"]].sum()
    months = [m for m in metered.index if m in shared.index]
    assert months and shared.loc[months].to_numpy() == pytest.approx(metered.loc[months].to_numpy())


def write_scores(spark, folder: str, old: str, new: str) -> str:
    """A made-up pair of monthly downloads."""
    rows = [(1, "energy_score_data_01_26", "t.csv", old), (2, "energy_score_data_02_26", "t.csv", new)]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, body string").write.parquet(f"{folder}/score_files.parquet")
    return folder


def test_changed_records_are_noticed(spark, scratch):
    head = "model,total_gpu_energy_wh,energy_score,notes\n"
    d = write_scores(spark, scratch, head + "a/b,1,1,x\na/b,5,2,x\na/b,9,3,x\nc/d,,1,\ne/f,2,1,n\n", head + "a/b,9,3,x\na/b,6,2,x\na/b,1,1,x\nc/d,,1,\ne/f,2,1,other\n")
    status = {r.model: r.status for r in scores.score_snapshot_changes(spark, d).collect()}
    assert status == {"a/b": "changed", "c/d": "unchanged", "e/f": "changed"}
    revised = scores.score_revisions_between_folders(spark, d).collect()
    assert [tuple(r) for r in revised] == [("a/b", "t", [1.0, 5.0, 9.0], [1.0, 6.0, 9.0])]
    for job in (scores.score_snapshot_changes, scores.score_revisions_between_folders):
        with pytest.raises(FileNotFoundError):
            job(spark, d, old_folder="energy_score_data_12_25")


def test_union_keeps_digits_and_clashing_columns(spark):
    a = spark.createDataFrame([(Decimal("1.1"), "m")], "d decimal(3,1), Model string")
    b = spark.createDataFrame([(Decimal("1.123456"), "m", "n")], "d decimal(7,6), Model string, other string").toDF("d", "Model", "model")
    assert [tuple(r) for r in union_by_name([a, b]).collect()] == [(Decimal("1.100000"), "m", None), (Decimal("1.123456"), "m", "n")]
