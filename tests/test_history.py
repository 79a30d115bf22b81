"""Revisions, totals as reported and scores as of a day, against the same figures made from earlier lines alone."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from wattlake.operators.dedup import latest_per_key
from wattlake.plans import history, scores, usage


@pytest.mark.parametrize("at", ["2025-10-15", "2026-01-01", "2027-01-01"])
def test_versions_that_hold_are_the_records_known_then(spark, sf0001, at):
    held = history.usage_revision_history(spark, sf0001).filter(f"ingested_at <= '{at}' and (valid_to is null or valid_to > '{at}')")
    known = latest_per_key(usage.usage(spark, sf0001).filter(f"ingested_at <= '{at}'"), "usage_id", "ingested_at")
    assert spark_rows(held.drop("version", "valid_to")) == spark_rows(known)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_totals_as_reported(spark, request, which):
    d = request.getfixturevalue(which)
    lines = usage.usage(spark, d)
    dates = usage.usage_dates_parsed(spark, d).select("usage_id", "ingested_at", F.date_format("Date", "yyyy-MM").alias("month")).distinct().toPandas()
    rows = lines.select("usage_id", "ingested_at", "requests").distinct().toPandas().merge(dates, on=["usage_id", "ingested_at"])
    first, last = rows["ingested_at"].min(), rows["ingested_at"].max()
    expected = {}
    for report in pd.date_range(first.normalize().replace(day=1) + pd.offsets.MonthBegin(1), last.normalize().replace(day=1) + pd.offsets.MonthBegin(1), freq="MS"):
        known = rows[rows["ingested_at"] < report].sort_values("ingested_at").groupby("usage_id").tail(1)
        for month, own in known.groupby("month", dropna=False):
            requests = own["requests"].dropna()
            expected[report.date(), None if pd.isna(month) else month] = (len(own), int(requests.sum()) if len(requests) else None)
    got = {(r.reported_on, r.month): (r.n_records, r.requests) for r in history.usage_totals_as_reported(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_scores_as_of_the_usage_day(spark, request, which):
    d = request.getfixturevalue(which)
    current = {}
    for r in scores.score_snapshots_stacked(spark, d).filter("model_name is not null and total_gpu_energy_wh is not null").collect():
        since = dt.datetime(2000 + int(r.folder[-2:]), int(r.folder[-5:-3]), 1)
        current.setdefault(r.model_name, {}).setdefault(r.type, {}).setdefault((since, r.folder), []).append(r.total_gpu_energy_wh)
    keys = usage.usage_join_keys(spark, d).select("usage_id", "ingested_at", "AIE_name").distinct()
    dates = usage.usage_dates_parsed(spark, d).select("usage_id", "ingested_at", "Date").distinct()
    records = usage.usage_export_upsert(spark, d).select("usage_id", "ingested_at", "requests").join(keys, ["usage_id", "ingested_at"]).join(dates, ["usage_id", "ingested_at"])
    expected = {}
    for r in records.collect():
        found = False
        for kind, folders in current.get(r.AIE_name, {}).items():
            past = [f for f in folders if r.Date is not None and f[0] <= r.Date]
            if past:
                found, wh = True, folders[max(past)]
                mean = sum(wh) / len(wh)
                expected[r.usage_id, kind] = (r.Date, r.AIE_name, max(past)[1], pytest.approx(mean), None if r.requests is None else pytest.approx(r.requests / 1000 * mean))
        if not found:
            expected[r.usage_id, None] = (r.Date, r.AIE_name, None, None, None)
    rows = history.scores_as_of_usage_date(spark, d).collect()
    got = {(r.usage_id, r.type): (r.Date, r.AIE_name, r.score_folder, r.score_wh, r.energy_wh) for r in rows}
    assert len(got) == len(rows) and got == expected and any(r.type for r in rows)
