"""Snapshot comparison and site-month energy rollup against pandas brute force."""

from __future__ import annotations

import math

import pandas as pd

from tests.brute import stacked
from wattlake.plans import energy, scores


def test_snapshot_changes_match_pandas(spark, sf001):
    got = {(r.type, r.model): r for r in scores.score_snapshot_changes(spark, sf001).collect()}
    files = pd.read_parquet(f"{sf001}/score_files.parquet")
    old = stacked(files, "energy_score_data_01_26")
    new = stacked(files, "energy_score_data_02_26")
    keys = set(zip(old["type"], old["model_y"])) | set(zip(new["type"], new["model_y"]))
    assert set(got) == keys

    def side(df, t, m):
        rows = df[(df["type"] == t) & (df["model_y"].isna() if m is None else df["model_y"] == m)]
        e = rows["total_gpu_energy_wh"].dropna()
        return len(rows), (None if e.empty else e.min()), (None if e.empty else e.max())

    for (t, m), r in got.items():
        n_old, omin, omax = side(old, t, m)
        n_new, nmin, nmax = side(new, t, m)
        assert (r.n_old, r.old_min_wh, r.old_max_wh, r.n_new, r.new_min_wh, r.new_max_wh) == (n_old, omin, omax, n_new, nmin, nmax)
        expected = "added" if n_old == 0 else "removed" if n_new == 0 else (
            "unchanged" if (n_old, omin, omax) == (n_new, nmin, nmax) else "changed")
        assert r.status == expected


def test_site_month_matches_pandas(spark, odd):
    got = {(r.site, r.month): r for r in energy.energy_site_month(spark, odd).collect()}
    typed = energy.energy_rows_with_schema(spark, odd).toPandas()
    typed["month"] = typed["ts"].dt.strftime("%Y-%m")
    typed["facility"] = typed["energy_kwh"] * typed["pue"]
    typed["carbon"] = typed["facility"] * typed["carbon_g_per_kwh"] / 1000.0
    exp = typed.groupby(["site", "month"], dropna=False).agg(
        n=("reading_id", "size"), it=("energy_kwh", "sum"), fac=("facility", "sum"), co2=("carbon", "sum"),
        ren=("renewable", lambda s: s.dropna().astype(float).mean()),
    )
    assert len(got) == len(exp)
    for (site, month), e in exp.iterrows():
        r = got[(site, None if isinstance(month, float) else month)]
        assert r.n_readings == e.n
        for a, b in [(r.it_kwh, e.it), (r.facility_kwh, e.fac), (r.carbon_kg, e.co2), (r.renewable_share, e.ren)]:
            assert (a is None and (b == 0 or math.isnan(b))) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
