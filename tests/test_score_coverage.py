"""Reports on which usage and catalog entries have scores, stacked snapshots and approximate profiles, against pandas."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from tests.brute import MISSING, stacked
from wattlake.plans import energy, enrichment, scores, usage

FOLDER = "energy_score_data_02_26"


def none(v):
    return None if pd.isna(v) else v


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_coverage_of_deployments_and_catalog(spark, request, which):
    d = request.getfixturevalue(which)
    n_scores = Counter(none(n) for n in stacked(pd.read_parquet(f"{d}/score_files.parquet"), FOLDER)["model_name"])
    exp: dict = {}
    for r in usage.usage_join_keys(spark, d).toPandas().itertuples():
        row, k = exp.setdefault(none(r.Model), [0, 0, 0]), n_scores[none(r.AIE_name)]
        row[:] = row[0] + 1, row[1] + (k > 0), row[2] + k
    got = enrichment.score_coverage_by_deployment(spark, d).collect()
    assert len(got) == len(exp) and {r.Model: [r.n_lines, r.n_lines_scored, r.n_score_rows] for r in got} == exp

    entries = pd.read_parquet(f"{d}/model_catalog.parquet")
    keys = {r.Model: None if none(r.HF_URL) is None else r.HF_URL.split("/")[-1] for r in entries.itertuples()}
    found = enrichment.unscored_catalog_entries(spark, d).collect()
    assert {r.Model: r.AIE_name for r in found} == {m: k for m, k in keys.items() if not n_scores[k]}


def test_an_unscored_entry_is_listed(spark, sf0001, scratch):
    """A made-up score file that knows one model of the catalog only."""
    entries = spark.read.parquet(f"{sf0001}/model_catalog.parquet")
    entries.write.parquet(f"{scratch}/model_catalog.parquet")
    known = next(r.HF_URL.split("/")[-1] for r in entries.collect() if r.HF_URL and not r.HF_URL.endswith("/"))
    rows = [(1, FOLDER, "t.csv", f"model,total_gpu_energy_wh\na/{known},1\n")]
    spark.createDataFrame(rows, "file_id long, folder string, file_name string, body string").write.parquet(f"{scratch}/score_files.parquet")
    left = {r.Model for r in enrichment.unscored_catalog_entries(spark, scratch).collect()}
    assert left == {r.Model for r in entries.collect() if r.HF_URL is None or r.HF_URL.split("/")[-1] != known} != set()


def test_all_snapshots_are_stacked(spark, odd):
    files = pd.read_parquet(f"{odd}/score_files.parquet")
    exp = Counter()
    for folder in ("energy_score_data_12_25", "energy_score_data_01_26", FOLDER):
        exp.update((folder, *(none(v) for v in r)) for r in stacked(files, folder).itertuples(index=False))
    assert Counter(tuple(r) for r in scores.score_snapshots_stacked(spark, odd).collect()) == exp


def test_approximate_profile_stays_within_its_bound(spark, odd):
    table = pd.read_parquet(f"{odd}/energy_readings.parquet")
    got = energy.energy_profile_approx(spark, odd).orderBy("position").collect()
    assert [r.column_name for r in got] == list(table.columns)
    for r in got:
        cells = [v for v in table[r.column_name] if not pd.isna(v) and str(v) not in MISSING]
        assert (r.n_rows, r.n_missing) == (len(table), len(table) - len(cells))
        assert r.n_distinct_approx == pytest.approx(len(set(cells)), rel=0.05)
