"""Closing a usage month, and energy estimates from model sizes, against pandas and numpy."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from wattlake.plans import footprint, scores, sizes, usage


def test_sizes_in_names(spark):
    names = {"chat-70b-128k": 70, "x2-1.5B": 1.5, "8x7B": 7, "7bit": None, "0b-7b": None, "big": None, "v3b2-9b": 9, "a1.5.7b": 5.7, "": None}
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", sizes.size_in_billions(F.col("name")).alias("size")).collect()
    assert {r["name"]: r["size"] for r in rows} == names


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_estimates_lie_on_the_fitted_line(spark, request, which):
    d = request.getfixturevalue(which)

    def size(name) -> float | None:
        found = re.search(r"([0-9]+(\.[0-9]+)?)[bB](?![A-Za-z0-9])", name or "")
        return float(found[1]) or None if found else None

    table = scores.stacked_scores(spark, d).toPandas()
    table["size"] = [size(n) if isinstance(n, str) else None for n in table["model_name"]]
    table = table[table["size"].notna() & (table["total_gpu_energy_wh"] > 0)]
    fits = {t: (len(g), np.polyfit(np.log(g["size"].astype(float)), np.log(g["total_gpu_energy_wh"]), 1)) for t, g in table.groupby("type") if g["size"].nunique() > 1}
    used = footprint.deployment_energy_by_month(spark, d).toPandas()
    scored = set(used.loc[used["type"].notna(), "Model"])
    missing = {m: size(m) for m in used["Model"] if not pd.isna(m) and m not in scored and size(m)}
    got = sizes.energy_estimates_by_model_size(spark, d).collect()
    assert {(r.Model, r.type) for r in got} == {(m, t) for m in missing for t in fits} and len(got) == len(missing) * len(fits) > 0
    for r in got:
        n, (slope, intercept) = fits[r.type]
        assert (r.size_b, r.n_scores) == (missing[r.Model], n)
        assert r.estimated_wh == pytest.approx(math.exp(intercept + slope * math.log(r.size_b)))
