"""Catalog overrides and conditional assignment."""

from __future__ import annotations

import pytest

from wattlake.operators.catalog import apply_catalog, set_where, validate_catalog
from pyspark.sql import functions as F


def test_override_rules(spark):
    usage = spark.createDataFrame(
        [(1, "a", "old", "u1"), (2, "b", "keep", None), (3, None, "n", None), (4, "A", None, None), (5, "c", "x", "own")],
        "id int, Model string, Task string, HF_URL string",
    )
    catalog = spark.createDataFrame([("a", "T1", "https://h/a"), ("c", "T3", None)], "Model string, Task string, HF_URL string")
    got = {r.id: (r.Task, r.HF_URL) for r in apply_catalog(usage, catalog).collect()}
    assert got == {1: ("T1", "https://h/a"), 2: ("keep", None), 3: ("n", None), 4: (None, None), 5: ("T3", "own")}


@pytest.mark.parametrize("rows", [[("a", "T", None), ("a", "U", None)], [(None, "T", None)]])
def test_bad_catalog_keys_fail(spark, rows):
    catalog = spark.createDataFrame(rows, "Model string, Task string, HF_URL string")
    with pytest.raises(Exception, match="NULL or repeated"):
        validate_catalog(catalog).collect()


def test_set_where_creates_and_keeps(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "Model string")
    out = set_where(df, F.col("Model") == "x", {"Task": "T"}).collect()
    assert [r.Task for r in out] == ["T", None, None]


def test_names_match_in_any_case(spark):
    df = spark.createDataFrame([("x", "old"), ("y", "keep")], "Model string, task string")
    assert [tuple(r) for r in set_where(df, F.col("Model") == "x", {"Task": "T"}).collect()] == [("x", "T"), ("y", "keep")]
    catalog = spark.createDataFrame([("x", "N", "u")], "Model string, Task string, HF_URL string")
    assert [tuple(r) for r in apply_catalog(df, catalog).orderBy("Model").collect()] == [("x", "N", "u"), ("y", "keep", None)]
