"""Properties over generated inputs: row counts that must add up and results that partitioning cannot change."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import spark_rows
from wattlake.operators.catalog import apply_catalog
from wattlake.operators.dedup import latest_per_key
from wattlake.operators.joins import left_join
from wattlake.operators.union import union_by_name

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
key = st.one_of(st.none(), st.sampled_from(["a", "b", "A", "a ", "é", "é"]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), key), max_size=12), st.lists(st.tuples(key, st.integers(-1000, 1000)), max_size=8))
def test_left_join_keeps_every_left_row(spark, left_rows, right_rows):
    left = spark.createDataFrame(left_rows, "id int, k string")
    right = spark.createDataFrame(right_rows, "k string, w bigint")
    joined = left_join(left, right, "k", "k")
    # Each left row appears max(1, matches) times, NULL matching NULL.
    expected = sum(max(1, sum(1 for rk, _ in right_rows if rk == lk)) for _, lk in left_rows)
    assert joined.count() == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 9), key), max_size=15))
def test_catalog_keeps_the_row_count(spark, rows):
    usage = spark.createDataFrame(rows, "id int, Model string")
    catalog = spark.createDataFrame([("a", "T", "u/a"), ("é", "E", None)], "Model string, Task string, HF_URL string")
    assert apply_catalog(usage, catalog).count() == len(rows)


@SETTINGS
@given(st.lists(st.integers(0, 3), max_size=10), st.lists(st.floats(allow_nan=False, width=32), max_size=10))
def test_union_counts_add_up(spark, ints, floats):
    a = spark.createDataFrame([(i,) for i in ints], "x bigint")
    b = spark.createDataFrame([(f, "t") for f in floats], "x double, y string")
    out = union_by_name([a, b])
    assert out.count() == len(ints) + len(floats)
    assert dict(out.dtypes) == {"x": "double", "y": "string"}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3), st.text(max_size=2)), max_size=20), st.integers(1, 7))
def test_latest_per_key_ignores_partitioning(spark, rows, n):
    df = spark.createDataFrame(rows, "k int, t int, v string")
    assert spark_rows(latest_per_key(df.repartition(n), "k", "t")) == spark_rows(latest_per_key(df.coalesce(1), "k", "t"))


def test_union_merges_names_differing_by_case(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, Model string")
    b = spark.createDataFrame([("y", 2.5)], "model string, K double")
    out = union_by_name([a, b])
    assert out.columns == ["k", "Model"]
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, "x"), (2.5, "y")]
