"""Column functions under ANSI mode: dates, numbers, text."""

from __future__ import annotations

import datetime as dt

import pytest

from wattlake.functions.dates import in_month, parse_month_first_date, parse_timestamp_text
from wattlake.functions.numbers import to_boolean, to_double, to_long
from wattlake.functions.text import last_segment, null_if_missing, split_first


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr("s")).collect()]


def test_iso_dates(spark):
    values = ["2026-1-5", " 2026-01-05 ", "2026-01-05T10:30", "2026-01-05 10:30:15.5", "2026-02-30",
              "2026-13-01", "2026-01-05 25:00:00", "05/01/2026", "2026", "NA", "", None, "31.12.2025"]
    got = one_col(spark, values, parse_timestamp_text)
    assert got == [
        dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5, 10, 30),
        dt.datetime(2026, 1, 5, 10, 30, 15, 500000), None, None, None, None, None, None, None, None, None,
    ]


def test_month_first_dates(spark):
    got = one_col(spark, ["09/01/2025", "9/1/2025", "02/30/2026", "31.12.2025", "2026-01-01"], parse_month_first_date)
    assert got == [dt.datetime(2025, 9, 1), dt.datetime(2025, 9, 1), None, None, None]


def test_in_month_is_never_null(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 2, 28, 23, 59),), (dt.datetime(2026, 3, 1),), (None,)], "t timestamp_ntz")
    assert [r[0] for r in df.select(in_month("t", "2026-02-15")).collect()] == [True, False, False]


def test_numbers(spark):
    assert one_col(spark, ["1", "+2", "-3", "1.0", "1d", "99999999999999999999", "NA"], to_long) == [1, 2, -3, None, None, None, None]
    assert one_col(spark, ["1.5", "2e-3", "-1.25E+2", "1d", ".5", "nan", " 1"], to_double) == [1.5, 0.002, -125.0, None, None, None, None]
    assert one_col(spark, ["True", "false", "TRUE", "yes", "1"], to_boolean) == [True, False, True, None, None]


def test_text(spark):
    assert one_col(spark, ["a/b", "a", "a/", "a/b?x=1", None], last_segment) == ["b", "a", "", "b?x=1", None]
    assert one_col(spark, ["NA", "x", "", "-nan", None], null_if_missing) == [None, "x", None, None, None]
    df = spark.createDataFrame([("a/b",), ("a",), ("a/",), (None,)], "s string")
    c, n = split_first("s")
    assert [tuple(r) for r in df.select(c, n).collect()] == [("a", "b"), ("a", None), ("a", ""), (None, None)]


@pytest.mark.parametrize("as_of,expected", [("2026-02-15", True), ("2026-03-15", False)])
def test_freshness_report(spark, as_of, expected):
    from wattlake.operators.quality import freshness_report

    df = spark.createDataFrame([(dt.datetime(2026, 2, 3),), (None,)], "Date timestamp_ntz")
    r = freshness_report(df, "Date", as_of).collect()[0]
    assert r.has_current_month_data is expected
    assert (r.message is None) is expected
    empty = freshness_report(df.limit(0), "Date", as_of).collect()[0]
    assert empty.has_current_month_data is False and "Date" in empty.message


def test_split_columns(spark):
    from wattlake.operators.split import split_columns

    df = spark.createDataFrame([("a/b",), ("a",), ("a/",), (None,), ("a/b/c",)], "model string")
    with pytest.raises(Exception, match="more than one"):
        split_columns(df, "model").collect()
    loose = {r.model: (r.Company, r.model_name) for r in split_columns(df, "model", strict=False).collect()}
    assert loose == {"a/b": ("a", "b"), "a": ("a", None), "a/": ("a", ""), None: (None, None), "a/b/c": ("a", "b")}


def test_parse_timestamp_with_formats(spark):
    from wattlake.functions.dates import parse_timestamp

    got = one_col(spark, ["2026-01-05", "01/05/2026", "junk"], lambda c: parse_timestamp(c, ["yyyy-MM-dd", "MM/dd/yyyy"]))
    assert got == [dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5), None]


def test_any_row_is_false_without_rows_or_values(spark):
    from pyspark.sql import functions as F

    from wattlake.operators.quality import any_row

    df = spark.createDataFrame([(None,), (1,), (None,)], "x int")
    rows = [any_row(d, d.x > 0, "hit", F.count("*").alias("n")).first() for d in (df, df.filter("x is null"), df.limit(0))]
    assert [tuple(r) for r in rows] == [(True, 3), (False, 2), (False, 0)]
