"""Score-file parsing and stacking against the standard library's CSV reader."""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import functions as F
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.brute import parse_body, stacked
from wattlake.plans import scores
from wattlake.sources.csv_text import csv_row_checks, parse_csv_text
from wattlake.plans.scores import stack_scores


def files_df(spark, bodies):
    rows = [(i + 1, "energy_score_data_02_26", name, body) for i, (name, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, body string")


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.001"])
def test_parse_matches_stdlib_csv(spark, data_root, which):
    files = spark.read.parquet(f"{data_root}/{which}/score_files.parquet")
    got = {r.file_id: (list(r.header), [list(x) for x in r.rows]) for r in parse_csv_text(files).collect()}
    for r in files.collect():
        assert got[r.file_id] == parse_body(r.body), r.file_name


def test_dialect_edge_cases(spark):
    # Made-up file bodies exercising each CSV rule.
    body = '﻿,a,a,b\r\n0,"x ""y"", z",NA,\r\n\r\n1,"line\nbreak"\r\n2,#N/A,"",v\r\n'
    parsed = parse_csv_text(files_df(spark, [("t.csv", body)])).collect()[0]
    assert list(parsed.header) == ["Unnamed: 0", "a", "a.1", "b"]
    assert [list(r) for r in parsed.rows] == [
        ["0", 'x "y", z', None, None],
        ["1", "line\nbreak"],
        ["2", None, None, "v"],
    ]


def test_long_row_is_an_error_and_counted(spark):
    body = "model,total_gpu_energy_wh\na/b,1.0\nc/d,2.0,extra\n"
    df = files_df(spark, [("x.csv", body)])
    checks = csv_row_checks(parse_csv_text(df), ["file_id"]).collect()[0]
    assert (checks.n_rows, checks.n_long_rows, checks.readable) == (2, 1, False)
    with pytest.raises(Exception, match="longer than its header"):
        stack_scores(df).collect()


def test_model_with_two_slashes_fails(spark):
    df = files_df(spark, [("x.csv", "model\na/b/c\n")])
    with pytest.raises(Exception, match="more than one"):
        stack_scores(df).collect()


def test_split_rules(spark):
    df = files_df(spark, [("x.csv", "model\na/b\na/\na\nNA\n")])
    got = [(r.model, r.Company, r.model_name) for r in stack_scores(df).orderBy("row_no").collect()]
    assert got == [("a/b", "a", "b"), ("a/", "a", ""), ("a", "a", None), (None, None, None)]


cell = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tNA/é1.')), max_size=6)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(cell, min_size=3, max_size=3), min_size=1, max_size=6), st.sampled_from(["\n", "\r\n"]))
def test_round_trip_of_written_csv(spark, rows, eol):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator=eol)
    w.writerow(["h1", "h2", "h3"])
    w.writerows(rows)
    body = buf.getvalue()
    parsed = parse_csv_text(files_df(spark, [("p.csv", body)])).collect()[0]
    assert (list(parsed.header), [list(r) for r in parsed.rows]) == parse_body(body)


def test_stacked_scores_match_brute_force(spark, sf001):
    got = scores.stacked_scores(spark, sf001).toPandas()
    exp = stacked(pd.read_parquet(f"{sf001}/score_files.parquet"), "energy_score_data_02_26")
    got = got.rename(columns={"file_id": "score_file_id", "row_no": "score_row_no", "model": "model_y"})
    cols = list(exp.columns)
    g = got[cols].sort_values(["score_file_id", "score_row_no"]).reset_index(drop=True)
    e = exp[cols].sort_values(["score_file_id", "score_row_no"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, e, check_dtype=False)


def test_listing_requires_a_file(spark, sf0001):
    with pytest.raises(FileNotFoundError):
        scores.score_folder_listing(spark, sf0001, folder="energy_score_data_13_26")


def test_score_folder_read_from_storage(spark, scratch):
    import os

    from wattlake.sources.score_folder import folder_files, read_file_bodies

    folder = os.path.join(scratch, "energy_score_data_02_26")
    os.makedirs(os.path.join(folder, "archive"))
    # Made-up score files: two task files, a lock file, an upper-case copy and an archived copy.
    files = {
        "reasoning.csv": "model,total_gpu_energy_wh\nvelox/r-1,1.5\n",
        "Image Generation (1).csv": "energy_score,model\n3,pica/img\n",
        ".~lock.reasoning.csv#": "lock\n",
        "TEXT.CSV": "model\nx/y\n",
        "archive/reasoning.csv": "model\nold/one\n",
    }
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(body)
    bodies = read_file_bodies(spark, folder, pattern="*")
    names = sorted(r.file_name for r in folder_files(bodies, "energy_score_data_02_26").collect())
    assert names == ["Image Generation (1).csv", "reasoning.csv"]
    selected = folder_files(bodies, "energy_score_data_02_26").withColumn("file_id", F.monotonically_increasing_id())
    got = sorted((r.type, r.model, r.model_name) for r in stack_scores(selected).collect())
    assert got == [("Image Generation (1)", "pica/img", "img"), ("reasoning", "velox/r-1", "r-1")]


def test_pass_through_columns_merge_case_variants(spark):
    df = files_df(spark, [("a.csv", "model,Notes\nx/a,n1\n"), ("b.csv", "notes,model\nn2,x/b\n")])
    out = stack_scores(df, pass_through=True)
    assert "Notes" in out.columns and "notes" not in out.columns
    assert sorted((r.model, r.Notes) for r in out.collect()) == [("x/a", "n1"), ("x/b", "n2")]
