"""CSV files on storage: per-file headers, dialect rules, long rows and file-name tags."""

from __future__ import annotations

import os

import pytest

from wattlake.sources import csv_files
from wattlake.sources.csv_files import first_records, pandas_style_names, read_csv, read_csv_text


def write(folder: str, name: str, text: str, newline: str = "\n") -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))


def test_files_align_by_header_name(spark, scratch):
    write(scratch, "a+b c%d.v1.csv", "k,v\n1,x\n2,y\n")
    write(scratch, "second.csv", "﻿v,k,extra\nz,3,e\n", newline="\r\n")
    got = read_csv_text(spark, scratch, source_col="source")
    rows = sorted((r.source, r.k, r.v, r.extra) for r in got.collect())
    assert rows == [("a+b c%d.v1", "1", "x", None), ("a+b c%d.v1", "2", "y", None), ("second", "3", "z", "e")]


def test_headers_are_found_without_sorting_the_rows(spark, scratch, capsys):
    write(scratch, "one.csv", 'k,"v\nw"\n1,x\n')
    write(scratch, "two.csv", "only\n2\n")
    found = first_records(spark, scratch)
    assert sorted(r.fields for r in found.collect()) == [["k", "v\nw"], ["only"]]
    found.explain()
    assert "Sort" not in capsys.readouterr().out


def test_dialect_and_missing_tokens(spark, scratch):
    # Made-up export with a quoted comma, doubled quotes, a quoted line break, a blank line and a short row.
    write(scratch, "e.csv", 'id,note,n\n1,"a, ""b""",NA\n\n2,"two\nlines",3\n4\n')
    got = sorted(tuple(r) for r in read_csv(spark, scratch).collect())
    assert got == [(1, 'a, "b"', None), (2, "two\nlines", 3), (4, None, None)]
    assert dict(read_csv(spark, scratch).dtypes) == {"id": "bigint", "note": "string", "n": "bigint"}


def test_long_row_fails(spark, scratch):
    write(scratch, "bad.csv", "a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception, match="longer than its header"):
        read_csv_text(spark, scratch).collect()


def test_schema_is_imposed_strictly(spark, scratch):
    write(scratch, "s.csv", "x,y,z\n1.5,7,True\n1d,7.0,yes\n")
    got = [tuple(r) for r in read_csv(spark, scratch, schema={"x": "double", "y": "bigint", "z": "boolean"}).orderBy("x").collect()]
    assert sorted(got, key=str) == sorted([(1.5, 7, True), (None, None, None)], key=str)


def test_header_names():
    assert pandas_style_names(["", "a", "a", None, "a"]) == ["Unnamed: 0", "a", "a.1", "Unnamed: 3", "a.2"]


def test_split_reading_of_a_large_file(spark, scratch):
    lines = ["b,a"] + [f"{i},{i * 2}" for i in range(200_000)]
    write(scratch, "big.csv", "\n".join(lines) + "\n")
    write(scratch, "small.csv", "a,b\n-1,-2\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        df = read_csv(spark, scratch, multi_line=False)
        assert df.rdd.getNumPartitions() > 2
        assert df.count() == 200_001
        assert df.filter("a = 2 * b").count() == 200_000 and df.filter("a = -1 AND b = -2").count() == 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_same_header_reads_one_header(spark, scratch):
    for i in range(3):
        write(scratch, f"day{i}.csv", f"k,v\n{i},x{i}\n")
    got = sorted(tuple(r) for r in read_csv(spark, scratch, same_header=True, source_col="source").collect())
    assert got == [(0, "x0", "day0"), (1, "x1", "day1"), (2, "x2", "day2")]


def test_folder_tags_replace_a_file_column(spark, scratch):
    from wattlake.sources.csv_files import read_csv_folder, with_source_name

    write(scratch, "reasoning.v2.csv", "model,type\na/b,old\n")
    write(scratch, "text generation (1).csv", "model\nc/d\n")
    got = sorted(tuple(r) for r in read_csv_folder(spark, scratch).select("model", "type").collect())
    assert got == [("a/b", "reasoning.v2"), ("c/d", "text generation (1)")]
    raw = spark.read.option("header", "true").csv(os.path.join(scratch, "reasoning.v2.csv"))
    assert [r.type for r in with_source_name(raw).collect()] == ["reasoning.v2"]


@pytest.mark.parametrize("multi_line", [True, False])
def test_headers_of_any_width(spark, scratch, multi_line):
    from wattlake.sources.csv_files import discover_headers

    write(scratch, "a.csv", "x,b,b\n1,2,3\n")
    write(scratch, "b.csv", "\ufeff,k\n0,v\n")
    write(scratch, "one.csv", "only\n7\n")
    write(scratch, "trailing.csv", "a,b,\n1,2,3\n")
    write(scratch, "gap.csv", ",".join("" if i == 32 else f"g{i}" for i in range(40)) + "\n")
    write(scratch, "wide.csv", ",".join(f"w{i}" for i in range(600)) + "\n" + ",".join("1" * 600) + "\n")
    found = {os.path.basename(p): names for p, names in discover_headers(spark, scratch, multi_line=multi_line).items()}
    assert found["a.csv"] == ["x", "b", "b.1"] and found["b.csv"] == ["Unnamed: 0", "k"] and found["one.csv"] == ["only"]
    assert found["trailing.csv"] == ["a", "b", "Unnamed: 2"]
    assert len(found["gap.csv"]) == 40 and found["gap.csv"][32] == "Unnamed: 32" and len(found["wide.csv"]) == 600
    rows = read_csv_text(spark, os.path.join(scratch, "trailing.csv"), multi_line=multi_line).collect()
    assert [tuple(r) for r in rows] == [("1", "2", "3")]


@pytest.mark.parametrize("row", ["1,2,,x", "1,2,", '1,"a,b",3'])
def test_any_longer_row_is_an_error(spark, scratch, row):
    write(scratch, "bad.csv", f'a,b\n1,"x,y"\n{row}\n')
    for action in ("collect", "count"):
        with pytest.raises(Exception, match="longer than its header"):
            getattr(read_csv_text(spark, scratch), action)()


def test_same_header_notices_another_order(spark, scratch):
    write(scratch, "a.csv", "k,v\n1,x\n")
    write(scratch, "b.csv", "v,k\ny,2\n")
    with pytest.raises(Exception, match="header|HEADER"):
        read_csv_text(spark, scratch, same_header=True).collect()


def test_types_are_inferred_for_file_columns_only(spark, scratch, monkeypatch):
    """The file name keeps its type, and to work it out once more for every row would take longer than the cells."""
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", "true").csv(f"{scratch}/in")
    asked, infer = [], csv_files.infer_column_types
    monkeypatch.setattr(csv_files, "infer_column_types", lambda df: asked.extend(df.columns) or infer(df))
    read = csv_files.read_csv(spark, f"{scratch}/in", source_col="source")
    assert asked == ["a", "b"] and read.dtypes == [("a", "bigint"), ("b", "string"), ("source", "string")]
