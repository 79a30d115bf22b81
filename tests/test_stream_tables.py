"""Tables that streams keep free of repeated lines, or current while score files arrive."""

from __future__ import annotations

import datetime as dt

from tests.helpers import spark_rows
from wattlake.plans import scores, usage
from wattlake.streaming import jobs, repeats, revisions

FILES = "file_id long, folder string, file_name string, body string"


def test_lines_are_appended_once(spark, odd, scratch):
    u = usage.usage(spark, odd).filter("ingested_at between '2025-12-20' and '2026-01-12'")
    landing, lines, late, ck = (f"{scratch}/{n}" for n in ("landing", "lines", "late", "ck"))
    # Each half ends with lines of the other: deliveries overlap.
    for part in ("ingested_at < '2026-01-02'", "ingested_at >= '2026-01-01'"):
        u.filter(part).coalesce(1).write.mode("append").parquet(landing)
        repeats.stream_without_repeats(jobs.file_stream(spark, landing, u.schema), lines, late, ck)
    assert spark_rows(repeats.read_lines(spark, lines, u.schema)) == spark_rows(u.distinct())
    assert repeats.read_lines(spark, late, u.schema).count() == 0
    # Progress is lost, and everything arrives again.
    repeats.stream_without_repeats(jobs.file_stream(spark, landing, u.schema), lines, late, f"{ck}-new")
    assert repeats.read_lines(spark, lines, u.schema).count() == u.distinct().count()


def test_late_lines_are_kept_apart_and_repeated_batches_change_nothing(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame([(i, dt.datetime(2026, 2, day, hour), v) for i, day, hour, v in rows], "usage_id long, ingested_at timestamp_ntz, v string")

    lines, late = f"{scratch}/lines", f"{scratch}/late"
    batches = [batch((1, 1, 0, "a"), (2, 5, 12, "b"), (2, 5, 12, "b")), batch((2, 5, 12, "b"), (3, 4, 12, "in reach"), (4, 4, 11, "late"), (5, 9, 0, "c")), batch((6, 8, 1, "d"))]
    for number in (0, 0, 1, 1, 2):
        repeats.append_new_lines(batches[number], number, lines, late)
    schema = batches[0].schema
    assert sorted(r.usage_id for r in repeats.read_lines(spark, lines, schema).collect()) == [1, 2, 3, 5, 6]
    assert [r.v for r in repeats.read_lines(spark, late, schema).collect()] == ["late"]


def test_revisions_follow_the_files(spark, sf0001, scratch):
    files = scores.score_files(spark, sf0001).select("file_id", "folder", "file_name", "body")
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"

    def land(df):
        df.coalesce(1).write.mode("append").parquet(landing)
        revisions.score_revision_stream(jobs.file_stream(spark, landing, files.schema), table, ck)
        return revisions.read_revisions(spark, table)

    # The newest folder comes first, then the older ones, with a stop after each.
    assert land(files.filter("folder like '%02_26%'")).count() == 0
    older = land(files.filter("folder like '%12_25'"))
    assert {(r.old_folder, r.new_folder) for r in older.collect()} <= {("energy_score_data_12_25", "energy_score_data_02_26")}
    got = land(files.filter("folder like '%01_26'"))
    exp = scores.score_revisions_between_folders(spark, sf0001)
    assert spark_rows(got.drop("old_folder", "new_folder")) == spark_rows(exp) != []
    # A made-up file of a newer month moves the pair, so earlier revisions no longer hold.
    newer = spark.createDataFrame([(10_000, "energy_score_data_03_26", "t.csv", "model,total_gpu_energy_wh\na/b,1\n")], FILES)
    assert land(newer).count() == 0
