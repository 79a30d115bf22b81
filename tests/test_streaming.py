"""Streaming jobs: final output equals the batch job, and a restart loses or repeats nothing."""

from __future__ import annotations

from tests.helpers import spark_rows
from wattlake.plans import usage
from wattlake.streaming import jobs


def land(spark, df, folder, n):
    df.repartitionByRange(n, "ingested_at").write.mode("append").parquet(folder)


def test_upsert_stream_restart(spark, sf0001, scratch):
    u = usage.usage(spark, sf0001)
    landing, table, ck = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/ck"
    first, second = u.filter("ingested_at < '2026-01-01'"), u.filter("ingested_at >= '2026-01-01'")
    land(spark, first, landing, 2)
    jobs.upsert_stream(jobs.file_stream(spark, landing, u.schema), table, ck)
    land(spark, second, landing, 2)
    jobs.upsert_stream(jobs.file_stream(spark, landing, u.schema), table, ck)
    jobs.upsert_stream(jobs.file_stream(spark, landing, u.schema), table, ck)
    got = jobs.read_keyed_table(spark, table, "usage_id", "ingested_at").select(*u.columns)
    assert spark_rows(got) == spark_rows(usage.usage_export_upsert(spark, sf0001))


def test_append_stream_restart_keeps_every_line_once(spark, sf0001, scratch):
    u = usage.usage(spark, sf0001)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"
    land(spark, u.filter("ingested_at < '2025-12-01'"), landing, 3)
    jobs.append_stream(jobs.file_stream(spark, landing, u.schema), sink, ck)
    land(spark, u.filter("ingested_at >= '2025-12-01'"), landing, 3)
    jobs.append_stream(jobs.file_stream(spark, landing, u.schema), sink, ck)
    jobs.append_stream(jobs.file_stream(spark, landing, u.schema), sink, ck)
    assert spark_rows(spark.read.parquet(sink)) == spark_rows(u)


def test_month_flag_stream(spark, sf0001, scratch):
    u = usage.usage(spark, sf0001)
    landing = f"{scratch}/landing"
    land(spark, u, landing, 4)
    jobs.month_flag_stream(jobs.file_stream(spark, landing, u.schema), "Date", "2026-02-15", f"{scratch}/r", f"{scratch}/ck")
    r = jobs.read_flag(spark, f"{scratch}/r").collect()
    assert [tuple(x) for x in r] == [tuple(x) for x in usage.usage_has_month_data(spark, sf0001).collect()]


def test_replayed_batch_is_written_once(spark, scratch):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    sink = f"{scratch}/sink"
    jobs.write_batch_once(df, sink, 0, "ck")
    jobs.write_batch_once(df, sink, 0, "ck")
    jobs.write_batch_once(df.limit(1), sink, 1, "ck")
    assert jobs.read_batches(spark, sink).count() == 3
    assert sorted(number for _, number in jobs.committed_batches(spark, sink)) == [0, 1]


def test_streams_share_a_sink_and_keep_later_columns(spark, scratch):
    import os

    os.makedirs(f"{scratch}/one")
    os.makedirs(f"{scratch}/two")
    os.makedirs(f"{scratch}/none")
    # Made-up exports, the second with a column more.
    for path, text in (("one/a.csv", "id\n1\n"), ("two/b.csv", "id,extra\n2,x\n")):
        with open(f"{scratch}/{path}", "w") as f:
            f.write(text)
    for name in ("one", "two", "none"):
        jobs.csv_file_stream(spark, f"{scratch}/{name}", lambda df: df, f"{scratch}/sink", f"{scratch}/ck-{name}")
    got = sorted((r.id, r.extra) for r in jobs.read_batches(spark, f"{scratch}/sink").collect())
    assert got == [("1", None), ("2", "x")]


def test_two_streams_feed_one_table(spark, scratch):
    schema = "id long, at long, v string"
    for name, rows in (("one", [(1, 1, "old"), (2, 1, "kept")]), ("two", [(1, 2, "new"), (3, 1, "more")])):
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        stream = jobs.file_stream(spark, f"{scratch}/{name}", spark.read.parquet(f"{scratch}/{name}").schema)
        jobs.upsert_stream(stream, f"{scratch}/table", f"{scratch}/ck-{name}")
    got = jobs.read_keyed_table(spark, f"{scratch}/table", "id", "at").orderBy("id").collect()
    assert [(r.id, r.at, r.v) for r in got] == [(1, 2, "new"), (2, 1, "kept"), (3, 1, "more")]


def test_csv_file_stream_restart_reads_each_file_once(spark, scratch):
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(name, text):
        with open(os.path.join(landing, name), "w") as f:
            f.write(text)

    def to_types(df):
        return df.selectExpr("source", "CAST(id AS BIGINT) AS id", "v")

    # Made-up exports whose headers are in different orders.
    land("day 1.csv", "id,v\n1,a\n2,b\n")
    land("day 2.csv", "v,id\nc,3\n")
    sink, ck = f"{scratch}/sink", f"{scratch}/ck"
    jobs.csv_file_stream(spark, landing, to_types, sink, ck, max_files_per_trigger=1)
    land("day 3.csv", "id,v\n4,d\n")
    jobs.csv_file_stream(spark, landing, to_types, sink, ck, max_files_per_trigger=1)
    jobs.csv_file_stream(spark, landing, to_types, sink, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in jobs.read_batches(spark, sink).collect())
    assert got == [("day 1", 1, "a"), ("day 1", 2, "b"), ("day 2", 3, "c"), ("day 3", 4, "d")]


def test_ingested_csv_lines_take_less_room_than_by_default(spark, scratch):
    import glob
    import os

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/day.csv", "w") as f:  # a made-up export of times, each different
        f.write("id,at\n" + "".join(f"{i},2025-09-02 01:{i // 600 % 60:02d}:{i // 10 % 60:02d}.{i * 7919 % 1000000:06d}\n" for i in range(30000)))
    jobs.csv_file_stream(spark, f"{scratch}/landing", lambda df: df, f"{scratch}/sink", f"{scratch}/ck")
    jobs.read_batches(spark, f"{scratch}/sink", keep_batch=True).coalesce(1).write.parquet(f"{scratch}/default")

    def size(folder):
        return sum(os.path.getsize(f) for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))

    assert size(f"{scratch}/sink") < 0.8 * size(f"{scratch}/default")
