"""Streaming versions of the usage and score jobs.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint folder, and writes to a sink folder; a stopped job restarted with
the same checkpoint reads each file once, so no line is lost or emitted
twice.  Jobs run with ``availableNow`` (process what has landed, then stop);
pass ``continuous=True`` to keep the query running instead.

Sinks:
- append jobs use Spark's file sink, whose commit log gives exactly-once output;
- batch-keyed jobs write each micro-batch attempt to its own folder and then
  a marker naming it; a micro-batch replayed after a failure finds its
  marker and writes nothing, and an attempt that died before its marker is
  never read.  Nothing is ever deleted.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.functions.dates import in_month, month_label, parse_timestamp_text
from wattlake.functions.text import last_segment
from wattlake.operators.catalog import apply_catalog
from wattlake.operators.dedup import latest_per_key
from wattlake.operators.joins import bounded_broadcast, left_join
from wattlake.operators.publish import create_text_file, list_names, publish_table, read_current, read_text_file
from wattlake.plans.scores import STACKED_COLUMNS, stack_scores
from wattlake.sources.csv_files import literal_path, read_csv_text
from wattlake.sources.score_folder import folder_files
from wattlake.sources.tables import materialize

BATCH_COLUMN = "_batch"
_MARKER = "_COMMITTED"


def file_stream(spark: SparkSession, landing: str, schema: StructType, fmt: str = "parquet", max_files_per_trigger: int = 1) -> DataFrame:
    """Files landing in ``landing`` as a stream of rows, ``max_files_per_trigger`` files per micro-batch."""
    return spark.readStream.format(fmt).schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).load(landing)


def _run(writer, continuous: bool) -> StreamingQuery:
    if continuous:
        return writer.start()
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def append_stream(df: DataFrame, sink: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Append a stream to a Parquet file sink with exactly-once commits."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", sink)
    return _run(writer, continuous)


def _stream_name(checkpoint: str) -> str:
    """A stream is known by its checkpoint, so that streams sharing a sink don't take each other's batches for theirs."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]


def write_batch_once(df: DataFrame, sink: str, batch_id: int, checkpoint: str) -> None:
    """Write one micro-batch of the stream with this ``checkpoint`` under ``sink`` exactly once, tagged with the batch id."""
    spark = df.sparkSession
    folder = f"{sink.rstrip('/')}/batch-{batch_id:012d}-{_stream_name(checkpoint)}"
    if read_text_file(spark, f"{folder}/{_MARKER}") is not None:
        return
    attempt = f"{folder}/attempt-{uuid.uuid4().hex}"
    df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(attempt, compression="zstd")
    create_text_file(spark, f"{folder}/{_MARKER}", attempt)


def committed_batches(spark: SparkSession, sink: str) -> dict[tuple[str, int], str]:
    """Folders of the committed micro-batches in ``sink`` by (stream, batch id)."""
    out = {}
    for name in list_names(spark, sink):
        kind, _, rest = name.partition("-")
        number, _, stream = rest.partition("-")
        attempt = read_text_file(spark, f"{sink.rstrip('/')}/{name}/{_MARKER}") if kind == "batch" else None
        if attempt is not None:
            out[stream, int(number)] = attempt
    return out


def batch_stream(
    df: DataFrame,
    sink: str,
    checkpoint: str,
    transform: Callable[[DataFrame, int], DataFrame | None],
    continuous: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write ``transform(batch, batch_id)`` of each micro-batch to ``sink`` exactly once; None writes nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id)
        if out is not None:
            write_batch_once(out, sink, batch_id, checkpoint)

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, continuous)


def read_batches(spark: SparkSession, sink: str, keep_batch: bool = False) -> DataFrame:
    """All committed micro-batch outputs of a batch-keyed sink; a column that a batch lacks is NULL."""
    folders = committed_batches(spark, sink)
    if not folders:
        raise FileNotFoundError(f"no committed micro-batch under {sink}")
    df = spark.read.option("mergeSchema", "true").parquet(*sorted(folders.values()))
    return df if keep_batch else df.drop(BATCH_COLUMN)


def enrich_usage_stream(
    usage_stream: DataFrame,
    catalog: DataFrame,
    scores: DataFrame,
    sink: str,
    checkpoint: str,
    null_safe: bool = True,
    continuous: bool = False,
) -> StreamingQuery:
    """Enrich usage lines as they arrive, with the catalog and score rows as static side inputs.

    Each line is mapped, keyed and joined exactly as in the batch
    enrichment.  Both side inputs are materialized once in the shared
    checkpoint folder (not re-parsed per micro-batch), counted and
    broadcast, so a micro-batch never shuffles.
    """
    mapped = apply_catalog(usage_stream, materialize(catalog)).withColumn("AIE_name", last_segment("HF_URL"))
    left = mapped.withColumn("Date", parse_timestamp_text("Date"))
    enriched = left_join(left, bounded_broadcast(materialize(scores)), "AIE_name", "model_name", null_safe=null_safe)
    return append_stream(enriched, sink, checkpoint, continuous)


def upsert_stream(stream: DataFrame, table: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Keep a table of revisions from a stream, of which ``read_keyed_table`` gives the current row per key.

    Lines are appended by Spark's file sink, each stream in a folder of its own,
    as a sink's log belongs to one stream.  Late lines are kept however late they
    arrive, and nothing is ever rewritten.
    """
    return append_stream(stream, f"{table.rstrip('/')}/stream-{_stream_name(checkpoint)}", checkpoint, continuous)


def read_keyed_table(spark: SparkSession, table: str, key: str, order_col: str) -> DataFrame:
    """The row with the greatest ``order_col`` per key of a table written by ``upsert_stream``."""
    streams = [spark.read.parquet(f"{table.rstrip('/')}/{name}") for name in sorted(list_names(spark, table)) if name.startswith("stream-")]
    if not streams:
        raise FileNotFoundError(f"no keyed table at {table}")
    rows = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)
    return latest_per_key(rows, key, order_col)


def month_flag_stream(
    stream: DataFrame,
    date_text_col: str,
    as_of,
    result: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Keep a running one-row flag: has any line dated in the month of ``as_of`` arrived yet?

    A streaming global aggregation holds one boolean of state; every
    micro-batch publishes the one-row result as a new version of ``result``
    (read it with ``read_flag``).
    """
    flags = stream.select(in_month(parse_timestamp_text(date_text_col), as_of).alias("hit")).agg(
        F.bool_or("hit").alias("has_month_data")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        row = batch.select(month_label(as_of).alias("as_of_month"), F.coalesce("has_month_data", F.lit(False)).alias("has_month_data"))
        publish_table(row, result)

    writer = flags.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _run(writer, continuous)


def read_flag(spark: SparkSession, result: str) -> DataFrame:
    """The latest one-row result of ``month_flag_stream``."""
    return read_current(spark, result)


def stack_score_stream(
    files_stream: DataFrame,
    folder: str,
    sink: str,
    checkpoint: str,
    continuous: bool = False,
) -> StreamingQuery:
    """Parse and stack score files of ``folder`` as they land; rows are appended once per file."""
    selected = folder_files(files_stream, folder)
    return append_stream(stack_scores(selected).select(*STACKED_COLUMNS), sink, checkpoint, continuous)


def csv_file_stream(
    spark: SparkSession,
    landing: str,
    convert: Callable[[DataFrame], DataFrame],
    sink: str,
    checkpoint: str,
    source_col: str = "source",
    max_files_per_trigger: int = 8,
    continuous: bool = False,
) -> StreamingQuery:
    """Ingest CSV files as they land, each read with its own header.

    The stream carries only the paths of newly landed ``*.csv`` files; each
    micro-batch reads those files with the batch CSV reader and commits
    ``convert`` of their rows once (read them with ``read_batches``).
    """
    paths = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing)
        .select("path")
    )

    def transform(batch: DataFrame, _: int) -> DataFrame | None:
        files = [literal_path(r["path"]) for r in batch.collect()]
        return convert(read_csv_text(batch.sparkSession, files, source_col=source_col)) if files else None

    return batch_stream(paths, sink, checkpoint, transform, continuous)
