"""Append the lines of a stream once each, although they are delivered repeatedly.

A line is compared with what the table already holds for the same day, so only
days that a micro-batch touches are read, and nothing has to be remembered
between batches.  Lines far behind the newest one go to a table of their own,
unchecked, so that old days are never read again.

Both tables are plain Parquet, partitioned by day.  A micro-batch that is
repeated after a failure finds the lines it had already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.operators.publish import list_names

_DAY, _BATCH = "_day", "_batch"


def _days(spark: SparkSession, table: str) -> list[str]:
    """Days ('yyyy-MM-dd') that a table holds, newest first."""
    return sorted((n.partition("=")[2] for n in list_names(spark, table) if n.startswith(f"{_DAY}=")), reverse=True)


def read_lines(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The lines that a stream has appended to one of its tables; none if there is no such table yet."""
    return _read(spark, table, schema).select(*schema.fieldNames()) if _days(spark, table) else spark.createDataFrame([], schema)


def _read(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema]).add(_BATCH, "long").add(_DAY, "string")).parquet(table)


def _newest_before(spark: SparkSession, table: str, schema: StructType, order_col: str, batch_id: int) -> str | None:
    """The greatest ``order_col`` that earlier micro-batches appended, as text, which no time zone shifts; the newest day usually tells."""
    for day in _days(spark, table):
        found = _read(spark, table, schema).filter((F.col(_DAY) == day) & (F.col(_BATCH) < batch_id)).agg(F.max(order_col).cast("string")).first()[0]
        if found is not None:
            return found
    return None


def append_new_lines(
    batch: DataFrame, batch_id: int, lines: str, late: str, key: str = "usage_id", order_col: str = "ingested_at", reach: str = "1 day"
) -> None:
    """Append the lines of one micro-batch that ``lines`` doesn't hold yet; those more than ``reach`` behind earlier batches go to ``late``.

    Lines with equal ``key`` and ``order_col`` are copies.  Neither may be null.
    """
    spark, schema = batch.sparkSession, batch.schema
    newest = _newest_before(spark, lines, schema, order_col, batch_id)
    behind = F.lit(False) if newest is None else F.col(order_col) < F.lit(newest).cast("timestamp_ntz") - F.expr(f"interval {reach}")
    day = F.date_format(order_col, "yyyy-MM-dd")
    own = batch.dropDuplicates([key, order_col]).withColumns({_BATCH: F.lit(batch_id).cast("long"), _DAY: day, "_late": behind}).persist()
    for table, rows in ((late, own.filter("_late")), (lines, own.filter("not _late"))):
        rows = rows.drop("_late")
        touched = [r[0] for r in rows.select(_DAY).distinct().collect()]
        known = set(_days(spark, table)).intersection(touched)
        if known:
            held = _read(spark, table, schema).filter(F.col(_DAY).isin(*known)).select(key, order_col)
            rows = rows.join(held, [key, order_col], "left_anti")
        if touched:
            rows.hint("rebalance", _DAY).write.mode("append").partitionBy(_DAY).parquet(table)
    own.unpersist()


def stream_without_repeats(stream: DataFrame, lines: str, late: str, checkpoint: str, continuous: bool = False, **rules: str) -> StreamingQuery:
    """Append each distinct line of a stream once to ``lines``, or to ``late`` if it comes too late; ``rules`` as in ``append_new_lines``.

    One stream per pair of tables.  Read either with ``read_lines``.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, number: append_new_lines(batch, number, lines, late, **rules))
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
