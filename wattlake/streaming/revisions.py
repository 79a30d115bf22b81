"""Keep the list of changed energy scores current while score files land.

Arrived files are kept in a table partitioned by folder, each once.  After every
micro-batch the revisions between the two newest monthly folders are worked out
from the files of these two and published in place of the earlier list.  The list depends on the set of files
alone, so neither their order nor a repeated micro-batch changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattlake.operators.publish import current_version, list_names, publish_table, read_current
from wattlake.plans.scores import score_revisions, stack_scores
from wattlake.sources.score_folder import folder_month, monthly_folder_files

SCHEMA = "old_folder string, new_folder string, model string, type string, old_energy_wh array<double>, new_energy_wh array<double>"


def arrived_files(spark: SparkSession, target: str) -> DataFrame:
    """The score files that have arrived so far."""
    schema = "file_id long, file_name string, body string, folder string"
    return spark.read.schema(schema).parquet(f"{target}/files") if list_names(spark, f"{target}/files") else spark.createDataFrame([], schema)


def _keep_files(files: DataFrame, target: str) -> None:
    """Add files that the table doesn't hold yet."""
    held = arrived_files(files.sparkSession, target).select("file_id")
    new = files.select("file_id", "file_name", "body", "folder").dropDuplicates(["file_id"]).join(held, "file_id", "left_anti")
    if not new.isEmpty():
        new.write.mode("append").partitionBy("folder").parquet(f"{target}/files")


def newest_revisions(files: DataFrame) -> DataFrame:
    """The revisions between the two newest monthly folders of ``files``; none while there are fewer than two."""
    newest = files.select("folder").distinct().orderBy(F.desc(folder_month(F.col("folder")))).limit(2).collect()
    if len(newest) < 2:
        return files.sparkSession.createDataFrame([], SCHEMA)
    new, old = (r["folder"] for r in newest)
    found = score_revisions(stack_scores(files.filter(F.col("folder").isin(old, new))), old, new)
    return found.select(F.lit(old).alias("old_folder"), F.lit(new).alias("new_folder"), "*")


def score_revision_stream(stream: DataFrame, target: str, checkpoint: str, continuous: bool = False) -> StreamingQuery:
    """Keep the revisions of arriving score files (``file_id``, ``folder``, ``file_name``, ``body``) below ``target``."""

    def update(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        # A batch repeated after a failure may have kept its files but not published the list.
        _keep_files(monthly_folder_files(batch), target)
        publish_table(newest_revisions(arrived_files(spark, target)), f"{target}/revisions")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_revisions(spark: SparkSession, target: str) -> DataFrame:
    """The current list of revisions; empty before the first file."""
    if current_version(spark, f"{target}/revisions") is None:
        return spark.createDataFrame([], SCHEMA)
    return read_current(spark, f"{target}/revisions", StructType.fromDDL(SCHEMA))
