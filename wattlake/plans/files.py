"""Jobs that read exports back from CSV files on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.convert import convert_text
from wattlake.operators.profile import profile_table
from wattlake.sources.csv_files import read_csv, read_csv_text


def energy_csv_file_profile(spark: SparkSession, csv_path: str) -> DataFrame:
    """Profile a metering CSV file: header columns in order with its row and column counts.

    A line break inside a quoted comment does not start a record, so the row
    count is the number of readings.
    """
    return profile_table(read_csv_text(spark, csv_path))


def usage_csv_roundtrip(spark: SparkSession, export_folder: str) -> DataFrame:
    """Read daily usage export CSVs back, each with its own header, types inferred over all files.

    ``source`` is the export file name without '.csv'.
    """
    df = read_csv(spark, export_folder, source_col="source")
    return df.select("source", "usage_id", "Date", "Model", "requests", "latency_ms", "ingested_at")


# Fixed types of a usage export read without inference; other columns stay text.
USAGE_EXPORT_TYPES = {"usage_id": "bigint", "requests": "bigint", "latency_ms": "double"}


def usage_export_schema(text: DataFrame) -> DataFrame:
    """Usage export cells under the fixed export schema (whole numbers, one decimal, text)."""
    return text.select(
        *[
            (convert_text(F.col(f"`{c}`"), USAGE_EXPORT_TYPES[c]).cast(USAGE_EXPORT_TYPES[c]) if c in USAGE_EXPORT_TYPES else F.col(f"`{c}`")).alias(c)
            for c in text.columns
        ]
    )
