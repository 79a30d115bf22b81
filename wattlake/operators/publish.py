"""All-or-nothing table publication in a shared folder.

Each run writes a new version folder, named so that versions sort by
publication time, and seals it with a marker file once everything in it is
written.  Readers take the newest sealed version, so a failed or
interrupted run leaves the previous table current, and re-running on the
same inputs replaces what readers see with identical rows.  Nothing is
rewritten or deleted; old versions are left for the operator's retention
policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SEAL = "_PUBLISHED"
_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new file holding ``text``; an existing file is an error, never replaced."""
    p, fs = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what is in a folder; none if it doesn't exist."""
    p, fs = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []


def new_version_path(base_path: str) -> str:
    """A not-yet-used version folder under ``base_path`` that sorts after earlier ones."""
    return f"{base_path.rstrip('/')}/{_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def seal(spark: SparkSession, version: str) -> str:
    """Mark a fully written version as published."""
    create_text_file(spark, f"{version}/{SEAL}", version)
    return version


def publish_table(df: DataFrame, base_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``base_path`` and make it current; returns its path."""
    version = new_version_path(base_path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return seal(df.sparkSession, version)


def current_version(spark: SparkSession, base_path: str) -> str | None:
    """Path of the newest sealed version under ``base_path``, or None before the first publication."""
    root, fs = _fs(spark, base_path)
    if not fs.exists(root):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith(_PREFIX)), reverse=True)
    for name in names:
        version = f"{base_path.rstrip('/')}/{name}"
        if read_text_file(spark, f"{version}/{SEAL}") is not None:
            return version
    return None


def read_current(spark: SparkSession, base_path: str, schema=None) -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, base_path)
    if version is None:
        raise FileNotFoundError(f"no table has been published under {base_path}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version)
