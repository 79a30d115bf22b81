"""Stored tables of a data directory and the shared work folder for outputs."""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark keeps each session's checkpoints in a folder of its own, named by a UUID, below the one it was given.
_SESSION_FOLDER = re.compile(r"/[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\Z")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, for written tables, quarantines and lineage cuts.

    It is the one given to ``sparkContext.setCheckpointDir``, or else the one
    the setting ``spark.checkpoint.dir`` names.  A session with neither is an
    error: a folder on one machine is not visible to executors on another.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("name a folder shared by all executors: set spark.checkpoint.dir or call sparkContext.setCheckpointDir")
    return _SESSION_FOLDER.sub("", d.rstrip("/"))


def materialize(df: DataFrame) -> DataFrame:
    """Write a small derived frame to the shared checkpoint folder and read it from there.

    Used for fixed-size side inputs that would otherwise be recomputed by
    every query or micro-batch that reads them; it also cuts their lineage,
    so a lost executor never forces the source to be parsed again.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one named output, e.g. ('tables', 'enriched')."""
    return "/".join([shared_dir(spark), "wattlake", *parts])


def input_output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder for one job's output over one input directory.

    Re-running the job on the same input reuses (and replaces) its output;
    another input directory never shares it.
    """
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return output_dir(spark, *parts, digest)


def fresh_output_dir(spark: SparkSession, *parts: str) -> str:
    """A not-yet-used folder under ``output_dir`` for one run of a job."""
    return output_dir(spark, *parts, uuid.uuid4().hex)
