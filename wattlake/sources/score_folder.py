"""Monthly energy-score folders: file selection, task tags and folder months.

Score files are downloaded into folders named ``energy_score_data_MM_YY``,
one CSV per task, each with its own header.  A scan of a folder takes the
files directly in it (not in subfolders) whose name ends in ``.csv`` in that
exact case and does not start with a dot (lock files, hidden copies).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder names of monthly downloads: energy_score_data_MM_YY, MM 01-12, YY the year 20YY.
MONTHLY_FOLDER_PATTERN = r"^energy_score_data_(0[1-9]|1[0-2])_([0-9]{2})\z"


def is_selected_file(folder: Column, file_name: Column, wanted_folder: Column | None = None) -> Column:
    """Whether a scan takes the file: '.csv' in exact case, no leading dot, optionally in ``wanted_folder``."""
    ok = file_name.endswith(".csv") & ~file_name.startswith(".")
    if wanted_folder is not None:
        ok = ok & (folder == wanted_folder)
    return ok


def is_monthly_folder(folder: Column) -> Column:
    """Whether the folder name is exactly energy_score_data_MM_YY."""
    return folder.rlike(MONTHLY_FOLDER_PATTERN)


def folder_month(folder: Column) -> Column:
    """'yyyy-MM' of a monthly folder name; NULL for other names."""
    mm = F.regexp_extract(folder, MONTHLY_FOLDER_PATTERN, 1)
    yy = F.regexp_extract(folder, MONTHLY_FOLDER_PATTERN, 2)
    return F.when(is_monthly_folder(folder), F.concat(F.lit("20"), yy, F.lit("-"), mm))


def source_tag(file_name: Column) -> Column:
    """The file name without its final '.' and what follows; no decoding or case change."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def folder_files(files: DataFrame, folder: str) -> DataFrame:
    """The files a scan of ``folder`` takes (folder compared byte for byte)."""
    return files.filter(is_selected_file(F.col("folder"), F.col("file_name"), F.lit(folder)))


def monthly_folder_files(files: DataFrame) -> DataFrame:
    """The files a scan takes in every folder named exactly energy_score_data_MM_YY."""
    return files.filter(is_monthly_folder(F.col("folder")) & is_selected_file(F.col("folder"), F.col("file_name")))


def require_files(selected: DataFrame, what: str) -> DataFrame:
    """``selected``, or an error when it holds no file (a folder without CSVs is a mistake)."""
    if selected.limit(1).count() == 0:
        raise FileNotFoundError(f"no CSV file matches {what}")
    return selected


def read_file_bodies(spark: SparkSession, folder_path: str, pattern: str = "*.csv") -> DataFrame:
    """Read the files directly in ``folder_path`` as (folder, file_name, body) rows.

    Uses Spark's ``binaryFile`` source, so each file is one row read by one
    task and a folder of many small files is listed and read in parallel.
    The folder column is the folder's own name, as monthly folders are named.
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder_path)
    path = F.col("path")
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    parent = F.regexp_extract(path, r"([^/]*)/[^/]*$", 1)
    return raw.select(
        F.url_decode(F.replace(parent, F.lit("+"), F.lit("%2B"))).alias("folder"),
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.decode(F.col("content"), "UTF-8").alias("body"),
    )
