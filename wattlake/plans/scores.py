"""Jobs over the downloaded energy-score files.

``score_files`` holds one row per file found in the download folders
(folder, file_name, body).  The same jobs run on a real folder through
``read_file_bodies``, which yields rows of that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.dates import month_label
from wattlake.functions.numbers import to_double, to_long
from wattlake.functions.text import count_char, split_first
from wattlake.operators.checks import fail_when
from wattlake.plans import DEFAULT_AS_OF, DEFAULT_SCORE_FOLDER
from wattlake.sources.csv_text import (
    cell,
    csv_cells,
    csv_headers,
    csv_row_checks,
    csv_rows,
    fail_on_long_rows,
    parse_csv_text,
)
from wattlake.sources.score_folder import (
    folder_files,
    folder_month,
    is_monthly_folder,
    is_selected_file,
    monthly_folder_files,
    require_files,
    source_tag,
)
from wattlake.sources.tables import read_table

SCORE_FILES = "score_files"
FILE_KEYS = ["file_id", "folder", "file_name"]
# Columns of a stacked score table, in order; the score file's own columns follow.
STACKED_COLUMNS = [
    "file_id",
    "row_no",
    "type",
    "model",
    "Company",
    "model_name",
    "total_gpu_energy_wh",
    "energy_score",
]
_TYPED = {"type", "model", "total_gpu_energy_wh", "energy_score"}


def score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_FILES)


def pass_through_names(parsed: DataFrame) -> list[str]:
    """Distinct header names of parsed files, in first-seen (file_id, position) order.

    Only header names reach the Spark driver: a small, data-independent list.
    Names that the stacked table derives itself are left out, and names that
    differ only by case are one column (first-seen spelling), as Spark
    resolves names.
    """
    heads = csv_headers(parsed, ["file_id"])
    firsts = heads.groupBy("column_name").agg(F.min(F.struct("file_id", "position")).alias("first"))
    names = [r["column_name"] for r in firsts.orderBy("first").collect()]
    fixed = {c.lower() for c in STACKED_COLUMNS}
    out: list[str] = []
    seen: set[str] = set()
    for n in names:
        if n in _TYPED or n.lower() in fixed or n.lower() in seen:
            continue
        seen.add(n.lower())
        out.append(n)
    return out


def stack_scores(selected: DataFrame, pass_through: bool = False) -> DataFrame:
    """Stack score files by column name, one row per data row.

    Each file is parsed with its own header; a column a file lacks is NULL
    and repeated rows stay.  Adds type (file name without its last
    extension, replacing any file column named type), Company and
    model_name (``model`` split at its first '/'), total_gpu_energy_wh as a
    decimal number and energy_score as a whole number (NULL when missing or
    not such a number).  With ``pass_through`` the files' other columns
    follow as text.  A row longer than its header, or a model with more
    than one '/', fails the query.
    """
    keys = [c for c in FILE_KEYS if c in selected.columns]
    parsed = parse_csv_text(selected)
    extra = pass_through_names(parsed) if pass_through else []
    rows = fail_on_long_rows(csv_rows(parsed, keys))
    model = cell("model")
    company, name = split_first(model)
    rows = fail_when(
        rows,
        count_char(model, "/") > 1,
        F.concat(F.lit("score model has more than one '/': "), model),
    )
    out = rows.select(
        *[c for c in keys if c != "file_id"],
        F.col("file_id"),
        F.col("row_no"),
        source_tag(F.col("file_name")).alias("type"),
        model.alias("model"),
        company.alias("Company"),
        name.alias("model_name"),
        to_double(cell("total_gpu_energy_wh")).alias("total_gpu_energy_wh"),
        to_long(cell("energy_score")).alias("energy_score"),
        *[cell(n, ignore_case=True).alias(n) for n in extra],
    )
    return out


def score_folder_listing(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """The CSV files a scan of ``folder`` takes; no such file is an error."""
    selected = folder_files(score_files(spark, data_dir), folder).select("file_id", "file_name")
    return require_files(selected, f"folder {folder!r}")


def score_source_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each selected file of every monthly folder with its task type."""
    files = monthly_folder_files(score_files(spark, data_dir))
    return files.select("file_id", "folder", "file_name", source_tag(F.col("file_name")).alias("type"))


def _monthly_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_text(monthly_folder_files(score_files(spark, data_dir)))


def score_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header columns of every selected file, named as the stacked table names them."""
    return csv_headers(_monthly_parsed(spark, data_dir), ["file_id"])


def score_file_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selected file's CSV text as cells; a row longer than its header fails the job."""
    rows = fail_on_long_rows(csv_rows(_monthly_parsed(spark, data_dir), ["file_id"]))
    return csv_cells(rows, ["file_id"])


def score_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected file: header width, row counts by shape, and whether it can be stacked."""
    return csv_row_checks(_monthly_parsed(spark, data_dir), FILE_KEYS)


def stacked_scores(spark: SparkSession, data_dir: str, folder: str = DEFAULT_SCORE_FOLDER) -> DataFrame:
    """One monthly folder's score files stacked by column name, tagged and split."""
    selected = require_files(folder_files(score_files(spark, data_dir), folder), f"folder {folder!r}")
    return stack_scores(selected).select(*STACKED_COLUMNS)


def score_model_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score record's company/name identifier split, across all monthly folders."""
    stacked = stack_scores(monthly_folder_files(score_files(spark, data_dir)))
    return stacked.select("file_id", "row_no", "model", "Company", "model_name")


def score_snapshots_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score files of every monthly folder stacked into one table, tagged with their folder."""
    stacked = stack_scores(monthly_folder_files(score_files(spark, data_dir)))
    return stacked.select("folder", *STACKED_COLUMNS)


def score_folder_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether a monthly score folder exists for the month of ``as_of``, and the latest one."""
    files = score_files(spark, data_dir)
    counting = files.filter(is_monthly_folder(F.col("folder")) & is_selected_file(F.col("folder"), F.col("file_name")))
    months = counting.select("folder", folder_month(F.col("folder")).alias("month"))
    latest = F.max(F.struct("month", "folder"))
    out = months.agg(
        latest.alias("_latest"),
        F.coalesce(F.bool_or(F.col("month") == month_label(as_of)), F.lit(False)).alias("has_as_of_folder"),
    )
    return out.select(
        F.col("_latest.folder").alias("latest_folder"),
        F.col("_latest.month").alias("latest_month"),
        "has_as_of_folder",
    )


def _files_of_both(spark: SparkSession, data_dir: str, old_folder: str, new_folder: str) -> DataFrame:
    """The score files of two folders, each of which must hold some."""
    files = score_files(spark, data_dir)
    for folder in (old_folder, new_folder):
        require_files(folder_files(files, folder), f"folder {folder!r}")
    return files.filter(F.col("folder").isin(old_folder, new_folder) & is_selected_file(F.col("folder"), F.col("file_name")))


def score_revisions(stacked: DataFrame, old_folder: str, new_folder: str) -> DataFrame:
    """Models of stacked scores whose energy for a task differs between two folders, with all old and new values.

    Values are listed in ascending order, repeats included and NULLs first.
    Models that only one folder holds are left out.
    """

    def values(folder: str) -> Column:
        # A NULL energy is a value too, and would be dropped from a list outside a struct.
        return F.sort_array(F.collect_list(F.when(F.col("folder") == folder, F.struct("total_gpu_energy_wh"))))

    both = stacked.groupBy("model", "type").agg(values(old_folder).alias("old"), values(new_folder).alias("new"))
    changed = both.filter((F.size("old") > 0) & (F.size("new") > 0) & (F.col("old") != F.col("new")))
    return changed.select("model", "type", F.col("old.total_gpu_energy_wh").alias("old_energy_wh"), F.col("new.total_gpu_energy_wh").alias("new_energy_wh"))


def score_revisions_between_folders(
    spark: SparkSession, data_dir: str, old_folder: str = "energy_score_data_01_26", new_folder: str = DEFAULT_SCORE_FOLDER
) -> DataFrame:
    """Models whose published energy for a task changed between two downloads, as ``score_revisions`` lists them."""
    return score_revisions(stack_scores(_files_of_both(spark, data_dir, old_folder, new_folder)), old_folder, new_folder)


def score_snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    old_folder: str = "energy_score_data_01_26",
    new_folder: str = DEFAULT_SCORE_FOLDER,
) -> DataFrame:
    """What changed between two monthly score downloads, per task type and model.

    One row per (type, model) present in either folder, NULL model as a
    value of its own: record counts and the least and greatest
    total_gpu_energy_wh in each folder, and status 'added' (only in the new
    folder), 'removed' (only in the old one), 'changed' (the records differ in
    any column or in number) or 'unchanged'.  The records' order doesn't
    matter.  One grouped pass over both folders' stacked rows, combined map
    side, so no join of the two snapshots.
    """
    stacked = stack_scores(_files_of_both(spark, data_dir, old_folder, new_folder), pass_through=True)
    record = F.to_json(F.struct(*[F.col(f"`{c}`") for c in stacked.columns if c not in (*FILE_KEYS, "row_no")]))
    # Hashes are summed as decimals, so that repeated records count and order doesn't.
    stacked = stacked.withColumn("_hash", F.xxhash64(record).cast("decimal(20,0)"))
    is_old, is_new = F.col("folder") == old_folder, F.col("folder") == new_folder
    energy = F.col("total_gpu_energy_wh")
    per = stacked.groupBy("type", "model").agg(
        F.count_if(is_old).alias("n_old"),
        F.count_if(is_new).alias("n_new"),
        F.min(F.when(is_old, energy)).alias("old_min_wh"),
        F.max(F.when(is_old, energy)).alias("old_max_wh"),
        F.min(F.when(is_new, energy)).alias("new_min_wh"),
        F.max(F.when(is_new, energy)).alias("new_max_wh"),
        F.sum(F.when(is_old, F.col("_hash"))).alias("old_hash"),
        F.sum(F.when(is_new, F.col("_hash"))).alias("new_hash"),
    )
    same = (F.col("n_old") == F.col("n_new")) & F.col("old_hash").eqNullSafe(F.col("new_hash"))
    status = (
        F.when(F.col("n_old") == 0, F.lit("added"))
        .when(F.col("n_new") == 0, F.lit("removed"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per.select(
        "type",
        "model",
        F.col("n_old").cast("bigint"),
        F.col("n_new").cast("bigint"),
        "old_min_wh",
        "old_max_wh",
        "new_min_wh",
        "new_max_wh",
        status.alias("status"),
    )
