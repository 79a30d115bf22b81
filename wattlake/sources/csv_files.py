"""CSV files on storage, each file with its own header row.

Spark's CSV reader applies one header to every file of a scan by position,
which silently swaps the columns of files whose headers are ordered
differently.  Here each file's header is discovered first (one distributed
pass that keeps only the first record of every file), files with the same
header are scanned together under that header, and the groups are stacked
by column name.  Records may span lines (quoted line breaks), so a file is
read by one task; many files are read in parallel.

Cells are read as text, missing tokens become NULL, a row longer than its
header fails the query, and a short row is padded with NULL.  Types can then
be inferred over all files together (``infer_column_types`` rules) or
imposed by a schema.
"""

from __future__ import annotations

import re
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.convert import convert_text
from wattlake.functions.text import MISSING_TOKENS, null_if_missing
from wattlake.operators.checks import fail_when
from wattlake.operators.profile import infer_column_types
from wattlake.operators.union import union_by_name
from wattlake.sources.csv_text import split_record

# Reader options shared by every scan: RFC-4180 quoting, records spanning
# lines, cells kept verbatim (no trimming), short rows padded with NULL.
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_record",
    "encoding": "UTF-8",
}
# Holds the raw text of a record that has more or fewer fields than the scan's schema.
_RECORD = "_record"


def file_name_of(path_col: F.Column) -> F.Column:
    """The decoded file name of a ``_metadata.file_path``-style URI ('+' kept literal)."""
    name = F.substring_index(path_col, "/", -1)
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))


def strip_extension(name: F.Column) -> F.Column:
    """The name without its final '.' and what follows."""
    return F.regexp_replace(name, r"\.[^.]*$", "")


def pandas_style_names(raw: list[str | None]) -> list[str]:
    """Header names: a blank at position i becomes 'Unnamed: i', repeats get '.1', '.2' in order."""
    named = [n if n not in (None, "") else f"Unnamed: {i}" for i, n in enumerate(raw)]
    out = []
    for i, n in enumerate(named):
        k = named[:i].count(n)
        out.append(n if k == 0 else f"{n}.{k}")
    return out


def literal_path(uri: str) -> str:
    """A scan path for a ``_metadata.file_path`` URI: percent-decoded, glob characters escaped."""
    decoded = urllib.parse.unquote(uri)
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", decoded)


def _reader(spark: SparkSession, header: bool, multi_line: bool = True, storage_options: dict | None = None):
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if storage_options:
        reader = reader.options(**storage_options)
    return reader.option("header", str(header).lower()).option("multiLine", str(multi_line).lower())


def first_records(spark: SparkSession, paths: list[str] | str, multi_line: bool = True, storage_options: dict | None = None) -> DataFrame:
    """The fields of each file's first record, of any width: ``path`` (a ``_metadata.file_path`` URI) and ``fields``.

    Every task keeps one record per file while it reads; nothing is sorted.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("first", _RECORD)])
    raw = _reader(spark, header=False, multi_line=multi_line, storage_options=storage_options).schema(schema).csv(paths)
    # Only the block at offset 0 holds a file's header; within it, rows keep read order.
    rows = raw.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "first", _RECORD)
    rows = rows.filter("start = 0").withColumn("at", F.monotonically_increasing_id())
    # Text alone is grouped by sorting all rows; with a collected set beside it, it is kept in a map of files.
    heads = rows.groupBy("path").agg(F.min_by(F.struct("first", _RECORD), "at").alias("head"), F.collect_set("start").alias("starts"))
    fields = F.when(F.col(f"head.{_RECORD}").isNull(), F.array("head.first")).otherwise(split_record(F.col(f"head.{_RECORD}")))
    return heads.filter(F.size("starts") > 0).select("path", fields.alias("fields"))


def discover_headers(
    spark: SparkSession, paths: list[str] | str, multi_line: bool = True, storage_options: dict | None = None
) -> dict[str, list[str]]:
    """Header names of every file, keyed by a scan path for the file.

    One distributed scan keeps the first record of each file, of any width;
    only those records reach the Spark driver.
    """
    heads = first_records(spark, paths, multi_line, storage_options)
    return {literal_path(r["path"]): pandas_style_names(r["fields"]) for r in heads.collect()}


def list_files(spark: SparkSession, paths: list[str] | str, storage_options: dict | None = None) -> list[str]:
    """Scan paths of the files under ``paths``; contents are not read."""
    reader = spark.read.format("binaryFile")
    if storage_options:
        reader = reader.options(**storage_options)
    return sorted(literal_path(r["path"]) for r in reader.load(paths).select("path").collect())


def _scan_group(
    spark: SparkSession,
    paths: list[str],
    names: list[str],
    source_col: str | None,
    multi_line: bool,
    storage_options: dict | None,
    check_names: bool = False,
) -> DataFrame:
    fields = names if check_names else [f"c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*fields, _RECORD]])
    reader = _reader(spark, header=True, multi_line=multi_line, storage_options=storage_options)
    df = reader.option("enforceSchema", str(not check_names).lower()).schema(schema).csv(paths)
    # Spark wants another column read beside the raw text, so a fitting row counts its first field if it has one.
    n_fields = F.when(F.col(_RECORD).isNotNull(), F.size(split_record(F.col(_RECORD)))).otherwise(F.col(f"`{fields[0]}`").isNotNull().cast("int"))
    df = fail_when(df, n_fields > len(names), F.concat(F.lit("CSV row longer than its header in "), F.col("_metadata.file_path")))
    cols = [null_if_missing(F.col(f"`{c}`")).alias(n) for c, n in zip(fields, names, strict=True) if n != source_col]
    if source_col:
        cols.append(strip_extension(file_name_of(F.col("_metadata.file_path"))).alias(source_col))
    return df.select(*cols)


def read_csv_text(
    spark: SparkSession,
    paths: list[str] | str,
    source_col: str | None = None,
    headers: dict[str, list[str]] | None = None,
    multi_line: bool = True,
    storage_options: dict | None = None,
    same_header: bool = False,
) -> DataFrame:
    """Read CSV files as text cells, each file under its own header, stacked by name.

    ``source_col`` adds the file name without its last extension.  Known
    ``headers`` (path -> names) skip the discovery pass.  With
    ``multi_line=False`` large files are split across tasks; use it only
    when no quoted field holds a line break.  ``storage_options`` are
    passed to the file system, e.g. ``{"fs.s3a.endpoint": "https://..."}``
    for an S3-compatible store.  ``same_header=True`` promises that every
    file has the same header: it is read from one file only and the data is
    scanned once, which suits large folders of uniform exports.  A file whose
    columns are named or ordered differently then fails the query.
    """
    check_names = False
    if headers is not None:
        found = headers
    elif same_header:
        files = list_files(spark, paths, storage_options)
        if not files:
            raise FileNotFoundError(f"no CSV file found at {paths}")
        found = discover_headers(spark, files[0], multi_line=multi_line, storage_options=storage_options)
        names = next(iter(found.values()), [])
        check_names = len({n.lower() for n in names}) == len(names) and not any(re.match(r"Unnamed: \d+\Z|.*\.\d+\Z", n) for n in names)
        if check_names:
            found = {f: names for f in files}
        else:  # Spark can't compare names that were made up for blank or repeated ones
            found = discover_headers(spark, paths, multi_line=multi_line, storage_options=storage_options)
            if any(other != names for other in found.values()):
                raise ValueError(f"the CSV files at {paths} don't have the same header")
    else:
        found = discover_headers(spark, paths, multi_line=multi_line, storage_options=storage_options)
    if not found:
        raise FileNotFoundError(f"no CSV file found at {paths}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, names in found.items():
        groups.setdefault(tuple(names), []).append(path)
    parts = [
        _scan_group(spark, sorted(ps), list(names), source_col, multi_line, storage_options, check_names) for names, ps in groups.items()
    ]
    return union_by_name(parts)


def infer_and_convert(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Give each text column but ``keep_text`` the type inferred from all of its cells (one aggregation pass)."""
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(df.drop(*keep_text)).collect()}
    cols = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        kind = kinds.get(name, "string")
        cols.append(c.alias(name) if name in keep_text else convert_text(c, kind).cast(kind).alias(name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    paths: list[str] | str,
    schema: dict[str, str] | None = None,
    infer_types: bool = True,
    source_col: str | None = None,
    multi_line: bool = True,
    storage_options: dict | None = None,
    same_header: bool = False,
) -> DataFrame:
    """Read headered CSV files like a dataframe library's reader, on Spark.

    With ``schema`` (name -> type) cells are converted by the strict text
    rules (missing or misfit cells become NULL); otherwise, with
    ``infer_types``, types are inferred over all files together.
    """
    text = read_csv_text(
        spark, paths, source_col=source_col, multi_line=multi_line, storage_options=storage_options, same_header=same_header
    )
    if schema is not None:
        return text.select(
            *[
                (convert_text(F.col(f"`{c}`"), schema[c]).cast(schema[c]) if c in schema else F.col(f"`{c}`")).alias(c)
                for c in text.columns
            ]
        )
    if infer_types:
        return infer_and_convert(text, keep_text=(source_col,) if source_col else ())
    return text


def with_source_name(df: DataFrame, name: str = "type") -> DataFrame:
    """Tag each row of a file-backed DataFrame with its file name minus the last extension.

    Works on a frame read by any file source (the tag comes from
    ``_metadata.file_path``, decoded, '+' kept); a column called ``name`` is
    replaced.  Apply it directly on the scan, before any union.
    """
    tag = strip_extension(file_name_of(F.col("_metadata.file_path")))
    return df.withColumn(name, tag)


def read_csv_folder(
    spark: SparkSession,
    pattern: str,
    source_col: str = "type",
    infer_types: bool = True,
    storage_options: dict | None = None,
    same_header: bool = False,
) -> DataFrame:
    """Read every CSV file matching ``pattern``, each with its own header, tagged with its file name.

    Files are stacked by column name (a column a file lacks is NULL) and the
    tag column holds the file name without its last extension, replacing a
    file column of that name.  No matching file is an error.
    """
    return read_csv(
        spark,
        pattern,
        infer_types=infer_types,
        source_col=source_col,
        storage_options=storage_options,
        same_header=same_header,
    )


__all__ = [
    "MISSING_TOKENS",
    "discover_headers",
    "infer_and_convert",
    "pandas_style_names",
    "read_csv",
    "read_csv_folder",
    "read_csv_text",
    "with_source_name",
]
