"""CSV files whose whole text sits in a column, one row per file.

This is the shape Spark gives a folder of small files read with the
``binaryFile`` source (path, content) and the shape of a table of
downloaded files.  Each file carries its own header row, so the files of a
folder can have different columns in different orders; parsing each body
row-locally lets one scan read every file with its own header, with no
shuffle and no per-header pass.

CSV rules (those of the common pandas reader): a leading U+FEFF is dropped;
records end at LF or CRLF, and a lone CR is text; commas separate fields; a double-quoted field
may hold commas, line breaks and doubled quotes; empty lines are skipped.
The first record is the header: a blank name at position i becomes
``Unnamed: i`` and a repeated name gets ``.1``, ``.2`` in order.  A data
field equal to a missing token becomes NULL; other text is kept verbatim.

The parse is expressed with Spark's regular-expression and higher-order
array functions: a record pattern splits the text into records (quoted
line breaks stay inside their record), a field pattern splits each record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import MISSING_TOKENS
from wattlake.operators.checks import fail_when

# One CSV field: a quoted field (runs of non-quotes or doubled quotes; any
# stray text after the closing quote stays with it), an unquoted field, or
# nothing.  Possessive quantifiers keep the Java regex engine from deep
# backtracking on long quoted fields.
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"' + _PLAIN + '|(?!")' + _PLAIN + "|)"
# One record: fields separated by commas, ended by a line break or the end of the text.
RECORD_PATTERN = r"(?:" + FIELD_PATTERN + r",)*+" + FIELD_PATTERN + r"(?:\r\n|\n|\z)"
_RECORD_END = r"\r?\n\z"
_BOM = "^\ufeff"


def unquote(f: Column) -> Column:
    """Field text without its surrounding quotes, doubled quotes made single."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(f)


def _split_fields(record: Column) -> Column:
    # A leading comma lets every field be matched as ',field', so the
    # pattern never yields a spurious empty field at the end.
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit("," + "(" + FIELD_PATTERN + ")"), 1)


def split_record(record: Column) -> Column:
    """The unquoted fields of one record's raw text, as many as it has."""
    text = F.regexp_replace(F.regexp_replace(record, _BOM, ""), _RECORD_END, "")
    return F.transform(_split_fields(text), unquote)


def _header_names(raw: Column) -> Column:
    named = F.transform(
        raw,
        lambda f, i: F.when(unquote(f) == "", F.concat(F.lit("Unnamed: "), i.cast("string"))).otherwise(unquote(f)),
    )

    def dedup(name: Column, i: Column) -> Column:
        earlier = F.size(F.filter(named, lambda other, j: (j < i) & (other == name)))
        return F.when(earlier > 0, F.concat(name, F.lit("."), earlier.cast("string"))).otherwise(name)

    return F.transform(named, dedup)


def _cell_value(f: Column) -> Column:
    v = unquote(f)
    return F.when(~v.isin(*MISSING_TOKENS), v)


def parse_csv_text(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each row's CSV text; one row per file.

    Adds ``header`` (array of names after renaming), ``n_columns`` and
    ``rows`` (array of data rows, each an array of cell values, missing
    tokens as NULL, short rows left short) and drops ``body_col``.  Text
    that the record pattern cannot cover whole (an unclosed quote) fails
    the query rather than losing data silently.
    """
    text = F.regexp_replace(F.col(body_col), _BOM, "")
    staged = files.withColumn("_text", text).withColumn(
        "_records", F.regexp_extract_all(F.col("_text"), F.lit(RECORD_PATTERN), 0)
    )
    covered = F.aggregate("_records", F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r))
    staged = fail_when(
        staged,
        covered != F.length("_text"),
        F.lit("CSV text has an unclosed quote or a stray quote character"),
    )
    lines = F.filter(F.transform("_records", lambda r: F.regexp_replace(r, _RECORD_END, "")), lambda r: r != "")
    staged = staged.withColumn("_fields", F.transform(lines, _split_fields))
    header = _header_names(F.try_element_at(F.col("_fields"), F.lit(1)))
    rows = F.transform(F.filter("_fields", lambda r, i: i > 0), lambda r: F.transform(r, _cell_value))
    out = staged.withColumn("header", F.when(F.size("_fields") > 0, header).otherwise(F.array().cast("array<string>")))
    out = out.withColumn("n_columns", F.size("header")).withColumn("rows", rows)
    return out.drop(body_col, "_text", "_records", "_fields")


def csv_headers(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per file and header position: keys, position (from 0), column_name."""
    return parsed.select(*keys, F.posexplode("header").alias("position", "column_name")).withColumn(
        "position", F.col("position").cast("int")
    )


def csv_rows(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data row: keys, header, n_columns, row_no (from 1), fields, n_fields."""
    # The outer form keeps Spark from inferring a filter on the parsed array
    # below the generator, which would parse every body a second time; the
    # placeholder row of a file without data rows is dropped right after.
    exploded = parsed.select(*keys, "header", "n_columns", F.posexplode_outer("rows").alias("_pos", "fields"))
    exploded = exploded.filter(F.col("_pos").isNotNull())
    return exploded.select(
        *keys,
        "header",
        "n_columns",
        (F.col("_pos") + 1).cast("bigint").alias("row_no"),
        "fields",
        F.size("fields").alias("n_fields"),
    )


def fail_on_long_rows(rows: DataFrame) -> DataFrame:
    """Fail the query when a data row has more fields than its header."""
    return fail_when(
        rows,
        F.col("n_fields") > F.col("n_columns"),
        F.concat(F.lit("CSV row "), F.col("row_no").cast("string"), F.lit(" is longer than its header")),
    )


def csv_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per data row and header position: keys, row_no, position, column_name, value.

    A short row gives NULL for its missing fields.
    """
    cells = rows.select(*keys, "row_no", "fields", F.posexplode("header").alias("position", "column_name"))
    return cells.select(
        *keys,
        "row_no",
        F.col("position").cast("int").alias("position"),
        "column_name",
        F.try_element_at("fields", F.col("position") + 1).alias("value"),
    )


def cell(name: str, ignore_case: bool = False) -> Column:
    """The value of header column ``name`` in a row of ``csv_rows``; NULL when absent or short."""
    if ignore_case:
        pos = F.array_position(F.transform("header", F.lower), F.lit(name.lower()))
    else:
        pos = F.array_position("header", F.lit(name))
    return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))


def csv_row_checks(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Per file: n_columns, n_rows, n_short_rows, n_long_rows, readable (no long row)."""
    sizes = F.transform("rows", lambda r: F.size(r))
    out = parsed.select(
        *keys,
        F.col("n_columns").cast("int").alias("n_columns"),
        F.size("rows").cast("bigint").alias("n_rows"),
        F.size(F.filter(sizes, lambda s: s < F.col("n_columns"))).cast("bigint").alias("n_short_rows"),
        F.size(F.filter(sizes, lambda s: s > F.col("n_columns"))).cast("bigint").alias("n_long_rows"),
    )
    return out.withColumn("readable", F.col("n_long_rows") == 0)
