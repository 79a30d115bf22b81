"""Table profiles: shape, inferred column types and approximate distinct counts.

Each profile is one aggregation pass over the table (partial aggregates per
partition, one tiny exchange) followed by an explode of a literal column list,
so its cost is a single scan however wide or long the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.numbers import is_boolean_text, is_double_text, is_long_text
from wattlake.functions.text import is_missing

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: position (from 0), column_name, n_rows, n_columns.

    Values are neither typed nor checked; a table without rows still lists
    its columns with ``n_rows`` 0.
    """
    cols = df.columns
    names = F.array(*[F.lit(c) for c in cols]) if cols else F.array().cast("array<string>")
    counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(
        F.posexplode(names).alias("position", "column_name"),
        F.col("n_rows"),
        F.lit(len(cols)).cast("int").alias("n_columns"),
    ).select(F.col("position").cast("int"), "column_name", "n_rows", "n_columns")


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


# What a cell can be, as bits: a column's cells together show which kinds occur.
_LONG, _DOUBLE, _BOOLEAN, _TEXT = 1, 2, 4, 8


def _kind(c: Column) -> Column:
    """The narrowest kind that fits the cell, 0 for a missing one; text that is no number is matched with one pattern only."""
    word = F.when(is_boolean_text(c), _BOOLEAN).otherwise(_TEXT)
    return F.when(is_missing(c), 0).when(~is_double_text(c), word).when(is_long_text(c), _LONG).otherwise(_DOUBLE)


def infer_column_types(df: DataFrame) -> DataFrame:
    """Infer each text column's type from all of its cells, in one pass.

    A cell is missing when NULL or a missing token.  Over the non-missing
    cells a column is 'bigint' if all are whole numbers within 64 bits, else
    'double' if all are decimal numbers, else 'boolean' if all are True/False
    spellings, else 'string'; a column without a non-missing cell is
    'string'.  A column stored with a non-text type keeps that type.
    Output: position, column_name, inferred_type, n_missing.
    """
    aggs = []
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if _is_text(f.dataType):
            aggs += [F.count_if(is_missing(c)).alias(f"m{i}"), F.bit_or(_kind(c)).alias(f"k{i}")]
        else:
            aggs.append(F.count_if(c.isNull()).alias(f"m{i}"))
    if not fields:
        return df.sparkSession.createDataFrame([], "position int, column_name string, inferred_type string, n_missing bigint")
    counted = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        if _is_text(f.dataType):
            found = F.col(f"k{i}")
            kind = (
                F.when(found == _LONG, F.lit("bigint"))
                .when(found.isin(_DOUBLE, _LONG | _DOUBLE), F.lit("double"))
                .when(found == _BOOLEAN, F.lit("boolean"))
                .otherwise(F.lit("string"))
            )
        else:
            kind = F.lit(f.dataType.simpleString())
        rows.append(
            F.struct(
                F.lit(i).cast("int").alias("position"),
                F.lit(f.name).alias("column_name"),
                kind.alias("inferred_type"),
                F.col(f"m{i}").cast("bigint").alias("n_missing"),
            )
        )
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def approx_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: n_rows, n_missing (exact) and n_distinct_approx.

    Distinct values are the non-missing cells compared as exact text,
    counted with a DataSketches HLL sketch of 2^``lg_config_k`` buckets
    (relative standard error about 0.8% at 14).  Each task keeps one small
    sketch per column and the sketches are merged after one tiny exchange,
    so the cost is a single scan at any scale, with no shuffle of values.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = is_missing(c) if _is_text(f.dataType) else c.isNull()
        value = F.when(~missing, c.cast("string"))
        aggs += [F.count_if(missing).alias(f"m{i}"), F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).alias(f"a{i}")]
    counted = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"m{i}").cast("bigint").alias("n_missing"),
            F.col(f"a{i}").cast("double").alias("n_distinct_approx"),
        )
        for i, f in enumerate(fields)
    ]
    return counted.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
