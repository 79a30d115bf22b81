"""UNION ALL by column name across frames with differing columns and types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _common_type(types: list[T.DataType]) -> T.DataType:
    kinds = {type(t) for t in types if not isinstance(t, T.NullType)}
    if not kinds:
        return T.StringType()
    if kinds == {T.DecimalType}:
        return _wide_decimal([t for t in types if isinstance(t, T.DecimalType)])
    if len(kinds) == 1:
        return next(t for t in types if not isinstance(t, T.NullType))
    if all(issubclass(k, _INTEGRAL) for k in kinds):
        return T.LongType()
    if all(issubclass(k, _INTEGRAL + _FRACTIONAL) for k in kinds):
        return T.DoubleType()
    return T.StringType()


def _wide_decimal(types: list[T.DecimalType]) -> T.DataType:
    """A decimal that keeps every digit of the given ones; text if none is wide enough."""
    scale = max(t.scale for t in types)
    precision = max(t.precision - t.scale for t in types) + scale
    return T.DecimalType(precision, scale) if precision <= 38 else T.StringType()


def _distinct_names(df: DataFrame) -> DataFrame:
    """Give a column whose name repeats an earlier one, in any case, the suffix ``_y`` (then ``_y_y``)."""
    names: list[str] = []
    for name in df.columns:
        while name.lower() in {n.lower() for n in names}:
            name += "_y"
        names.append(name)
    return df if names == df.columns else df.toDF(*names)


def union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates.

    Columns appear in first-seen order and spelling; names that differ only
    by case are one column, as Spark resolves names.  A column a frame lacks
    is NULL.  Within one frame, such a second column gets the suffix ``_y``.
    Integral with fractional widens to double, decimals keep all their digits,
    and any other type conflict becomes string.  An empty list is an error.
    """
    if not dfs:
        raise ValueError("union_by_name needs at least one DataFrame")
    dfs = [_distinct_names(df) for df in dfs]
    order: list[str] = []
    spelling: dict[str, str] = {}
    types: dict[str, list[T.DataType]] = {}
    for df in dfs:
        for f in df.schema.fields:
            k = f.name.lower()
            if k not in types:
                order.append(k)
                spelling[k] = f.name
                types[k] = []
            types[k].append(f.dataType)
    target = {k: _common_type(ts) for k, ts in types.items()}
    aligned = []
    for df in dfs:
        present = {c.lower(): c for c in df.columns}
        aligned.append(
            df.select(
                *[
                    (F.col(f"`{present[k]}`") if k in present else F.lit(None)).cast(target[k]).alias(spelling[k])
                    for k in order
                ]
            )
        )
    return reduce(lambda a, b: a.unionByName(b), aligned)
