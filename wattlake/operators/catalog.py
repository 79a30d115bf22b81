"""Conditional assignment and catalog overrides of deployment attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.text import last_segment
from wattlake.operators.checks import fail_when
from wattlake.operators.joins import bounded_broadcast

CATALOG_KEY = "Model"
CATALOG_COLUMNS = ("Task", "HF_URL")


def set_where(df: DataFrame, cond: Column, values: dict[str, object]) -> DataFrame:
    """Set columns on the rows where ``cond`` is true; other rows keep their value.

    Names are matched as Spark matches them, so by default in any case.  A
    column that does not exist yet is created, NULL on non-matching rows.
    A NULL condition (e.g. a NULL key compared with ``==``) matches nothing.
    """
    cond = F.coalesce(cond, F.lit(False))
    updates = {}
    for name, value in values.items():
        new = value if isinstance(value, Column) else F.lit(value)
        own = _own_name(df, name)
        updates[own or name] = F.when(cond, new).otherwise(F.col(f"`{own}`") if own else F.lit(None))
    return df.withColumns(updates)


def _own_name(df: DataFrame, name: str) -> str | None:
    """The frame's column that Spark takes ``name`` for: the same name, in any case unless the session minds it."""
    exact = df.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
    return next((c for c in df.columns if c == name or (not exact and c.lower() == name.lower())), None)


def validate_catalog(catalog: DataFrame, key: str = CATALOG_KEY) -> DataFrame:
    """The catalog, failing the query if a key is NULL or occurs twice (byte-exact)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    checked = catalog.withColumn("_key_count", n)
    checked = fail_when(
        checked,
        F.col(key).isNull() | (F.col("_key_count") > 1),
        F.concat(F.lit(f"catalog key {key} is NULL or repeated: "), F.coalesce(F.col(key), F.lit("NULL"))),
    )
    return checked.drop("_key_count")


def catalog_with_keys(catalog: DataFrame, url_col: str = "HF_URL", key_name: str = "AIE_name") -> DataFrame:
    """Validated catalog with each entry's join key: the last segment of its URL."""
    return validate_catalog(catalog).withColumn(key_name, last_segment(url_col))


def apply_catalog(
    df: DataFrame,
    catalog: DataFrame,
    key: str = CATALOG_KEY,
    columns: tuple[str, ...] = CATALOG_COLUMNS,
) -> DataFrame:
    """Override ``columns`` from a keyed catalog where the row's key matches.

    Matching is byte-exact string equality; a NULL key matches nothing.  On a
    match each column takes the catalog value unless that value is NULL.  A
    NULL or repeated catalog key fails the query, so the row count never
    changes.  The catalog is validated, counted and broadcast, so the large
    side is never shuffled.
    """
    cat = validate_catalog(catalog.select(key, *columns), key)
    renamed = {c: f"_cat_{c}" for c in columns}
    cat = cat.withColumnsRenamed({key: "_cat_key", **renamed})
    cat = bounded_broadcast(cat)
    joined = df.join(cat, df[key] == cat["_cat_key"], "left")
    updates, added = {}, []
    for c in columns:
        own = _own_name(df, c)
        updates[own or c] = F.coalesce(F.col(renamed[c]), F.col(f"`{own}`") if own else F.lit(None).cast("string"))
        added += [] if own else [c]
    return joined.withColumns(updates).select(*[f"`{c}`" for c in [*df.columns, *added]])
