"""Joins: name-clash suffixes, null-safe keys and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType

from wattlake.sources.tables import materialize

# Largest side, in rows and in bytes of its values, that the library
# broadcasts after measuring it.
DEFAULT_BROADCAST_ROWS = 250_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def _value_bytes(df: DataFrame) -> Column:
    """Bytes of one row's values: strings and binaries as stored, other types as their text."""
    parts = []
    for f in df.schema.fields:
        c = F.col(_quote(f.name))
        if not isinstance(f.dataType, (StringType, BinaryType)):
            c = c.cast("string")
        parts.append(F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint"))
    return sum(parts[1:], parts[0]) if parts else F.lit(0).cast("bigint")


def broadcast_fits(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows whose values take at most ``max_bytes``.

    Every task counts its own rows, so a side of any size is measured in parallel.
    """
    n, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_value_bytes(df)), F.lit(0))).first()
    return n <= max_rows and size <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when ``broadcast_fits`` proves it small in rows and in bytes.

    Beyond the bounds the frame is returned as is and the planner picks a
    shuffled join (with AQE's skew handling), so a side that grows with the
    data never floods the executors.
    """
    return F.broadcast(df) if broadcast_fits(df, max_rows, max_bytes) else df


def clash_renames(left_cols: list[str], right_cols: list[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Rename maps for a join output that keeps both sides' columns.

    A right name equal to a left name gets ``_y`` and the left one ``_x``; a
    right name differing from a left name only by case gets ``_y`` alone (so
    ``model`` becomes ``model_y`` beside ``Model``).  Raises when a renamed
    column would clash again.
    """
    left_exact = set(left_cols)
    left_lower = {c.lower() for c in left_cols}
    lmap: dict[str, str] = {}
    rmap: dict[str, str] = {}
    for c in right_cols:
        if c in left_exact:
            lmap[c] = c + "_x"
            rmap[c] = c + "_y"
        elif c.lower() in left_lower:
            rmap[c] = c + "_y"
    final_left = [lmap.get(c, c) for c in left_cols]
    final_right = [rmap.get(c, c) for c in right_cols]
    seen: set[str] = set()
    for c in final_left + final_right:
        if c.lower() in seen:
            raise ValueError(f"join output would hold the column name {c!r} twice")
        seen.add(c.lower())
    return lmap, rmap


def _rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping) if mapping else df


def left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool = True,
) -> DataFrame:
    """Left outer equi-join keeping every left row and both keys.

    Clashing names are suffixed by ``clash_renames``.  With ``null_safe`` a
    NULL key joins every NULL key of the other side (``<=>``), which still
    plans as a hash or sort-merge join; otherwise NULL matches nothing.
    Matches multiply rows: summing a left measure after the join can count it
    more than once.  The caller decides the join strategy, e.g. by passing a
    ``bounded_broadcast`` right side, or uses ``skew_safe_left_join``.
    """
    return _left_join(left, right, left_on, right_on, null_safe, None)


def _left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool,
    salt: str | None,
) -> DataFrame:
    lcols = [c for c in left.columns if c != salt]
    rcols = [c for c in right.columns if c != salt]
    lmap, rmap = clash_renames(lcols, rcols)
    l2 = _rename(left, lmap).alias("_l")
    r2 = _rename(right, rmap).alias("_r")
    lkey = F.col("_l." + _quote(lmap.get(left_on, left_on)))
    rkey = F.col("_r." + _quote(rmap.get(right_on, right_on)))
    cond: Column = lkey.eqNullSafe(rkey) if null_safe else (lkey == rkey)
    if salt is not None:
        cond = cond & (F.col("_l." + _quote(salt)) == F.col("_r." + _quote(salt)))
    out_cols = [F.col("_l." + _quote(lmap.get(c, c))) for c in lcols] + [
        F.col("_r." + _quote(rmap.get(c, c))) for c in rcols
    ]
    return l2.join(r2, cond, "left").select(*out_cols)


# Left rows per join task that a key may hold before the salted join splits it.
DEFAULT_ROWS_PER_TASK = 2_000_000

_SALT = "__salt"
_HOT_KEY = "__hot_key"
_N_SALTS = "__n_salts"


def hot_keys(df: DataFrame, key: str, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Keys of ``df`` (NULL included) holding more than ``rows_per_task`` rows, with their salt count.

    One aggregation, combined map-side, so each task sends one count per
    key.  A key gets ``ceil(rows / rows_per_task)`` salts; at most
    ``rows(df) / rows_per_task`` keys are hot.
    """
    counts = df.groupBy(F.col(_quote(key)).alias(_HOT_KEY)).agg(F.count(F.lit(1)).alias("__n"))
    return counts.where(F.col("__n") > rows_per_task).select(
        _HOT_KEY, F.ceil(F.col("__n") / F.lit(rows_per_task)).cast("int").alias(_N_SALTS)
    )


def _hashable(df: DataFrame) -> list[Column]:
    """Columns Spark can hash (map columns cannot be); rows equal on these may share a salt."""
    return [F.col(_quote(f.name)) for f in df.schema.fields if not isinstance(f.dataType, MapType)]


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool = True,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
) -> DataFrame:
    """``left_join`` as a shuffled join that spreads each hot left key over several tasks.

    A left key holding more than ``rows_per_task`` rows (a NULL key too) gets
    ``n`` salts: each of its left rows takes salt ``hash(row) mod n`` and each
    right row of that key is copied once per salt, so no join task meets
    more than about ``rows_per_task`` left rows of one key.  Other keys keep
    salt 0 and are not copied.  The salt is a hash of the row's values, not
    a random number, so a recomputed task after an executor loss sends every
    row to the same place again.  The result equals ``left_join``'s.
    """
    # Counted once and kept in the shared checkpoint folder: the size check and
    # both sides' broadcasts read the stored keys instead of re-aggregating left.
    hot = bounded_broadcast(materialize(hot_keys(left, left_on, rows_per_task)))
    n_salts = F.coalesce(F.col(_N_SALTS), F.lit(1))
    lsalted = (
        left.join(hot, F.col(_quote(left_on)).eqNullSafe(F.col(_HOT_KEY)), "left")
        .withColumn(_SALT, F.pmod(F.xxhash64(*_hashable(left)), n_salts).cast("int"))
        .select(*[F.col(_quote(c)) for c in left.columns], _SALT)
    )
    rsalted = (
        right.join(hot, F.col(_quote(right_on)).eqNullSafe(F.col(_HOT_KEY)), "left")
        .withColumn(_SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .select(*[F.col(_quote(c)) for c in right.columns], _SALT)
    )
    return _left_join(lsalted, rsalted, left_on, right_on, null_safe, _SALT)


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    null_safe: bool = True,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``left_join`` that broadcasts a right side proven small, else salts hot left keys.

    Broadcasting never moves the left rows, so a key holding a third of
    them costs nothing extra.  A right side over ``max_broadcast_rows``
    goes through ``salted_left_join`` instead of one task per hot key, and so
    does one whose values exceed ``max_broadcast_bytes``.
    """
    if broadcast_fits(right, max_broadcast_rows, max_broadcast_bytes):
        return left_join(left, F.broadcast(right), left_on, right_on, null_safe)
    return salted_left_join(left, right, left_on, right_on, null_safe, rows_per_task)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
