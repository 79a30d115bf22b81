"""Gaps and unusual values in the hourly readings of GPU nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wattlake.operators.gather import gather
from wattlake.plans.energy import energy, energy_rows_with_schema

# Times without a zone are counted from here, before any reading, so that every count is positive.
_START = "1600-01-01 00:00:00"
_DAY = 86_400 * 1_000_000


def _since_start(unit: str, ts: str) -> Column:
    return F.timestamp_diff(unit, F.lit(_START).cast("timestamp_ntz"), F.col(ts))


def _hour(number: Column) -> Column:
    return F.timestamp_add("HOUR", number, F.lit(_START).cast("timestamp_ntz"))


def meter_outages_by_node(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of hours without a reading, per site and node.

    They are looked for from a node's first reading to the latest hour that any
    node has a reading for.  ``resumed_at`` is NULL for a node that never came back.
    """
    readings = energy_rows_with_schema(spark, data_dir).filter("node is not null and ts is not null")
    hours = readings.select("site", "node", _since_start("HOUR", "ts").alias("hour")).distinct()
    latest = hours.agg(F.max("hour")).first()[0]
    following = F.lead("hour").over(Window.partitionBy("site", "node").orderBy("hour"))
    missing = F.coalesce(F.col("next"), F.lit(latest).cast("bigint") + 1) - F.col("hour") - 1
    gaps = hours.withColumn("next", following).withColumn("missing_hours", missing).filter("missing_hours > 0")
    return gaps.select("site", "node", _hour(F.col("hour") + 1).alias("stopped_at"), _hour(F.col("next")).alias("resumed_at"), F.col("missing_hours").cast("bigint"))


def _before(readings: DataFrame, span: int, n_rows: int) -> DataFrame:
    """Adds the number, sum and variance sum (``_n``, ``_sum``, ``_squares``) of each reading's earlier readings, at most ``span`` before it.

    Time is cut into blocks of ``span``.  The earlier readings are then the first ones
    of the reading's own block and the last ones of the block before, so both are
    running totals, and the work doesn't grow with the readings in a ``span``.  For this every
    reading is also listed in the next block, moved on by ``span``, as an old one.
    """
    own = F.col("_at") - F.pmod(F.col("_at"), F.lit(span))
    nothing = F.lit(None).cast("double")
    places = F.array(
        F.struct(own.alias("_block"), F.col("_at").alias("_at"), F.col("energy_kwh").alias("energy_kwh"), nothing.alias("_old")),
        F.struct((own + span).alias("_block"), (F.col("_at") + span).alias("_at"), nothing.alias("energy_kwh"), F.col("energy_kwh").alias("_old")),
    )
    placed = gather(readings.select("reading_id", "site", "node", F.explode(places).alias("p")).select("reading_id", "site", "node", "p.*"), "site", "node", "_block", n_rows=2 * n_rows)
    block = Window.partitionBy("site", "node", "_block")

    def totals(value: str, frame: WindowSpec) -> dict[str, Column]:
        return {f"{value}_n": F.count(value).over(frame), f"{value}_sum": F.sum(value).over(frame), f"{value}_var": F.var_pop(value).over(frame)}

    last = placed.withColumns(totals("_old", block.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))).filter("energy_kwh is not null")
    both = last.withColumns(totals("energy_kwh", block.orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)))
    (n, total, var), (old_n, old_total, old_var) = ([F.coalesce(f"{value}_{what}", F.lit(0)) for what in ("n", "sum", "var")] for value in ("energy_kwh", "_old"))
    # Both parts have squares about their own means; the distance of the means adds the rest.
    apart = F.when((n > 0) & (old_n > 0), (total / n - old_total / old_n) ** 2 * n * old_n / (n + old_n)).otherwise(0.0)
    return both.select("reading_id", "energy_kwh", (n + old_n).alias("_n"), (total + old_total).alias("_sum"), (var * n + old_var * old_n + apart).alias("_squares"))


def energy_reading_outliers(spark: SparkSession, data_dir: str, days: int = 90, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """Whether each reading's energy lies outside its node's usual range over the ``days`` days before it.

    The range is the mean of the earlier readings plus and minus ``deviations``
    sample standard deviations, and NULL for fewer than ``least`` of them.  The window
    is one of time, so hours without a reading don't lengthen it, and readings
    of the same moment don't judge each other.
    """
    readings = energy_rows_with_schema(spark, data_dir).filter("node is not null and ts is not null and energy_kwh is not null")
    readings = readings.select("reading_id", "site", "node", "energy_kwh", _since_start("MICROSECOND", "ts").alias("_at"))
    seen = _before(readings, days * _DAY, energy(spark, data_dir).count())
    enough, n, mean = F.col("_n") >= least, F.col("_n"), F.col("_sum") / F.col("_n")
    ranged = seen.select("reading_id", "energy_kwh", n.alias("n_earlier"), *[
        F.when(enough, mean + sign * deviations * F.sqrt(F.col("_squares") / (n - 1))).alias(name) for name, sign in (("usual_low", -1), ("usual_high", 1))
    ])
    value, tolerance = F.col("energy_kwh"), 1e-6
    outside = (value < F.col("usual_low") - tolerance) | (value > F.col("usual_high") + tolerance)
    return ranged.withColumn("outlier", outside)
