"""Jobs over the energy metering table, whose cells are kept as CSV text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.convert import convert_text
from wattlake.functions.dates import parse_timestamp_text
from wattlake.functions.text import null_if_missing
from wattlake.operators.profile import approx_profile, infer_column_types, profile_table
from wattlake.operators.quality import month_presence
from wattlake.plans import DEFAULT_AS_OF
from wattlake.sources.tables import read_table

ENERGY = "energy_readings"

# Types imposed on the metering columns.
ENERGY_SCHEMA = {
    "reading_id": "bigint",
    "site": "string",
    "node": "string",
    "ts": "timestamp_ntz",
    "gpu_power_w": "double",
    "energy_kwh": "double",
    "pue": "double",
    "carbon_g_per_kwh": "bigint",
    "renewable": "boolean",
    "comment": "string",
}


def energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENERGY)


def apply_text_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Impose ``schema`` on text columns; columns stored with another type are cast as is."""
    types = dict(df.dtypes)
    cols = []
    for name, target in schema.items():
        c = F.col(f"`{name}`")
        if types[name] == "string":
            cols.append(convert_text(c, target).cast(target).alias(name))
        else:
            cols.append(c.cast(target).alias(name))
    return df.select(*cols)


def energy_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names of the energy table in order, with row and column counts."""
    return profile_table(energy(spark, data_dir))


def energy_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each energy column's type inferred from all of its cells, with its missing-cell count."""
    return infer_column_types(energy(spark, data_dir))


def energy_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per energy column: exact row and missing counts and an approximate distinct count."""
    return approx_profile(energy(spark, data_dir))


def energy_rows_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy readings under the metering schema; cells that do not fit become NULL."""
    return apply_text_schema(energy(spark, data_dir), ENERGY_SCHEMA)


def energy_readings_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether any reading falls in the month of ``as_of``, and how many do."""
    ts = energy(spark, data_dir).select(parse_timestamp_text(null_if_missing(F.col("ts"))).alias("ts"))
    return month_presence(ts, "ts", as_of, flag="has_month_data", count="n_readings_in_month")


def energy_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility energy and carbon per site and reading month, from the typed meter readings.

    Per site and month ('yyyy-MM' of ts; readings without a parseable ts
    form a NULL month): n_readings; it_kwh, the summed node energy;
    facility_kwh, each reading's energy times its PUE, summed over readings
    that have both; carbon_kg, facility energy times the grid intensity
    (g/kWh) over readings that have all three, in kilograms; and
    renewable_share, the share of readings flagged renewable among those
    with a flag.  Missing or invalid cells drop out of the sums they feed.
    One grouped pass with map-side partial sums.
    """
    typed = energy_rows_with_schema(spark, data_dir)
    facility = F.col("energy_kwh") * F.col("pue")
    carbon = facility * F.col("carbon_g_per_kwh") / F.lit(1000.0)
    return (
        typed.withColumn("month", F.date_format("ts", "yyyy-MM"))
        .groupBy("site", "month")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.sum("energy_kwh").alias("it_kwh"),
            F.sum(facility).alias("facility_kwh"),
            F.sum(carbon).alias("carbon_kg"),
            F.avg(F.col("renewable").cast("double")).alias("renewable_share"),
        )
    )


def energy_readings_by_site_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered energy, facility energy and carbon per site and month of the reading.

    A reading that lacks a factor of one sum is left out of that sum only, and
    counted in ``n_incomplete``; a sum of nothing is NULL.
    """
    energy, pue, carbon = F.col("energy_kwh"), F.col("pue"), F.col("carbon_g_per_kwh")
    return (
        energy_rows_with_schema(spark, data_dir)
        .groupBy("site", F.date_format("ts", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(energy.isNull() | pue.isNull() | carbon.isNull()).alias("n_incomplete"),
            F.sum(energy).alias("energy_kwh"),
            F.sum(energy * pue).alias("facility_kwh"),
            (F.sum(energy * pue * carbon) / 1000).alias("carbon_kg"),
        )
    )
