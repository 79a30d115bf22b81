"""Session settings for large runs.

The jobs work with any session; these settings let Spark size shuffles at
run time and split hot keys.  Apply them when building the session, or at
run time with ``apply_scale_conf`` (SQL settings only).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Runtime SQL settings for large inputs: adaptive execution re-plans joins
# from measured sizes, coalesces small shuffle partitions, splits skewed
# partitions of joins and rebalanced writes; file splits of 256 MiB.
SCALE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def apply_scale_conf(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set ``SCALE_CONF`` on a running session, and the initial shuffle width if given.

    With adaptive execution on, ``shuffle_partitions`` is an upper bound that
    Spark coalesces down from; size it so that one partition of the largest
    shuffle fits an executor core's memory (for example total shuffle bytes
    divided by 256 MiB).
    """
    for k, v in SCALE_CONF.items():
        spark.conf.set(k, v)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
