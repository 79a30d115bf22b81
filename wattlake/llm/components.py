"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.sources.tables import materialize


def _star(edges: DataFrame, below: bool) -> DataFrame:
    """Hang each node's larger neighbours (or, with ``below``, its smaller ones and itself) on its smallest neighbour."""
    if not below:
        edges = edges.union(edges.select("low", "high").toDF("high", "low"))
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    hung = edges.filter("low < high" if below else "low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    if below:
        hung = hung.union(least.toDF("high", "low"))
    return hung.filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node it can reach.

    ``edges`` has two long columns, in any order and direction.  Returns
    ``node`` and ``component`` for nodes with an edge to another node, without
    the smallest node of each component.  Alternating large-star and small-star
    steps hang every node on the smallest one near it; the number of rounds
    grows with the logarithm of a component's size.  Each round is cut off
    with a checkpoint in the shared folder, so a lost executor repeats one
    round at most.  Null ends are no edges.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = materialize(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before, edges = state, materialize(_star(_star(edges, below=False), below=True))
