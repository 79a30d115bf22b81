"""Exact top-k inner-product search with ball trees.

Vectors are dealt to shards of bounded size, each with a ball tree of its own.
A ball with centre c and radius r holds no vector whose inner product with q
exceeds q.c + |q| r, so a query visits balls in falling order of that bound and
stops when the bound drops below its current k-th best score.  That score is
shared: queries first search one shard each, and take the k-th score found
there with them to all the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.sources.tables import materialize

_LEAF = 128
_EXACT = 2.0**53
_LONG = np.iinfo(np.int64)
_NONE = _LONG.min


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _ball_tree(x: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """Split the vectors by halves until leaves are small.

    Returns the order of the vectors by leaf, and per level the balls: centres, radii, and their ranges in that order.
    """
    order, ranges, levels = np.arange(len(x)), [(0, len(x))], []
    while True:
        centres = np.stack([x[order[a:b]].mean(axis=0) for a, b in ranges])
        radii = np.array([np.sqrt(((x[order[a:b]] - c) ** 2).sum(axis=1).max(initial=0)) for (a, b), c in zip(ranges, centres, strict=True)])
        levels.append((centres, radii, np.array([a for a, _ in ranges]), np.array([b for _, b in ranges])))
        if all(b - a <= _LEAF for a, b in ranges):
            return order, levels
        halves = []
        for (a, b), c in zip(ranges, centres, strict=True):
            own = x[order[a:b]]
            one = own[np.argmax(((own - c) ** 2).sum(axis=1))]
            other = own[np.argmax(((own - one) ** 2).sum(axis=1))]
            order[a:b] = order[a:b][np.argsort(own @ (other - one), kind="stable")]
            halves += [(a, (a + b) // 2), ((a + b) // 2, b)]
        ranges = halves


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products as longs; sums beyond double precision are taken in whole numbers and end at the limits of a long."""
    if np.abs(q).sum(axis=1).max(initial=0) * np.abs(x).max(initial=0) < _EXACT:
        return (q @ x.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(q) @ whole(x).T, _LONG.min, _LONG.max).astype(np.int64)


def _search(q_ids: np.ndarray, q: np.ndarray, floor: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Branch and bound for a block of queries over one shard; unfilled places have id and score ``_NONE``."""
    order, levels = _ball_tree(x)
    x, ids = x[order], ids[order]
    length = np.sqrt((q**2).sum(axis=1))
    alive = np.ones((len(q), 1), dtype=bool)
    for depth, (centres, radii, starts, ends) in enumerate(levels):
        if depth:
            alive = np.repeat(alive, 2, axis=1)
        bound = q @ centres.T + length[:, None] * radii
        bound += 1e-9 * (np.abs(bound) + length[:, None] * np.sqrt((centres**2).sum(axis=1)) + 1)  # rounding never hides a vector
        alive &= bound >= floor[:, None]
    bound[~alive] = -np.inf
    visit = np.argsort(-bound, axis=1, kind="stable")
    best = np.full((len(q), k), _NONE), np.full((len(q), k), _NONE)
    active = np.arange(len(q))
    for turn in range(bound.shape[1]):
        leaf = visit[active, turn]
        known = np.maximum(floor[active], best[0][active, -1])
        going = (bound[active, leaf] >= known) & (bound[active, leaf] > -np.inf)
        active, leaf = active[going], leaf[going]
        if not len(active):
            break
        for one in np.unique(leaf):
            own = active[leaf == one]
            a, b = starts[one], ends[one]
            scores = _scores(q[own], x[a:b])
            found = np.broadcast_to(ids[a:b], scores.shape).copy()
            itself = found == q_ids[own][:, None]
            scores[itself], found[itself] = _NONE, _NONE
            best[0][own], best[1][own] = _best(best[0][own], best[1][own], scores, found, k)
    return best


def _best(scores: np.ndarray, ids: np.ndarray, more_scores: np.ndarray, more_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of two candidate lists per query: highest score, then smallest id; empty places last."""
    scores, ids = np.concatenate([scores, more_scores], axis=1), np.concatenate([ids, more_ids], axis=1)
    top = np.lexsort((ids, ~scores, ids == _NONE))[:, :k]
    return np.take_along_axis(scores, top, axis=1), np.take_along_axis(ids, top, axis=1)


def _each(n: int) -> Column:
    """One row for each number below ``n``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def best_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8_192,
    block_queries: int = 4_096,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id, rank (from 1), vec_id and score.

    Components are whole numbers held as doubles, and scores are exact.  Ties
    go to the smaller id.  A query's own id is no candidate; with fewer than
    ``k`` candidates all are returned.  Vectors that are null or hold a null,
    NaN or infinite component take no part, nor do null ids.  Vectors of
    unequal length are compared as if the shorter ended in zeros.  A repeated
    query id is searched once, with its smallest vector; repeated candidate ids
    are candidates each.
    """

    def sound(df: DataFrame) -> DataFrame:
        whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
            F.col("id").isNotNull() & F.col("v").isNotNull() & whole.isNotNull() & whole
        )

    vectors, queries = sound(vectors), sound(queries).groupBy("id").agg(F.min("v").alias("v"))
    sizes = vectors.agg(F.count("*")).first()[0], queries.agg(F.count("*")).first()[0]
    n_shards, n_blocks = (max(1, -(-n // most)) for n, most in zip(sizes, (shard_rows, block_queries), strict=True))
    shard, block = F.pmod(F.xxhash64("id"), F.lit(n_shards)), F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks))
    held = vectors.withColumn("shard", shard).withColumn("block", _each(n_blocks))
    asked = queries.withColumn("home", F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n_shards))).withColumn("block", block)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        x, q = _matrix(left["v"]), _matrix(right["v"])
        width = max(x.shape[1], q.shape[1])
        x, q = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (x, q))
        q_ids = right["id"].to_numpy()
        scores, ids = _search(q_ids, q, right["floor"].to_numpy(), left["id"].to_numpy(), x, k)
        full = ids != _NONE
        return pa.table({"query_id": np.repeat(q_ids, full.sum(axis=1)), "vec_id": ids[full], "score": scores[full]})

    def over(asked: DataFrame) -> DataFrame:
        pairs = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return pairs.applyInArrow(search, "query_id long, vec_id long, score long")

    none = F.lit(float("-inf"))
    found = materialize(over(asked.select("id", "v", F.col("home").alias("shard"), "block", none.alias("floor"))))
    if n_shards > 1:
        known = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
        rest = asked.join(known, F.col("id") == F.col("query_id"), "left").withColumn("shard", _each(n_shards))
        rest = rest.filter("shard != home").select("id", "v", "shard", "block", F.coalesce("floor", none).alias("floor"))
        found = found.union(over(rest))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
