from __future__ import annotations

import random

from wattlake.llm import jobs
from wattlake.llm.topk import best_inner_products


def expected(vectors, queries, k):
    out = []
    for q, v in queries:
        scored = sorted((-sum(int(a) * int(b) for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        out += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(out)


def test_equal_to_brute_force_with_ties_and_unsound_vectors(spark):
    draw = random.Random(3)
    vectors = [(i, [float(draw.randint(-40, 40)) for _ in range(6)]) for i in range(700)]
    vectors += [(i, [5.0] * 6) for i in range(700, 1_000)]  # one vector, many times
    unsound = [(2_000, None), (2_001, [1.0, None]), (2_002, [float("nan")] * 6), (2_003, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(vectors + unsound, "vec_id long, embedding array<double>")
    for shard_rows in (150, 10_000):
        got = best_inner_products(df, df.filter("vec_id % 50 = 0"), k=5, shard_rows=shard_rows, block_queries=7)
        assert sorted(map(tuple, got.collect())) == expected(vectors, [v for v in vectors if v[0] % 50 == 0], 5)


def test_large_components_few_candidates_and_empty_table(spark):
    big = [(1, [2.0**40, 1.0]), (2, [2.0**20, 3.0]), (3, [-(2.0**20), 3.0])]
    df = spark.createDataFrame(big, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, best_inner_products(df, df).collect())) == expected(big, big, 5)
    assert best_inner_products(df.limit(0), df.limit(0)).collect() == []


def test_stored_vectors_with_unsound_components_take_no_part(spark, scratch):
    rows = [(0, [1.0, 0.5]), (1, [0.25, 1.0]), (2, [-1.0, 0.0]), (3, [float("inf"), 1.0]), (4, [float("nan"), 9.0]), (5, [None, 9.0]), (6, None), (50, [float("-inf"), 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, jobs.nearest_vectors(spark, scratch).collect())) == [(0, 1, 1, 256 * 64 + 128 * 256), (0, 2, 2, -256 * 256)]
