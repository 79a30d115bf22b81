from __future__ import annotations

from collections import defaultdict

from wattlake.llm.sharding import pack, pack_evenly, shard_documents

from .rows import ODD, documents


def test_best_fit_takes_the_tightest_bin():
    # 7 and 6 open two bins of 10; 3 fits the first exactly, then 4 the second.
    assert pack([(7, 1), (6, 1), (4, 1), (3, 1)], 10) == [(0, 0, 1), (1, 1, 1), (2, 1, 1), (3, 0, 1)]
    assert pack([(7, 2), (6, 1)], 10, most_bins=2) is None


def test_a_large_item_does_not_leave_bins_uneven():
    loads = defaultdict(float)
    for k, one, n in pack_evenly([(1000, 1), (1, 700)], 8):
        loads[one] += n * (1000, 1)[k]
    assert sorted(loads.values()) == [100] * 7 + [1000]


def test_documents_keep_groups_and_slots(spark):
    rows = ODD + [(100 + i, f"text {i % 150} " * (i % 9 + 1)) for i in range(900)]
    got = shard_documents(documents(spark, rows), n_shards=4, bucket_rows=100).collect()
    shards, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        shards[r.text_crc32].add(r.shard)
        loads[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = sorted(loads.values())[:3]  # the longest text has the fourth to itself
    assert max(small) - min(small) < 0.02 * max(small)


def test_empty_table(spark):
    assert shard_documents(documents(spark, [])).collect() == []
