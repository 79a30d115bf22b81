from __future__ import annotations

import re

import xxhash

from wattlake.llm.components import connected_components
from wattlake.llm.simhash import near_duplicate_groups

from .rows import ODD, documents, words


def fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def expected(rows):
    prints = {i: fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {(i, prints[i], root[i]) for i in prints}


def found(df):
    return {(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in df.collect()}


def test_odd_and_given_documents_equal_brute_force(spark, sf0001):
    odd = [r for r in ODD if r[0] is not None]
    given = [(100 + r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    rows = odd + given
    for tile_rows in (20, 10_000):
        assert found(near_duplicate_groups(documents(spark, rows), tile_rows=tile_rows)) == expected(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(50, 90)]
    star = [(7, i) for i in range(100, 300)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (60, 50)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 50 for i in range(51, 91)} | {i: 7 for i in range(100, 300)}
