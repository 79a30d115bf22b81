"""Near-duplicate documents by SimHash fingerprints, compared exactly tile by tile.

Fingerprints within a few bits of each other also differ by no more than that
in their population counts.  Distinct fingerprints are dealt to tiles by
population count, tile pairs whose counts are too far apart are never formed,
and the others are compared with an exclusive-or and a bit count per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm import words as W
from wattlake.llm.components import connected_components
from wattlake.sources.tables import materialize

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_ROWS_AT_ONCE = 128


def _shingle_hashes(found: W.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of every shingle of lower-cased words joined by one space, and each text's shingle count."""
    counts = np.diff(found.first)
    # Words are laid out anew with one space after each, so that a shingle is one slice.
    lengths = found.ends - found.starts
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    line = np.full(int(ends[-1]) + 1 if len(ends) else 0, 32, dtype=np.uint8)
    inside = np.ones(len(line), dtype=bool)
    inside[ends] = False
    keep = np.zeros(len(found.data) + 1, dtype=np.int8)
    keep[found.starts] += 1
    keep[found.ends] -= 1
    line[inside] = W.LOWER[found.data[np.cumsum(keep[:-1], dtype=np.int8).view(bool)]]
    n = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    first = np.arange(int(n.sum())) + np.repeat(found.first[:-1] - (np.cumsum(n) - n), n)
    last = np.minimum(first + width, np.repeat(found.first[1:], n)) - 1
    text, digest = line.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(text[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)]
    return np.array(hashes, dtype=np.uint64), n


def _fingerprints(texts: pa.Array, width: int) -> np.ndarray:
    out = []
    for i, j in W.slices(texts, 1 << 20):
        hashes, n = _shingle_hashes(W.words_of(texts.slice(i, j - i)), width)
        cuts = np.append(0, np.cumsum(n))
        octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        for k in range(j - i):
            own = octets[cuts[k] : cuts[k + 1]]
            ones = np.concatenate([np.bincount(own[:, b], minlength=256) @ _BITS for b in range(8)])
            out.append(np.packbits(2 * ones > n[k]).view(">u8")[0])
    return np.array(out, dtype=np.uint64)


def fingerprints(docs: DataFrame, width: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The SimHash fingerprint of every text: ``id_col`` and ``fingerprint`` (a long holding the 64 bits).

    A bit is set if it is set in more than half of the shingles' hashes,
    repeated shingles included.  A text with fewer words than a shingle is one
    shingle; a text without words, or a null one, has fingerprint zero.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            prints = _fingerprints(batch.column(1), width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(batches, f"`{id_col}` long, fingerprint long")


def _join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of a[i] and b[i]; ``parent`` holds each node's root, the smallest of its set."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
        np.minimum.at(parent, a, b)
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def _linked(prints: np.ndarray, owners: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles (or within one), as pairs of owners."""
    order = np.argsort(owners)
    prints, owners, side = prints[order], owners[order], side[order]
    parent = np.arange(len(prints))
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    right = right if len(right) else left
    # Sub-tiles: half of the bits can't differ by more than the radius either.
    half = np.bitwise_count(prints & np.uint64(0xFFFFFFFF)).astype(np.int64)
    left, right = left[np.argsort(half[left], kind="stable")], right[np.argsort(half[right], kind="stable")]
    for k in range(0, len(left), _ROWS_AT_ONCE):
        rows = left[k : k + _ROWS_AT_ONCE]
        near = right[np.searchsorted(half[right], half[rows[0]] - radius) : np.searchsorted(half[right], half[rows[-1]] + radius, "right")]
        i, j = np.nonzero(np.bitwise_count(prints[rows][:, None] ^ prints[near][None, :]) <= radius)
        _join_roots(parent, rows[i], near[j])
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return owners[child], owners[parent[child]]


def link_fingerprints(prints: DataFrame, radius: int = 3, tile_rows: int = 16_384) -> DataFrame:
    """Links between distinct fingerprints at ``radius`` or fewer differing bits, enough to connect all that are linked.

    ``prints`` has ``fingerprint`` (unique) and ``owner`` (unique longs).  Returns pairs of owners.
    Population counts have 65 values, so their sizes are the only thing the driver reads.
    """
    spark = prints.sparkSession
    tiled = prints.withColumn("ones", F.bit_count("fingerprint"))
    tiles = {r["ones"]: -(-r["count"] // tile_rows) for r in tiled.groupBy("ones").count().collect()}
    if not tiles:
        return spark.createDataFrame([], "a long, b long")
    sizes = F.create_map(*[F.lit(x) for kv in tiles.items() for x in kv])
    tiled = tiled.withColumn("tile", F.pmod(F.xxhash64("fingerprint"), sizes[F.col("ones")]).cast("int"))
    tile = F.struct("ones", "tile")
    counts = spark.createDataFrame(sorted(tiles.items()), "ones int, n int")
    every = counts.select("ones", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("tile"))
    other = every.select(F.col("ones").alias("ones_b"), F.col("tile").alias("tile_b"))
    reach = every.withColumn("ones_b", F.explode(F.sequence("ones", F.col("ones") + radius)))
    pairs = reach.join(other, "ones_b").filter((F.col("ones") < F.col("ones_b")) | (F.col("tile") <= F.col("tile_b")))
    first, second = tile.alias("first"), F.struct(F.col("ones_b").alias("ones"), F.col("tile_b").alias("tile")).alias("second")
    pairs = pairs.select(first, second)
    sides = pairs.select(F.col("first").alias("own"), "first", "second", F.lit(0).alias("side")).union(
        pairs.filter("first != second").select(F.col("second"), "first", "second", F.lit(1))
    )
    dealt = tiled.select(tile.alias("own"), "fingerprint", "owner").join(sides, "own")
    dealt = dealt.select(F.xxhash64("first", "second").alias("pair"), "side", "fingerprint", "owner")

    def compare(table: pa.Table) -> pa.Table:
        a, b = _linked(table["fingerprint"].to_numpy().view(np.uint64), table["owner"].to_numpy(), table["side"].to_numpy(), radius)
        return pa.table({"a": a, "b": b})

    return dealt.groupBy("pair").applyInArrow(compare, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, width: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text", tile_rows: int = 16_384
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id in its group.  Documents with equal
    fingerprints are compared once, whatever their number.  Empty texts share
    fingerprint zero and are linked like any other.  A null id stays null and
    takes part through its fingerprint only.
    """
    prints = materialize(fingerprints(docs, width, id_col, text_col))
    owners = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("owner")))
    linked = connected_components(link_fingerprints(owners.filter("owner is not null"), radius, tile_rows))
    groups = owners.join(linked, F.col("owner") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col(id_col), "fingerprint", "component_id")
