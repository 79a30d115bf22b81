"""Deal documents to shards of near-equal size without splitting groups of equal texts.

Groups are packed by best-fit decreasing: the largest first, each into the
shard with the least room left that still takes it.  Packing looks only at how
many groups there are of each size class, so it costs the same for a billion
groups as for a thousand; sizes within a class differ by less than a thousandth.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlake.sources.tables import materialize

_CLASS_BITS = 10


def pack(sizes: list[tuple[float, int]], capacity: float, most_bins: int | None = None) -> list[tuple[int, int, int]] | None:
    """Best-fit decreasing for (size, count) classes: returns (class index, bin, count) placements.

    Bins are kept ordered by the room they have left, so the tightest that
    fits is found by binary search.  Opens bins as needed, or returns None
    beyond ``most_bins``.  An item larger than ``capacity`` gets a bin of its own.
    """
    room: list[tuple[float, int]] = []
    placed, n_bins = [], 0
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k][0]):
        size, left = sizes[k]
        while left:
            at = bisect_left(room, (size, -1))
            if at < len(room):
                free, one = room.pop(at)
            elif most_bins is not None and n_bins >= most_bins:
                return None
            else:
                free, one = max(capacity, size), n_bins
                n_bins += 1
            n = min(left, int(free // size)) if size else left
            placed.append((k, one, max(1, n)))
            left -= max(1, n)
            insort(room, (free - max(1, n) * size, one))
    return placed


def pack_evenly(sizes: list[tuple[float, int]], n_bins: int) -> list[tuple[int, int, int]]:
    """Pack into at most ``n_bins`` bins whose fullest is as small as best-fit decreasing can make it.

    Items larger than an even share of what is left take bins of their own
    first, so that they don't leave the other bins uneven.
    """
    left, alone = [list(s) for s in sizes], []
    total = sum(s * n for s, n in sizes)
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k][0]):
        while left[k][1] and len(alone) < n_bins - 1 and left[k][0] * (n_bins - len(alone)) > total:
            alone.append((k, len(alone), 1))
            left[k][1] -= 1
            total -= left[k][0]
    rest = n_bins - len(alone)
    low = total / rest
    high = 2 * low + max((s for s, n in left if n), default=0)
    best = pack(left, high, rest)
    while high - low > 1e-6 * high:
        middle = (low + high) / 2
        found = pack(left, middle, rest)
        low, high, best = (low, middle, found) if found is not None else (middle, high, best)
    return alone + [(k, one + len(alone), n) for k, one, n in best or []]


def _numbered(df: DataFrame, key: Column, order: list[Column], bucket: Column, n_buckets: int, name: str) -> DataFrame:
    """Number the rows of each key from 0 without gaps, in buckets, so that no key needs one task."""
    df = df.withColumn("_key", key).withColumn("_bucket", F.pmod(bucket, F.lit(n_buckets)))
    counts = df.groupBy("_key", "_bucket").count()
    before = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_key", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_key", "_bucket").orderBy(*order)
    numbered = df.withColumn("_within", F.row_number().over(within) - 1).join(offsets, ["_key", "_bucket"])
    return numbered.withColumn(name, F.col("_before") + F.col("_within")).drop("_key", "_bucket", "_before", "_within")


def shard_documents(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 100_000) -> DataFrame:
    """Deal every document to one of ``n_shards`` shards with near-equal sums of sizes.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``,
    ``shard`` and ``slot``, the row's place in its shard (from 0 without gaps).
    Documents with equal texts form a group and stay together; a null text is
    an empty one.  A group larger than an even share has a shard of its own.
    Texts are reduced to a digest before anything is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("_group"))
    rows = materialize(rows)
    n_buckets = max(1, -(-rows.count() // bucket_rows))
    groups = rows.groupBy("_group").agg(F.sum("size").cast("double").alias("_size"))
    # Sizes with the same leading bits form a class, of which there are at most 2 ** 10 per power of two.
    scale = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2("_size")) - _CLASS_BITS + 1, F.lit(0)))
    groups = materialize(groups.withColumn("_class", (F.floor(F.col("_size") / scale) * scale).cast("long")))
    classes = groups.groupBy("_class").agg(F.count("*").alias("n"), F.avg("_size").alias("mean")).orderBy("_class").collect()
    placed = pack_evenly([(c["mean"], c["n"]) for c in classes], n_shards)
    first: dict[int, int] = {}
    ranges = []
    for k, shard, n in placed:
        start = first.get(k, 0)
        ranges.append((classes[k]["_class"], start, start + n, shard))
        first[k] = start + n
    spark = docs.sparkSession
    ranges = spark.createDataFrame(ranges, "_class long, _from long, _to long, shard int")
    spread = F.xxhash64("_group")
    groups = _numbered(groups, F.col("_class"), [F.col("_group")], spread, n_buckets, "_rank")
    homes = groups.join(ranges, "_class").filter("_rank >= _from and _rank < _to").select("_group", "shard")
    dealt = rows.join(homes, "_group").drop("_group")
    return _numbered(dealt, F.col("shard"), [F.col(id_col), F.col("text_crc32")], F.xxhash64(id_col), n_buckets, "slot")
