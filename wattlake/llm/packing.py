"""Pack documents into training sequences of a fixed number of tokens.

Sequences are filled one after another.  The longest piece left opens one, and a
subset-sum over the lengths still available, held as the bits of one number,
finds the combination that fills the rest best (minimum bin slack).  Its pieces
are then removed.  Only how many pieces there are of each length matters, so the
same combination is used for as many sequences as it lasts, and packing costs
the same for a billion documents as for a thousand.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.chunks import Lists, byte_level_bpe, cut_texts
from wattlake.llm.sharding import _numbered
from wattlake.llm.words import slices, utf8_column
from wattlake.sources.tables import materialize


def fullest_combination(left: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, of the ``left`` number of each; long ones are tried first."""
    reached, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((k for k, n in left.items() if n and k <= room), reverse=True):
        most, batch = min(left[length], room // length), 1
        while most and not reached >> room:
            taken = min(batch, most)
            steps.append((length, taken, reached))
            reached |= reached << length * taken & within
            most, batch = most - taken, 2 * batch
    filled, chosen = reached.bit_length() - 1, {}
    for length, taken, before in reversed(steps):
        if not before >> filled & 1:
            chosen[length] = chosen.get(length, 0) + taken
            filled -= length * taken
    return chosen


def fill_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequences for ``counts`` pieces of each length: (number of sequences, pieces of each length in every one)."""
    left, out = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        one = fullest_combination(left | {longest: left[longest] - 1}, capacity - longest)
        one[longest] = one.get(longest, 0) + 1
        times = min(left[k] // n for k, n in one.items())
        out.append((times, one))
        left = {k: m for k, n in left.items() if (m := n - times * one.get(k, 0))}
    return out


def _encoded(texts: pa.Array, ranks_file: bytes, end_id: int) -> Lists:
    """Token ids of every text, with the end id after them."""
    chunks = cut_texts(*utf8_column(texts))
    encode = byte_level_bpe(ranks_file)[0].encode_ordinary
    spread = Lists.of([encode(c) for c in chunks.distinct]).take(chunks.which)
    sizes = np.diff(spread.first[chunks.first])
    first = np.append(0, np.cumsum(sizes + 1))
    ids = np.full(first[-1], end_id, dtype="<u4")
    ids[np.arange(len(spread.values)) + np.repeat(np.arange(len(sizes)), sizes)] = spread.values
    return Lists(ids, first)


def pack_documents(
    docs: DataFrame, path: str | None = None, capacity: int = 2048, end_id: int = 0, with_ids: bool = False,
    id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 100_000,
) -> DataFrame:
    """Place the tokens of every document in sequences of at most ``capacity`` tokens, as few as can be.

    ``path`` is the ``.tiktoken`` rank file of a byte-level tokenizer, read where
    this is called (by default one in the folder that ``TOKENIZER_DIR`` names).
    Special tokens within texts are plain text.  Each document is followed by
    ``end_id``, and so a null or empty text is a piece of one token.  Only documents longer than a sequence are cut, into full pieces
    after a first one that may be shorter.

    Returns one row per piece: ``id_col``, ``piece``, ``start`` and ``length``
    among the document's tokens, ``ids_crc32`` (over 32-bit little-endian ids),
    ``sequence_id`` and ``offset``, its place in that sequence; ``with_ids``
    adds the tokens themselves as ``ids``.  Rows that are repeated or share an id, null
    ones too, are documents of their own.  Other columns are left out.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks_file = f.read()
    ids_field = ", ids array<int>" if with_ids else ""
    columns = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long{ids_field}"

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = _encoded(batch.column(1), ranks_file, end_id)
        sizes = found.sizes()
        pieces = -(-sizes // capacity)
        text = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        short = sizes - (pieces - 1) * capacity
        start = np.where(piece > 0, short[text] + (piece - 1) * capacity, 0)
        length = np.where(piece > 0, capacity, short[text])
        at, raw = found.first[text] + start, memoryview(found.values).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist(), strict=True)]
        out = [batch.column(0).take(pa.array(text)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(sums, pa.int64())]
        if with_ids:  # pieces follow one another without gaps
            out.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(found.values)), pa.int32()), pa.array(found.values.view(np.int32))))
        return pa.RecordBatch.from_arrays(out, names=[id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    def cut_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for i, j in slices(batch.column(1), 16 << 20):
                yield cut(batch.slice(i, j - i))

    pieces = materialize(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut_batches, columns))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    # For each length, which of its pieces go where: from rank ``begin``, ``each`` to a sequence, the first at ``place``.
    runs, used, sequence = [], dict.fromkeys(counts, 0), 0
    for times, one in fill_sequences(counts, capacity):
        place = 0
        for length, each in sorted(one.items(), reverse=True):
            runs.append((length, used[length], each, sequence, place))
            used[length] += times * each
            place += length * each
        sequence += times
    runs = np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)

    def place_batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            run = np.zeros(len(length), dtype=np.int64)
            for one in np.unique(length):
                a, b = np.searchsorted(runs[:, 0], [one, one + 1])
                own = length == one
                run[own] = a + np.searchsorted(runs[a:b, 1], rank[own], "right") - 1
            _, begin, each, first, at = runs[run].T
            turn = rank - begin
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first + turn // each), pa.array(at + turn % each * length)], names=[*batch.schema.names[:-1], "sequence_id", "offset"]
            )

    n_buckets = max(1, -(-sum(counts.values()) // bucket_rows))
    rows = pieces.withColumn("_row", F.monotonically_increasing_id())
    ranked = _numbered(rows, F.col("length"), [F.col("_row")], F.xxhash64("_row"), n_buckets, "_rank").drop("_row")
    return ranked.withColumn("_rank", F.col("_rank").cast("long")).mapInArrow(place_batches, f"{columns}, sequence_id long, offset long")
