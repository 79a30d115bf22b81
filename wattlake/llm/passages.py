"""Remove passages that also occur earlier in the corpus, and tell which earlier places they copy.

The reference is the corpus itself, in document order.  Every window of
``window`` words is looked up in it, and neighbouring windows whose earliest
places follow one another too are joined to a factor, a stretch copied from one
place.  Factors can overlap where their sources change, so no copied window is
missed because its two halves were copied from different places.

The reference is too large for one machine, so it is indexed in blocks by hash:

1. Each group of documents reports its anchors, the smallest hash among the
   short word runs of every window.  Equal windows have equal anchors, so a
   window can only be copied if some other group reports its anchor.
2. Windows under shared anchors are indexed in the block that owns their hash,
   which finds the earliest place of each.
3. Each group gets back the reference places of its copied windows, joins them
   to factors and cuts the documents.

A passage repeated within a group is reported to the index once, so a text
that fills a third of the corpus does not pile up in one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlake.llm import words as W

_ANCHOR_WORDS = 8
_NO_ID = np.iinfo(np.int64).min
_REPORT = "passages struct<n_words:bigint,n_removed:bigint,factors:array<struct<start:bigint,length:bigint,ref_id:bigint,ref_start:bigint>>>"
_FACTOR = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ref_id", pa.int64()), ("ref_start", pa.int64())])


def _running_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbouring values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


class _Windows:
    """All windows of a group of documents, in (document, position) order."""

    def __init__(self, ids: np.ndarray, texts: pa.ChunkedArray, width: int, anchored: bool = True):
        hashes, anchors, self.counts = [], [], []
        short = min(_ANCHOR_WORDS, width)
        for i, j in W.slices(texts):
            found = W.words_of(texts.slice(i, j - i))
            each = found.hashes()
            self.counts.append(np.diff(found.first))
            h, at = W.window_hashes(each, found.first, width)
            hashes.append(h)
            if anchored and len(h):
                grams, _ = W.window_hashes(each, np.array([0, len(each)]), short)
                anchors.append(_running_min(grams, width - short + 1)[at])
        self.counts = np.concatenate([*self.counts, np.zeros(0, np.int64)])
        self.hashes = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        self.anchors = np.concatenate([*anchors, np.zeros(0, np.uint64)])
        per_text = np.maximum(self.counts - width + 1, 0)
        self.text = np.repeat(np.arange(len(ids)), per_text)
        self.start = np.arange(len(self.hashes)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        self.id = ids[self.text]


def _blocks(values: np.ndarray, n: int) -> list[tuple[int, int, int]]:
    """(block, from, to) of sorted hashes dealt to ``n`` blocks by value range; empty blocks are left out."""
    edges = np.array([(b << 64) // n for b in range(n)], dtype=np.uint64)
    at = np.append(np.searchsorted(values, edges), len(values))
    return [(b, int(at[b]), int(at[b + 1])) for b in np.flatnonzero(np.diff(at)).tolist()]


def _lists(cuts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), pa.array(values.view(np.int64))).cast(pa.list_(pa.int64()))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column, and the row each came from."""
    lists = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.repeat(np.arange(len(lists)), sizes)


def _ids(table: pa.Table, column: str) -> np.ndarray:
    return table[column].cast(pa.int64()).fill_null(_NO_ID).to_numpy()


def _in_order(table: pa.Table, id_col: str, text_col: str) -> tuple[np.ndarray, pa.ChunkedArray]:
    """Ids and texts, sorted by id."""
    ids = _ids(table, id_col)
    order = np.argsort(ids, kind="stable")
    return ids[order], table[text_col].take(pa.array(order))


def _by_part(parts: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Group aligned values by part: the parts and one list column per value."""
    order = np.argsort(parts, kind="stable")
    keys, at = np.unique(parts[order], return_index=True)
    cuts = np.append(at, len(parts))
    return keys, [_lists(cuts, v[order]) for v in values]


def cut_repeated_passages(
    docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text", n_blocks: int | None = None
) -> DataFrame:
    """Cut every word that a window of ``window`` words covers whose word sequence also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same
    document; all windows are judged on the input texts.  Returns the input
    columns with the cut texts, and a struct ``passages``: the number of words,
    the number removed, and the factors (word position, length, and the place
    they copy).  ``passages`` replaces an input column of that name.

    White space next to kept words stays as it was, and a text without copied
    windows is returned unchanged.  A null text has no words and stays null.  A
    null id sorts before all others.  Rows that share an id and a position are
    equally early, so neither removes the other.  ``n_blocks`` is the number of
    document groups and of index blocks (default: the session's shuffle partitions).
    """
    n = n_blocks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in docs.columns if c.lower() != "passages"]
    grouped = docs.select(*[F.col(f"`{c}`") for c in columns], F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(n)).alias("_part"))

    def report_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        anchors = np.unique(_Windows(_ids(table, id_col), table[text_col], window).anchors)
        found = _blocks(anchors, n)
        cuts = np.array([0, *(j for _, _, j in found)])
        return pa.table({"block": pa.array([b for b, _, _ in found], pa.int64()), "part": pa.array([key[0].as_py()] * len(found), pa.int64()), "anchors": _lists(cuts, anchors)})

    def shared_anchors(table: pa.Table) -> pa.Table:
        values, row = _flat(table["anchors"])
        order = np.argsort(values, kind="stable")
        same = values[order][1:] == values[order][:-1]
        shared = order[np.append(same, False) | np.append(False, same)]
        parts, (lists,) = _by_part(table["part"].to_numpy()[row[shared]], values[shared])
        return pa.table({"_part": pa.array(parts, pa.int64()), "anchors": lists})

    def index_windows(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        found = _Windows(*_in_order(left, id_col, text_col), window)
        shared = np.unique(_flat(right["anchors"])[0].view(np.uint64)) if right.num_rows else np.zeros(0, np.uint64)
        take = np.flatnonzero(np.isin(found.anchors, shared))
        hashes, first = np.unique(found.hashes[take], return_index=True)
        first, blocks = take[first], _blocks(hashes, n)
        cuts = np.array([0, *(j for _, _, j in blocks)])
        return pa.table({
            "block": pa.array([b for b, _, _ in blocks], pa.int64()), "part": pa.array([key[0].as_py()] * len(blocks), pa.int64()),
            "hashes": _lists(cuts, hashes), "ids": _lists(cuts, found.id[first]), "starts": _lists(cuts, found.start[first]),
        })

    def find_references(table: pa.Table) -> pa.Table:
        values, row = _flat(table["hashes"])
        ids, starts = _flat(table["ids"])[0], _flat(table["starts"])[0]
        order = np.lexsort((starts, ids, values))
        values, ids, starts, parts = values[order], ids[order], starts[order], table["part"].to_numpy()[row[order]]
        head = np.append(True, values[1:] != values[:-1])
        source = np.flatnonzero(head)[np.cumsum(head) - 1]
        later = (ids != ids[source]) | (starts != starts[source])
        keys, lists = _by_part(parts[later], values[later], ids[source][later], starts[source][later])
        return pa.table({"_part": pa.array(keys, pa.int64()), "hashes": lists[0], "ids": lists[1], "starts": lists[2]})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.take(pa.array(np.argsort(_ids(left, id_col), kind="stable")))
        found = _Windows(_ids(left, id_col), left[text_col], window, anchored=False)
        _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        ref_id, ref_start = found.id[first], found.start[first]
        if right.num_rows:
            hashes = _flat(right["hashes"])[0].view(np.uint64)
            at = np.searchsorted(found.hashes[first], hashes)
            ref_id[at], ref_start[at] = _flat(right["ids"])[0], _flat(right["starts"])[0]
        ref_id, ref_start = ref_id[which], ref_start[which]
        copied = np.flatnonzero((ref_id != found.id) | (ref_start != found.start))
        texts, reports = _cut_texts(left[text_col], found, copied, ref_id[copied], ref_start[copied], window)
        out = left.drop_columns(["_part"])
        return out.set_column(columns.index(text_col), text_col, texts).append_column("passages", reports)

    anchors = grouped.groupBy("_part").applyInArrow(report_anchors, "block long, part long, anchors array<long>")
    shared = anchors.groupBy("block").applyInArrow(shared_anchors, "_part long, anchors array<long>")
    index = grouped.groupBy("_part").cogroup(shared.groupBy("_part")).applyInArrow(
        index_windows, "block long, part long, hashes array<long>, ids array<long>, starts array<long>"
    )
    references = index.groupBy("block").applyInArrow(find_references, "_part long, hashes array<long>, ids array<long>, starts array<long>")
    schema = StructType([*grouped.drop("_part").schema, *StructType.fromDDL(_REPORT)])
    return grouped.groupBy("_part").cogroup(references.groupBy("_part")).applyInArrow(cut, schema)


def _cut_texts(texts: pa.ChunkedArray, found: _Windows, copied: np.ndarray, ref_id: np.ndarray, ref_start: np.ndarray, width: int):
    """Cut the copied windows out of each text; returns the texts and their ``passages`` structs."""
    text, start = found.text[copied], found.start[copied]
    follows = (text[1:] == text[:-1]) & (start[1:] == start[:-1] + 1) & (ref_id[1:] == ref_id[:-1]) & (ref_start[1:] == ref_start[:-1] + 1)
    head = np.flatnonzero(np.append(True, ~follows)) if len(copied) else np.zeros(0, np.int64)
    length = np.diff(np.append(head, len(copied))) + width - 1
    per_text = np.bincount(text[head], minlength=len(texts))
    factors = pa.StructArray.from_arrays(
        [pa.array(start[head], pa.int64()), pa.array(length, pa.int64()), pa.array(ref_id[head], pa.int64(), mask=ref_id[head] == _NO_ID), pa.array(ref_start[head], pa.int64())],
        fields=list(_FACTOR),
    )
    removed = np.zeros(len(texts), dtype=np.int64)
    changed: dict[int, bytes] = {}
    edges = np.append(0, np.cumsum(per_text))
    for i in np.flatnonzero(per_text).tolist():
        mark = np.zeros(found.counts[i] + 1, dtype=np.int64)
        own = slice(edges[i], edges[i + 1])
        np.add.at(mark, start[head[own]], 1)
        np.add.at(mark, start[head[own]] + length[own], -1)
        gone = np.cumsum(mark[:-1]) > 0
        removed[i] = gone.sum()
        value = texts.slice(i, 1)
        spot = W.words_of(value)
        turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
        at = np.append(spot.starts, len(spot.data))[turns].tolist()
        kept = [0, *at, len(spot.data)]
        changed[i] = b"".join(spot.data[a:b].tobytes() for a, b in zip(kept[::2], kept[1::2], strict=True))
    if changed:
        where = np.zeros(len(texts), dtype=bool)
        where[list(changed)] = True
        flat = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
        new = pa.array([changed[i].decode() for i in sorted(changed)], flat.type)
        flat = pa.compute.replace_with_mask(flat, pa.array(where), new)
        texts = pa.chunked_array([flat])
    reports = pa.StructArray.from_arrays(
        [pa.array(found.counts, pa.int64()), pa.array(removed), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), factors)],
        names=["n_words", "n_removed", "factors"],
    )
    return texts, reports
