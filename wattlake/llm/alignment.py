"""Align the tokens of two tokenizers, and count which of them stand for one another.

Both tokenize the same bytes, so wherever a token of each ends at the same byte,
their tokens before that place form a group.  Tokens of one group are linked.
How many documents link a pair of ids tells which ids correspond.

The distinct pairs are counted in blocks, each with a minimal perfect hash of its
pairs.  Tasks report a count per pair, not per document.  Reports are added up in
a tree, so no task meets more than a few of them, and in the end fill one dense
vector per block.  A second pass aligns the documents again and looks the
counts up.  It holds as many blocks at once as fit a bound on their bytes, and
reads the documents once for each such load.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.chunks import Chunks, Lists, byte_level_bpe, cut_texts, distinct
from wattlake.llm.pair_index import PairIndex
from wattlake.llm.words import mix, slices, utf8_column
from wattlake.sources.tables import materialize

_LOW = np.uint64(2**32 - 1)
_HIGH = np.uint64(32)
_REPORT = "block int, team long, pairs array<long>, docs array<long>"
_COUNTS = "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class _Tokenizers:
    """A byte-level BPE (A) and a piece model (B) that both begin a text with a space."""

    def __init__(self, ranks_file: bytes, model: bytes):
        from sentencepiece import SentencePieceProcessor

        (self.a, self.a_sizes), self.b = byte_level_bpe(ranks_file), SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("pieces that go on over a space can't be aligned word by word")
        self.b_bytes = Lists.of([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)])
        self.b_sizes = self.b_bytes.sizes()
        self.numbers = pa.array(range(max(len(self.a_sizes), len(pieces)))).cast(pa.large_string())

    def encode(self, chunks: Chunks) -> tuple[Lists, Lists, np.ndarray]:
        """Ids of both for the distinct chunks, which begin with a space, and whether B's pieces give a chunk's bytes."""
        a = Lists.of([self.a.encode_ordinary(c) for c in chunks.distinct])
        b = Lists.of(self.b.encode([c[1:] for c in chunks.distinct], num_threads=1) if chunks.distinct else [])
        made = self.b_bytes.take(b.values)
        made = Lists(made.values, made.first[b.first])
        same = made.sizes() == chunks.bytes.sizes()
        alike = np.flatnonzero(same)
        made, given = made.take(alike), chunks.bytes.take(alike)
        other = np.flatnonzero(made.values != given.values)
        same[alike[np.searchsorted(given.first, other, "right") - 1]] = False
        return a, b, same


@functools.lru_cache(maxsize=2)
def _tokenizers(ranks_file: bytes, model: bytes) -> _Tokenizers:
    """Loaded once per Python worker."""
    return _Tokenizers(ranks_file, model)


def _count_in_groups(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of every group: group, id and number of occurrences."""
    keys, n = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, n


class _Aligned:
    """Some texts with their distinct chunks aligned; null, empty and irreproducible texts have no chunks that count."""

    def __init__(self, texts: pa.Array, tokenizers: _Tokenizers):
        data, offsets = utf8_column(texts)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][filled], 32)
        self.chunks = cut_texts(data, offsets + np.append(0, np.cumsum(filled)))
        self.a, self.b, same = tokenizers.encode(self.chunks)
        self.sound = filled & (self.chunks.per_text((~same).astype(np.int64)) == 0)
        self.a_group, self.b_group, self.n_groups = self._groups(tokenizers)
        group_a, a, n_a = _count_in_groups(self.a_group, self.a.values)
        group_b, b, n_b = _count_in_groups(self.b_group, self.b.values)
        begin, end = np.searchsorted(group_b, group_a), np.searchsorted(group_b, group_a, "right")
        partners = end - begin
        each = np.repeat(np.arange(len(a)), partners)
        other = np.arange(len(each)) - np.repeat(np.cumsum(partners) - partners, partners) + begin[each]
        pairs = a[each].astype(np.uint64) << _HIGH | b[other].astype(np.uint64)
        #: The distinct pairs, and per chunk and pair in it the chunk, the pair and the number of links.
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.links = n_a[each] * n_b[other]
        self.chunk = np.searchsorted(np.cumsum(self.n_groups), group_a[each], "right")

    def _groups(self, tokenizers: _Tokenizers) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The group of every token of A and of B, counted over all chunks, and the groups per chunk.

        A chunk's last group takes all that is left, so that a chunk whose bytes differ disturbs no other.
        """
        n, lengths, ends = len(self.chunks.distinct), self.chunks.bytes.sizes(), []
        for ids, sizes in ((self.a, tokenizers.a_sizes), (self.b, tokenizers.b_sizes)):
            chunk = np.repeat(np.arange(n), ids.sizes())
            total = np.append(0, np.cumsum(sizes[ids.values]))
            ends.append(chunk << 40 | np.minimum(total[1:] - total[ids.first[:-1]][chunk], lengths[chunk]))
        both = np.sort(np.concatenate(ends))  # either side has an end only once
        shared = distinct(np.append(both[1:][both[1:] == both[:-1]], np.arange(n) << 40 | lengths))
        return *(np.searchsorted(shared, end) for end in ends), np.bincount(shared >> 40, minlength=n)

    def count_documents(self) -> np.ndarray:
        """How many of the texts hold each distinct pair."""
        text = np.repeat(np.arange(len(self.sound)), np.diff(self.chunks.first))
        own = self.sound[text]
        held = distinct(text[own] * len(self.chunks.distinct) + self.chunks.which[own])
        text, chunk = np.divmod(held, max(1, len(self.chunks.distinct)))
        by_chunk = Lists(self.pair, np.searchsorted(self.chunk, np.arange(len(self.chunks.distinct) + 1)))
        found = by_chunk.take(chunk)
        once = distinct(np.repeat(text, found.sizes()) * len(self.pairs) + found.values)
        return np.bincount(once % max(1, len(self.pairs)), minlength=len(self.pairs))

    def sums(self, counts: np.ndarray, best: np.ndarray) -> list[np.ndarray]:
        """Per text: links whose pair has its A id's highest count, and the counts of all links."""
        n = len(self.chunks.distinct)
        top = (counts == best[(self.pairs >> _HIGH).astype(np.int64)]) & (counts > 0)
        out = []
        for value in (top.astype(np.int64), counts):
            per_chunk = np.zeros(n, np.int64)
            np.add.at(per_chunk, self.chunk, self.links * value[self.pair])
            out.append(np.where(self.sound, self.chunks.per_text(per_chunk), 0))
        return out

    def sizes(self) -> list[np.ndarray]:
        """Per text: tokens of A and of B, groups and links."""
        links = np.zeros(len(self.chunks.distinct), np.int64)
        np.add.at(links, self.chunk, self.links)
        return [np.where(self.sound, self.chunks.per_text(x), 0) for x in (self.a.sizes(), self.b.sizes(), self.n_groups, links)]

    def written(self, numbers: pa.Array) -> pa.Array:
        """Every text's groups as ``a1,a2|b1;a3|b2,b3``; ``numbers`` holds the ids as text."""

        def joined(values: pa.Array, first: np.ndarray, by: str) -> pa.Array:
            return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), values), pa.scalar(by, pa.large_string()))

        edges = np.arange(self.n_groups.sum() + 1)
        sides = [joined(numbers.take(pa.array(ids.values)), np.searchsorted(group, edges), ",") for ids, group in ((self.a, self.a_group), (self.b, self.b_group))]
        chunks = joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), np.append(0, np.cumsum(self.n_groups)), ";")
        texts = joined(chunks.take(pa.array(self.chunks.which)), self.chunks.first, ";")
        return pc.if_else(pa.array(self.sound), texts, pa.scalar("", texts.type)).cast(pa.string())


def _add_up(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of several reports, and the sums of their counts."""
    keys, at = np.unique(np.concatenate([*pairs, np.zeros(0, np.uint64)]), return_inverse=True)
    out = np.zeros(len(keys), np.int64)
    np.add.at(out, at, np.concatenate([*docs, np.zeros(0, np.int64)]))
    return keys, out


def _flat(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy() if len(lists) else np.zeros(0, np.int64)


def _one_list(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values.view(np.int64)))


def align_tokens(
    docs: DataFrame, a_path: str | None = None, b_path: str | None = None, id_col: str = "doc_id", text_col: str = "text",
    n_blocks: int = 64, reports_per_task: int = 64, most_bytes: int = 256 << 20,
) -> DataFrame:
    """Align every document's tokens under two tokenizers and weigh the links by the whole corpus.

    ``a_path`` is the ``.tiktoken`` rank file of a byte-level BPE and ``b_path`` the
    ``.model`` file of a piece model that puts a space before a text; both are
    read where this is called (by default from the folder that ``TOKENIZER_DIR``
    names).  A encodes the text with that space too, and special tokens within texts are plain text.

    Returns ``id_col``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    links, ``n_best`` (links whose pair of ids is found in the most documents of all pairs
    with its A id, ties included), ``count_sum`` (those documents, summed over links) and
    ``groups``, written ``a1,a2|b1;a3|b2,b3``.  Texts that are null, empty or not
    given back by B's pieces have zeros and no groups.  Every row is a document
    of its own, whatever its id.  Other columns are left out.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(a_path or os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks_file = f.read()
    with open(b_path or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    docs = docs.select(F.col(id_col), F.col(text_col))

    def aligned(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Aligned]]:
        for batch in rows:
            for i, j in slices(batch.column(1), 6 << 20):
                part = batch.slice(i, j - i)
                yield part, _Aligned(part.column(1), _tokenizers(ranks_file, model))

    def report(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, found in aligned(rows):
            pairs, counts = _add_up([pairs, found.pairs], [counts, found.count_documents()])
            del found  # before the next texts are aligned
        pairs, counts = pairs[counts > 0], counts[counts > 0]
        block = mix(pairs) % np.uint64(n_blocks)
        order = np.argsort(block, kind="stable")
        cuts = pa.array(np.searchsorted(block[order], np.arange(n_blocks + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order].view(np.int64))) for x in (pairs, counts)]
        team = np.full(n_blocks, TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n_blocks), pa.int32()), pa.array(team), *lists], names=["block", "team", "pairs", "docs"])

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pairs, counts = _add_up([_flat(table["pairs"]).view(np.uint64)], [_flat(table["docs"])])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "team": pa.array([key[1].as_py()], pa.int64()), "pairs": _one_list(pairs), "docs": _one_list(counts)})

    def index(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        pairs = _flat(table["pairs"]).view(np.uint64)
        made = PairIndex.of(distinct(pairs))
        made.add(pairs, _flat(table["docs"]))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "sizes": _one_list(made.sizes), "bits": pa.array([made.bits.tobytes()], pa.binary()),
                         "pairs": _one_list(made.keys), "docs": _one_list(made.counts)})

    reports = materialize(docs.mapInArrow(report, _REPORT))
    teams = (reports.agg(F.max("team")).first()[0] or 0) + 1
    while teams > reports_per_task:
        reports = reports.withColumn("team", F.floor(F.col("team") / reports_per_task)).groupBy("block", "team").applyInArrow(merge, _REPORT)
        teams = -(-teams // reports_per_task)
    blocks = materialize(reports.groupBy("block").applyInArrow(index, "block int, sizes array<long>, bits binary, pairs array<long>, docs array<long>"))

    # One number per id of A, however large the corpus is.
    each = blocks.select(F.explode(F.arrays_zip("pairs", "docs")).alias("x")).select(F.shiftright("x.pairs", 32).alias("a"), "x.docs")
    most = np.array(each.groupBy("a").agg(F.max("docs")).collect(), np.int64).reshape(-1, 2)

    loads, held = [[]], 0
    for row in blocks.select("block", (F.size("pairs") * 17).alias("bytes")).orderBy("block").collect():
        if loads[-1] and held + row["bytes"] > most_bytes:
            loads.append([])
            held = 0
        loads[-1].append(row["block"])
        held += row["bytes"]
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(id_col, text_col, F.lit(0).cast("long").alias("_best"), F.lit(0).cast("long").alias("_sum"))
    for turn, load in enumerate(loads, 1):
        own = blocks.filter(F.col("block").isin(load)).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast({
            own["block"][i].as_py(): (own["sizes"][i].values.to_numpy(), np.frombuffer(own["bits"][i].as_py(), np.uint8),
                                      own["pairs"][i].values.to_numpy().view(np.uint64), own["docs"][i].values.to_numpy())
            for i in range(own.num_rows)
        })
        last = turn == len(loads)

        def weigh(rows: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            indexes = {b: PairIndex(*x) for b, x in shared.value.items()}
            tokenizers = _tokenizers(ranks_file, model)
            best = np.zeros(len(tokenizers.a_sizes), np.int64)
            best[most[:, 0]] = most[:, 1]
            for batch, found in aligned(rows):
                counts, block = np.zeros(len(found.pairs), np.int64), mix(found.pairs) % np.uint64(n_blocks)
                for b, one in indexes.items():
                    at = np.flatnonzero(block == b)
                    counts[at] = one.look_up(found.pairs[at])
                sums = [pa.array(x + batch.column(i).to_numpy()) for i, x in enumerate(found.sums(counts, best), 2)]
                if last:
                    out = [batch.column(0), *map(pa.array, found.sizes()), *sums, found.written(tokenizers.numbers)]
                    yield pa.RecordBatch.from_arrays(out, names=[id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                else:
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *sums], names=batch.schema.names)
                del found

        rows = rows.mapInArrow(weigh, f"`{id_col}` {kind}, {_COUNTS}" if last else rows.schema)
        if not last:
            rows = materialize(rows)
    return rows
