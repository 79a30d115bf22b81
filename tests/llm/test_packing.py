from __future__ import annotations

import itertools
import os
import random
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

from wattlake.llm.packing import fill_sequences, fullest_combination, pack_documents

from .rows import ODD, documents


def test_combination_is_the_fullest_there_is():
    draw = random.Random(5)
    for _ in range(300):
        pieces = [draw.randint(1, 30) for _ in range(draw.randint(0, 9))]
        left = {k: pieces.count(k) for k in pieces}
        room = draw.randint(0, 60)
        chosen = fullest_combination(left, room)
        sums = {sum(c) for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n)}
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= left[k] for k, n in chosen.items())


def test_few_sequences_are_needed():
    draw = random.Random(6)
    counts = {k: draw.randint(0, 40) for k in range(1, 2048)}
    made = fill_sequences(counts, 2048)
    used = defaultdict(int)
    for times, one in made:
        assert sum(k * n for k, n in one.items()) <= 2048
        for k, n in one.items():
            used[k] += times * n
    assert used == {k: n for k, n in counts.items() if n}
    total = sum(k * n for k, n in counts.items())
    # Pieces over half a sequence can't share one, which is the other lower bound.
    assert sum(t for t, _ in made) <= 1.01 * max(total / 2048, sum(n for k, n in counts.items() if k > 1024))


def test_pieces_of_odd_and_given_documents_fill_their_sequences(spark, sf0001):
    rows = ODD + [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(150).collect()]
    rows += [(300 + i, "same text") for i in range(40)] + [(None, "same text")] * 3 + [(400, "日本 " * 900 + "　 x \x85 y  ")]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = pack_documents(documents(spark, rows), capacity=512, with_ids=True, bucket_rows=30).collect()
    expected = defaultdict(int)
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 512 or 512
        for piece, start in enumerate([0, *range(first, len(ids), 512)]):
            part = ids[start : first if piece == 0 else start + 512]
            expected[i, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part)), tuple(part)] += 1
    sequences = defaultdict(list)
    for r in found:
        expected[r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)] -= 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert not any(expected.values())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.02 * sum(r.length for r in found) / 512 + 1


def test_empty_table_and_other_columns(spark):
    from pyspark.sql import functions as F

    docs = documents(spark, [(1, "a")]).withColumn("length", F.lit("x"))
    assert [tuple(r)[:4] for r in pack_documents(docs).collect()] == [(1, 0, 0, 2)]
    assert pack_documents(docs.limit(0)).collect() == []
