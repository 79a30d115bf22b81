from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wattlake.llm.alignment import align_tokens
from wattlake.llm.pair_index import PairIndex

from .rows import ODD, documents

# Made-up texts: characters of several bytes, a piece model's own space, special tokens, byte names and long runs.
TEXTS = ["▁a b", " ", "  x ", "日本語 🎉🎉 é ñ\n\n", "<|endoftext|> <s> <0x41>", "a" * 3_000, "zq7" * 90, "\x00a \x85 b　 c", "12 345  6", "tab\there\r\n and"]


def expected(rows):
    """Align whole texts token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    found, held = [], Counter()
    for i, text in rows:
        ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
        sizes = [len(a.id_to_token(x)) for x in ids[0]], [1 if b.is_byte(x) else len(b.id_to_piece(x).replace("▁", " ").encode()) for x in ids[1]]
        ends = [np.cumsum([0, *s]).tolist()[1:] for s in sizes]
        groups = []
        if ends[0] and ends[0][-1] == ends[1][-1]:
            at = [0, 0]
            after = [{end: k for k, end in enumerate(side, 1)} for side in ends]
            for end in sorted(after[0].keys() & after[1].keys()):
                to = [side[end] for side in after]
                groups.append(tuple(ids[k][at[k] : to[k]] for k in (0, 1)))
                at = to
        found.append((i, groups))
        held.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    out = []
    for i, groups in found:
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(held[p] == best[p[0]] for p in links), sum(held[p] for p in links), written))
    return sorted(out, key=repr)


def test_equal_to_aligning_whole_texts(spark, sf0001):
    assert all(len(c) == 1 for c in ByteLevel.alphabet())
    rows = ODD + list(enumerate(TEXTS, 50)) + [(r.doc_id + 100, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(120).collect()]
    docs, right = documents(spark, rows).repartition(5), expected(rows)
    assert sorted(map(tuple, align_tokens(docs).collect()), key=repr) == right
    # Reports added up in several steps, and counts loaded a few blocks at a time.
    assert sorted(map(tuple, align_tokens(docs, n_blocks=5, reports_per_task=2, most_bytes=200_000).collect()), key=repr) == right


def test_empty_table(spark):
    assert align_tokens(documents(spark, [])).collect() == []


def test_every_key_has_a_place_of_its_own():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 50_000, dtype=np.uint64))
    index = PairIndex.of(keys[::2])
    index.add(keys[::2], np.arange(len(keys[::2])))
    index.add(keys[:100:2], np.ones(50, np.int64))
    assert sorted(index.places(keys[::2]).tolist()) == list(range(len(keys[::2])))
    assert index.look_up(keys[::2]).tolist() == [i + (i < 50) for i in range(len(keys[::2]))]
    assert not index.look_up(keys[1::2]).any()
    assert PairIndex.of(keys[:0]).look_up(keys[:3]).tolist() == [0, 0, 0]
