from __future__ import annotations

import os

import pytest
import tiktoken

from wattlake.llm.tokens import encode_documents, read_ranks

from .rows import documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = [None, "", "I'll  go   there\n\n  x\t\x1c\x85y's 123½ ²", "日本語 🎉🎉 é", "a" * 300, "zq7" * 60, "   ", "\n\n\n a", "<|endoftext|>", "word " * 3_000]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_equal_to_the_tokenizer_library(spark, sf0001, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rows = list(enumerate(TEXTS)) + [(100 + r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").limit(40).collect()]
    found = {r.doc_id: r for r in encode_documents(documents(spark, rows), path).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert list(found[i].ids) == library.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
