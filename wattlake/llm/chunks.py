"""Hand texts to tokenizer libraries in chunks, each distinct one once.

Tokens of common tokenizers never reach from a character over the space after
it.  So a text can be cut before its spaces, and since most words are frequent,
a library needs to encode only a small share of them.
"""

from __future__ import annotations

import base64
import functools
import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattlake.llm.words import utf8_column

#: The pattern by which GPT-2 style tokenizers split a text.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = 32


@functools.lru_cache(maxsize=2)
def byte_level_bpe(ranks_file: bytes):
    """A byte-level BPE from the content of a ``.tiktoken`` file, and the size of every token; made once per Python worker."""
    import tiktoken

    ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in ranks_file.splitlines() if line)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for piece, rank in ranks.items():
        sizes[rank] = len(piece)
    return tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct numbers in ascending order, by sorting, which is several times faster here than by hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


@dataclass
class Lists:
    """Lists of numbers end to end; list i is ``values[first[i]:first[i + 1]]``."""

    values: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, lists: list[list[int]]) -> Lists:
        first = np.append(0, np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists))))
        return cls(np.fromiter(itertools.chain.from_iterable(lists), np.int64, first[-1]), first)

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def take(self, which: np.ndarray) -> Lists:
        """The lists ``which`` in that order."""
        sizes = self.sizes()[which]
        first = np.append(0, np.cumsum(sizes))
        return Lists(self.values[np.arange(first[-1]) + np.repeat(self.first[which] - first[:-1], sizes)], first)


@dataclass
class Chunks:
    """Texts as runs of distinct chunks: text i is made of ``which[first[i]:first[i + 1]]``."""

    distinct: list[str]
    bytes: Lists
    which: np.ndarray
    first: np.ndarray

    def per_text(self, per_chunk: np.ndarray) -> np.ndarray:
        """Sums over every text's chunks of a number known for each distinct chunk."""
        return np.diff(np.append(0, np.cumsum(per_chunk[self.which]))[self.first])


def cut_texts(data: np.ndarray, offsets: np.ndarray) -> Chunks:
    """Cut UTF-8 texts before each run of spaces that follows another character.

    A run after a character of three or four bytes isn't cut, as that may be white
    space itself, nor is a single space that ends its text.
    """
    n = len(data)
    cut = np.zeros(n + 1, dtype=bool)
    if n > 2:
        ascii_before = (data[:-1] > _SPACE) & (data[:-1] < 127)
        cut[1:n] = (data[1:] == _SPACE) & ascii_before
        cut[2:n] |= (data[2:] == _SPACE) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
        filled = offsets[1:][offsets[1:] > offsets[:-1]]
        cut[filled - 1] = False
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    return Chunks(coded.dictionary.cast(pa.large_string()).to_pylist(), Lists(*utf8_column(coded.dictionary)), coded.indices.to_numpy(), np.searchsorted(edges, offsets))
