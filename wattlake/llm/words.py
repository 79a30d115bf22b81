"""Word boundaries and word hashes of whole text columns, vectorised over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are handled as UTF-8 bytes, so no text is
decoded and a word never splits a character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_CHUNK = 1 << 20
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _inverse(base: np.uint64) -> np.uint64:
    """The odd number whose product with ``base`` is 1 modulo 2**64."""
    return np.uint64(pow(int(base), -1, 2**64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes, so that any of them can choose a block or an anchor."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class RangeHasher:
    """Hashes of many ranges of one sequence, each in constant time after one cumulative sum."""

    def __init__(self, base: np.uint64, longest: int = 0):
        self.base, self.back = base, _inverse(base)
        self.up, self.down = _powers(self.base, longest), _powers(self.back, longest)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if n >= len(self.up):
            self.up, self.down = _powers(self.base, n), _powers(self.back, n)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * self.up[:n], out=sums[1:])
        return (sums[ends] - sums[starts]) * self.down[starts]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data``; text i owns words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, computed over pieces of bounded size."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        hasher, i = RangeHasher(_BYTE_BASE), 0
        while i < len(out):
            lo = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, lo + _CHUNK, "right")))
            piece = _BYTE_VALUES[self.data[lo : self.ends[j - 1]]]
            out[i:j] = hasher(piece, self.starts[i:j] - lo, self.ends[i:j] - lo)
            i = j
        return mix(out + (self.ends - self.starts).astype(np.uint64))


def utf8_column(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null text is an empty one."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])
#: ASCII letters and all bytes of other characters.
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words_of(texts: pa.Array | pa.ChunkedArray, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Find the runs of ``word_bytes`` in every text; words of neighbouring texts stay apart."""
    data, offsets = utf8_column(texts)
    n = len(data)
    inside = np.append(word_bytes[data], False)
    opens = inside[:n].copy()
    opens[1:] &= ~inside[: n - 1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[text_starts] = inside[text_starts]
    closes = inside[:n] & ~inside[1:]
    text_ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    closes[text_ends] = inside[text_ends]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def window_hashes(word_hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within one text, and the index of each run's first word."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    total = int(counts.sum())
    at = np.arange(total) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    if not total:
        return np.zeros(0, np.uint64), at
    return mix(RangeHasher(_WORD_BASE)(word_hashes, at, at + width)), at


def slices(texts: pa.ChunkedArray | pa.Array, most_bytes: int = 4 << 20) -> list[tuple[int, int]]:
    """Row ranges of a text column that hold about ``most_bytes`` each (one row at least)."""
    _, offsets = utf8_column(texts)
    out, i, n = [], 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most_bytes, "right")) - 1)
        out.append((i, min(j, n)))
        i = out[-1][1]
    return out
