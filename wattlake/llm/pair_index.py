"""Counts of many distinct 64-bit keys in dense vectors, found by minimal perfect hashing.

A key's place comes from bit arrays.  In the first, a bit is set where exactly one
key hashes to; keys that met others there try the next array.  The number of set
bits before a key's own is its place, so n keys fill n places and no slot is
wasted.  A foreign key can hit a set bit too, so each place also holds its key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wattlake.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(keys + np.uint64(level + 1) * _STEP) % np.uint64(size)).astype(np.int64)


@dataclass
class PairIndex:
    """A minimal perfect hash of some keys, with the key and the count of every place."""

    sizes: np.ndarray
    bits: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))

    @classmethod
    def of(cls, keys: np.ndarray) -> PairIndex:
        """An index of distinct keys, all with a count of 0."""
        sizes, arrays, left = [], [], keys.astype(np.uint64)
        while len(left):
            size = -(-max(64, len(left) * 3 // 2) // 8) * 8
            at = _hashed(left, len(sizes), size)
            met = np.bincount(at, minlength=size)
            arrays.append(np.packbits(met == 1, bitorder="little"))
            sizes.append(size)
            left = left[met[at] > 1]
        out = cls(np.array(sizes, np.int64), np.concatenate([*arrays, np.zeros(0, np.uint8)]), np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64))
        out.keys[out.places(keys.astype(np.uint64))] = keys
        return out

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key of the index; any place, or -1, for others."""
        out, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + _hashed(keys[left], level, size)
            byte, bit = at >> 3, (at & 7).astype(np.uint8)
            hit = (self.bits[byte] >> bit & 1).astype(bool)
            below = np.bitwise_count(self.bits[byte] & ((np.uint8(1) << bit) - np.uint8(1)))
            out[left[hit]] = (self.before[byte] + below)[hit]
            left, start = left[~hit], start + size
        return out

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add a vector of counts, given for keys of the index."""
        np.add.at(self.counts, self.places(keys), counts)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """The count of every key; 0 for one that isn't in the index."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = self.places(keys)
        return np.where((at >= 0) & (self.keys[at] == keys), self.counts[at], 0)
