"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A document is
given the language whose profile its own most frequent n-grams are least out of
place in: the sum over them of how far apart the two ranks are, with the
profile's length for an n-gram the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.llm.columns import with_text_columns

UNDETERMINED = "und"
_SHIFT = np.uint64(21)


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    out = np.zeros(0x110000, dtype=np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters within words (word ends count as a character), with their counts."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)].astype(np.uint64)
    codes = np.concatenate([codes[:1][codes[:1] != 0], codes[1:][(codes[1:] != 0) | (codes[:-1] != 0)]])
    if not codes.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.concatenate([np.zeros(1, np.uint64), codes, np.zeros(int(codes[-1] != 0), np.uint64)])
    pairs = codes[:-1] << _SHIFT | codes[1:]
    triples = (pairs[:-1] << _SHIFT | codes[2:])[codes[1:-1] != 0]
    return np.unique(np.concatenate([codes[codes != 0], pairs, triples]), return_counts=True)


@dataclass
class Profiles:
    """Ranks of n-grams per language: row i of ``ranks`` holds those of ``ngrams[i]``, ``length`` where a profile lacks it."""

    languages: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    length: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language with the nearest profile, and a score from 0 to 1; ``und`` and 0 for a text without letters."""
        ngrams, counts = _ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        own = ngrams[np.argsort(-counts, kind="stable")[: self.length]]
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        known = self.ngrams[at] == own
        away = np.abs(self.ranks[at[known]] - np.flatnonzero(known)[:, None]).sum(axis=0) + self.length * int((~known).sum())
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (self.length * len(own))


def learn_profiles(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 2_000, length: int = 300
) -> Profiles:
    """Profiles of all languages named in ``lang_col``.

    A language with more than ``docs_per_language`` documents is learned from
    about that many, chosen by a hash of their ids; whole texts are read.  Rows
    without a language or a text are left out.
    """
    labelled = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter("lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return Profiles([], np.zeros(0, np.uint64), np.zeros((0, 0), np.int64), length)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < 1_000_003 * share[F.col("lang")]).filter("text is not null")

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ngrams, counts = _ngrams(text.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(ngrams), pa.string()), pa.array(ngrams.view(np.int64)), pa.array(counts)], names=["lang", "ngram", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = counted.withColumn("rank", F.row_number().over(order) - 1).filter(F.col("rank") < length).collect()
    languages = sorted({r["lang"] for r in rows})
    ngrams = np.unique(np.array([r["ngram"] for r in rows], dtype=np.int64).view(np.uint64))
    ranks = np.full((len(ngrams), len(languages)), length, dtype=np.int64)
    at = np.searchsorted(ngrams, np.array([r["ngram"] for r in rows], dtype=np.int64).view(np.uint64))
    ranks[at, [languages.index(r["lang"]) for r in rows]] = [r["rank"] for r in rows]
    return Profiles(languages, ngrams, ranks, length)


def identify_languages(docs: DataFrame, profiles: Profiles, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text.

    A null text, or one without letters, is ``und`` with score 0.  The score is
    1 minus the out-of-place distance as a share of the largest possible one.
    Equal distances go to the language that sorts first.
    """

    def identify(texts: pa.Array) -> list[pa.Array]:
        found = [profiles.identify(t.as_py()) for t in texts]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return with_text_columns(docs, text_col, "lang_pred string, score double", identify)
