"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Labels exist for documents, not for sentences.  A document is taken to be toxic
if at least one of its sentences is, so its probability is the noisy-or of its
sentences': one minus the chance that every sentence is harmless.  Fitting that
to document labels teaches the sentence model which words offend, and the
sentence scores then point to the offending places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm import words as W
from wattlake.llm.columns import with_text_columns

_SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


class _Sentences:
    """Words of many texts with the sentence and the text each stands in."""

    def __init__(self, texts: pa.Array):
        found = W.words_of(texts, W.LETTERS)
        ended = np.cumsum(_SENTENCE_ENDS[found.data])
        found.data = W.LOWER[found.data]
        self.words, self.hashes = found, found.hashes()
        self.text_of_word = np.repeat(np.arange(len(texts)), np.diff(found.first))
        place = ended[found.starts] + self.text_of_word  # rises at every sentence end and at every new text
        self.head = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, np.int64)
        self.of_word = np.repeat(np.arange(len(self.head)), np.diff(np.append(self.head, len(place))))
        self.text = self.text_of_word[self.head]


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0.0, z)


@dataclass
class SentenceModel:
    """A logistic model of one sentence: weights of word hashes, and the level of a sentence without them."""

    words: np.ndarray
    weights: np.ndarray
    level: float

    def evidence(self, found: _Sentences) -> np.ndarray:
        """The log-odds of every sentence."""
        if not len(self.words):
            return np.full(len(found.head), self.level)
        at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == found.hashes)
        return self.level + np.bincount(found.of_word[known], self.weights[at[known]], minlength=len(found.head))


def _fit(text: np.ndarray, sentence: np.ndarray, word: np.ndarray, plain: np.ndarray, toxic: np.ndarray, start: np.ndarray, steps: int) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of document labels under the noisy-or.

    Sentence ``sentence[i]`` holds word ``word[i]`` and stands in document
    ``text[sentence[i]]``; document d has ``plain[d]`` more sentences without words of the model.
    """
    n, sizes = len(toxic), plain + np.bincount(text, minlength=len(toxic))
    rate = np.clip(toxic.mean(), 0.01, 0.99)
    at = np.append(start, np.log(rate / max(1.0, sizes.mean())))
    pull = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, n - toxic.sum()))
    speed, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        z = at[-1] + np.bincount(sentence, at[word], minlength=len(text))
        harm = np.bincount(text, _softplus(z), minlength=n) + plain * _softplus(at[-1])
        slope = pull * np.where(toxic == 1, -1.0 / np.expm1(np.maximum(harm, 1e-9)), 1.0)
        per_sentence = slope[text] / (1.0 + np.exp(-z))
        grad = np.append(np.bincount(word, per_sentence[sentence], minlength=len(start)), per_sentence.sum() + (slope * plain).sum() / (1.0 + np.exp(-at[-1])))
        grad[:-1] += 1e-4 * at[:-1]
        speed, square = 0.9 * speed + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        at = at - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at[:-1], float(at[-1])


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_docs: int = 50_000, vocabulary: int = 4_000, min_docs: int = 5, steps: int = 500,
) -> SentenceModel:
    """Fit the sentence model to document labels (1 toxic, 0 not; others are left out).

    At most ``sample_docs`` labelled documents are used, chosen by a hash of
    their ids, each with its whole text.  The model's words are the
    ``vocabulary`` most associated with toxic documents, among those in
    ``min_docs`` or more documents that are at least e times as common in toxic ones.  Without labels of both kinds every
    sentence gets the share of toxic documents as its level.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).filter("id is not null and toxic in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id").select("toxic", "text")

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found, toxic = _Sentences(batch.column(1)), batch.column(0).to_numpy()
            pairs = np.unique(np.stack([found.text_of_word.astype(np.uint64), found.hashes]), axis=1) if len(found.hashes) else np.zeros((2, 0), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), pa.array(toxic[pairs[0].astype(np.int64)])], names=["word", "toxic"])

    totals = chosen.groupBy("toxic").count().collect()
    sizes = {r["toxic"]: r["count"] for r in totals}
    if len(sizes) < 2:
        rate = np.clip(float(next(iter(sizes), 0)), 1e-6, 1 - 1e-6)
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    lean = F.log((bad + 0.5) / (sizes[1] + 1)) - F.log((good + 0.5) / (sizes[0] + 1))
    seen = sample.mapInArrow(count, "word long, toxic int").groupBy("word").agg(F.count("*").alias("n"), lean.alias("lean"), (lean / F.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))).alias("strength"))
    rows = seen.filter((F.col("n") >= min_docs) & (F.col("lean") > 1)).orderBy(F.desc("strength"), "word").limit(vocabulary).collect()
    words = np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    words, start = words[order], np.array([r["lean"] for r in rows])[order]

    def outline(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: its label, its number of sentences, and the model's words with their sentences."""
        for batch in rows:
            found = _Sentences(batch.column(1))
            at = np.minimum(np.searchsorted(words, found.hashes), max(0, len(words) - 1))
            known = np.flatnonzero(words[at] == found.hashes) if len(words) else np.zeros(0, np.int64)
            cuts = pa.array(np.append(0, np.cumsum(np.bincount(found.text_of_word[known], minlength=batch.num_rows))), pa.int32())
            lists = [pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (found.of_word[known], at[known])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.bincount(found.text, minlength=batch.num_rows)), *lists], names=["toxic", "n", "sentences", "words"])

    outlines = sample.mapInArrow(outline, "toxic int, n long, sentences array<int>, words array<int>").toPandas()
    text, sentence, word, plain = [], [], [], []
    for d, (n, own, found) in enumerate(zip(outlines["n"], outlines["sentences"], outlines["words"], strict=True)):
        distinct, which = np.unique(np.asarray(own, dtype=np.int64), return_inverse=True)
        sentence.append(which + len(text))
        text += [d] * len(distinct)
        word.append(np.asarray(found, dtype=np.int64))
        plain.append(n - len(distinct))
    weights, level = _fit(np.array(text, dtype=np.int64), np.concatenate(sentence), np.concatenate(word), np.array(plain, dtype=float), outlines["toxic"].to_numpy(), start, steps)
    return SentenceModel(words, weights, level)


def score_toxicity(docs: DataFrame, model: SentenceModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``offending`` to every row.

    ``offending`` lists the sentences that are likelier toxic than not, with
    their number (from 0, among sentences with words), score and text.  A null
    text, or one without words, scores as a single sentence without known words.
    """

    def score(texts: pa.Array) -> list[pa.Array]:
        columns = [_score(texts.slice(i, j - i), model) for i, j in W.slices(texts)]
        return [pa.concat_arrays([c[k] for c in columns]) for k in range(3)] if columns else _score(texts, model)

    return with_text_columns(docs, text_col, "score double, predicted int, offending array<struct<sentence:int,score:double,text:string>>", score)


def _score(texts: pa.Array, model: SentenceModel) -> list[pa.Array]:
    found = _Sentences(texts)
    odds = model.evidence(found)
    harm = np.bincount(found.text, _softplus(odds), minlength=len(texts))
    harm[np.bincount(found.text, minlength=len(texts)) == 0] = _softplus(np.array(model.level))
    scores = -np.expm1(-harm)
    bad = np.flatnonzero(odds > 0)
    last = np.append(found.head[1:], len(found.hashes)) - 1
    spans = zip(found.words.starts[found.head[bad]].tolist(), found.words.ends[last[bad]].tolist(), strict=True)
    original, _ = W.utf8_column(texts)
    first = np.searchsorted(found.text, found.text[bad])
    structs = pa.StructArray.from_arrays(
        [pa.array((bad - first).astype(np.int32)), pa.array(1 / (1 + np.exp(-odds[bad]))), pa.array([original[a:b].tobytes().decode() for a, b in spans], pa.string())],
        names=["sentence", "score", "text"],
    )
    cuts = np.append(0, np.cumsum(np.bincount(found.text[bad], minlength=len(texts)))).astype(np.int32)
    return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.ListArray.from_arrays(pa.array(cuts), structs)]
