"""A quality score from hashed word n-grams.

Texts become counts of single words and pairs of neighbouring words, hashed to
a fixed number of weights.  A logistic regression over them is trained with
follow-the-regularised-leader updates, which keep the weights of rare n-grams
at exactly zero.  A score is a sparse dot product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.labelled import labelled_texts
from adlens.llm.words import LETTERS_AND_SIGNS, groups, sequence_hashes, word_hashes

BUCKETS = 1 << 18
SAMPLE = 8_000  # labelled documents to learn from, at most
PASSES = 3
RATE, SMOOTH, L1, L2 = 0.3, 1.0, 0.02, 0.1
SAME_WORD = 1  # bucket of all pairs of a word with itself; bucket 0 is the constant


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the n-grams of every text, text after text, and the ``n + 1`` offsets.

    Runs of letters and runs of other signs are words, in the case they have.
    Pairs of equal words share one bucket, so that repetition shows whatever
    the word.  Every text starts with the constant's bucket.
    """
    words, at = word_hashes(texts, kinds=LETTERS_AND_SIGNS)
    n = len(at) - 1
    pairs = (sequence_hashes(words, 2) % (BUCKETS - 2)).astype(np.int32) + 2
    pairs[words[1:] == words[:-1]] = SAME_WORD
    sizes = np.diff(at)
    ends = at[1:][sizes > 0] - 1  # the pair that starts at a text's last word is none
    inner = np.ones(len(words), bool)
    inner[ends] = False
    single = (words % (BUCKETS - 2)).astype(np.int32) + 2
    owner = np.repeat(np.arange(n), sizes)
    order_sizes = 1 + sizes + np.maximum(sizes - 1, 0)
    out = np.zeros(int(order_sizes.sum()), np.int32)
    start = np.concatenate([[0], np.cumsum(order_sizes)])
    place = np.arange(len(words)) - at[owner]
    out[start[owner] + 1 + place] = single
    keep = np.flatnonzero(inner)
    out[start[owner[keep]] + 1 + sizes[owner[keep]] + place[keep]] = pairs[keep]
    return out, start


def _values(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of one text and their values: shares of the text's n-grams, damped and of length one."""
    distinct, counts = np.unique(buckets, return_counts=True)
    values = np.sqrt(counts)
    values[0] = 0
    norm = np.sqrt((values**2).sum())
    values = values / norm if norm else values
    values[0] = 0.2
    return distinct, values


def train(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Learn one weight for each bucket from (buckets of a text, label) pairs."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    prepared = [(*_values(b), y) for b, y in examples]
    order = np.random.default_rng(5)

    def weights(i):
        held = np.sign(z[i]) * L1 - z[i]
        return np.where(np.abs(z[i]) > L1, held / ((SMOOTH + np.sqrt(n[i])) / RATE + L2), 0.0)

    for _ in range(passes):
        for k in order.permutation(len(prepared)):
            i, x, y = prepared[k]
            w = weights(i)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - y) * x
            z[i] += gradient - (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / RATE * w
            n[i] += gradient**2
    return weights(slice(None)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame, label: str, learn: Column, sample: int = SAMPLE) -> np.ndarray:
    """Train on about ``sample`` labelled documents at most; without any, all weights are zero."""

    def hashed(batches):
        for batch in batches:
            for a, b in groups(batch.column(0)):
                part = batch.slice(a, b - a)
                found, at = features(part.column(0))
                rows = [found[i:j].tobytes() for i, j in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), pa.array(rows, pa.binary())], ["doc_id", "label", "buckets"])

    chosen = labelled_texts(docs, labels, label, learn, sample).select("text", "doc_id", "label")
    rows = chosen.mapInArrow(hashed, "doc_id long, label int, buckets binary").collect()
    rows.sort(key=lambda r: (r.doc_id, r.buckets))
    return train([(np.frombuffer(r.buckets, np.int32), r.label) for r in rows])


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row of ``docs``; null and empty texts get the constant's score."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        w = shared.value
        for batch in batches:
            for a, b in groups(batch.column(1)):
                part = batch.slice(a, b - a)
                found, at = features(part.column(1))
                scores = []
                for i, j in zip(at, at[1:]):
                    buckets, values = _values(found[i:j])
                    scores.append(1 / (1 + np.exp(-np.clip(w[buckets] @ values, -30, 30))))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
