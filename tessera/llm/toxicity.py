"""Toxicity scores from character n-grams.

A linear classifier reads how densely the n-grams of 4, 6 and 8 UTF-8 bytes stand in a
text, each scaled by its naive Bayes log-count ratio between toxic and other texts.

It is fitted on a sample of labelled rows of bounded size and then scores whole
texts.  A null text counts as empty and gets the score of a text without any
n-gram.  Without labels of both kinds every score is the share of toxic labels.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = (4, 6, 8)
BUCKET_BITS = 20
#: Labelled rows that a fit reads at most, chosen by a hash of their doc_id.
MAX_TRAINING_ROWS = 8_000
#: A-Z are lower-cased and white space becomes blanks.
NORMAL = bytes(ord(" ") if chr(c) in "\t\n\v\f\r" else c + 32 if ord("A") <= c <= ord("Z") else c for c in range(256))


def ngrams(text: str) -> tuple[np.ndarray, int]:
    """Hash buckets of all n-grams of a text, and its length in bytes."""
    data = np.frombuffer(f" {text} ".encode().translate(NORMAL), np.uint8).astype(np.uint64)
    value, found = np.zeros(len(data), np.uint64), [np.empty(0, np.uint32)]
    for n in range(1, min(max(ORDERS), len(data)) + 1):
        value = value[:len(data) - n + 1] << np.uint64(8) | data[n - 1:]
        if n in ORDERS:
            hashed = (value + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
            found.append(hashed.astype(np.uint32))
    return np.concatenate(found), len(data)


def densities(buckets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets and the logarithm of their density, damped for short texts."""
    distinct, count = np.unique(buckets, return_counts=True)
    return distinct, np.log1p(count * 3000 / (length + 300))


@dataclass(frozen=True)
class NgramModel:
    """Weights of the hash buckets and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        buckets, length = ngrams(text)
        distinct, value = densities(buckets[self.weights[buckets] != 0], length)
        return float(sigmoid(self.weights[distinct] @ value + self.intercept))


def sigmoid(x: np.ndarray) -> np.ndarray:
    """Logistic function without overflow."""
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ngrams(texts: list[str], toxic: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> NgramModel:
    """Fit the scaled linear classifier by accelerated gradient steps on the logistic loss."""
    toxic = toxic.astype(np.float64)
    n, size = len(texts), 1 << BUCKET_BITS
    if not n or toxic.min() == toxic.max():
        share = float(toxic.mean()) if n else 0.5
        return NgramModel(np.zeros(size, np.float32), 30 * (2 * share - 1))
    # Smoothed totals of each n-gram among toxic texts and among the others.
    totals = np.ones((2, size))
    for text, label in zip(texts, toxic.astype(int)):
        distinct, value = densities(*ngrams(text))
        totals[label, distinct] += value
    ratio = np.log(totals[1] / totals[1].sum()) - np.log(totals[0] / totals[0].sum())
    # A ratio that chance may explain counts as zero.
    ratio[np.abs(ratio) * np.sqrt(np.minimum(totals[1], 50)) <= 4] = 0
    telling = np.flatnonzero(ratio)
    column = np.zeros(size, np.int64)
    column[telling] = np.arange(len(telling))
    parts = []
    for i, text in enumerate(texts):
        buckets, length = ngrams(text)
        distinct, value = densities(buckets[ratio[buckets] != 0], length)
        parts.append((np.full(len(distinct), i), column[distinct], value * ratio[distinct]))
    row, at, value = (np.concatenate(part) for part in zip(*parts))
    weights = ahead = np.zeros(len(telling))
    bias = float(np.log(toxic.mean() / (1 - toxic.mean())))
    rate = 2 / max((value**2).sum() / n, 1)
    for step in range(steps):
        error = sigmoid(np.bincount(row, ahead[at] * value, minlength=n) + bias) - toxic
        slope = np.bincount(at, error[row] * value, minlength=len(telling)) / n + penalty * ahead
        after = ahead - rate * slope
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
        bias -= 2 * error.mean()
    full = np.zeros(size, np.float32)
    full[telling] = weights * ratio[telling]
    return NgramModel(full, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> NgramModel:
    """Fit on at most ``max_rows`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either don't count,
    and of repeated labels of a document the highest holds.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("double"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += [t or "" for t in batch["text"].to_pylist()]
            toxic += batch["toxic"].to_pylist()
        yield pa.record_batch({"model": pa.array([pickle.dumps(fit_ngrams(texts, np.array(toxic)))], pa.binary())})

    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(fitted[0]) if fitted else fit_ngrams([], np.empty(0))


def toxicity_column(text: Column | str, model: NgramModel) -> Column:
    """Probability of toxicity of a text column."""
    return F.arrow_udf(lambda texts: pa.array([model.score(t or "") for t in texts.to_pylist()], pa.float64()),
                       "double")(text)
