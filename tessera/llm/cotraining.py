"""Quality classifier by co-training two views of a document.

One logistic model reads the words and symbols of the text, the other its metadata:
language, source, size and line layout.  In every round each model labels the unlabelled
documents it is sure of for the other one, which then learns from them as well.  In the
end a held-out part of the labels calibrates both views and weighs them against each other.

A null text counts as empty; null metadata is a value of its own.  Every row gets a
score between 0 and 1.  Without labels of both kinds it is the share of good labels.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import saved

ROUNDS = 3
#: A model passes on a label when it is at least so sure of it.
CONFIDENCE = 0.95
SOURCES, LANGUAGES = 16, 8

KINDS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "stop": ".,;:?", "mark": "!\"'()-",
         "symbol": "#$%&*+/<=>@[\\]^_`{|}~"}


def text_view(text: str) -> list[float]:
    """Shares of repeated words and of kinds of characters."""
    words = text.split()
    n, size = max(len(words), 1), max(len(text), 1)
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = [data[list(letters.encode())].sum() / size for letters in KINDS.values()]
    echoes = sum(map(str.__eq__, words, words[1:])) / n
    distinct = len(set(words)) / n
    length = sum(map(len, words)) / n
    return [echoes, distinct, distinct * math.log1p(n) / 5, length / 10, *(min(1.0, 10 * k) for k in kinds), *kinds]


def metadata_view(text: str, lang: str | None, source: str | None, n_chars: int | None) -> list[float]:
    """Size, line layout, and hashed language and source."""
    lines = text.count("\n") + 1
    size = math.log1p(max(n_chars if n_chars is not None else len(text), 0))
    out = [size / 10, math.log1p(lines) / 5, math.log1p(len(text) / lines) / 10, float(n_chars is None)]
    for value, buckets in ((source, SOURCES), (lang, LANGUAGES)):
        hot = [0.0] * buckets
        hot[zlib.crc32(repr(value).encode()) % buckets] = 1.0
        out += hot
    return out


@dataclass(frozen=True)
class Logistic:
    """Coefficients of a logistic model."""

    weights: np.ndarray
    intercept: float

    def margin(self, rows: np.ndarray) -> np.ndarray:
        """Log odds, bounded."""
        return np.clip(rows @ self.weights + self.intercept, -30, 30)


@dataclass(frozen=True)
class QualityModel:
    """Both views and their calibrated combination."""

    text: Logistic
    metadata: Logistic
    both: Logistic

    def score(self, texts: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        """Probability of good quality and the log odds of each view."""
        texts = [t or "" for t in texts.to_pylist()]
        if not texts:
            return pa.array([], pa.struct({"score": pa.float64(), "text": pa.float64(), "metadata": pa.float64()}))
        text = self.text.margin(np.array([text_view(t) for t in texts]))
        meta = self.metadata.margin(np.array([
            metadata_view(*row) for row in zip(texts, lang.to_pylist(), source.to_pylist(), n_chars.to_pylist())]))
        score = 1 / (1 + np.exp(-self.both.margin(np.column_stack([text, meta]))))
        return pa.StructArray.from_arrays([pa.array(score), pa.array(text), pa.array(meta)], ["score", "text", "metadata"])


def fit_logistic(rows: DataFrame, features: str, width: int) -> Logistic:
    """Fit on ``features`` (array) and ``label``; a constant model where one label lacks."""
    counts = dict(rows.groupBy("label").count().collect())
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        share = good / (good + bad) if good + bad else 0.5
        return Logistic(np.zeros(width), 30 * (2 * share - 1))
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(rows.select(array_to_vector(features).alias("features"), "label"))
    return Logistic(model.coefficients.toArray(), model.intercept)


def margin_column(model: Logistic, features: str) -> Column:
    """Log odds of an array column."""
    weights = F.lit([float(w) for w in model.weights])
    return F.aggregate(F.zip_with(features, weights, lambda x, w: x * w), F.lit(float(model.intercept)), lambda a, x: a + x)


def cotrain(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> QualityModel:
    """Fit on all documents: the labelled ones, and all others by the labels the views exchange.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in either don't count,
    and of repeated labels of a document the lowest holds.
    """
    spark = docs.sparkSession

    @F.arrow_udf("text array<double>, metadata array<double>")
    def views(texts: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        rows = [(t or "", *rest) for t, *rest in zip(*(c.to_pylist() for c in (texts, lang, source, n_chars)))]
        return pa.array([{"text": text_view(r[0]), "metadata": metadata_view(*r)} for r in rows],
                        pa.struct({"text": pa.list_(pa.float64()), "metadata": pa.list_(pa.float64())}))

    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label"))
    features = docs.select("doc_id", views("text", "lang", "source", "n_chars").alias("v")).select("doc_id", "v.*")
    table = saved(spark, features.join(known, "doc_id", "left").withColumn(
        "held_out", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0))
    labelled = table.where("label is not null")
    learning, held_out, rest = labelled.where("not held_out"), labelled.where("held_out"), table.where("label is null")
    width = {"text": len(text_view("")), "metadata": len(metadata_view("", None, None, None))}
    models = {view: fit_logistic(learning, view, width[view]) for view in width}
    sure = math.log(confidence / (1 - confidence))
    for _ in range(rounds):
        lessons = {}
        for view, other in (("text", "metadata"), ("metadata", "text")):
            odds = margin_column(models[other], other)
            told = rest.withColumn("odds", odds).where(F.abs("odds") >= sure).withColumn("label", (F.col("odds") > 0).cast("double"))
            lessons[view] = learning.select(view, "label").union(told.select(view, "label"))
        models = {view: fit_logistic(lessons[view], view, width[view]) for view in width}
    calibration = held_out.select("label", F.array(*[margin_column(models[v], v) for v in ("text", "metadata")]).alias("odds"))
    return QualityModel(models["text"], models["metadata"], fit_logistic(calibration, "odds", 2))


def quality_column(model: QualityModel) -> Column:
    """Struct (score, text, metadata) from the columns text, lang, source and n_chars."""
    return F.arrow_udf(lambda *columns: model.score(*columns), "score double, text double, metadata double")(
        "text", "lang", "source", "n_chars")
