"""Importance resampling towards a target distribution of word features.

Texts are lower-cased (A-Z only) and split into words by an untrained pre-tokeniser.
Windows over the words are hashed into buckets, once for all documents and once for the
target texts.  A bucket's gain is the smoothed log ratio of its two shares; a document's
weight is the sum over its features.  Gumbel noise, keyed by the doc_id, turns the highest
scores into a draw without replacement in proportion to the weights.

A null or empty text has no words, weight 0 and is never drawn.  Rows that repeat a doc_id
get the same noise.  A row without a doc_id has no noise, so its score and rank are null.
With an empty target, or no documents, all shares are the smoothing alone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from tessera.llm.components import saved
from tessera.operators.ranking import rank_rows

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x{00}-\x{2F}\x{3A}-\x{60}\x{7B}-\x{7F}]+"
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def feature_buckets(text: str, splitter: pre_tokenizers.Split, max_words: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of 1 to ``max_words`` words, joined by one space."""
    text = text.translate(LOWER)
    words = [(word.encode(), start) for word, (start, _) in splitter.pre_tokenize_str(text)]
    found = [zlib.crc32(word) for word, _ in words]
    for size in range(2, max_words + 1):
        found += [zlib.crc32(b" ".join([word for word, _ in words[at:at + size]])) for at in range(len(words) - size + 1)]
    return len(words), [code % buckets for code in found]


def featurized(texts: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """The table with ``n_words`` and ``buckets`` in place of ``text``."""
    @F.arrow_udf("n_words bigint, buckets array<int>")
    def features(column: pa.Array) -> pa.Array:
        splitter = pre_tokenizers.Split(Regex(BETWEEN_WORDS), behavior="removed")
        found = [feature_buckets(text or "", splitter, max_words, buckets) for text in column.to_pylist()]
        sizes = np.cumsum([0] + [len(codes) for _, codes in found]).astype(np.int32)
        codes = np.fromiter((code for _, codes in found for code in codes), np.int32, int(sizes[-1]))
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.ListArray.from_arrays(pa.array(sizes), pa.array(codes))],
            ["n_words", "buckets"])

    others = [c for c in texts.columns if c != "text"]
    return texts.select(*others, features("text").alias("found")).select(*others, "found.*")


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """Features in each bucket; as many rows as buckets come to the driver."""
    counts = np.zeros(buckets)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target share to source share, with one feature added to each bucket."""
    n = len(source)
    ratio = (target + 1) * (source.sum() + n) / ((source + 1) * (target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_sample(docs: DataFrame, target: DataFrame, max_words: int = 1, buckets: int = 10_000,
                      min_words: int = 20, percent: int = 10, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn: those with
    the highest scores, ties to the smaller doc_id.  ``rank`` numbers them from 1 and is null for the rest.
    """
    spark = docs.sparkSession
    features = saved(spark, featurized(docs.select("doc_id", "text"), max_words, buckets))
    gains = bucket_gains(histogram(features, buckets), histogram(featurized(target.select("text"), max_words, buckets), buckets))

    @F.arrow_udf("bigint")
    def weight(column: pa.Array) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(gains[column.flatten().to_numpy()])])
        ends = np.cumsum(column.value_lengths().to_numpy())
        return pa.array(np.diff(sums[np.concatenate([[0], ends])]), pa.int64())

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = features.select("doc_id", F.size("buckets").cast("bigint").alias("n_features"), weight("buckets").alias("weight"),
                             "n_words").withColumn("score", F.col("weight") + noise)
    scored = saved(spark, scored)
    may_win = F.coalesce((F.col("n_words") >= min_words) & F.col("score").isNotNull(), F.lit(False))
    pool = scored.where(may_win)
    n = pool.count()
    ranked = rank_rows(pool.withColumn("order", -F.col("score")), ["order", "doc_id"], n_rows=n, name="rank")
    drawn = ranked.withColumn("rank", F.when(F.col("rank") <= n * percent // 100, F.col("rank")))
    out = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(out).union(scored.where(~may_win).withColumn("rank", F.lit(None).cast("bigint")).select(out))
