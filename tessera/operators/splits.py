"""Exact, repeatable splits, folds and mini-batches.

Randomness is a seeded 64-bit hash of the row id, so membership is the same
on every run and for every partitioning.  Exact sizes come from the bucketed
global rank (no single-partition window).  Class quotas are computed from
per-class counts, a table with one row per class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import rank_rows, seeded_hash


def _hash_rank(df: DataFrame, id_col: str, seed: int, by: list[str] | None = None, salt: list[str] | None = None,
               name: str = "_r") -> DataFrame:
    h = seeded_hash(seed, *(salt or []), id_col)
    return rank_rows(df.withColumn("_h", h), ["_h", id_col], by or [], hashed=True, name=name).drop("_h")


def holdout_split(df: DataFrame, id_col: str, fraction: float = 0.3, seed: int = 42,
                  names: tuple[str, str] = ("train", "valid")) -> DataFrame:
    """Add ``split``: exactly ceil(fraction * n) random rows get names[1], the rest names[0]."""
    n = df.count()
    cut = math.ceil(fraction * n)
    r = _hash_rank(df, id_col, seed)
    return r.withColumn("split", F.when(F.col("_r") <= cut, names[1]).otherwise(names[0])).drop("_r")


def positional_split(df: DataFrame, order_col: str, n_train: int | None = None,
                     train_share: float = 6 / 7) -> DataFrame:
    """Add ``split``: the first n_train rows by ``order_col`` are train, the rest test.

    n_train defaults to floor(train_share * n).
    """
    n = df.count()
    if n_train is None:
        n_train = (6 * n) // 7 if train_share == 6 / 7 else math.floor(n * train_share)
    r = rank_rows(df, [order_col], n_rows=n, name="_r")
    return r.withColumn("split", F.when(F.col("_r") <= n_train, "train").otherwise("test")).drop("_r")


def largest_remainder_quotas(counts: dict, m: int) -> dict:
    """Per-class quotas summing to m, proportional to ``counts`` (lower label first on ties)."""
    n = sum(counts.values())
    if n == 0 or m <= 0:
        return {k: 0 for k in counts}
    base = {k: (m * v) // n for k, v in counts.items()}
    rem = sorted(counts, key=lambda k: (-((m * counts[k]) % n), k))
    for k in rem[: m - sum(base.values())]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, id_col: str, label_col: str, m_train: int, m_test: int,
                     seed: int = 42) -> DataFrame:
    """Disjoint train and test samples of exact sizes keeping class shares.

    Returns the sampled rows with ``split``; other rows are dropped.  Class
    counts (one number per class) are brought to the driver to fix quotas.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    q_train = largest_remainder_quotas(counts, m_train)
    q_test = largest_remainder_quotas(counts, m_test)
    spark = df.sparkSession
    quotas = spark.createDataFrame([(k, q_train[k], q_test[k]) for k in counts],
                                   f"{label_col} {dict(df.dtypes)[label_col]}, _qa long, _qb long")
    r = _hash_rank(df, id_col, seed, by=[label_col]).join(F.broadcast(quotas), label_col)
    split = (F.when(F.col("_r") <= F.col("_qa"), "train")
             .when(F.col("_r") <= F.col("_qa") + F.col("_qb"), "test"))
    return r.withColumn("split", split).where(F.col("split").isNotNull()).drop("_r", "_qa", "_qb")


def kfold_assign(df: DataFrame, id_col: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: shuffled, sizes differ by at most one."""
    r = _hash_rank(df, id_col, seed)
    return r.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_r")


def stratified_kfold_assign(df: DataFrame, id_col: str, label_col: str, k: int = 3, seed: int = 42,
                            shuffle: bool = True) -> DataFrame:
    """Add ``fold``: per class, fold counts differ by at most one.

    Shuffled: classes are dealt round-robin in hash order.  Unshuffled: each
    class's rows in id order fill folds as contiguous runs, fold 0 first (the
    first ``n mod k`` folds take one extra row).
    """
    if shuffle:
        r = _hash_rank(df, id_col, seed, by=[label_col])
        return r.withColumn("fold", F.pmod(F.col("_r") - 1, F.lit(k)).cast("int")).drop("_r")
    r = rank_rows(df, [id_col], [label_col], name="_r")
    n = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    r = r.join(n, label_col)
    q, rem = F.floor(F.col("_n") / k), F.pmod(F.col("_n"), F.lit(k))
    i = F.col("_r") - 1
    big = (q + 1) * rem
    fold = F.when(i < big, F.floor(i / (q + 1))).otherwise(rem + F.floor((i - big) / q))
    return r.withColumn("fold", fold.cast("int")).drop("_r", "_n")


def minibatch_assign(df: DataFrame, id_col: str, size: int = 128, epochs: int = 5, seed: int = 42) -> DataFrame:
    """One row per (row, epoch) with ``batch``: a fresh shuffle per epoch, short last batch kept."""
    e = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    r = _hash_rank(e, id_col, seed, by=["epoch"], salt=["epoch"])
    return r.withColumn("batch", F.floor((F.col("_r") - 1) / size).cast("int")).drop("_r")
