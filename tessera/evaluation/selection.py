"""Model-selection tables: fold statistics, leaderboards, winners and chart series.

A trials table has one row per (configuration, fold) with ``score`` and
``seconds``; everything here is a grouped aggregate or a per-group ranking of
configuration summaries (one row per configuration).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold_statistics(trials: DataFrame, by: Sequence[str], ddof: int | None = None) -> DataFrame:
    """mean, std_pop, std_samp and total seconds per configuration.

    ``ddof`` 0 or 1 adds ``std`` as the population or sample deviation.
    """
    out = trials.groupBy(*by).agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("std_pop"),
                                  F.stddev_samp("score").alias("std_samp"), F.sum("seconds").alias("seconds"),
                                  F.count(F.lit(1)).alias("folds"))
    if ddof is not None:
        out = out.withColumn("std", F.col("std_pop") if ddof == 0 else F.col("std_samp"))
    return out


def leaderboard(stats: DataFrame, key: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` 1..n by mean descending, then ``key`` ascending (the earlier configuration)."""
    w = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(
        F.desc("mean"), *[F.asc(k) for k in key])
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def best_config(stats: DataFrame, key: Sequence[str], group: Sequence[str]) -> DataFrame:
    """The top configuration per group: highest mean, earliest key on ties.

    A group always has a winner, even when every mean is 0.  The window runs
    over configuration summaries (one row per grid point), never over data.
    """
    w = Window.partitionBy(*group).orderBy(F.desc("mean"), *[F.asc(k) for k in key])
    return stats.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def score_series(stats: DataFrame, label: F.Column) -> DataFrame:
    """Add a readable ``label`` and the error bar ``lower``/``upper`` = mean -/+ std."""
    return (stats.withColumn("label", label).withColumn("lower", F.col("mean") - F.col("std"))
            .withColumn("upper", F.col("mean") + F.col("std")))
