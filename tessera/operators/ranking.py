"""Exact global ranks without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Instead rows are cut into ordered buckets (range buckets of the sort
key, or the top bits of a uniform hash), each bucket is counted, the running
bucket offsets are joined back, and ``row_number()`` runs within a bucket.
The counts table has one row per (group, bucket), a size fixed by the bucket
count, not by the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 4096


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """Deterministic pseudo-random 64-bit value of the given columns and seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, min(MAX_BUCKETS, math.ceil(n / rows_per_bucket)))


def rank_rows(df: DataFrame, order: list[str], by: list[str] | None = None, *,
              hashed: bool = False, n_rows: int | None = None,
              rows_per_bucket: int = ROWS_PER_BUCKET, name: str = "row_rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group in ``order``.

    ``order[0]`` must be numeric or a timestamp; the remaining columns break
    ties and should make the order total.  With ``hashed=True``, ``order[0]``
    is a uniform 64-bit hash and buckets are its top bits (no sampling pass).
    Otherwise bucket bounds come from ``percentile_approx`` of the first sort
    column; approximation only changes bucket sizes, never the ranks.
    """
    by = list(by or [])
    first = F.col(order[0])
    if n_rows is None:
        n_rows = df.count()
    buckets = _bucket_count(n_rows, rows_per_bucket)
    if hashed:
        bits = max(0, math.ceil(math.log2(buckets)))
        bucket = F.shiftright(first, 64 - bits) if bits else F.lit(0)
        keyed = df.withColumn("_bucket", bucket.cast("long"))
    elif buckets == 1:
        keyed = df.withColumn("_bucket", F.lit(0).cast("long"))
    else:
        key = (F.unix_micros(first.cast("timestamp")) if dict(df.dtypes)[order[0]].startswith("timestamp")
               else first).cast("double")
        probs = [i / buckets for i in range(1, buckets)]
        if by:
            bounds = df.groupBy(*by).agg(F.percentile_approx(key, probs, 10_000).alias("_bounds"))
            with_b = df.join(bounds, by, "left")
        else:
            # At most MAX_BUCKETS - 1 numbers: a literal array is cheaper than a join.
            cut = df.agg(F.percentile_approx(key, probs, 10_000)).first()[0] or []
            with_b = df.withColumn("_bounds", F.array(*[F.lit(float(x)) for x in cut]).cast("array<double>"))
        keyed = (with_b.withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b < key)).cast("long"))
                 .drop("_bounds"))
    counts = keyed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("_bucket")
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_n").over(w_off.rowsBetween(Window.unboundedPreceding, -1)),
                                       F.lit(0)).alias("_offset"))
    w = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (keyed.join(offsets, [*by, "_bucket"], "left")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_bucket", "_offset"))
