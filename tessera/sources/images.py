"""Labelled images stored as raw bytes, row-major height x width x channel.

Decoding bytes to integers is one vectorized NumPy call for a few images at a time,
so that its memory doesn't depend on the number of images; every later step (rescaling, channel-major reordering, normalisation,
statistics) is a Spark array expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Per-channel normalisation constants: (means, deviations) by channel count.
CHANNEL_STATS = {1: ((0.1307,), (0.3081,)), 3: ((0.5, 0.5, 0.5), (0.5, 0.5, 0.5))}


#: Pixel values that are decoded at once.
VALUES_AT_ONCE = 1 << 20


def bytes_to_ints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the bytes in ``pixels``, none of them null, by their unsigned values."""
    for batch in batches:
        where = batch.schema.get_field_index("pixels")
        sizes = np.array([0, *np.cumsum(pc.binary_length(batch.column(where)).to_numpy(zero_copy_only=False), dtype=np.int64)])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + VALUES_AT_ONCE, "right")) - 1)
            part = batch.slice(start, end - start)
            values = np.frombuffer(b"".join(part.column(where).to_pylist()), np.uint8).astype(np.int32)
            ints = pa.ListArray.from_arrays(pa.array(sizes[start:end + 1] - sizes[start], pa.int32()), pa.array(values))
            yield part.set_column(where, "pixels", ints)
            start = end


def validity(images: DataFrame) -> F.Column:
    return F.col("label").isNotNull() & (F.length("pixels") == F.col("height") * F.col("width") * F.col("channels"))


def image_table_scan(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid images with pixels as ints 0..255 in stored order, quarantined rows with reason)."""
    ok = validity(images)
    stored = images.where(ok).select("image_id", "dataset", "split", "label", "height", "width", "channels", "pixels")
    schema = ", ".join(f"{name} {kind}" for name, kind in stored.dtypes if name != "pixels")
    valid = stored.mapInArrow(bytes_to_ints, f"{schema}, pixels array<int>")
    reason = F.when(F.col("label").isNull(), "null_label").otherwise("pixel_count")
    bad = images.where(~ok).select("image_id", "dataset", reason.alias("reason"))
    return valid, bad


def valid_images(images: DataFrame, dataset: str | None = None) -> DataFrame:
    v, _ = image_table_scan(images if dataset is None else images.where(F.col("dataset") == dataset))
    return v


def _source_index(k: F.Column, hw: F.Column, c: F.Column) -> F.Column:
    """1-based stored index of channel-major position k (0-based)."""
    return (k % hw) * c + F.floor(k / hw).cast("int") + 1


def channel_major(pixels: F.Column, h: F.Column, w: F.Column, c: F.Column) -> F.Column:
    """Reorder height x width x channel values so index c*(h*w) + y*w + x holds (y, x, c).

    The lambda reads the stored array directly; it never refers to another
    array expression, which would be re-evaluated for every element.
    """
    hw = h * w
    return F.transform(F.sequence(F.lit(0), hw * c - 1), lambda k: F.element_at(pixels, _source_index(k, hw, c)))


def pixel_rescale(valid: DataFrame, divisor: float = 255.0) -> DataFrame:
    """features = each value / divisor as double, stored order."""
    return valid.withColumn("features", F.transform("pixels", lambda x: x / F.lit(divisor)))


def image_flatten(valid: DataFrame) -> DataFrame:
    """pixels reordered to one channel-major vector."""
    return valid.withColumn("pixels", channel_major(F.col("pixels"), F.col("height"), F.col("width"), F.col("channels")))


def _stats_map(which: int) -> F.Column:
    return F.create_map(*[x for n, st in sorted(CHANNEL_STATS.items())
                          for x in (F.lit(n), F.array(*[F.lit(v) for v in st[which]]))])


def channel_normalize(valid: DataFrame) -> DataFrame:
    """features (float) = (byte / 255 - mean_c) / std_c in channel-major order."""
    h, w, c = F.col("height"), F.col("width"), F.col("channels")
    hw = h * w
    means, stds = F.element_at(_stats_map(0), c), F.element_at(_stats_map(1), c)
    def value(k):
        ch = F.floor(k / hw).cast("int") + 1
        x = F.element_at(F.col("pixels"), _source_index(k, hw, c)) / F.lit(255.0)
        return ((x - F.element_at(means, ch)) / F.element_at(stds, ch)).cast("float")
    return valid.withColumn("features", F.transform(F.sequence(F.lit(0), hw * c - 1), value))


def gamma_scale(valid: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Default kernel width per group: d = values per image, var = population
    variance over every value, gamma = 1 / (d * var).

    Sums are exact integers per image (``aggregate`` over the array), then a
    grouped sum; no explode of the pixels.
    """
    by = by or ["dataset"]
    per = valid.select(*by, F.size("pixels").alias("d"),
                       F.aggregate("pixels", F.lit(0).cast("long"), lambda a, x: a + x).alias("s"),
                       F.aggregate("pixels", F.lit(0).cast("long"), lambda a, x: a + x * x).alias("q"))
    g = per.groupBy(*by).agg(F.max("d").cast("int").alias("d"), F.sum("d").alias("n"),
                             F.sum("s").alias("s"), F.sum("q").alias("q"))
    n, s, q = (F.col(c).cast("double") for c in ("n", "s", "q"))
    var = (q / n) - (s / n) * (s / n)
    return g.select(*by, "d", var.alias("var"), (F.lit(1.0) / (F.col("d") * var)).alias("gamma"))
