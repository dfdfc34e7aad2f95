"""Preparation jobs for the learning inputs: feature lines and images.

Each job takes ``(spark, root)`` and returns a DataFrame; the ``*_SQL``
constants state the deterministic results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import splits
from tessera.session import scratch_path
from tessera.sources import features, images
from tessera.sources.tables import read_table

SEED = 42
GREY = "digits28"
COLOUR = "objects32"


def feature_csv_scan_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Valid feature lines parsed into 80 doubles and the integer label; the others are quarantined."""
    valid, bad = features.parse_feature_lines(read_table(spark, root, "feature_lines"))
    bad.write.parquet(quarantine or scratch_path(spark, "quarantined-lines"))
    return valid


def feature_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Feature lines that fail to parse, with the reason."""
    _, bad = features.parse_feature_lines(read_table(spark, root, "feature_lines"))
    return bad


def dataset_family_scan_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid line counts per split of every dataset that has all three splits."""
    return features.dataset_family_scan(read_table(spark, root, "feature_lines"))


def union_splits_report(spark: SparkSession, root: str) -> DataFrame:
    """Train and validation lines of complete datasets, concatenated before a final fit."""
    return features.union_splits(read_table(spark, root, "feature_lines"))


def _images(spark, root, dataset=None):
    return images.valid_images(read_table(spark, root, "images"), dataset)


def image_table_scan_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Valid images with pixels as integers in stored order; the others are quarantined."""
    valid, bad = images.image_table_scan(read_table(spark, root, "images"))
    bad.write.parquet(quarantine or scratch_path(spark, "quarantined-images"))
    return valid


def pixel_rescale_report(spark: SparkSession, root: str) -> DataFrame:
    """Grey images with every pixel divided by 255."""
    return images.pixel_rescale(_images(spark, root, GREY)).select("image_id", "label", "features")


def channel_normalize_report(spark: SparkSession, root: str) -> DataFrame:
    """Channel-major, per-channel standardised features of every valid image."""
    return images.channel_normalize(_images(spark, root)).select("image_id", "dataset", "label", "features")


def image_flatten_report(spark: SparkSession, root: str) -> DataFrame:
    """Colour images reordered into channel-major integer vectors."""
    return images.image_flatten(_images(spark, root, COLOUR)).select("image_id", "label", "pixels")


def gamma_scale_report(spark: SparkSession, root: str) -> DataFrame:
    """Default kernel width per dataset from the raw pixel variance."""
    return images.gamma_scale(_images(spark, root))


def _grey_all(spark, root):
    return read_table(spark, root, "images").where(F.col("dataset") == GREY)


def holdout_split_report(spark: SparkSession, root: str) -> DataFrame:
    """Random 70/30 train/validation split of all grey images; validation gets ceil(0.3 n)."""
    return splits.holdout_split(_grey_all(spark, root).select("image_id"), "image_id", 0.3, SEED)


def positional_split_report(spark: SparkSession, root: str) -> DataFrame:
    """Grey images by source order: first six sevenths train, the rest test."""
    return splits.positional_split(_grey_all(spark, root).select("image_id"), "image_id")


def stratified_split_report(spark: SparkSession, root: str) -> DataFrame:
    """Disjoint class-balanced train and test samples of floor(n/7) grey images each."""
    g = _grey_all(spark, root).where(F.col("label").isNotNull()).select("image_id", "label")
    m = g.count() // 7
    return splits.stratified_split(g, "image_id", "label", m, m, SEED).select("image_id", "split")


def kfold_assign_report(spark: SparkSession, root: str) -> DataFrame:
    """Three shuffled folds of the colour training images."""
    t = read_table(spark, root, "images").where((F.col("dataset") == COLOUR) & (F.col("split") == "train"))
    return splits.kfold_assign(t.select("image_id"), "image_id", 3, SEED)


def stratified_kfold_assign_report(spark: SparkSession, root: str) -> DataFrame:
    """Three shuffled class-balanced folds of the labelled grey images."""
    g = _grey_all(spark, root).where(F.col("label").isNotNull()).select("image_id", "label")
    return splits.stratified_kfold_assign(g, "image_id", "label", 3, SEED, True).select("image_id", "fold")


def minibatch_assign_report(spark: SparkSession, root: str) -> DataFrame:
    """Batches of 128 colour training images for each of five reshuffled epochs."""
    t = read_table(spark, root, "images").where((F.col("dataset") == COLOUR) & (F.col("split") == "train"))
    return splits.minibatch_assign(t.select("image_id"), "image_id", 128, 5, SEED).select(
        "image_id", "epoch", "batch")


_NUM = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_PARTS = r"""
  regexp_extract(file, '^(train|valid|test)_(.+)\.csv$', 1) AS split,
  regexp_extract(file, '^(train|valid|test)_(.+)\.csv$', 2) AS dataset"""

FEATURE_CSV_SCAN_SQL = f"""
WITH l AS (SELECT line_id, file, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM feature_lines)
SELECT line_id, file, line_no, list_transform(f[1:80], lambda x: CAST(x AS DOUBLE)) AS features,
       CAST(CAST(f[81] AS DOUBLE) AS INTEGER) AS label
FROM l WHERE len(f) = 81 AND list_bool_and(list_transform(f, lambda x: regexp_matches(x, '{_NUM}')))
"""

_COMPLETE = f"""
parts AS (SELECT line_id, line, {_PARTS} FROM feature_lines),
complete AS (SELECT dataset FROM parts WHERE split <> '' GROUP BY dataset HAVING count(DISTINCT split) = 3)
"""

DATASET_FAMILY_SCAN_SQL = f"""
WITH {_COMPLETE},
v AS (SELECT p.dataset, p.split FROM parts p
      WHERE len(string_split(regexp_replace(line, '\\r$', ''), ',')) = 81
        AND list_bool_and(list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                                         lambda x: regexp_matches(x, '{_NUM}'))))
SELECT f.dataset, s.split, CAST(count(v.dataset) AS BIGINT) AS rows
FROM complete f CROSS JOIN (VALUES ('train'), ('valid'), ('test')) s(split)
LEFT JOIN v ON v.dataset = f.dataset AND v.split = s.split
GROUP BY f.dataset, s.split
"""

UNION_SPLITS_SQL = f"""
WITH {_COMPLETE}
SELECT line_id, dataset, split FROM parts WHERE dataset IN (SELECT dataset FROM complete) AND split IN ('train', 'valid')
"""

GAMMA_SCALE_SQL = """
WITH v AS (SELECT dataset, hex(pixels) AS hx, octet_length(pixels) AS d FROM images
           WHERE label IS NOT NULL AND octet_length(pixels) = height * width * channels),
x AS (SELECT dataset, d, CAST(('0x' || substr(hx, 2 * i + 1, 2))::INT AS DOUBLE) AS val
      FROM v, range(d) AS r(i))
SELECT dataset, CAST(max(d) AS INT) AS d, var_pop(val) AS var, 1.0 / (max(d) * var_pop(val)) AS gamma
FROM x GROUP BY dataset
"""

POSITIONAL_SPLIT_SQL = f"""
SELECT image_id, CASE WHEN row_number() OVER (ORDER BY image_id) <= (6 * count(*) OVER ()) // 7
                      THEN 'train' ELSE 'test' END AS split
FROM images WHERE dataset = '{GREY}'
"""

_VALID_IMAGES = """
v AS (SELECT image_id, dataset, split, label, height, width, channels, hex(pixels) AS hx,
             octet_length(pixels) AS n
      FROM images WHERE label IS NOT NULL AND octet_length(pixels) = height * width * channels)
"""

IMAGE_TABLE_SCAN_SQL = "WITH " + _VALID_IMAGES + """
SELECT image_id, dataset, split, label, height, width, channels,
       list_transform(range(n), lambda i: CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS INTEGER)) AS pixels
FROM v
"""

PIXEL_RESCALE_SQL = "WITH " + _VALID_IMAGES + f"""
SELECT image_id, label,
       list_transform(range(n), lambda i: CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS INTEGER) / 255.0) AS features
FROM v WHERE dataset = '{GREY}'
"""

IMAGE_FLATTEN_SQL = "WITH " + _VALID_IMAGES + f"""
SELECT image_id, label,
       list_transform(range(n), lambda k: CAST(('0x' || substr(hx,
           2 * ((k % (height * width)) * channels + k // (height * width)) + 1, 2)) AS INTEGER)) AS pixels
FROM v WHERE dataset = '{COLOUR}'
"""
