import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.operators import splits
from tessera.plans import dataprep_jobs as dj
from tessera.sources import images
from tests.oracle import assert_same

ORACLES = [
    (dj.feature_csv_scan_report, dj.FEATURE_CSV_SCAN_SQL),
    (dj.dataset_family_scan_report, dj.DATASET_FAMILY_SCAN_SQL),
    (dj.union_splits_report, dj.UNION_SPLITS_SQL),
    (dj.gamma_scale_report, dj.GAMMA_SCALE_SQL),
    (dj.positional_split_report, dj.POSITIONAL_SPLIT_SQL),
    (dj.image_table_scan_report, dj.IMAGE_TABLE_SCAN_SQL),
    (dj.pixel_rescale_report, dj.PIXEL_RESCALE_SQL),
    (dj.image_flatten_report, dj.IMAGE_FLATTEN_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), root, sql)


def _raw_images(spark, root):
    return {r.image_id: r for r in spark.read.parquet(os.path.join(root, "images.parquet")).collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_image_transforms_match_numpy(spark, request, which):
    root = request.getfixturevalue(which)
    raw = _raw_images(spark, root)
    valid = {k: r for k, r in raw.items()
             if r.label is not None and len(r.pixels) == r.height * r.width * r.channels}
    scan = {r.image_id: r for r in dj.image_table_scan_report(spark, root).collect()}
    assert set(scan) == set(valid)
    norm = {r.image_id: r for r in dj.channel_normalize_report(spark, root).collect()}
    flat = {r.image_id: r for r in dj.image_flatten_report(spark, root).collect()}
    for k, r in valid.items():
        a = np.frombuffer(r.pixels, dtype=np.uint8).reshape(r.height, r.width, r.channels)
        assert list(scan[k].pixels) == a.reshape(-1).tolist()
        cm = a.transpose(2, 0, 1).reshape(-1)
        means, stds = {1: ([0.1307], [0.3081]), 3: ([0.5] * 3, [0.5] * 3)}[r.channels]
        want = ((a / 255.0 - np.array(means)) / np.array(stds)).transpose(2, 0, 1).reshape(-1).astype(np.float32)
        assert np.allclose(np.array(norm[k].features, dtype=np.float32), want, atol=1e-6)
        if r.dataset == "objects32":
            assert list(flat[k].pixels) == cm.tolist()


def test_one_channel_flatten_is_identity(spark):
    from tessera.sources import images
    df = spark.createDataFrame([(1, [1, 2, 3, 4, 5, 6], 2, 3, 1)], "image_id bigint, pixels array<int>, height int, width int, channels int")
    assert images.image_flatten(df).collect()[0].pixels == [1, 2, 3, 4, 5, 6]


def _ids(spark, n, classes=10):
    return spark.range(n).select(F.col("id").alias("image_id"), (F.col("id") * 7 % classes).cast("int").alias("label"))


def test_holdout_exact_and_partition_independent(spark):
    df = _ids(spark, 1001)
    a = splits.holdout_split(df, "image_id", 0.3, 42)
    b = splits.holdout_split(df.repartition(7), "image_id", 0.3, 42)
    assert a.where("split = 'valid'").count() == math.ceil(0.3 * 1001)
    assert sorted(a.collect()) == sorted(b.collect())


def test_stratified_split_quotas(spark):
    df = _ids(spark, 700, classes=3)
    out = splits.stratified_split(df, "image_id", "label", 100, 100, 42)
    per = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    q = splits.largest_remainder_quotas({0: 234, 1: 233, 2: 233}, 100)
    for c in range(3):
        assert per[(c, "train")] == q[c] and per[(c, "test")] == q[c]
    assert out.count() == out.select("image_id").distinct().count() == 200


def test_folds_and_batches(spark):
    df = _ids(spark, 1000)
    folds = [r["count"] for r in splits.kfold_assign(df, "image_id", 3).groupBy("fold").count().collect()]
    assert sorted(folds) == [333, 333, 334]
    sk = splits.stratified_kfold_assign(df, "image_id", "label", 3, 42, True)
    cnt = sk.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in cnt)
    un = splits.stratified_kfold_assign(df, "image_id", "label", 2, shuffle=False)
    for lab in range(10):
        rows = sorted((r.image_id, r.fold) for r in un.where(F.col("label") == lab).collect())
        fs = [f for _, f in rows]
        assert fs == sorted(fs) and abs(fs.count(0) - fs.count(1)) <= 1 and fs.count(0) >= fs.count(1)
    mb = splits.minibatch_assign(df, "image_id", 128, 5, 42)
    sizes = mb.groupBy("epoch", "batch").count().collect()
    assert all(r["count"] == (128 if r.batch < 7 else 1000 - 7 * 128) for r in sizes)
    assert mb.count() == 5000
    e0 = {r.image_id: r.batch for r in mb.where("epoch = 0").collect()}
    e1 = {r.image_id: r.batch for r in mb.where("epoch = 1").collect()}
    assert e0 != e1


def test_own_replacement_characters_stay(spark):
    from tessera.functions.columns import decode_utf8_lenient
    content = "a�b".encode() + b"\xff\xc3" + "é".encode()
    row = spark.createDataFrame([(bytearray(content),)], "content binary").select(decode_utf8_lenient("content")).first()
    assert row[0] == "a�bé"


def test_oversized_prices_give_null(spark):
    from tessera.functions.columns import round_half_up_double
    rows = spark.createDataFrame([(1e12,), (1e30,), (1.00005,)], "p double").select(round_half_up_double("p", 4)).collect()
    assert [r[0] is None for r in rows] == [True, True, False]


def test_images_are_decoded_a_few_at_a_time():
    rng = np.random.default_rng(3)
    pixels = [rng.bytes(size) for size in [3072] * 900 + [0, 784, 2 * images.VALUES_AT_ONCE, 5]]
    batch = pa.RecordBatch.from_pydict({"image_id": list(range(len(pixels))), "pixels": pixels}).slice(1)
    parts = list(images.bytes_to_ints(iter([batch])))
    assert [i for part in parts for i in part["image_id"].to_pylist()] == list(range(1, len(pixels)))
    assert [bytes(values) for part in parts for values in part["pixels"].to_pylist()] == pixels[1:]
    assert all(len(part) == 1 or len(part["pixels"].flatten()) <= images.VALUES_AT_ONCE for part in parts)


@pytest.fixture(scope="module")
def colour_batch(spark):
    """More images than are decoded at once, in one partition."""
    pixels = np.random.default_rng(5).integers(0, 256, (images.VALUES_AT_ONCE // 3072 + 30, 3072), np.uint8)
    rows = [(i, "colour", "train", 0, 32, 32, 3, bytearray(row.tobytes())) for i, row in enumerate(pixels)]
    schema = "image_id long, dataset string, split string, label int, height int, width int, channels int, pixels binary"
    valid = images.valid_images(spark.createDataFrame(rows, schema).coalesce(1))
    return pixels, valid


def test_large_batches_are_normalized(colour_batch, capsys):
    pixels, valid = colour_batch
    images.channel_normalize(valid).explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out  # which would decode a whole batch at once
    got = {r.image_id: r.features for r in images.channel_normalize(valid).select("image_id", "features").collect()}
    want = (pixels.reshape(-1, 1024, 3).swapaxes(1, 2).reshape(len(pixels), -1) / 255.0 - 0.5) / 0.5
    assert np.allclose([got[i] for i in range(len(pixels))], want)


def test_kernel_width_of_large_batches(colour_batch, capsys):
    pixels, valid = colour_batch
    widths = images.gamma_scale(valid)
    widths.explain()
    assert "ArrowEvalPython" not in capsys.readouterr().out
    assert np.isclose(widths.first().gamma, 1 / (3072 * pixels.astype(float).var()))
