"""Image splits against SQL, and pixel transforms against NumPy on the raw bytes."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loupe.operators.images import CHANNEL_MEAN, CHANNEL_STD, decode_pixels
from loupe.plans import classifiers, images
from loupe.plans import images_sql as Q
from tests.oracle import assert_matches


@pytest.mark.parametrize("job,sql,key", [
    (images.stratified_split, Q.STRATIFIED_SPLIT_SQL, ["image_id"]),
    (images.range_split, Q.RANGE_SPLIT_SQL, ["image_id"]),
    (images.epoch_batches, Q.EPOCH_BATCHES_SQL, ["image_id"]),
], ids=["stratified", "range", "batches"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_splits_match_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir, key)


def h(prefix: str, i: int) -> int:
    return int(hashlib.md5(f"{prefix}{i}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def raw(sf001):
    t = pq.read_table(f"{sf001}/image_rows.parquet").to_pandas().drop_duplicates("image_id")
    ok = t.pixels.map(lambda p: p is not None and len(p) == 3072) & t.label.between(0, 9)
    t = t[ok]
    return {int(r.image_id): np.frombuffer(r.pixels, dtype=np.uint8).astype(np.float64) for r in t.itertuples()}


def _got(df, col="image"):
    return {r["image_id"]: np.array(r[col], dtype=np.float64) for r in df.collect()}


def test_to_float_normalize_flatten(spark, sf001, raw):
    unit = _got(images.image_to_float(spark, sf001))
    flat = _got(images.image_flatten(spark, sf001))
    norm = _got(images.image_normalize(spark, sf001))
    m = np.repeat(CHANNEL_MEAN, 1024)
    s = np.repeat(CHANNEL_STD, 1024)
    for i, x in raw.items():
        np.testing.assert_array_equal(unit[i], (x / 255).astype(np.float32))
        np.testing.assert_array_equal(flat[i], unit[i])
        np.testing.assert_allclose(norm[i], ((x / 255 - m) / s).astype(np.float32), rtol=1e-6)


def test_flip_and_crop(spark, sf001, raw):
    flips = {r["image_id"]: (r["flipped"], np.array(r["image"])) for r in images.image_random_flip(spark, sf001).collect()}
    crops = {r["image_id"]: (r["dy"], r["dx"], np.array(r["image"])) for r in images.image_random_crop(spark, sf001).collect()}
    for i, x in raw.items():
        img = (x / 255).reshape(3, 32, 32)
        flipped = h("flip:42:1:", i) % 2 == 1
        assert flips[i][0] == flipped
        exp = img[:, :, ::-1] if flipped else img
        np.testing.assert_array_equal(flips[i][1], exp.ravel().astype(np.float32))
        dy, dx = h("cropy:42:1:", i) % 9, h("cropx:42:1:", i) % 9
        assert crops[i][:2] == (dy, dx)
        pad = np.pad(img, ((0, 0), (4, 4), (4, 4)))
        np.testing.assert_array_equal(crops[i][2], pad[:, dy:dy + 32, dx:dx + 32].ravel().astype(np.float32))


def test_flip_twice_is_identity(spark, sf001, tmp_path):
    from pyspark.sql import functions as F

    from loupe.operators import images as I

    x = images.unit_images(images.images(spark, sf001).select("image_id", "pixels"))
    once = x.select("image_id", "x", I.flip_horizontal(F.col("x"), F.lit(True)).alias("y"))
    # A written table keeps the second flip from being fused into the first.
    once.write.parquet(str(tmp_path / "once"))
    back = spark.read.parquet(str(tmp_path / "once")).select("image_id", "x", I.flip_horizontal(F.col("y"), F.lit(True)).alias("z"))
    assert back.filter(F.col("x") != F.col("z")).count() == 0
    assert back.filter(F.col("x") != F.col("z")).count() == 0


def test_augment_epoch(spark, sf001, raw):
    rows = images.image_augment_epoch(spark, sf001).collect()
    split = {r["image_id"]: r["split"] for r in images.range_split(spark, sf001).collect()}
    m = np.repeat(CHANNEL_MEAN, 1024).reshape(3, 32, 32)
    s = np.repeat(CHANNEL_STD, 1024).reshape(3, 32, 32)
    for r in rows:
        i = r["image_id"]
        img = (raw[i] / 255).reshape(3, 32, 32)
        if split[i] == "train":
            if h("flip:42:1:", i) % 2 == 1:
                img = img[:, :, ::-1]
            dy, dx = h("cropy:42:1:", i) % 9, h("cropx:42:1:", i) % 9
            img = np.pad(img, ((0, 0), (4, 4), (4, 4)))[:, dy:dy + 32, dx:dx + 32]
        np.testing.assert_allclose(np.array(r["image"]), ((img - m) / s).ravel().astype(np.float32), rtol=1e-6, atol=1e-6)


@pytest.mark.parametrize("add", [decode_pixels, lambda df: classifiers.map_bytes(df, ["id"], "x", lambda rows: rows / 255.0)])
def test_images_are_decoded_in_slices(spark, monkeypatch, add):
    """A batch of thousands of images is never held as doubles at once."""
    made = []
    pixels = np.random.default_rng(0).integers(0, 256, (700, 3072), dtype=np.uint8)
    batch = pa.RecordBatch.from_pydict({"id": list(range(700)), "pixels": [p.tobytes() for p in pixels]})
    empty = spark.createDataFrame([], "id long, pixels binary")
    monkeypatch.setattr(type(empty), "mapInArrow", lambda self, run, schema: made.extend(run([batch])))
    add(empty)
    assert max(b.num_rows for b in made) <= 256
    assert np.array_equal(np.concatenate([b.column("x").flatten().to_numpy() for b in made]), (pixels / 255.0).ravel())
