"""Labelled-image jobs: ingest, splits, pixel transforms and augmentation.

Raw image rows are validated (byte length, label range), repeated deliveries
are dropped and unusable rows are quarantined with a reason. The valid image
table carries a role: 'test' for the held-out batch, 'train_pool' otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.operators import images as I
from loupe.operators import split as S
from loupe.session import results
from loupe.sources.image_batches import decode_images, refused_files
from loupe.sources.tables import read_table

# Default seed and epoch of the seeded image transforms.
SEED = 42
EPOCH = 1
BATCH_SIZE = 64
# Largest class table that is broadcast to the images.
MAX_BROADCAST_CLASSES = 100_000


def raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_rows")


def checked(raw: DataFrame, with_pixels: bool = True) -> DataFrame:
    """Distinct image rows with the reason they are unusable (NULL if usable).

    The checks run before the deduplication (repeated deliveries are
    identical), so without ``with_pixels`` the 3 KB pixel column is dropped
    before the shuffle instead of being carried through it.
    """
    rows = raw.withColumn("reason", I.failure_reason(F.col("pixels"), F.col("label")))
    if not with_pixels:
        rows = rows.withColumn("n_bytes", F.octet_length("pixels")).drop("pixels")
    return rows.dropDuplicates(["image_id"])


def valid_images(raw: DataFrame, with_pixels: bool = True) -> DataFrame:
    rows = checked(raw, with_pixels).filter(F.col("reason").isNull())
    role = F.when(F.col("batch_name") == I.TEST_BATCH, "test").otherwise("train_pool").alias("role")
    cols = ["image_id", "label", role, "batch_name"] + (["pixels"] if with_pixels else [])
    return rows.select(*cols)


def quarantine(raw: DataFrame) -> DataFrame:
    return checked(raw, with_pixels=False).filter(F.col("reason").isNotNull()).select(
        "image_id", "batch_name", "label", "n_bytes", "reason", "received_at"
    )


def images(spark: SparkSession, data_dir: str, with_pixels: bool = True) -> DataFrame:
    return valid_images(raw_images(spark, data_dir), with_pixels)


def ingest_image_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the valid image table and the quarantine; returns the valid table."""
    raw = raw_images(spark, data_dir)
    out = results(spark, "images")
    out.write(quarantine(raw), "image_quarantine")
    return out.write(valid_images(raw), "image_table")


def delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded batch file once."""
    return read_table(spark, data_dir, "image_batch_files").dropDuplicates(["file_id"])


def load_image_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the images of all usable batch files and a quarantine of the other files; returns the images."""
    files, out = delivered_files(spark, data_dir), results(spark, "images")
    out.write(refused_files(files), "refused_files")
    return out.write(decode_images(files), "batch_images")


def union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the five training batch files appended, repeats kept."""
    raw = raw_images(spark, data_dir)
    parts = [raw.filter(F.col("batch_name") == b) for b in I.TRAIN_BATCHES]
    pool = parts[0]
    for p in parts[1:]:
        pool = pool.unionByName(p)
    return pool.select("image_id", "batch_name", "label", "pixels")


def class_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "class_names")
    return names.select("label", F.decode("name", "UTF-8").alias("name"))


def attach_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of class names on label; broadcast when the class table is small."""
    n = names.count()
    side = F.broadcast(names) if n <= MAX_BROADCAST_CLASSES else names
    return df.join(side, "label", "left")


def attach_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = images(spark, data_dir, with_pixels=False)
    return attach_names(imgs, class_names(spark, data_dir)).select("image_id", "label", "name")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    imgs = images(spark, data_dir, with_pixels=False)
    return S.stratified_split(imgs, "image_id", "label").select("image_id", "label", "split")


def range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.range_split(images(spark, data_dir, with_pixels=False), "image_id").select("image_id", "split")


def epoch_batches(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH,
                  batch_size: int = BATCH_SIZE) -> DataFrame:
    train = S.range_split(images(spark, data_dir, with_pixels=False), "image_id").filter(F.col("split") == "train")
    return S.epoch_batches(train.select("image_id"), "image_id", seed, epoch, batch_size)


def unit_images(df: DataFrame) -> DataFrame:
    """Adds ``x``: bytes / 255 as doubles, channel, row, column order."""
    return I.decode_pixels(df, "pixels", "x", 255.0)


def image_to_float(spark: SparkSession, data_dir: str) -> DataFrame:
    x = unit_images(images(spark, data_dir).select("image_id", "label", "pixels"))
    return x.select("image_id", "label", F.col("x").cast("array<float>").alias("image"))


def image_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    x = unit_images(images(spark, data_dir).select("image_id", "label", "pixels"))
    return x.select("image_id", "label", I.normalize(F.col("x")).cast("array<float>").alias("image"))


def image_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested [channel][row][column] images flattened back to one vector."""
    x = unit_images(images(spark, data_dir).select("image_id", "pixels"))
    nested = x.select("image_id", I.nested_chw(F.col("x").cast("array<float>")).alias("chw"))
    return nested.select("image_id", I.flatten_chw(F.col("chw")).alias("image"))


# The seeded choices are computed before the Arrow decode, which is a
# projection barrier: the per-element lambdas then read plain columns instead
# of re-hashing the id for every element.


def image_random_flip(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    rows = images(spark, data_dir).select("image_id", "pixels", I.flip_coin("image_id", seed, epoch).alias("flipped"))
    x = unit_images(rows)
    return x.select(
        "image_id", "flipped", I.flip_horizontal(F.col("x"), F.col("flipped")).cast("array<float>").alias("image"),
    )


def image_random_crop(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    dy, dx = I.crop_offsets("image_id", seed, epoch)
    rows = images(spark, data_dir).select("image_id", "pixels", dy.alias("dy"), dx.alias("dx"))
    x = unit_images(rows)
    return x.select(
        "image_id", "dy", "dx", I.crop_padded(F.col("x"), F.col("dy"), F.col("dx")).cast("array<float>").alias("image")
    )


def augment_epoch(split_images: DataFrame, seed: int, epoch: int) -> DataFrame:
    """Train rows: flip, crop, normalise; other rows: normalise only."""
    dy, dx = I.crop_offsets("image_id", seed, epoch)
    # Other rows keep their place: no flip, and a crop at the width of the padding.
    train, in_place = F.col("split") == "train", F.lit(4)
    rows = split_images.select(
        "image_id", "label", "split", "pixels", (train & I.flip_coin("image_id", seed, epoch)).alias("_flip"),
        F.when(train, dy).otherwise(in_place).alias("_dy"), F.when(train, dx).otherwise(in_place).alias("_dx"),
    )
    return I.flip_crop_normalize(rows, "_flip", "_dy", "_dx").select(
        "image_id", "label", "split", F.lit(epoch).cast("int").alias("epoch"), "image")


def image_augment_epoch(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    split_images = S.range_split(images(spark, data_dir), "image_id")
    return augment_epoch(split_images, seed, epoch)
