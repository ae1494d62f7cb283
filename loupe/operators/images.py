"""Image rows: validation, decoding and per-image transforms.

An image is one flat array in channel, row, column order (C x H x W). Raw
bytes are decoded once, in Arrow batches; single flips, crops and normalisation
are index remaps written as built-in higher-order functions over that array. All
three together, which training repeats every epoch, are one pass over the bytes.
Seeded choices come from keyed hashes of the image id, so every epoch is
reproducible on any partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.functions.hashing import keyed_hash

CHANNELS, HEIGHT, WIDTH = 3, 32, 32
IMAGE_BYTES = CHANNELS * HEIGHT * WIDTH
N_CLASSES = 10
# Per-channel means and deviations of the training images (red, green, blue).
CHANNEL_MEAN = (0.4914, 0.4822, 0.4465)
CHANNEL_STD = (0.2023, 0.1994, 0.2010)
TRAIN_BATCHES = ["data_batch_1", "data_batch_2", "data_batch_3", "data_batch_4", "data_batch_5"]
TEST_BATCH = "test_batch"
# Images that a task holds as doubles at once (24 kB each).
SLICE_ROWS = 256


def failure_reason(pixels: Column, label: Column, n_bytes: int = IMAGE_BYTES, n_classes: int = N_CLASSES) -> Column:
    """First failing check of a raw image row, or NULL when it is usable."""
    return (
        F.when(pixels.isNull(), "pixels_null")
        .when(F.octet_length(pixels) != n_bytes, "pixels_length")
        .when(label.isNull(), "label_null")
        .when((label < 0) | (label >= n_classes), "label_range")
    )


def image_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that their images stay small in memory when they are decoded."""
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def decode_pixels(df: DataFrame, pixels: str = "pixels", out: str = "x", scale: float = 255.0,
                  n_bytes: int = IMAGE_BYTES) -> DataFrame:
    """Adds ``out``: the bytes as doubles divided by ``scale``.

    Decoding runs over slices of Arrow batches in NumPy, one vectorised pass per slice.
    """
    fields = list(df.schema.fields) + [T.StructField(out, T.ArrayType(T.DoubleType()))]
    schema = T.StructType(fields)

    def decode(batches):
        for batch in image_slices(batches):
            raw = batch.column(pixels)
            n = batch.num_rows
            buf = b"".join(v if v is not None else b"" for v in raw.to_pylist())
            vals = np.frombuffer(buf, dtype=np.uint8).astype(np.float64)
            if scale != 1.0:
                vals = vals / scale
            arr = pa.ListArray.from_arrays(
                pa.array(np.arange(0, (n + 1) * n_bytes, n_bytes, dtype=np.int32)), pa.array(vals)
            )
            cols = [batch.column(i) for i in range(batch.num_columns)] + [arr]
            yield pa.RecordBatch.from_arrays(cols, schema=pa.schema(
                [batch.schema.field(i) for i in range(batch.num_columns)]
                + [pa.field(out, pa.list_(pa.float64()))]))

    return df.mapInArrow(decode, schema)


def nested_chw(flat: Column, channels: int = CHANNELS, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """[channel][row][column] view of a flat C x H x W array."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(channels - 1)),
        lambda c: F.transform(
            F.sequence(F.lit(0), F.lit(height - 1)),
            lambda y: F.slice(flat, c * (height * width) + y * width + 1, width),
        ),
    )


def flatten_chw(nested: Column) -> Column:
    """Flat C x H x W array of a [channel][row][column] nesting."""
    return F.flatten(F.flatten(nested))


def normalize(x: Column, mean=CHANNEL_MEAN, std=CHANNEL_STD, plane: int = HEIGHT * WIDTH) -> Column:
    """Per-channel (x - m_c) / s_c, channel c = index div plane."""
    m = F.array(*[F.lit(float(v)) for v in mean])
    s = F.array(*[F.lit(float(v)) for v in std])
    return F.transform(x, lambda v, i: (v - F.get(m, F.floor(i / plane).cast("int")))
                       / F.get(s, F.floor(i / plane).cast("int")))


def seeded_prefix(kind: str, seed: int, epoch: int) -> str:
    return f"{kind}:{seed}:{epoch}:"


def flip_coin(id_col: str, seed: int, epoch: int) -> Column:
    """True on an odd keyed hash: a fair seeded coin per image and epoch."""
    return (keyed_hash(seeded_prefix("flip", seed, epoch), id_col) % 2) == 1


def crop_offsets(id_col: str, seed: int, epoch: int, padding: int = 4) -> tuple[Column, Column]:
    span = 2 * padding + 1
    dy = (keyed_hash(seeded_prefix("cropy", seed, epoch), id_col) % span).cast("int")
    dx = (keyed_hash(seeded_prefix("cropx", seed, epoch), id_col) % span).cast("int")
    return dy, dx


def flip_horizontal(x: Column, flipped: Column, width: int = WIDTH) -> Column:
    """Mirror each row left to right where ``flipped`` is true."""
    return F.when(flipped, F.transform(x, lambda v, i: F.get(x, i + (width - 1) - 2 * (i % width)))).otherwise(x)


def crop_padded(x: Column, dy: Column, dx: Column, padding: int = 4, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Zero-pad by ``padding`` and crop back to H x W at offsets (dy, dx)."""
    plane = height * width

    def pick(v, i):
        c = F.floor(i / plane).cast("int")
        y = F.floor((i % plane) / width).cast("int") + dy - padding
        xx = (i % width) + dx - padding
        inside = (y >= 0) & (y < height) & (xx >= 0) & (xx < width)
        return F.when(inside, F.get(x, c * plane + y * width + xx)).otherwise(F.lit(0.0))

    return F.transform(x, pick)


def flip_crop_normalize(df: DataFrame, flipped: str, dy: str, dx: str, pixels: str = "pixels", out: str = "image", padding: int = 4) -> DataFrame:
    """Adds ``out``: the bytes mirrored where ``flipped``, zero-padded, cropped at offsets (``dy``, ``dx``) and normalised per channel.

    Images are moved as bytes, a slice of an Arrow batch at a time; what a byte
    becomes is looked up per channel. An offset of ``padding`` leaves an image in place.
    """
    mean, std = np.array(CHANNEL_MEAN)[:, None], np.array(CHANNEL_STD)[:, None]
    levels = ((np.arange(256) / 255.0 - mean) / std).astype(np.float32)
    edge = (padding, padding)

    def run(batches):
        for batch in image_slices(batches):
            n = batch.num_rows
            x = np.frombuffer(b"".join(batch.column(pixels).to_pylist()), np.uint8).reshape(n, CHANNELS, HEIGHT, WIDTH)
            mirror, down, right = (batch.column(c).to_numpy(zero_copy_only=False) for c in (flipped, dy, dx))
            x = np.pad(np.where(mirror[:, None, None, None], x[..., ::-1], x), ((0, 0), (0, 0), edge, edge))
            crops = np.lib.stride_tricks.sliding_window_view(x, (HEIGHT, WIDTH), axis=(2, 3))[np.arange(n), :, down, right]
            values = levels[np.arange(CHANNELS)[:, None, None], crops].ravel()
            images = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * IMAGE_BYTES), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns, images], [*batch.schema.names, out])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(out, T.ArrayType(T.FloatType()))]))
