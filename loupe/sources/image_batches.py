"""Images from pickled batch files that nobody vouches for.

A batch file holds a dictionary with ``data`` (N x 3,072 bytes: red plane, then
green, then blue, 32 x 32 each, row by row) and ``labels`` (N integers). Files
are rows with their bytes in a column, so each one is parsed by one task and none
passes through the driver. A file is taken whole or refused whole, with a reason.

Pickle can call any function that a file names. The reader here resolves no name
to what it stands for: it knows how number arrays are written and has its own
harmless parts to rebuild them. A file that names anything else is refused.
"""

from __future__ import annotations

import io
import pickle
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

IMAGE_BYTES = 3072
# Images per Arrow batch handed back to Spark: 12 MB.
IMAGES_PER_BATCH = 4096
NUMBER_TYPE = re.compile(r"[biuf][1248]")
ARRAY_CLASS = "the array class"


class Refused(Exception):
    """Why a file is not used."""


def empty_array(kind, shape, code) -> np.ndarray:
    """An array without values; pickle fills it from the file afterwards."""
    if kind != ARRAY_CLASS:
        raise Refused("unsafe_content")
    return np.empty(0, np.uint8)


def number_type(name, *_) -> np.dtype:
    name = name.decode() if isinstance(name, bytes) else name
    if not NUMBER_TYPE.fullmatch(name):
        raise Refused("unsafe_content")
    return np.dtype(name)


def array_of(values: bytes, kind: np.dtype, shape: tuple, order: str) -> np.ndarray:
    """How protocol 5 writes arrays."""
    return np.frombuffer(values, kind).reshape(shape, order=order)


def latin_bytes(text: str, encoding: str) -> bytes:
    """How protocol 2 writes byte strings."""
    return text.encode("latin-1")


class ArrayUnpickler(pickle.Unpickler):
    """Rebuilds plain values and number arrays, and nothing else."""

    known: dict[tuple[str, str], object] = {
        ("numpy.core.multiarray", "_reconstruct"): empty_array,
        ("numpy._core.multiarray", "_reconstruct"): empty_array,
        ("numpy.core.numeric", "_frombuffer"): array_of,
        ("numpy._core.numeric", "_frombuffer"): array_of,
        ("numpy", "ndarray"): ARRAY_CLASS,
        ("numpy", "dtype"): number_type,
        ("_codecs", "encode"): latin_bytes,
    }

    def find_class(self, module: str, name: str):
        if (module, name) not in self.known:
            raise Refused("unsafe_content")
        return self.known[module, name]

    def persistent_load(self, pid):
        raise Refused("unsafe_content")


def decode_batch(raw: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """(data N x 3,072, labels N) of one batch file; raises ``Refused`` with the reason."""
    if raw is None:
        raise Refused("content_null")
    try:
        found = ArrayUnpickler(io.BytesIO(raw), encoding="bytes").load()
    except Refused:
        raise
    except Exception as error:  # a broken file can fail anywhere in the parser
        raise Refused("content_unreadable") from error
    if not isinstance(found, dict):
        raise Refused("content_form")
    data, labels = (found.get(name.encode(), found.get(name)) for name in ("data", "labels"))
    if not isinstance(data, np.ndarray) or data.dtype != np.uint8 or data.ndim != 2 or data.shape[1] != IMAGE_BYTES:
        raise Refused("data_form")
    labels = labels.tolist() if isinstance(labels, np.ndarray) else labels
    if not isinstance(labels, (list, tuple)) or not all(type(v) is int and abs(v) < 1 << 31 for v in labels):
        raise Refused("labels_form")
    if len(labels) != len(data):
        raise Refused("labels_length")
    return data, np.array(labels, np.int32)


def refusal(raw: bytes | None) -> str | None:
    try:
        decode_batch(raw)
    except Refused as why:
        return str(why)
    return None


def batch_files(spark: SparkSession, folder: str, pattern: str = "*_batch*") -> DataFrame:
    """The batch files of a folder as rows: ``file_id``, ``file_name``, ``content`` and ``landed_at``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return files.select(
        F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content",
        F.col("modificationTime").alias("landed_at"))


def _per_file(files: DataFrame, read: Callable[[int, str, bytes | None], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, name, content in zip(*batch.columns):
                yield from read(file_id.as_py(), name.as_py(), content.as_py())

    return files.select("file_id", "file_name", "content").mapInArrow(run, schema)


def refused_files(files: DataFrame) -> DataFrame:
    """The refused ones among distinct files: ``file_id``, ``file_name``, ``n_bytes`` and ``reason``."""

    def judge(file_id: int, name: str, content: bytes | None) -> Iterator[pa.RecordBatch]:
        reason = refusal(content)
        if reason:
            row = {"file_id": file_id, "file_name": name, "n_bytes": None if content is None else len(content), "reason": reason}
            yield pa.RecordBatch.from_pylist([row], pa.schema(
                [("file_id", pa.int64()), ("file_name", pa.string()), ("n_bytes", pa.int64()), ("reason", pa.string())]))

    return _per_file(files, judge, "file_id bigint, file_name string, n_bytes bigint, reason string")


def decode_images(files: DataFrame) -> DataFrame:
    """One row per image of the accepted ones among distinct files.

    ``row_no`` is the image's position in its file, ``batch_name`` the file's
    name; labels are as stored.
    """

    def images(file_id: int, name: str, content: bytes | None) -> Iterator[pa.RecordBatch]:
        try:
            data, labels = decode_batch(content)
        except Refused:
            return
        for at in range(0, len(data), IMAGES_PER_BATCH):
            part = np.ascontiguousarray(data[at:at + IMAGES_PER_BATCH])
            n = len(part)
            pixels = pa.Array.from_buffers(pa.binary(), n, [
                None, pa.py_buffer(np.arange(0, (n + 1) * IMAGE_BYTES, IMAGE_BYTES, dtype=np.int32)), pa.py_buffer(part.tobytes())])
            yield pa.record_batch(
                [np.full(n, file_id), np.arange(at, at + n, dtype=np.int32), pa.array([name] * n, pa.string()), labels[at:at + n], pixels],
                ["file_id", "row_no", "batch_name", "label", "pixels"])

    return _per_file(files, images, "file_id bigint, row_no int, batch_name string, label int, pixels binary")
