"""Batch files: usable ones give every image unchanged, all others are refused whole with a reason."""

from __future__ import annotations

import os
import pickle
from collections import OrderedDict

import numpy as np
import pyarrow.parquet as pq
import pytest

from loupe.plans import images
from loupe.session import results
from loupe.sources.image_batches import Refused, batch_files, decode_batch, decode_images, refused_files

DATA = np.arange(3 * 3072, dtype=np.uint32).astype(np.uint8).reshape(3, 3072)


class Command:
    """Made up for the test: runs a command where a file is unpickled freely."""

    def __reduce__(self):
        return (os.mkdir, ("/tmp/must-not-be-made",))


def packed(protocol: int = 2, **changed) -> bytes:
    found = {b"batch_label": b"made up for the test", b"labels": [0, 255, 9], b"data": DATA} | {k.encode(): v for k, v in changed.items()}
    return pickle.dumps(found, protocol=protocol)


REFUSED = {
    "content_null": [None],
    "content_unreadable": [b"", b"no pickle", packed()[:-100], packed()[:40]],
    "content_form": [pickle.dumps([1, 2], protocol=2)],
    "data_form": [packed(data=DATA[:, :100]), packed(data=DATA.astype(np.int64)), packed(data=b"abc"), packed(data=DATA.ravel())],
    "labels_form": [packed(labels=None), packed(labels=[1, 2, None]), packed(labels=["1", "2", "3"]), packed(labels=[1 << 40, 0, 0])],
    "labels_length": [packed(labels=[1, 2]), packed(labels=[])],
    "unsafe_content": [packed(extra=Command()), packed(extra=OrderedDict), packed(extra=np.array([None, 1], object))],
}


@pytest.mark.parametrize("reason", REFUSED)
def test_refused_files(reason):
    for raw in REFUSED[reason]:
        with pytest.raises(Refused, match=reason):
            decode_batch(raw)
    assert not os.path.exists("/tmp/must-not-be-made")


@pytest.mark.parametrize("protocol", [2, 4, 5])
def test_values_come_back_unchanged(protocol):
    data, labels = decode_batch(packed(protocol, data=DATA, labels=(3, -1, 255)))
    assert (data == DATA).all() and labels.tolist() == [3, -1, 255]


def test_files_of_a_folder(spark, tmp_path):
    (tmp_path / "data_batch_1").write_bytes(packed())
    (tmp_path / "test_batch").write_bytes(packed()[:-9])
    files = batch_files(spark, str(tmp_path))
    rows = sorted(decode_images(files).collect(), key=lambda r: r.row_no)
    assert [(r.batch_name, r.row_no, r.label, bytes(r.pixels)) for r in rows] == [
        ("data_batch_1", i, y, DATA[i].tobytes()) for i, y in enumerate([0, 255, 9])]
    assert [(r.file_name, r.reason) for r in refused_files(files).collect()] == [("test_batch", "content_unreadable")]


def test_delivered_files(spark, odd):
    """Against plain unpickling of the given files, of which none does more than name a harmless class."""
    expected, refused = {}, {}
    for r in pq.read_table(f"{odd}/image_batch_files.parquet").to_pylist():
        try:
            found = pickle.loads(r["content"], encoding="bytes")
            assert b"extra" not in found and len(found[b"labels"]) == len(found[b"data"])
        except (TypeError, AssertionError, pickle.UnpicklingError, EOFError, ValueError):
            refused[r["file_id"]] = r["file_name"]
            continue
        for i, (label, pixels) in enumerate(zip(found[b"labels"], found[b"data"])):
            expected[r["file_id"], i] = (r["file_name"], label, pixels.tobytes())
    for _ in range(2):  # a rerun gives every image once again
        rows = images.load_image_batches(spark, odd).collect()
        assert len(rows) == len(expected)
        assert {(r.file_id, r.row_no): (r.batch_name, r.label, bytes(r.pixels)) for r in rows} == expected
    set_aside = results(spark, "images").read("refused_files").collect()
    assert {r.file_id: r.file_name for r in set_aside} == refused and all(r.reason for r in set_aside)
