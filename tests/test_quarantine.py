"""Unusable image rows are quarantined once, with the first failing check as reason."""

from __future__ import annotations

import pyarrow.parquet as pq

from loupe.plans import images
from loupe.session import results


def expected_reasons(data_dir: str) -> dict:
    t = pq.read_table(f"{data_dir}/image_rows.parquet").to_pandas().drop_duplicates("image_id")
    out = {}
    for r in t.itertuples():
        if r.pixels is None:
            out[r.image_id] = "pixels_null"
        elif len(r.pixels) != 3072:
            out[r.image_id] = "pixels_length"
        elif r.label != r.label or r.label is None:
            out[r.image_id] = "label_null"
        elif not 0 <= r.label <= 9:
            out[r.image_id] = "label_range"
    return out


def test_batch_quarantine(spark, odd):
    images.ingest_image_rows(spark, odd)
    q = results(spark, "images").read("image_quarantine").collect()
    assert {r["image_id"]: r["reason"] for r in q} == expected_reasons(odd)
    assert len(q) == len({r["image_id"] for r in q})
