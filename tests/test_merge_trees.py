"""Partial merges stay exact when many partitions feed the merge tree."""

from __future__ import annotations

import numpy as np
import pandas as pd

from loupe.operators import linear as L


def test_moments_tree_merge(spark, monkeypatch):
    monkeypatch.setattr(L, "DESIGN_BYTES_PER_PARTIAL", 1000)
    rng = np.random.default_rng(0)
    x = rng.standard_normal((3000, 5))
    y = x @ np.arange(5) + rng.standard_normal(3000)
    rows = [(list(map(float, r)), float(v), "a" if i % 3 else "b") for i, (r, v) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "x array<double>, y double, g string").repartition(200)
    got = L.moments(df, "x", "y", group_col="g")
    for key, sel in [("a", np.arange(3000) % 3 != 0), ("b", np.arange(3000) % 3 == 0)]:
        z = np.column_stack([x[sel], y[sel]])
        mu = z.mean(axis=0)
        assert got[key].n == sel.sum()
        np.testing.assert_allclose(got[key].mean, mu, rtol=1e-10, atol=1e-12)
        np.testing.assert_allclose(got[key].cross, (z - mu).T @ (z - mu), rtol=1e-9, atol=1e-8)


def test_sum_blobs_tree(spark):
    def to_blob(it):
        for pdf in it:
            yield pd.DataFrame({"blob": [np.full(4, float(v)).tobytes() for v in pdf["id"]]})

    blobs = spark.range(0, 300, numPartitions=300).mapInPandas(to_blob, "blob binary")
    total = L.sum_blobs(blobs, fanout=4)
    np.testing.assert_allclose(total, np.full(4, float(sum(range(300)))))


def test_sum_blobs_adds_pieces_apart(spark, monkeypatch):
    """Each partition holds one array in two pieces; a single sum reaches the driver, in the order of the pieces."""
    rows = spark.range(0, 10, 1, 10).selectExpr("explode(array(1, 0)) as piece", "id").rdd.map(
        lambda r: (r.piece, np.full(2 - r.piece, r.id + 100.0 * r.piece).tobytes()))
    frame, collected = type(spark.range(1)), []
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: collected.append(collect(df)) or collected[-1])
    total = L.sum_blobs(spark.createDataFrame(rows, "piece long, blob binary"), fanout=4, piece="piece")
    assert total.tolist() == [45.0, 45.0, 1045.0]
    assert [len(rows) for rows in collected] == [2]
