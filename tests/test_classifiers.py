"""Standardising, components and classifiers against NumPy oracles."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from loupe.plans import classifiers as CL


@pytest.fixture(scope="module")
def split_rows(spark, sf001):
    pdf = CL.split_images(spark, sf001).select("image_id", "label", "split", "pixels").toPandas()
    pdf["x"] = [np.frombuffer(p, dtype=np.uint8).astype(np.float64) for p in pdf.pixels]
    return pdf.sort_values("image_id").reset_index(drop=True)


def _oracle_pca(split_rows, k=100):
    train = np.stack(split_rows[split_rows.split == "train"].x)
    m, s = train.mean(axis=0), train.std(axis=0) + 1e-8
    z = (train - m) / s
    mu = z.mean(axis=0)
    cov = (z - mu).T @ (z - mu) / len(z)
    lam, vec = np.linalg.eigh(cov)
    order = np.argsort(-lam)
    lam, vec = lam[order], vec[:, order[:k]]
    for j in range(vec.shape[1]):
        i = np.argmax(np.abs(vec[:, j]))
        if vec[i, j] < 0:
            vec[:, j] *= -1
    return m, s, mu, lam, vec


def test_standardize_array(spark, sf001, split_rows):
    m, s, *_ = _oracle_pca(split_rows, 1)
    got = {r["image_id"]: np.array(r["z"]) for r in CL.standardize_array(spark, sf001).collect()}
    for r in split_rows.itertuples():
        np.testing.assert_allclose(got[r.image_id], (r.x - m) / s, rtol=1e-9, atol=1e-9)


def test_pca_matches_eigh(spark, sf001, split_rows):
    m, s, mu, lam, vec = _oracle_pca(split_rows)
    n_train = int((split_rows.split == "train").sum())
    rank = n_train - 1
    k = min(100, rank - 1)
    got = {r["image_id"]: np.array(r["features"]) for r in CL.pca_project(spark, sf001).collect()}
    for r in split_rows.itertuples():
        expected = (((r.x - m) / s) - mu) @ vec
        np.testing.assert_allclose(got[r.image_id][:k], expected[:k], rtol=1e-6, atol=1e-6)
    ev = CL.pca_explained_variance(spark, sf001).toPandas().sort_values("component")
    np.testing.assert_allclose(ev.ratio.to_numpy()[:k], (lam / lam.sum())[:k], rtol=1e-8, atol=1e-12)
    np.testing.assert_allclose(ev.cumulative, np.cumsum(ev.ratio), rtol=1e-12)


@pytest.fixture()
def feats(spark, sf001):
    return CL.reduced_features(spark, sf001)


def _xy(feats, split="train"):
    pdf = feats.filter(F.col("split") == split).toPandas().sort_values("image_id")
    return np.stack(pdf.features), pdf.label.to_numpy(), pdf


def test_knn_vote_matches_brute_force(spark, sf001):
    got = {r["image_id"]: r["pred"] for r in CL.knn_classification(spark, sf001, k=5).collect()}
    allp = CL.reduce_image_features(spark, sf001).toPandas().sort_values("image_id")
    tr = allp[allp.split == "train"]
    x, y, ids = np.stack(tr.features), tr.label.to_numpy(), tr.image_id.to_numpy()
    for r in allp.itertuples():
        d = np.sqrt(((x - np.array(r.features)) ** 2).sum(axis=1))
        nn = np.lexsort((ids, d))[:5]
        votes = np.bincount(y[nn], minlength=10)
        assert got[r.image_id] == int(np.argmax(votes))
