"""Least squares, descent and tuning against NumPy oracles."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from loupe.operators import linear
from loupe.operators.features import polynomial_index_tuples
from loupe.operators.linear import expand_polynomial
from loupe.plans import fuel


@pytest.fixture(scope="module")
def std_rows(spark, sf0001):
    pdf = fuel.standardize(spark, sf0001).toPandas()
    mpg = fuel._prepared(spark, sf0001).select("record_id", "mpg").toPandas()
    return pdf.merge(mpg, on="record_id").sort_values("record_id").reset_index(drop=True)


def _design(pdf):
    return pdf[fuel.MODEL_FEATURES].to_numpy(dtype=float), pdf["mpg"].to_numpy(dtype=float)


def _min_norm_fit(x, y):
    mx, my = x.mean(axis=0), y.mean()
    w, *_ = np.linalg.lstsq(x - mx, y - my, rcond=1e-10)
    return w, my - w @ mx


def test_linear_regression_matches_lstsq(spark, sf0001, std_rows):
    train = std_rows[std_rows.split == "train"]
    w, b = _min_norm_fit(*_design(train))
    got = fuel.linear_regression(spark, sf0001).toPandas().sort_values("record_id")
    x, _ = _design(std_rows)
    np.testing.assert_allclose(got["y_pred"].to_numpy(), x @ w + b, rtol=1e-8, atol=1e-8)


def test_polynomial_degree2_matches_lstsq(spark, sf0001, std_rows):
    train = std_rows[std_rows.split == "train"]
    xt, yt = _design(train)
    tt = expand_polynomial(xt, 2)
    m, s = tt.mean(axis=0), tt.std(axis=0)
    s[s == 0] = 1
    w, b = _min_norm_fit((tt - m) / s, yt)
    x, _ = _design(std_rows)
    expected = ((expand_polynomial(x, 2) - m) / s) @ w + b
    got = fuel.polynomial_regression(spark, sf0001, 2).toPandas().sort_values("record_id")
    np.testing.assert_allclose(got["y_pred"].to_numpy(), expected, rtol=1e-6, atol=1e-6)


def test_degree_sweep_matches_lstsq(spark, sf0001, std_rows):
    """High degrees have more terms than rows: the fit passes through every training row."""
    got = {r.degree: r for r in fuel.sweep_poly_degree(spark, sf0001).collect()}
    x, y = _design(std_rows)
    train, val = (std_rows.split == s for s in ("train", "validation"))
    assert [got[d].n_terms for d in range(1, 8)] == [8, 44, 164, 494, 1286, 3002, 6434]
    for degree in range(1, 6):
        terms = expand_polynomial(x, degree)
        m, s = terms[train].mean(axis=0), terms[train].std(axis=0)
        z = (terms - m) / np.where(s > 0, s, 1)
        w = np.linalg.lstsq(z[train], y[train] - y[train].mean(), rcond=None)[0]
        error = z @ w + y[train].mean() - y
        r = got[degree]
        assert r.train_rmse == pytest.approx(np.sqrt(np.mean(error[train] ** 2)), abs=2e-4)
        assert r.val_rmse == pytest.approx(np.sqrt(np.mean(error[val] ** 2)), rel=1e-3)
        assert r.val_r2 == pytest.approx(1 - np.mean(error[val] ** 2) / y[val].var(), rel=2e-3)
        assert r.gap == pytest.approx(r.val_rmse - r.train_rmse, abs=1e-4)


def test_polynomial_terms_order():
    x = np.array([[2.0, 3.0, 5.0]])
    t = expand_polynomial(x, 3)
    tuples = polynomial_index_tuples(3, 3)
    assert t.shape[1] == len(tuples) == 19
    for j, idx in enumerate(tuples):
        assert t[0, j] == np.prod(x[0, list(idx)])
    assert [len(polynomial_index_tuples(8, d)) for d in range(1, 8)] == [8, 44, 164, 494, 1286, 3002, 6434]


def test_gd_batch_matches_row_loop(spark, sf0001, std_rows):
    x, y = _design(std_rows[std_rows.split == "train"])
    w, b = np.zeros(8), 0.0
    for _ in range(500):
        e = x @ w + b - y
        w, b = w - 0.07 * (2 / len(y)) * (x.T @ e), b - 0.07 * (2 / len(y)) * e.sum()
    got = {r["term"]: r["value"] for r in fuel.gd_batch(spark, sf0001).collect()}
    assert got["intercept"] == pytest.approx(b, rel=1e-9)
    np.testing.assert_allclose([got[c] for c in fuel.MODEL_FEATURES], w, rtol=1e-8, atol=1e-10)
    curve = fuel.loss_curves(spark, sf0001).toPandas().sort_values("epoch")
    assert curve["train_mse"].iloc[-1] == pytest.approx(np.mean((x @ w + b - y) ** 2), rel=1e-9)


@pytest.mark.parametrize("job,bound", [(fuel.gd_minibatch, 1.05), (fuel.gd_stochastic, 1.10)])
def test_sharded_descent_law(spark, sf001, job, bound):
    std_rows = fuel.standardize(spark, sf001).toPandas().merge(
        fuel._prepared(spark, sf001).select("record_id", "mpg").toPandas(), on="record_id")
    x, y = _design(std_rows[std_rows.split == "train"])
    w, b = _min_norm_fit(x, y)
    ols = np.mean((x @ w + b - y) ** 2)
    got = {r["term"]: r["value"] for r in job(spark, sf001).collect()}
    assert len(got) == 9 and all(np.isfinite(v) for v in got.values())
    wg = np.array([got[c] for c in fuel.MODEL_FEATURES])
    ratio = np.mean((x @ wg + got["intercept"] - y) ** 2) / ols
    print(job.__name__, ratio)
    assert ratio <= bound


def test_knn_k1_has_zero_training_error(spark, sf0001):
    pred = fuel.knn_regression(spark, sf0001, k=1).toPandas()
    train = pred[pred.split == "train"]
    std = fuel.standardize(spark, sf0001).toPandas()
    dup = std[std.split == "train"].duplicated(subset=fuel.MODEL_FEATURES, keep=False)
    distinct_ids = set(std[std.split == "train"][~dup].record_id)
    t = train[train.record_id.isin(distinct_ids)]
    np.testing.assert_allclose(t.y_true, t.y_pred)


def test_wide_predictions_are_made_in_slices(spark, monkeypatch):
    widest = []
    expand = linear.expand_polynomial
    monkeypatch.setattr(linear, "expand_polynomial", lambda x, *a: widest.append(len(x)) or expand(x, *a))
    fit = linear.LinearFit(1.0, np.arange(6434.0), np.zeros(6434), np.ones(6434))
    batch = pa.RecordBatch.from_pydict({"id": list(range(3000)), "x": [[0.5] * 8] * 3000})

    class Rows:
        """Runs the task's function here, where it can be watched."""
        schema = T.StructType([T.StructField("id", T.LongType())])
        select = lambda self, *names: self
        first = lambda self: [[0.5] * 8]
        mapInArrow = lambda self, run, schema: list(run([batch]))

    (found,) = linear.predict_polynomial(Rows(), "x", {7: fit}, ["id"])
    assert max(widest) * 6434 * 8 <= 32 << 20 and sum(widest) == 3000
    assert len(set(found.column("y_pred_7").to_pylist())) == 1
