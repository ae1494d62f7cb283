"""Reports on the fitted mpg models against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from loupe.plans import fuel


@pytest.fixture(scope="module")
def predicted(spark, sf0001):
    return fuel.linear_regression(spark, sf0001).toPandas().sort_values("record_id").reset_index(drop=True)


def errors(y, pred) -> dict:
    e = np.asarray(y) - np.asarray(pred)
    return {"mse": np.mean(e ** 2), "rmse": np.sqrt(np.mean(e ** 2)), "mae": np.mean(np.abs(e)), "r2": 1 - np.mean(e ** 2) / np.var(y)}


def by_split(predicted) -> dict:
    return {s: errors(rows.y_true, rows.y_pred) for s, rows in predicted.groupby("split")}


def test_gap(spark, sf0001, predicted):
    got, want = fuel.generalization_gap(spark, sf0001).collect(), by_split(predicted)
    assert len(got) == 1 and got[0].model == "Linear Regression"
    for name, split in (("train", "train"), ("val", "validation")):
        assert got[0][f"{name}_rmse"] == pytest.approx(want[split]["rmse"], abs=6e-5)
        assert got[0][f"{name}_r2"] == pytest.approx(want[split]["r2"], abs=6e-5)
    assert got[0].gap == pytest.approx(want["validation"]["rmse"] - want["train"]["rmse"], abs=2e-4)


def test_residuals_and_their_histogram(spark, sf0001, predicted):
    residual = predicted.y_true - predicted.y_pred
    got = fuel.residuals(spark, sf0001).toPandas().sort_values("record_id")
    assert got.record_id.tolist() == predicted.record_id.tolist() and got.split.tolist() == predicted.split.tolist()
    np.testing.assert_allclose(got.residual, residual, atol=1e-9)
    bins = fuel.residual_histogram(spark, sf0001).toPandas().sort_values("bin")
    counts, edges = np.histogram(residual[predicted.split != "test"], 20)
    assert bins["n"].tolist() == counts.tolist()
    np.testing.assert_allclose(bins["lo_edge"], edges[:-1], atol=1e-9)


def test_plotting_range(spark, sf0001, predicted):
    got, want = {r.split: r for r in fuel.pred_vs_true(spark, sf0001).collect()}, by_split(predicted)
    assert set(got) == set(want)
    for split, rows in predicted.groupby("split"):
        both = rows[["y_true", "y_pred"]].to_numpy()
        assert (got[split].lo, got[split].hi) == pytest.approx((both.min() - 1, both.max() + 1))
        assert (got[split].rmse, got[split].r2) == pytest.approx((want[split]["rmse"], want[split]["r2"]), abs=6e-5)


def nearest_mean(x, y, ids, new, k):
    order = [np.lexsort((ids, np.sqrt(((x - row) ** 2).sum(axis=1))))[:k] for row in new]
    return np.array([y[o].mean() for o in order])


def test_neighbour_sweep_and_comparison(spark, sf0001):
    """Each k by brute force; the comparison refits on train and validation rows and scores the test rows."""
    rows = fuel._prepared(spark, sf0001).toPandas()
    split, y, ids = rows.split.to_numpy(), rows.mpg.to_numpy(), rows.record_id.to_numpy()
    raw = rows[fuel.MODEL_FEATURES].to_numpy(float)
    scaled = lambda fit: (raw - raw[fit].mean(axis=0)) / np.where(raw[fit].std(axis=0) > 0, raw[fit].std(axis=0), 1)
    train, val, test = (split == s for s in ("train", "validation", "test"))
    curve = {r.k: r for r in fuel.sweep_knn_regression(spark, sf0001).collect()}
    assert set(curve) == set(range(1, 31))
    x = scaled(train)
    for k in (1, 4, 30):
        for rmse, part in ((curve[k].train_rmse, train), (curve[k].val_rmse, val)):
            assert rmse == pytest.approx(errors(y[part], nearest_mean(x[train], y[train], ids[train], x[part], k))["rmse"], abs=6e-5)

    best_k = min(curve, key=lambda k: (curve[k].val_rmse, k))
    got = fuel.compare_regressors(spark, sf0001).collect()
    models = {r.model: r for r in got}
    known, x = ~test, scaled(~test)
    w = np.linalg.lstsq(x[known] - x[known].mean(axis=0), y[known] - y[known].mean(), rcond=None)[0]
    expected = {
        "Linear Regression": (x[test] - x[known].mean(axis=0)) @ w + y[known].mean(),
        f"KNN (k={best_k})": nearest_mean(x[known], y[known], ids[known], x[test], best_k),
    }
    for name, pred in expected.items():
        assert {m: models[name][m] for m in ("mse", "rmse", "mae", "r2")} == pytest.approx(errors(y[test], pred), abs=6e-5)
    assert len(got) == 3 and [r.model for r in got if r.best] == [min(got, key=lambda r: r.rmse).model]
