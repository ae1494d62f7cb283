"""Exact quantiles agree with NumPy however the rows are dealt out."""

from __future__ import annotations

import numpy as np
import pytest

from loupe.operators.quantiles import exact_medians, exact_quantiles


@pytest.mark.parametrize("parts", [1, 7])
def test_quantiles_match_numpy(spark, parts):
    rng = np.random.default_rng(3)
    # Repeated values and a heavy single value exercise ties across bucket edges.
    values = np.concatenate([rng.normal(size=3000).round(2), np.full(1500, 0.5), rng.integers(0, 5, 700)])
    rows = [(float(v),) for v in values] + [(None,)] * 30
    df = spark.createDataFrame(rows, "v double").repartition(parts)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = exact_quantiles(df, "v", probs)
    np.testing.assert_allclose(got, np.quantile(values, probs), rtol=0, atol=1e-12)
    assert exact_medians(df, ["v"])["v"] == pytest.approx(np.median(values))


def test_constant_column(spark):
    df = spark.createDataFrame([(2.0,)] * 500, "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5]) == [2.0, 2.0]


def test_rare_values_beside_a_dominant_one(spark):
    df = spark.createDataFrame([(3.0,)] * 2 + [(4.0,)] * 4998, "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75]) == [4.0, 4.0, 4.0]
