"""Profiling stages against their reference SQL, and the approximate summary's bound."""

from __future__ import annotations

import numpy as np
import pytest

from loupe.plans import profiling
from loupe.plans import profiling_sql as Q
from tests.oracle import assert_matches

CASES = [
    (profiling.describe_columns, Q.DESCRIBE_COLUMNS_SQL, ["column_name"]),
    (profiling.value_histogram, Q.VALUE_HISTOGRAM_SQL, ["bin"]),
    (profiling.density_curve, Q.DENSITY_CURVE_SQL, ["k"]),
    (profiling.target_correlations, Q.TARGET_CORRELATIONS_SQL, ["feature"]),
    (profiling.sort_by_score, Q.SORT_BY_SCORE_SQL, ["position"]),
    (profiling.correlation_matrix, Q.CORRELATION_MATRIX_SQL, ["a", "b"]),
    (profiling.grouped_correlations, Q.GROUPED_CORRELATIONS_SQL, ["origin", "feature"]),
    (profiling.feature_trends, Q.FEATURE_TRENDS_SQL, ["feature"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir, key)


def test_approx_quartiles_within_rank_bound(spark, sf001):
    approx = {r["column_name"]: r for r in profiling.approx_describe(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in profiling.describe_columns(spark, sf001).collect()}
    from loupe.plans.fuel import clean_cars

    clean = clean_cars(spark, sf001).toPandas()
    for c, row in approx.items():
        values = np.sort(clean[c].dropna().to_numpy(dtype=float))
        n = len(values)
        for q, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            v = row[q]
            assert v in set(values)
            ranks = np.nonzero(values == v)[0]
            target = p * (n - 1)
            assert np.min(np.abs(ranks - target)) <= 0.01 * n
        for k in ("n", "mean", "std", "min", "max"):
            assert row[k] == pytest.approx(exact[c][k], rel=1e-9)
