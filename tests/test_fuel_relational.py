"""Fuel-job stages against their reference SQL."""

from __future__ import annotations

import pytest

from loupe.plans import fuel
from loupe.plans import fuel_sql as Q
from tests.oracle import assert_matches

CASES = [
    (fuel.sentinel_to_null, Q.SENTINEL_TO_NULL_SQL, None),
    (fuel.coerce_numeric, Q.COERCE_NUMERIC_SQL, None),
    (fuel.ingest_car_specs, Q.CLEAN_CAR_SPECS_SQL, ["record_id"]),
    (fuel.select_features, Q.SELECT_FEATURES_SQL, ["record_id"]),
    (fuel.missing_rows, Q.MISSING_ROWS_SQL, ["record_id"]),
    (fuel.filter_rows, Q.FILTER_ROWS_SQL, ["record_id"]),
    (fuel.holdout_split, Q.HOLDOUT_SPLIT_SQL, ["record_id"]),
    (fuel.nested_split, Q.NESTED_SPLIT_SQL, ["split"]),
    (fuel.one_hot, Q.ONE_HOT_SQL, ["record_id"]),
    (fuel.impute_median, Q.IMPUTE_MEDIAN_SQL, ["record_id"]),
    (fuel.prepare_car_features, Q.PREPARE_CAR_FEATURES_SQL, ["record_id"]),
    (fuel.standardize, Q.STANDARDIZE_SQL, ["record_id"]),
    (fuel.knn_join_query, Q.KNN_JOIN_SQL, ["query_id", "rank"]),
    (fuel.knn_regression, Q.KNN_REGRESSION_SQL, ["record_id"]),
    (fuel.knn_fuel_holdout, Q.KNN_FUEL_HOLDOUT_SQL, ["model"]),
    (fuel.predict_missing_mpg, Q.PREDICT_MISSING_MPG_SQL, ["record_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir, key)


def test_prefix_means(spark, sf0001):
    assert_matches(fuel.knn_prefix_means_query(spark, sf0001), Q.KNN_PREFIX_MEANS_SQL, sf0001, ["record_id", "k"])


def test_no_vehicle_to_learn_from_gives_null(spark, sf0001, tmp_path):
    cars = spark.read.parquet(f"{sf0001}/car_specs.parquet").filter("mpg is null")
    cars.write.parquet(str(tmp_path / "car_specs.parquet"))
    got = fuel.predict_missing_mpg(spark, str(tmp_path)).collect()
    assert len(got) == cars.select("record_id").distinct().count() and all(r.pred_mpg is None for r in got)
