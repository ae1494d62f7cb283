"""Fuel-economy regression job over the vehicle feed.

The stages build on one another: raw feed -> clean vehicle table -> modelling
table (split roles, origin indicators, median fills) -> standardised features
-> models (least squares, polynomial least squares, nearest neighbours,
gradient descent) -> metrics, validation curves and the final comparison.
Each stage is a function of DataFrames; the functions taking
``(spark, data_dir)`` run a stage from the input tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.operators import clean as C
from loupe.operators import descent as D
from loupe.operators import linear as L
from loupe.operators.features import polynomial_terms, polynomial_width
from loupe.operators.metrics import generalization_gap as metric_gap
from loupe.operators.metrics import pred_vs_true as metric_pred_vs_true
from loupe.operators.metrics import residuals as metric_residuals
from loupe.operators.profile import histogram
from loupe.operators import split as S
from loupe.operators.features import OneHotModel, fit_median_fill, fit_one_hot, fit_scaler
from loupe.operators.metrics import regression_metrics
from loupe.operators.neighbors import knn_join, nearest_lists
from loupe.operators.triangular import fit_polynomials as fit_terms
from loupe.session import scratch, results
from loupe.sources.tables import read_table

# The eight modelling features, in order.
MODEL_FEATURES = [
    "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin_2", "origin_3",
]
NUMERIC_FEATURES = MODEL_FEATURES[:6]
ORIGIN_INDICATORS = OneHotModel("origin", (2, 3))


def raw_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "car_specs")


def clean_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_car_specs(raw_cars(spark, data_dir))


def prepared_rows(clean: DataFrame) -> DataFrame:
    """Modelling table: split roles, origin indicators and median-filled features.

    Fill values are exact medians over train and validation rows; test rows
    never influence them.
    """
    rows = S.nested_split(clean.filter(F.col("mpg").isNotNull()), "record_id")
    rows = ORIGIN_INDICATORS.transform(rows)
    rows = rows.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES})
    fill = fit_median_fill(rows.filter(F.col("split") != "test"), NUMERIC_FEATURES)
    return fill.transform(rows).select(
        "record_id", "split", "mpg", *NUMERIC_FEATURES, "origin_2", "origin_3"
    )


def standardized(prepared: DataFrame, fit_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    """The eight features as z-scores with statistics of ``fit_splits`` rows."""
    scaler = fit_scaler(prepared.filter(F.col("split").isin(*fit_splits)), MODEL_FEATURES)
    return scaler.transform(prepared, MODEL_FEATURES)


def feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("x", F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]))


def knn_neighbours(std: DataFrame, k: int, candidate_splits: tuple[str, ...] = ("train",),
                   query_splits: tuple[str, ...] | None = None, search=nearest_lists) -> DataFrame:
    """k nearest candidate rows of every query row, with the candidate's mpg; one list per query unless told otherwise."""
    vec = feature_vector(std).select(F.col("record_id").alias("id"), "x", "mpg", "split")
    candidates = vec.filter(F.col("split").isin(*candidate_splits)).select("id", "x", "mpg")
    queries = vec if query_splits is None else vec.filter(F.col("split").isin(*query_splits))
    return search(queries.select("id", "x"), candidates, k, payload=["mpg"])


def mean_of(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)


def with_neighbours(std: DataFrame, neighbours: DataFrame) -> DataFrame:
    """The queries with ``near``, the mpg of their neighbours in order."""
    rows = std.select("record_id", "split", F.col("mpg").alias("y_true"))
    return rows.join(neighbours.select(F.col("query_id").alias("record_id"), F.col("nearest.mpg").alias("near")), "record_id")


def knn_predictions(std: DataFrame, k: int, **kw) -> DataFrame:
    """Mean mpg of the k nearest candidates, one row per query."""
    return with_neighbours(std, knn_neighbours(std, k, **kw)).select("record_id", "split", "y_true", mean_of(F.col("near")).alias("y_pred"))


def knn_prefix_means(std: DataFrame, max_k: int, neighbours: DataFrame | None = None) -> DataFrame:
    """Mean mpg of the first k neighbours for every k up to ``max_k``."""
    found = with_neighbours(std, neighbours if neighbours is not None else knn_neighbours(std, max_k))
    means = F.transform("near", lambda _, i: mean_of(F.slice("near", F.lit(1), i + 1)))
    return found.select("record_id", "split", "y_true", F.posexplode(means).alias("_at", "y_pred")).select(
        "record_id", (F.col("_at") + 1).alias("k"), "split", "y_true", "y_pred")


# ---------------------------------------------------------------- jobs


def ingest_car_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the feed with its declared schema, cleans it, writes the clean table.

    Also writes the count of horsepower texts that were present but not
    numbers. Both tables are replaced whole, so a rerun gives the same rows.
    """
    raw = raw_cars(spark, data_dir)
    out = results(spark, "fuel")
    out.write(C.unparsable_counts(raw), "ingest_unparsable")
    return out.write(C.clean_car_specs(raw), "clean_car_specs")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_cars(spark, data_dir)
    return C.sentinel_to_null(raw, C.TEXT_COLUMNS).select("record_id", "car_name", "horsepower", "source_file")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_cars(spark, data_dir).withColumn("horsepower_text", F.col("horsepower"))
    return C.coerce_numeric(raw, ["horsepower"]).select("record_id", "horsepower_text", "horsepower")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_features(clean_cars(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.missing_rows(clean_cars(spark, data_dir))


def filter_rows(spark: SparkSession, data_dir: str, origin: int = 1) -> DataFrame:
    """Rows of one origin with horsepower present; the filter reaches the scan."""
    where = (F.col("origin") == origin) & F.col("horsepower").isNotNull()
    return C.filter_rows(C.clean_car_specs(raw_cars(spark, data_dir), where), origin)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.holdout_split(clean_cars(spark, data_dir), "record_id").select("record_id", "split")


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.nested_split(clean_cars(spark, data_dir).filter(F.col("mpg").isNotNull()), "record_id")
    return S.split_sizes(rows)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_cars(spark, data_dir)
    model = fit_one_hot(clean, "origin")
    return model.transform(clean).select("record_id", *model.names())


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.holdout_split(clean_cars(spark, data_dir), "record_id")
    model = fit_median_fill(rows.filter(F.col("split") == "train"), ["horsepower"])
    m = model.fills["horsepower"]
    return model.transform(rows).select(
        "record_id", "split", "horsepower", F.lit(m).cast("double").alias("fill_value")
    )


def prepare_car_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the modelling table partitioned by split and returns it."""
    prepared = prepared_rows(clean_cars(spark, data_dir))
    return results(spark, "fuel").write(prepared, "car_features", partition_by=["split"]).select(
        "record_id", "split", "mpg", *NUMERIC_FEATURES, "origin_2", "origin_3"
    )


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written partitioned by split and read back.

    Later fits make several passes over it; reading the written table keeps
    each pass from repeating the ingest, the deduplication and the fills.
    """
    prepared = prepared_rows(clean_cars(spark, data_dir))
    return scratch(spark, "fuel").write(prepared, "car_features", partition_by=["split"]).select(
        "record_id", "split", "mpg", *NUMERIC_FEATURES, "origin_2", "origin_3"
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(_prepared(spark, data_dir)).select("record_id", "split", *MODEL_FEATURES)


def knn_join_query(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    std = standardized(_prepared(spark, data_dir))
    return knn_neighbours(std, k, search=knn_join).select("query_id", "rank", "neighbor_id", "distance")


def knn_regression(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    std = standardized(_prepared(spark, data_dir))
    return knn_predictions(std, k).select("record_id", "split", "y_true", "y_pred")


def knn_prefix_means_query(spark: SparkSession, data_dir: str, max_k: int = 30) -> DataFrame:
    std = standardized(_prepared(spark, data_dir))
    return knn_prefix_means(std, max_k)


def knn_fuel_holdout(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Test error of k-nearest-neighbour mpg prediction (the headline result).

    Fit rows are train plus validation: they give the z-score statistics and
    are the neighbour candidates; test rows are scored once.
    """
    std = standardized(_prepared(spark, data_dir), ("train", "validation"))
    pred = knn_predictions(std, k, candidate_splits=("train", "validation"), query_splits=("test",))
    result = regression_metrics(pred).select(
        F.lit(f"KNN (k={k})").alias("model"), F.col("n").alias("n_test"), "mse", "rmse", "mae", "r2"
    )
    return results(spark, "fuel").write(result, "knn_fuel_holdout")


def predict_missing_mpg(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predicts mpg for the vehicles delivered without one, from the k nearest of those that have it.

    Fills, means and deviations come from the vehicles with mpg alone, so one
    prediction never depends on the other vehicles without it. Without any
    vehicle to learn from, predictions are NULL.
    """
    clean = scratch(spark, "fuel").write(clean_cars(spark, data_dir), "clean_car_specs")
    rows = ORIGIN_INDICATORS.transform(clean).withColumn("split", F.when(F.col("mpg").isNull(), "new").otherwise("known"))
    filled = fit_median_fill(rows.filter(F.col("split") == "known"), NUMERIC_FEATURES).transform(rows)
    pred = knn_predictions(standardized(filled, ("known",)), k, candidate_splits=("known",), query_splits=("new",))
    new = clean.filter(F.col("mpg").isNull()).select("record_id", "car_name")
    scored = new.join(pred.select("record_id", F.col("y_pred").alias("pred_mpg")), "record_id", "left")
    return results(spark, "fuel").write(scored, "predicted_mpg")


# ---------------------------------------------------------------- least squares

LINEAR_NAME = "Linear Regression"
POLY_DEGREES = list(range(1, 8))
KNN_KS = list(range(1, 31))


def fit_linear(vec: DataFrame, fit_splits: tuple[str, ...] = ("train",)) -> L.LinearFit:
    """OLS of mpg on the eight features of ``fit_splits`` rows."""
    mom = L.moments(vec.filter(F.col("split").isin(*fit_splits)), "x", "mpg")
    return L.fit_least_squares(mom[""])


def linear_predictions(vec: DataFrame, fit: L.LinearFit) -> DataFrame:
    return vec.select(
        "record_id", "split", F.col("mpg").alias("y_true"),
        L.linear_expression(fit, MODEL_FEATURES).alias("y_pred"),
    )


def fit_polynomials(vec: DataFrame, degrees: list[int], fit_splits: tuple[str, ...] = ("train",)) -> dict:
    """Least squares on standardised polynomial terms, one fit per degree.

    Terms are ordered by degree, so one pass over the rows serves all degrees.
    """
    return fit_terms(vec.filter(F.col("split").isin(*fit_splits)), "x", "mpg", degrees)


def polynomial_predictions(vec: DataFrame, fits: dict) -> DataFrame:
    """(record_id, split, degree, y_true, y_pred) for every fitted degree."""
    wide = L.predict_polynomial(vec.withColumnRenamed("mpg", "y_true"), "x", fits, ["record_id", "split", "y_true"])
    stack = ", ".join(f"{d}, `y_pred_{d}`" for d in sorted(fits))
    return wide.selectExpr(
        "record_id", "split", f"stack({len(fits)}, {stack}) as (degree, y_pred)", "y_true"
    ).select("record_id", "split", F.col("degree").cast("int").alias("degree"), "y_true", "y_pred")


def validation_curve(pred: DataFrame, param: str) -> DataFrame:
    """Train and validation RMSE and R2 per parameter value, and their gap."""
    m = regression_metrics(pred.filter(F.col("split").isin("train", "validation")), [param, "split"])
    def pick(s: str, c: str):
        return F.max(F.when(F.col("split") == s, F.col(c)))

    return m.groupBy(param).agg(
        pick("train", "rmse").alias("train_rmse"), pick("validation", "rmse").alias("val_rmse"),
        pick("train", "r2").alias("train_r2"), pick("validation", "r2").alias("val_r2"),
    ).withColumn("gap", F.round(F.col("val_rmse") - F.col("train_rmse"), 4))


def vectors(spark: SparkSession, data_dir: str, fit_splits: tuple[str, ...] = ("train",)) -> DataFrame:
    return feature_vector(standardized(_prepared(spark, data_dir), fit_splits))


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS on standardised features fitted on train rows; predictions for all rows."""
    vec = vectors(spark, data_dir)
    return linear_predictions(vec, fit_linear(vec))


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    std = standardized(_prepared(spark, data_dir))
    return std.select("record_id", "split", polynomial_terms(MODEL_FEATURES, degree).alias("terms"))


def polynomial_regression(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    vec = vectors(spark, data_dir)
    return polynomial_predictions(vec, fit_polynomials(vec, [degree])).select(
        "record_id", "split", "degree", "y_true", "y_pred"
    )


def regression_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(linear_regression(spark, data_dir), ["split"])


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_gap(linear_regression(spark, data_dir), LINEAR_NAME)


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_residuals(linear_regression(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    res = metric_residuals(linear_regression(spark, data_dir)).filter(F.col("split") != "test")
    return histogram(res, "residual", bins)


def pred_vs_true(spark: SparkSession, data_dir: str) -> DataFrame:
    return metric_pred_vs_true(linear_regression(spark, data_dir))


# ---------------------------------------------------------------- descent


def _split_moments(vec: DataFrame) -> dict:
    return L.moments(vec, "x", "mpg", group_col="split")


def _term_rows(spark: SparkSession, w, b) -> DataFrame:
    rows = [("intercept", float(b))] + [(c, float(v)) for c, v in zip(MODEL_FEATURES, w)]
    return spark.createDataFrame(rows, "term string, value double")


def _history(spark: SparkSession, moms: dict, history) -> DataFrame:
    empty = L.Moments(0, np.zeros(9), np.zeros((9, 9)))
    tr, va = moms.get("train", empty), moms.get("validation", empty)
    rows = [(e, D.mse_from_moments(tr, w, b), D.mse_from_moments(va, w, b))
            for e, (w, b) in enumerate(history, start=1)]
    return spark.createDataFrame(rows, "epoch int, train_mse double, val_mse double")


def gd_batch(spark: SparkSession, data_dir: str, lr: float = 0.07, epochs: int = 500) -> DataFrame:
    """Full-batch descent from zero; weights after the last epoch."""
    moms = _split_moments(vectors(spark, data_dir))
    w, b, _ = D.batch_descent(moms["train"], lr, epochs)
    return _term_rows(spark, w, b)


def loss_curves(spark: SparkSession, data_dir: str, lr: float = 0.07, epochs: int = 500) -> DataFrame:
    """Train and validation MSE after every epoch of full-batch descent."""
    moms = _split_moments(vectors(spark, data_dir))
    _, _, history = D.batch_descent(moms["train"], lr, epochs)
    return _history(spark, moms, history)


def _sharded(spark: SparkSession, vec: DataFrame, name: str, lr: float, epochs: int, batch: int, shard_rows: int):
    moms = _split_moments(vec)
    train = vec.filter(F.col("split") == "train").select("record_id", "x", "mpg")
    per_epoch = D.sharded_descent(train, "record_id", "x", "mpg", lr, epochs, batch, shard_rows)
    weights = sorted((r["epoch"], r["w"], r["b"]) for r in per_epoch.collect())
    history = [(np.array(w), b) for _, w, b in weights]
    results(spark, "fuel").write(_history(spark, moms, history), f"{name}_history")
    w, b = history[-1]
    return _term_rows(spark, w, b)


def gd_minibatch(spark: SparkSession, data_dir: str, lr: float = 0.03, epochs: int = 500,
                 batch_size: int = 32) -> DataFrame:
    """Shuffled mini-batches of 32; writes the per-epoch MSE history."""
    return _sharded(spark, vectors(spark, data_dir), "gd_minibatch", lr, epochs, batch_size,
                    D.MINIBATCH_SHARD_ROWS)


def gd_stochastic(spark: SparkSession, data_dir: str, lr: float = 0.005, epochs: int = 500) -> DataFrame:
    """Per-row descent; writes the per-epoch MSE history."""
    return _sharded(spark, vectors(spark, data_dir), "gd_stochastic", lr, epochs, 1, D.STOCHASTIC_SHARD_ROWS)


# ---------------------------------------------------------------- tuning and comparison


def sweep_poly_degree_df(vec: DataFrame, degrees: list[int] = POLY_DEGREES) -> DataFrame:
    fits = fit_polynomials(vec, degrees)
    pred = polynomial_predictions(vec.filter(F.col("split").isin("train", "validation")), fits)
    curve = validation_curve(pred, "degree")
    spark = vec.sparkSession
    widths = spark.createDataFrame([(d, polynomial_width(8, d)) for d in degrees], "degree int, n_terms int")
    return widths.join(curve, "degree").select(
        "degree", "n_terms", "train_rmse", "val_rmse", "train_r2", "val_r2", "gap"
    )


def sweep_knn_regression_df(vec: DataFrame, ks: list[int] = KNN_KS) -> DataFrame:
    std = vec.drop("x")
    nb = knn_neighbours(std, max(ks), query_splits=("train", "validation"))
    pred = knn_prefix_means(std, max(ks), nb).filter(F.col("k").isin(*ks))
    return validation_curve(pred, "k").select(
        F.col("k").cast("int").alias("k"), "train_rmse", "val_rmse", "train_r2", "val_r2", "gap"
    )


def sweep_poly_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_poly_degree_df(vectors(spark, data_dir))


def sweep_knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_knn_regression_df(vectors(spark, data_dir))


def best_param(curve: DataFrame, param: str) -> int:
    """Parameter with the lowest validation RMSE, ties to the smaller value."""
    row = curve.orderBy(F.asc_nulls_last("val_rmse"), F.asc(param)).first()
    return int(row[param])


def compare_regressors_df(prepared: DataFrame, best_degree: int, best_k: int) -> DataFrame:
    """Refit on train plus validation, score test rows, flag the lowest RMSE."""
    fit_splits = ("train", "validation")
    vec = feature_vector(standardized(prepared, fit_splits))
    test = vec.filter(F.col("split") == "test")
    lin = linear_predictions(test, fit_linear(vec, fit_splits))
    poly = polynomial_predictions(test, fit_polynomials(vec, [best_degree], fit_splits))
    knn = knn_predictions(vec.drop("x"), best_k, candidate_splits=fit_splits, query_splits=("test",))
    names = [LINEAR_NAME, f"Polynomial (deg={best_degree})", f"KNN (k={best_k})"]
    parts = [
        lin.withColumn("model", F.lit(names[0])).withColumn("ord", F.lit(0)),
        poly.drop("degree").withColumn("model", F.lit(names[1])).withColumn("ord", F.lit(1)),
        knn.withColumn("model", F.lit(names[2])).withColumn("ord", F.lit(2)),
    ]
    union = parts[0].select("model", "ord", "y_true", "y_pred")
    for p in parts[1:]:
        union = union.unionByName(p.select("model", "ord", "y_true", "y_pred"))
    m = regression_metrics(union, ["model", "ord"])
    from pyspark.sql import Window

    w = Window.orderBy(F.asc_nulls_last("rmse"), "ord")
    return (
        m.withColumn("best", F.row_number().over(w) == 1)
        .orderBy("ord").select("model", "mse", "rmse", "mae", "r2", "best")
    )


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = _prepared(spark, data_dir)
    vec = feature_vector(standardized(prepared))
    d = best_param(sweep_poly_degree_df(vec), "degree")
    k = best_param(sweep_knn_regression_df(vec), "k")
    result = compare_regressors_df(prepared, d, k)
    return results(spark, "fuel").write(result, "compare_regressors")


def fuel_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole regression job; writes every stage's table and returns the comparison."""
    out = results(spark, "fuel")
    raw = raw_cars(spark, data_dir)
    out.write(C.unparsable_counts(raw), "ingest_unparsable")
    clean = out.write(C.clean_car_specs(raw), "clean_car_specs")
    prepared = out.write(prepared_rows(clean), "car_features", partition_by=["split"])
    vec = feature_vector(out.write(standardized(prepared), "car_features_std"))
    pred = linear_predictions(vec, fit_linear(vec))
    out.write(metric_gap(pred, LINEAR_NAME), "ols_gap")
    out.write(metric_residuals(pred), "ols_residuals")
    poly_curve = out.write(sweep_poly_degree_df(vec), "poly_degree_curve")
    knn_curve = out.write(sweep_knn_regression_df(vec), "knn_k_curve")
    moms = _split_moments(vec)
    w, b, history = D.batch_descent(moms["train"], 0.07, 500)
    out.write(_term_rows(spark, w, b), "gd_batch_weights")
    out.write(_history(spark, moms, history), "gd_batch_history")
    out.write(_sharded(spark, vec, "gd_minibatch", 0.03, 500, 32, D.MINIBATCH_SHARD_ROWS), "gd_minibatch_weights")
    out.write(_sharded(spark, vec, "gd_stochastic", 0.005, 500, 1, D.STOCHASTIC_SHARD_ROWS),
              "gd_stochastic_weights")
    result = compare_regressors_df(prepared, best_param(poly_curve, "degree"), best_param(knn_curve, "k"))
    return out.write(result, "compare_regressors")
