"""Profiling job over the clean vehicle table.

Missing rows, summary statistics, the target's histogram and density,
correlations with the target (sorted), the feature correlation matrix,
per-origin correlations and per-feature trend lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loupe.operators import clean as C
from loupe.operators import profile as P
from loupe.plans.fuel import clean_cars
from loupe.session import results

NUMERIC_COLUMNS = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]
FEATURES = NUMERIC_COLUMNS[1:]
TARGET = "mpg"
APPROX_ACCURACY = 10_000


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(clean_cars(spark, data_dir), NUMERIC_COLUMNS)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.describe(clean_cars(spark, data_dir), NUMERIC_COLUMNS, approx_accuracy=APPROX_ACCURACY)


def value_histogram(spark: SparkSession, data_dir: str, column: str = TARGET, bins: int = 15) -> DataFrame:
    return P.histogram(clean_cars(spark, data_dir), column, bins)


def density_curve(spark: SparkSession, data_dir: str, column: str = TARGET, bins: int = 15) -> DataFrame:
    return P.density_curve(clean_cars(spark, data_dir), column, bins)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.target_correlations(clean_cars(spark, data_dir), FEATURES, TARGET)


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sort_by_score(P.target_correlations(clean_cars(spark, data_dir), FEATURES, TARGET))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(clean_cars(spark, data_dir), FEATURES)


def grouped_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.grouped_correlations(clean_cars(spark, data_dir), "origin", FEATURES[:-1], TARGET)


def feature_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_trends(clean_cars(spark, data_dir), FEATURES, TARGET)


def profile_car_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every profile table from one clean table; returns the summary."""
    out = results(spark, "profile")
    clean = out.write(clean_cars(spark, data_dir), "clean_car_specs")
    out.write(C.missing_rows(clean), "missing_rows")
    out.write(P.histogram(clean, TARGET, 15), "mpg_histogram")
    out.write(P.density_curve(clean, TARGET, 15), "mpg_density")
    corr = out.write(P.target_correlations(clean, FEATURES, TARGET), "target_correlations")
    out.write(P.sort_by_score(corr), "target_correlations_sorted")
    out.write(P.correlation_matrix(clean, FEATURES), "correlation_matrix")
    out.write(P.grouped_correlations(clean, "origin", FEATURES[:-1], TARGET), "origin_correlations")
    out.write(P.feature_trends(clean, FEATURES, TARGET), "feature_trends")
    return out.write(P.describe(clean, NUMERIC_COLUMNS), "describe_columns")
