"""Cleaning of raw vehicle records: markers, number parsing, repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.functions.parse import marker_to_null, nan_to_null, parse_decimal, strip_space

TEXT_COLUMNS = ["car_name", "horsepower", "source_file"]
MEASURE_COLUMNS = ["mpg", "displacement", "weight", "acceleration"]
# Columns of the clean vehicle table, in order.
CLEAN_COLUMNS = [
    "record_id", "car_name", "mpg", "cylinders", "displacement", "horsepower",
    "weight", "acceleration", "model_year", "origin", "source_file", "loaded_at",
]
# Modelling columns in fixed order: key, seven features, target.
FEATURE_COLUMNS = [
    "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin",
]
# Columns that make a vehicle row incomplete when NULL.
REFERENCE_COLUMNS = [
    "mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration",
    "model_year", "origin", "car_name",
]


def sentinel_to_null(df: DataFrame, columns: list[str], marker: str = "?") -> DataFrame:
    """Replaces values exactly equal to ``marker`` with NULL in ``columns``."""
    return df.withColumns({c: marker_to_null(F.col(c), marker) for c in columns})


def coerce_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parses text columns as doubles; unparsable text becomes NULL."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in columns})


def unparsable(c: Column) -> Column:
    """True for text that is present but is not a number (markers included)."""
    t = strip_space(c)
    return c.isNotNull() & (t != "") & (t != "?") & parse_decimal(c).isNull()


def clean_car_specs(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Clean vehicle table: one row per record_id, numbers parsed, markers NULL.

    Repeated deliveries of a record are identical copies, so any one of them
    is kept; the aggregation behind ``dropDuplicates`` combines map-side, so a
    record delivered very many times costs no skewed shuffle. Because copies
    are identical, a row filter ``where`` may run before the deduplication,
    where Catalyst can push it into the Parquet scan.
    """
    out = sentinel_to_null(raw, ["car_name", "source_file"])
    out = out.withColumns({"horsepower": parse_decimal(F.col("horsepower"))})
    out = out.withColumns({c: nan_to_null(F.col(c)) for c in MEASURE_COLUMNS})
    if where is not None:
        out = out.filter(where)
    return out.select(*CLEAN_COLUMNS).dropDuplicates(["record_id"])


def unparsable_counts(raw: DataFrame) -> DataFrame:
    """Side output of the ingest: horsepower texts present but not numbers.

    Counted over delivered rows and over distinct records.
    """
    bad = unparsable(F.col("horsepower"))
    return raw.agg(
        F.count_if(bad).alias("unparsable_horsepower"),
        F.count_distinct(F.when(bad, F.col("record_id"))).alias("unparsable_records"),
        F.count("*").alias("rows_read"),
    )


def select_features(clean: DataFrame, target: str = "mpg") -> DataFrame:
    """Key, the seven features in fixed order, then the target."""
    return clean.select("record_id", *FEATURE_COLUMNS, target)


def missing_rows(clean: DataFrame, columns: list[str] = REFERENCE_COLUMNS) -> DataFrame:
    """Rows with a NULL in any of ``columns`` and how many of them are NULL."""
    n_missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return (
        clean.withColumn("n_missing", n_missing)
        .filter(F.col("n_missing") > 0)
        .select("record_id", "car_name", "model_year", "horsepower", "n_missing")
    )


def filter_rows(clean: DataFrame, origin: int = 1) -> DataFrame:
    """Rows of one origin code whose horsepower is present."""
    return clean.filter((F.col("origin") == origin) & F.col("horsepower").isNotNull()).select(
        "record_id", "origin", "horsepower", "mpg"
    )
