"""Declared schemas of the input tables and readers that enforce them.

Reading with a declared schema skips schema inference, fixes column types
across feed files, and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAR_SPECS = T.StructType([
    T.StructField("record_id", T.LongType(), False),
    T.StructField("car_name", T.StringType()),
    T.StructField("mpg", T.DoubleType()),
    T.StructField("cylinders", T.IntegerType()),
    T.StructField("displacement", T.DoubleType()),
    T.StructField("horsepower", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("model_year", T.IntegerType()),
    T.StructField("origin", T.IntegerType()),
    T.StructField("source_file", T.StringType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
])

IMAGE_ROWS = T.StructType([
    T.StructField("image_id", T.LongType(), False),
    T.StructField("batch_name", T.StringType(), False),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
    T.StructField("received_at", T.TimestampType(), False),
])

CLASS_NAMES = T.StructType([
    T.StructField("label", T.IntegerType(), False),
    T.StructField("name", T.BinaryType(), False),
])

TRIAL_SETTINGS = T.StructType([
    T.StructField("trial_id", T.LongType(), False),
    T.StructField("study_id", T.LongType(), False),
    T.StructField("stage", T.StringType(), False),
    T.StructField("arch", T.StringType(), False),
    T.StructField("opt", T.StringType(), False),
    T.StructField("lr", T.DoubleType(), False),
    T.StructField("wd", T.DoubleType(), False),
    T.StructField("dropout", T.DoubleType(), False),
    T.StructField("use_bn", T.BooleanType(), False),
    T.StructField("epochs", T.IntegerType(), False),
    T.StructField("batch_size", T.IntegerType(), False),
    T.StructField("created_at", T.TimestampType(), False),
])

STEP_LOSSES = T.StructType([
    T.StructField("trial_id", T.LongType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("batch", T.IntegerType(), False),
    T.StructField("n_rows", T.IntegerType(), False),
    T.StructField("loss", T.DoubleType()),
    T.StructField("lr", T.DoubleType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

VAL_CHECKS = T.StructType([
    T.StructField("trial_id", T.LongType(), False),
    T.StructField("epoch", T.IntegerType(), False),
    T.StructField("correct", T.IntegerType(), False),
    T.StructField("total", T.IntegerType(), False),
    T.StructField("logged_at", T.TimestampType(), False),
])

MODEL_SCORES = T.StructType([
    T.StructField("image_id", T.LongType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("scores", T.ArrayType(T.FloatType()), False),
    T.StructField("scored_at", T.TimestampType(), False),
])

IMAGE_BATCH_FILES = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("content", T.BinaryType()),
    T.StructField("landed_at", T.TimestampType(), False),
])

SCHEMAS = {
    "car_specs": CAR_SPECS,
    "image_rows": IMAGE_ROWS,
    "class_names": CLASS_NAMES,
    "trial_settings": TRIAL_SETTINGS,
    "step_losses": STEP_LOSSES,
    "val_checks": VAL_CHECKS,
    "model_scores": MODEL_SCORES,
    "image_batch_files": IMAGE_BATCH_FILES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
