"""Evaluation of stored class scores of trained models against image labels."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loupe.operators import metrics as M
from loupe.operators.images import N_CLASSES
from loupe.plans import images as IP
from loupe.sources.tables import read_table

STORED_MODELS = ["logreg_pca100", "svm_pca100", "cnn_medium_bn"]


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (image_id, model); repeated deliveries are identical copies."""
    return read_table(spark, data_dir, "model_scores").dropDuplicates(["image_id", "model"])


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores joined to valid images (label and role); unmatched rows drop out."""
    imgs = IP.images(spark, data_dir, with_pixels=False).select("image_id", "label", "role")
    return stored_scores(spark, data_dir).join(imgs, "image_id")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    s = stored_scores(spark, data_dir)
    return s.select("image_id", "model", M.predict_class(F.col("scores")).alias("pred"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    s = labelled_scores(spark, data_dir).withColumn("pred", M.predict_class(F.col("scores")))
    return M.accuracy(s, ["model", "role"]).select("model", "role", "correct", "total", "acc")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = labelled_scores(spark, data_dir).withColumn("pred", M.predict_class(F.col("scores")))
    return M.confusion_matrix(s, ["model"]).select("model", "label", "pred", "n")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    s = labelled_scores(spark, data_dir)
    return s.groupBy("model").agg(
        F.count("*").alias("n"), F.avg(M.cross_entropy(F.col("scores"), F.col("label"))).alias("mean_loss")
    )


def align_columns(spark: SparkSession, data_dir: str, models: list[str] = STORED_MODELS) -> DataFrame:
    """Each model's score vector side by side per image (full outer alignment)."""
    s = stored_scores(spark, data_dir).filter(F.col("model").isin(*models))
    return s.groupBy("image_id").pivot("model", models).agg(F.first("scores")).select("image_id", *models)


def class_probabilities(scores: Column) -> Column:
    """Shares of the classes by the exponentials of their scores, without overflow."""
    wide = F.transform(scores, lambda v: v.cast("double"))
    powers = F.transform(wide, lambda v: F.exp(v - F.array_max(wide)))
    return F.transform(powers, lambda p: p / F.aggregate(powers, F.lit(0.0), lambda total, x: total + x))


def has_all_scores(scores: Column) -> Column:
    """Whether a vector has a finite score for every class."""
    return (F.size(scores) == N_CLASSES) & F.forall(scores, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))


def label_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images that are probably labelled wrongly, judged by each model alone, with the class it suggests.

    A model is confident of a class where its probability reaches the mean it
    gives to images that carry that label. An image is listed if the likeliest
    such class isn't its label.
    """
    rows = labelled_scores(spark, data_dir).filter(has_all_scores(F.col("scores"))).select(
        "image_id", "model", "label", class_probabilities(F.col("scores")).alias("p"))
    usual = rows.groupBy("model").agg(F.array(*[
        F.avg(F.when(F.col("label") == c, F.get("p", F.lit(c)))) for c in range(N_CLASSES)]).alias("usual"))
    confident = F.transform("p", lambda p, c: F.when(p >= F.get("usual", c), p))
    found = rows.join(usual, "model").withColumn("sure", confident).withColumn("suggested_prob", F.array_max("sure"))
    found = found.withColumn("suggested", (F.array_position("sure", F.col("suggested_prob")) - 1).cast("int"))
    return found.filter(F.col("suggested") != F.col("label")).select(
        "image_id", "model", "label", "suggested", F.get("p", F.col("label")).alias("label_prob"), "suggested_prob")


def ensemble_report(spark: SparkSession, data_dir: str, models: list[str] = STORED_MODELS) -> DataFrame:
    """Accuracy per role of every combination of the models, by the mean of their class probabilities.

    Only images that all models have scored in full count, so combinations can be compared.
    """
    rows = labelled_scores(spark, data_dir).filter(F.col("model").isin(*models) & has_all_scores(F.col("scores")))
    of = lambda m: F.max(F.when(F.col("model") == m, F.col("scores"))).alias(m)
    wide = rows.groupBy("image_id", "label", "role").agg(*map(of, models)).dropna(subset=models)
    wide = wide.select("label", "role", *[class_probabilities(F.col(m)).alias(m) for m in models])
    groups = [g for n in range(1, len(models) + 1) for g in combinations(sorted(models), n)]
    # The sum has its largest value where the mean has it.
    total = lambda g: reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), map(F.col, g))
    tried = F.array(*[F.struct(F.lit("+".join(g)).alias("models"), M.predict_class(total(g)).alias("pred")) for g in groups])
    return M.accuracy(wide.select("label", "role", F.inline(tried)), ["models", "role"]).select("models", "role", "correct", "total", "acc")
