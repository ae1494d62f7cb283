"""Classical image classification: standardise, reduce, classify, tune, refit.

Images are split 90/10 into train and validation (stratified by class; the
held-out batch is the test set). Each of the 3,072 byte positions is
standardised with training statistics, principal components of the training
rows reduce the vectors to 100 features, and logistic regression, a
squared-hinge SVM and kNN voting are tuned on validation accuracy. The best
family is refitted on train plus validation (statistics and components
included) and scores the test rows once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loupe.operators import classify as K
from loupe.operators import images as I
from loupe.operators import split as S
from loupe.operators.byte_moments import byte_matrix, byte_moments
from loupe.operators.metrics import confusion_matrix as metric_confusion
from loupe.operators.neighbors import knn_join
from loupe.plans import images as IP
from loupe.session import scratch, results

N_COMPONENTS = 100
EPS = 1e-8
C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]
K_GRID = [1, 3, 5, 7, 10, 15, 20]
FAMILIES = ["logreg", "svm", "knn"]


@dataclass(frozen=True)
class Reduction:
    """Standardises byte vectors and projects them onto the components."""

    mean: np.ndarray
    scale: np.ndarray         # population deviation + EPS
    components: np.ndarray    # d x k, unit columns by descending eigenvalue
    ratios: np.ndarray        # share of the total variance of each component


def split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images with their stratified split, written once and read back.

    The fits below make several passes; reading the written table keeps each
    pass from repeating the deduplication and the split.
    """
    return scratch(spark, "images").write(
        S.stratified_split(IP.images(spark, data_dir), "image_id", "label"), "image_splits"
    )


def fit_reduction(fit_rows: DataFrame, n_components: int = N_COMPONENTS) -> Reduction:
    """Scaling and top components from the rows' bytes, in one pass.

    Standardising divides each covariance by two deviations, so the covariance
    of the standardised vectors follows without computing them; their means are
    0. The eigensolve of that matrix, whose size doesn't depend on the rows,
    runs on the driver. Each component is signed so that its largest-magnitude
    entry is positive.
    """
    found = byte_moments(fit_rows, "pixels", I.IMAGE_BYTES)
    scale = found.std + EPS
    covariance = found.covariance / np.outer(scale, scale)
    values, vectors = np.linalg.eigh(covariance)
    top = np.argsort(-values, kind="stable")[:n_components]
    components = vectors[:, top]
    largest = np.take_along_axis(components, np.abs(components).argmax(axis=0)[None], axis=0)
    return Reduction(found.mean, scale, components * np.where(largest < 0, -1.0, 1.0), values[top] / np.trace(covariance))


def map_bytes(df: DataFrame, keep: list[str], out: str, compute: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``keep`` and ``out``, the rows that ``compute`` makes of the matrix of pixel bytes, in one Arrow pass."""
    def run(batches):
        for batch in I.image_slices(batches):
            found = compute(byte_matrix(batch, "pixels", I.IMAGE_BYTES))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            columns = [batch.column(c) for c in keep] + [pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, out])

    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, T.ArrayType(T.DoubleType()))])
    return df.select(*keep, "pixels").mapInArrow(run, schema)


def reduce(split_df: DataFrame, fit_splits: tuple[str, ...] = ("train",), n_components: int = N_COMPONENTS) -> DataFrame:
    """Features of all rows, with scaling and components from the ``fit_splits`` rows."""
    model = split_df.sparkSession.sparkContext.broadcast(
        fit_reduction(split_df.filter(F.col("split").isin(*fit_splits)), n_components))

    def project(x: np.ndarray) -> np.ndarray:
        return ((x - model.value.mean) / model.value.scale) @ model.value.components

    return map_bytes(split_df, ["image_id", "label", "split"], "features", project)


def standardize_array(spark: SparkSession, data_dir: str) -> DataFrame:
    sp = split_images(spark, data_dir)
    found = byte_moments(sp.filter(F.col("split") == "train"), "pixels", I.IMAGE_BYTES, covariance=False)
    mean, scale = found.mean, found.std + EPS
    return map_bytes(sp, ["image_id", "split"], "z", lambda x: (x - mean) / scale)


def pca_project(spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS) -> DataFrame:
    return reduce(split_images(spark, data_dir), n_components=n_components).select("image_id", "split", "features")


def pca_explained_variance(spark: SparkSession, data_dir: str, n_components: int = N_COMPONENTS) -> DataFrame:
    ratios = fit_reduction(split_images(spark, data_dir).filter(F.col("split") == "train"), n_components).ratios
    rows = [(j, float(r), float(c)) for j, (r, c) in enumerate(zip(ratios, np.cumsum(ratios)))]
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def reduced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reduced features of this call, written once and read back."""
    feats = reduce(split_images(spark, data_dir))
    return scratch(spark, "images").write(feats, "reduced_features")


def reduce_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the reduced feature table and returns it."""
    feats = reduce(split_images(spark, data_dir))
    return results(spark, "images").write(feats, "reduced_features").select("image_id", "label", "split", "features")


# ---------------------------------------------------------------- classifiers


def logistic_scores(feats: DataFrame, c: float, fit_splits=("train",)) -> DataFrame:
    model = K.fit_logistic(feats.filter(F.col("split").isin(*fit_splits)), c)
    return K.logistic_predict(model, feats, keep=["image_id", "split", "label"])


def svm_scores(feats: DataFrame, c: float, fit_splits=("train",), start=None):
    w = K.fit_squared_hinge_ovr(feats.filter(F.col("split").isin(*fit_splits)), c, I.N_CLASSES, start=start)
    return K.margins_predict(feats, w, keep=["image_id", "split", "label"]), w


def knn_neighbours(feats: DataFrame, k: int, candidate_splits=("train",), query_splits=None) -> DataFrame:
    vec = feats.select(F.col("image_id").alias("id"), F.col("features").alias("x"), "label", "split")
    cand = vec.filter(F.col("split").isin(*candidate_splits)).select("id", "x", "label")
    q = vec if query_splits is None else vec.filter(F.col("split").isin(*query_splits))
    return knn_join(q.select("id", "x"), cand, k, payload=["label"])


def knn_scores(feats: DataFrame, k: int, candidate_splits=("train",), query_splits=None) -> DataFrame:
    votes = K.knn_vote(knn_neighbours(feats, k, candidate_splits, query_splits), k)
    return feats.select("image_id", "split", "label").join(
        votes.withColumnRenamed("query_id", "image_id"), "image_id"
    )


def logistic_regression(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    return logistic_scores(reduced_features(spark, data_dir), c).select("image_id", "split", "pred", "prob")


def linear_svm(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    pred, _ = svm_scores(reduced_features(spark, data_dir), c)
    return pred.select("image_id", "split", "pred", "margin")


def knn_classification(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return knn_scores(reduced_features(spark, data_dir), k).select("image_id", "split", "pred")


def _val_acc(pred: DataFrame) -> float:
    row = pred.filter(F.col("split") == "validation").agg(
        F.count_if(F.col("pred") == F.col("label")).alias("c"), F.count("*").alias("n")
    ).first()
    return row["c"] / row["n"] if row["n"] else float("nan")


def _curve(spark: SparkSession, name: str, typ: str, values, accs) -> DataFrame:
    best_i = max(range(len(values)), key=lambda i: (accs[i], -i))
    rows = [(v, a, i == best_i) for i, (v, a) in enumerate(zip(values, accs))]
    return spark.createDataFrame(rows, f"{name} {typ}, val_acc double, best boolean")


def sweep_logistic_c_df(feats: DataFrame) -> DataFrame:
    accs = [_val_acc(logistic_scores(feats, c)) for c in C_GRID]
    return _curve(feats.sparkSession, "c", "double", C_GRID, accs)


def sweep_svm_c_df(feats: DataFrame) -> DataFrame:
    accs, start = [], None
    for c in C_GRID:
        pred, start = svm_scores(feats, c, start=start)
        accs.append(_val_acc(pred))
    return _curve(feats.sparkSession, "c", "double", C_GRID, accs)


def sweep_knn_classification_df(feats: DataFrame) -> DataFrame:
    """One neighbour join at the largest k serves every k of the grid."""
    nb = knn_neighbours(feats, max(K_GRID), query_splits=("validation",))
    votes = K.knn_vote_grid(nb, K_GRID)
    labels = feats.filter(F.col("split") == "validation").select(F.col("image_id").alias("query_id"), "label")
    acc = votes.join(labels, "query_id").groupBy("k").agg(
        (F.count_if(F.col("pred") == F.col("label")) / F.count("*")).alias("val_acc")
    )
    got = {r["k"]: r["val_acc"] for r in acc.collect()}
    return _curve(feats.sparkSession, "k", "int", K_GRID, [got.get(k, float("nan")) for k in K_GRID])


def sweep_logistic_c(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_logistic_c_df(reduced_features(spark, data_dir))


def sweep_svm_c(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_svm_c_df(reduced_features(spark, data_dir))


def sweep_knn_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return sweep_knn_classification_df(reduced_features(spark, data_dir))


def _best(curve: DataFrame, name: str):
    row = curve.filter("best").first()
    return row[name], row["val_acc"]


def pick_family(bests: dict) -> str:
    """Largest validation accuracy; ties in the order logreg, svm, knn."""
    return max(FAMILIES, key=lambda f: (bests[f][1], -FAMILIES.index(f)))


def refit_and_test(split_df: DataFrame, family: str, param) -> DataFrame:
    """Refit statistics, components and the model on train plus validation; score test."""
    fit_splits = ("train", "validation")
    feats = reduce(split_df, fit_splits)
    feats = scratch(split_df.sparkSession, "images").write(feats, "refit_features")
    if family == "logreg":
        pred = logistic_scores(feats, float(param), fit_splits)
    elif family == "svm":
        pred, _ = svm_scores(feats, float(param), fit_splits)
    else:
        pred = knn_scores(feats, int(param), fit_splits, ("test",))
    return pred.filter(F.col("split") == "test")


def select_and_refit_df(split_df: DataFrame, curves: dict) -> DataFrame:
    bests = {"logreg": _best(curves["logreg"], "c"), "svm": _best(curves["svm"], "c"), "knn": _best(curves["knn"], "k")}
    family = pick_family(bests)
    param = bests[family][0]
    test = refit_and_test(split_df, family, param)
    acc = test.agg(F.count("*").alias("n_test"), F.count_if(F.col("pred") == F.col("label")).alias("correct"))
    return acc.select(
        F.lit(family).alias("family"), F.lit(float(param)).alias("param"), F.col("n_test").cast("bigint"),
        F.when(F.col("n_test") > 0, F.col("correct") / F.col("n_test")).alias("test_acc"),
    )


def select_and_refit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    split_df = split_images(spark, data_dir)
    feats = reduce(split_df)
    feats = scratch(spark, "images").write(feats, "reduced_features")
    curves = {"logreg": sweep_logistic_c_df(feats), "svm": sweep_svm_c_df(feats), "knn": sweep_knn_classification_df(feats)}
    return select_and_refit_df(split_df, curves)


def image_linear_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole classical job; writes each stage's table, returns one row per family."""
    out = results(spark, "images")
    raw = IP.raw_images(spark, data_dir)
    out.write(IP.quarantine(raw), "image_quarantine")
    table = out.write(IP.valid_images(raw), "image_table")
    split_df = out.write(S.stratified_split(table, "image_id", "label"), "image_splits")
    feats = reduce(split_df)
    feats = out.write(feats, "reduced_features")
    curves = {
        "logreg": out.write(sweep_logistic_c_df(feats), "logreg_c_curve"),
        "svm": out.write(sweep_svm_c_df(feats), "svm_c_curve"),
        "knn": out.write(sweep_knn_classification_df(feats), "knn_k_curve"),
    }
    bests = {"logreg": _best(curves["logreg"], "c"), "svm": _best(curves["svm"], "c"), "knn": _best(curves["knn"], "k")}
    names = IP.class_names(spark, data_dir)
    preds = [
        logistic_scores(feats, float(bests["logreg"][0])).withColumn("model", F.lit("logreg")),
        svm_scores(feats, float(bests["svm"][0]))[0].withColumn("model", F.lit("svm")),
        knn_scores(feats, int(bests["knn"][0]), query_splits=("validation",)).withColumn("model", F.lit("knn")),
    ]
    cols = ["model", "image_id", "label", "pred", "split"]
    val_pred = preds[0].select(*cols).unionByName(preds[1].select(*cols)).unionByName(preds[2].select(*cols))
    val_pred = val_pred.filter(F.col("split") == "validation")
    cm = metric_confusion(val_pred, ["model"], I.N_CLASSES)
    name_map = names.select(F.col("label"), F.col("name").alias("label_name"))
    pred_map = names.select(F.col("label").alias("pred"), F.col("name").alias("pred_name"))
    out.write(cm.join(F.broadcast(name_map), "label", "left").join(F.broadcast(pred_map), "pred", "left"),
              "validation_confusion")
    final = out.write(select_and_refit_df(split_df, curves), "test_accuracy").first()
    selected = final["family"]
    n_test = final["n_test"]
    rows = [
        (f, float(bests[f][0]), float(bests[f][1]), f == selected,
         float(final["test_acc"]) if f == selected and final["test_acc"] is not None else None, int(n_test))
        for f in FAMILIES
    ]
    return spark.createDataFrame(
        rows, "family string, param double, val_acc double, selected boolean, test_acc double, n_test bigint"
    )
