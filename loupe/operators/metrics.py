"""Evaluation: regression errors, class predictions, accuracy, confusion, loss.

All are partial-plus-final aggregates, so they scale with the rows scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = 4


def r2_expr(mse: Column, var: Column) -> Column:
    """1 - mse / var; for a constant target 1 on a perfect fit, else 0."""
    return F.when(var == 0, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(1 - mse / var)


def regression_metrics(
    pred: DataFrame, group_cols: list[str] | None = None, y_true: str = "y_true", y_pred: str = "y_pred",
    digits: int | None = DIGITS,
) -> DataFrame:
    """n, MSE, RMSE (from the unrounded MSE), MAE and R2 per group."""
    group_cols = list(group_cols or [])
    err = F.col(y_true) - F.col(y_pred)
    stats = pred.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("_mae"),
        F.var_pop(y_true).alias("_var"),
    )

    def rnd(c: Column) -> Column:
        return F.round(c, digits) if digits is not None else c

    return stats.select(
        *group_cols,
        "n",
        rnd(F.col("_mse")).alias("mse"),
        rnd(F.sqrt("_mse")).alias("rmse"),
        rnd(F.col("_mae")).alias("mae"),
        rnd(r2_expr(F.col("_mse"), F.col("_var"))).alias("r2"),
    )


def generalization_gap(pred: DataFrame, model: str, train: str = "train", val: str = "validation") -> DataFrame:
    """Train and validation RMSE and R2 side by side; gap = val - train RMSE."""
    m = regression_metrics(pred.filter(F.col("split").isin(train, val)), ["split"])
    row = m.groupBy().agg(
        F.max(F.when(F.col("split") == train, F.col("rmse"))).alias("train_rmse"),
        F.max(F.when(F.col("split") == val, F.col("rmse"))).alias("val_rmse"),
        F.max(F.when(F.col("split") == train, F.col("r2"))).alias("train_r2"),
        F.max(F.when(F.col("split") == val, F.col("r2"))).alias("val_r2"),
    )
    return row.select(
        F.lit(model).alias("model"), "train_rmse", "val_rmse", "train_r2", "val_r2",
        F.round(F.col("val_rmse") - F.col("train_rmse"), DIGITS).alias("gap"),
    )


def residuals(pred: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Actual minus predicted per row."""
    return pred.select(id_col, "split", (F.col("y_true") - F.col("y_pred")).alias("residual"))


def pred_vs_true(pred: DataFrame, pad: float = 1.0) -> DataFrame:
    """Per split RMSE, R2 and a shared plotting range padded by ``pad``."""
    m = regression_metrics(pred, ["split"])
    rng = pred.groupBy("split").agg(
        (F.least(F.min("y_true"), F.min("y_pred")) - pad).alias("lo"),
        (F.greatest(F.max("y_true"), F.max("y_pred")) + pad).alias("hi"),
    )
    return m.join(rng, "split").select("split", "rmse", "r2", "lo", "hi")


def predict_class(scores: Column) -> Column:
    """0-based position of the largest score; ties to the smallest position."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_sum_exp(scores: Column) -> Column:
    """log(sum(exp(s))) shifted by the maximum, so it cannot overflow."""
    s = scores.cast("array<double>")
    m = F.array_max(s)
    total = F.aggregate(s, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))
    return m + F.log(total)


def cross_entropy(scores: Column, label: Column) -> Column:
    """Per-row cross-entropy of class scores against an integer label."""
    return log_sum_exp(scores) - F.element_at(scores.cast("array<double>"), label + 1)


def accuracy(pred: DataFrame, group_cols: list[str], pred_col: str = "pred", label_col: str = "label") -> DataFrame:
    """Correct count, total and their ratio per group."""
    return pred.groupBy(*group_cols).agg(
        F.count_if(F.col(pred_col) == F.col(label_col)).alias("correct"),
        F.count("*").alias("total"),
    ).withColumn("acc", F.col("correct") / F.col("total"))


def confusion_matrix(
    pred: DataFrame, group_cols: list[str], n_classes: int = 10, pred_col: str = "pred", label_col: str = "label",
) -> DataFrame:
    """Counts by (label, pred) per group, every cell of the class grid included."""
    counts = pred.groupBy(*group_cols, label_col, pred_col).agg(F.count("*").alias("n"))
    grid = (
        pred.select(*group_cols).distinct()
        .withColumn(label_col, F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
        .withColumn(pred_col, F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))))
    )
    keys = group_cols + [label_col, pred_col]
    return grid.join(counts, keys, "left").select(
        *keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
