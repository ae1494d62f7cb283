"""Training-log analytics for the network search: epoch logs, curves, ranks.

Training tasks emit one row per batch (``step_losses``) and one validation
count per epoch (``val_checks``); both may arrive late and be replayed.
Replays are identical copies of a key, so each key counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.session import results
from loupe.sources.tables import read_table

FINE_LR_FACTORS = [1.5, 1.0, 0.7, 1.0, 1.0]
FINE_DROPOUTS = [None, None, None, 0.2, 0.4]
FINE_EPOCHS = 7


def step_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "step_losses").dropDuplicates(["trial_id", "epoch", "batch"])


def val_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "val_checks").dropDuplicates(["trial_id", "epoch"])


def trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_settings")


def epoch_loss_summary(losses: DataFrame) -> DataFrame:
    """Per (trial, epoch): batches, mean batch loss (NaN wins, NULLs skipped), rate."""
    return losses.groupBy("trial_id", "epoch").agg(
        F.count("*").cast("int").alias("n_batches"),
        F.round(F.avg("loss"), 4).alias("train_loss"),
        F.max("lr").alias("lr"),
    )


def val_pct() -> Column:
    """Validation accuracy in percent, 2 decimals."""
    return F.round(100 * F.col("correct") / F.col("total"), 2)


def epoch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = epoch_loss_summary(step_losses(spark, data_dir))
    checks = val_checks(spark, data_dir).select("trial_id", "epoch", val_pct().alias("val_acc_pct"))
    log = summary.join(checks, ["trial_id", "epoch"], "left").select(
        "trial_id", "epoch", "n_batches", "train_loss", "lr", "val_acc_pct"
    )
    return results(spark, "runs").write(log, "epoch_log")


def running_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    checks = val_checks(spark, data_dir).withColumn("val_pct", val_pct())
    w = Window.partitionBy("trial_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, 0)
    return checks.select("trial_id", "epoch", "val_pct", F.max("val_pct").over(w).alias("best_so_far"))


def best_per_trial(checks: DataFrame) -> DataFrame:
    """best_val_pct, epochs checked and the first epoch reaching the best."""
    acc = checks.withColumn("_acc", F.col("correct") / F.col("total"))
    best = acc.groupBy("trial_id").agg(
        F.round(100 * F.max("_acc"), 2).alias("best_val_pct"),
        F.count("*").cast("int").alias("n_epochs"),
        F.max("_acc").alias("_best"),
    )
    first = acc.join(best.select("trial_id", "_best"), "trial_id").filter(F.col("_acc") == F.col("_best")) \
        .groupBy("trial_id").agg(F.min("epoch").cast("int").alias("best_epoch"))
    return best.join(first, "trial_id").drop("_best")


def probe_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_per_trial(val_checks(spark, data_dir))
    return best.join(trials(spark, data_dir), "trial_id").select(
        "trial_id", "study_id", "stage", "best_val_pct", "n_epochs", "best_epoch"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    best = best_per_trial(val_checks(spark, data_dir))
    runs = best.join(trials(spark, data_dir), "trial_id")
    w = Window.partitionBy("study_id", "stage").orderBy(F.desc("best_val_pct"), F.asc("trial_id"))
    return runs.select(
        "study_id", "stage", F.row_number().over(w).cast("int").alias("rank"), "trial_id", "arch", "opt", "lr",
        "wd", "dropout", "use_bn", "best_val_pct",
    )


def coarse_winners(best: DataFrame, settings: DataFrame) -> DataFrame:
    """Per study the top coarse run by best_val_pct, ties to the smaller trial_id."""
    runs = best.join(settings.filter(F.col("stage") == "coarse"), "trial_id")
    top = runs.groupBy("study_id").agg(
        F.max(F.struct(F.col("best_val_pct"), (-F.col("trial_id")).alias("neg"))).alias("top")
    )
    return runs.join(
        top.select("study_id", (-F.col("top.neg")).alias("trial_id")), ["study_id", "trial_id"]
    ).select("study_id", "trial_id", "arch", "opt", "lr", "wd", "dropout", "best_val_pct")


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return coarse_winners(best_per_trial(val_checks(spark, data_dir)), trials(spark, data_dir))


def ablation_df(settings: DataFrame, best: DataFrame) -> DataFrame:
    """Accuracy with and without batch norm for each study that has runs of both kinds."""
    runs = best.join(settings.filter(F.col("stage") == "ablation"), "trial_id")
    pick = runs.groupBy("study_id", "use_bn").agg(F.min_by("best_val_pct", "trial_id").alias("pct"))
    wide = pick.groupBy("study_id").agg(
        F.max(F.when(F.col("use_bn"), F.col("pct"))).alias("bn_on_pct"),
        F.max(F.when(~F.col("use_bn"), F.col("pct"))).alias("bn_off_pct"),
        F.count_if(F.col("use_bn")).alias("_on"), F.count_if(~F.col("use_bn")).alias("_off"),
    )
    return wide.filter((F.col("_on") > 0) & (F.col("_off") > 0)).select(
        "study_id", "bn_on_pct", "bn_off_pct", F.round(F.col("bn_on_pct") - F.col("bn_off_pct"), 2).alias("diff_pts")
    )


def ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ablation_df(trials(spark, data_dir), best_per_trial(val_checks(spark, data_dir)))


def fine_grid_df(winners: DataFrame) -> DataFrame:
    """Five settings around each winner: lr x 1.5, 1, 0.7; dropout 0.2, 0.4."""
    grid = F.array(*[
        F.struct(F.lit(i + 1).alias("idx"), F.lit(f).cast("double").alias("lr_factor"),
                 F.lit(d).cast("double").alias("new_dropout"))
        for i, (f, d) in enumerate(zip(FINE_LR_FACTORS, FINE_DROPOUTS))
    ])
    return winners.withColumn("g", F.explode(grid)).select(
        "study_id", F.col("g.idx").alias("idx"), "arch", "opt", (F.col("lr") * F.col("g.lr_factor")).alias("lr"), "wd",
        F.coalesce("g.new_dropout", "dropout").alias("dropout"), F.lit(FINE_EPOCHS).alias("epochs"),
    )


def fine_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return fine_grid_df(select_best(spark, data_dir))
