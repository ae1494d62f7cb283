"""Reports over whole studies of the network search, from settings and validation checks."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loupe.plans import fuel, images, runs
from loupe.session import results

SETTINGS = ["arch", "opt", "lr", "wd", "dropout", "use_bn", "epochs", "batch_size"]


def scored_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation checks that scored any image, each once."""
    return runs.val_checks(spark, data_dir).filter(F.col("total") > 0)


def setting_swing_df(settings: DataFrame, best: DataFrame) -> DataFrame:
    """Largest accuracy change between coarse runs of a study that differ in one setting only.

    Runs are grouped by all other settings, so the work grows with the runs and
    not with their pairs. Runs without a recorded rate are left out.
    """
    coarse = settings.filter((F.col("stage") == "coarse") & ~F.isnan("lr")).join(best.select("trial_id", "best_val_pct"), "trial_id")
    # -0.0 and 0.0 are one value.
    value = lambda c: (F.col(c) + 0.0 if dict(settings.dtypes)[c] == "double" else F.col(c)).cast("string")
    one = lambda c: F.struct(F.lit(c).alias("setting"), value(c).alias("value"), F.array(*[value(o) for o in SETTINGS if o != c]).alias("others"))
    by_value = coarse.select("study_id", "best_val_pct", F.inline(F.array(*map(one, SETTINGS)))).groupBy("study_id", "setting", "others", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("best_val_pct").alias("low"), F.max("best_val_pct").alias("high"))
    same = Window.partitionBy("study_id", "setting", "others")
    before = same.orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    after = same.orderBy("value").rowsBetween(1, Window.unboundedFollowing)
    swings = by_value.withColumns({
        "swing": F.col("high") - F.least(F.min("low").over(before), F.min("low").over(after)),
        "pairs": F.col("n") * (F.sum("n").over(same) - F.col("n"))})
    return swings.filter(F.col("pairs") > 0).groupBy("study_id", "setting").agg(
        (F.sum("pairs") / 2).cast("bigint").alias("n_pairs"), F.round(F.max("swing"), 2).alias("swing_pts"))


def setting_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which setting mattered in the coarse search of each study."""
    return setting_swing_df(runs.trials(spark, data_dir), runs.best_per_trial(scored_checks(spark, data_dir)))


def study_report_df(settings: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per study: its coarse, ablation, fine and final results; NULL where no run stands behind a value."""
    per_run = runs.best_per_trial(checks).join(
        checks.groupBy("trial_id").agg(F.max_by(runs.val_pct(), "epoch").alias("last_pct")), "trial_id")
    scored = settings.join(per_run, "trial_id", "left")
    has, best = F.col("best_val_pct").isNotNull(), F.col("best_val_pct")
    fine = F.struct(best.alias("pct"), (-F.col("trial_id")).alias("first"))
    kept = F.struct("trial_id", "arch", "opt", "lr", "wd", "dropout", best.alias("fine_pct"))
    report = scored.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.max(F.when(F.col("stage") == "coarse", best)).alias("coarse_pct"),
        F.max_by(kept, F.when((F.col("stage") == "fine") & has, fine)).alias("fine"),
        F.min_by(F.struct("n_epochs", "last_pct"), F.when((F.col("stage") == "final") & has, F.col("trial_id"))).alias("final"))
    gains = runs.ablation_df(settings, runs.best_per_trial(checks)).select("study_id", F.col("diff_pts").alias("bn_gain_pts"))
    return report.join(gains, "study_id", "left").select(
        "study_id", "n_runs", "coarse_pct", "bn_gain_pts", F.col("fine.trial_id").alias("fine_trial_id"), "fine.arch", "fine.opt", "fine.lr",
        "fine.wd", "fine.dropout", "fine.fine_pct", F.col("final.n_epochs").alias("final_epochs"), F.col("final.last_pct").alias("final_pct"))


def study_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes and returns the report of all studies."""
    return results(spark, "runs").write(study_report_df(runs.trials(spark, data_dir), scored_checks(spark, data_dir)), "study_report")


def audit_runs(settings: DataFrame, losses: DataFrame, checks: DataFrame) -> DataFrame:
    """One row per run found in any of the tables: what it logged, what is missing, and how it ended.

    ``losses`` and ``checks`` hold each batch and each epoch once.
    """
    broken = F.isnan("loss") | (F.abs("loss") == float("inf"))
    logged = losses.groupBy("trial_id").agg(
        F.count_distinct("epoch").alias("logged"), F.max("epoch").alias("last_logged"), F.count_if(F.col("loss").isNull()).alias("null_losses"),
        (F.max("epoch").cast("bigint") * (F.max("batch") + 1) - F.count_if(F.col("epoch") > 0)).alias("missing_batches"),
        F.min(F.when(broken, F.col("epoch"))).alias("bad_epoch"))
    checked = checks.groupBy("trial_id").agg(F.count_distinct("epoch").alias("checked"), F.max("epoch").alias("last_checked"))
    planned = settings.select("trial_id", "study_id", "stage", F.col("epochs").alias("planned"))
    found = planned.join(logged, "trial_id", "full").join(checked, "trial_id", "full").withColumn("last_epoch", F.greatest("last_logged", "last_checked"))
    status = (
        F.when(F.col("study_id").isNull(), "unknown").when(F.col("last_epoch").isNull(), "not started")
        .when(F.col("bad_epoch").isNotNull(), "diverged").when(F.col("last_epoch") < F.col("planned"), "stopped").otherwise("complete"))
    count = lambda name, kind: F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return found.select(
        "trial_id", "study_id", "stage", "planned", count("logged", "int"), count("checked", "int"), "last_epoch", count("null_losses", "bigint"),
        count("missing_batches", "bigint"), "bad_epoch", status.alias("status"))


def audit_search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training runs finished, stopped early, diverged or lost log rows."""
    return audit_runs(runs.trials(spark, data_dir), runs.step_losses(spark, data_dir), runs.val_checks(spark, data_dir))


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the main result tables side by side and returns how many rows a reader finds in each.

    Tables are replaced one by one, each only once its new version is complete.
    """
    raw_images, published = images.raw_images(spark, data_dir), results(spark, "published")
    jobs = {
        "clean_vehicles": lambda: fuel.clean_cars(spark, data_dir),
        "predicted_mpg": lambda: fuel.predict_missing_mpg(spark, data_dir),
        "images": lambda: images.valid_images(raw_images),
        "refused_images": lambda: images.quarantine(raw_images),
        "epoch_log": lambda: runs.epoch_log(spark, data_dir),
        "leaderboard": lambda: runs.leaderboard(spark, data_dir),
        "study_report": lambda: study_report_df(runs.trials(spark, data_dir), scored_checks(spark, data_dir)),
    }
    for name, job in jobs.items():
        published.write(job(), name)
    counts = [(name, published.read(name).count()) for name in jobs]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def halve_runs(checks: pd.DataFrame) -> pd.DataFrame:
    """Replays one study: after each epoch the better half of the runs still going goes on."""
    best: dict[int, float] = {}
    live, spent = sorted(checks["trial_id"].unique()), 0
    for _, epoch in checks.groupby("epoch"):
        spent += int(epoch["trial_id"].isin(live).sum())
        for run, pct in zip(epoch["trial_id"], epoch["val_pct"]):
            best[run] = max(pct, best.get(run, pct))
        live = sorted(live, key=lambda run: (-best.get(run, -1.0), run))
        first, live = live[0], live[:(len(live) + 1) // 2]
    top = min(best, key=lambda run: (-best[run], run))
    return pd.DataFrame([{
        "study_id": checks["study_id"].iloc[0], "full_trial_id": top, "full_pct": best[top], "full_epochs": len(checks),
        "short_trial_id": first, "short_pct": best[first], "short_epochs": spent, "lost_pts": round(best[top] - best[first], 2)}])


def halving_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each study's coarse search would have saved and lost by dropping the weaker half of its runs after every epoch.

    A task replays one study at a time, whose checks are its few runs times their epochs.
    """
    coarse = runs.trials(spark, data_dir).filter(F.col("stage") == "coarse").select("study_id", "trial_id")
    checks = scored_checks(spark, data_dir).select("trial_id", "epoch", runs.val_pct().alias("val_pct"))
    return coarse.join(checks, "trial_id").groupBy("study_id").applyInPandas(
        halve_runs, "study_id long, full_trial_id long, full_pct double, full_epochs long, short_trial_id long, "
                    "short_pct double, short_epochs long, lost_pts double")
