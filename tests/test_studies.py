"""Study reports against plain loops over the runs, and the published tables."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loupe.plans import runs, studies
from loupe.session import results

NAN = math.nan


def best_of(checks) -> dict:
    best = defaultdict(dict)
    for c in checks:
        if c["total"]:
            best[c["trial_id"]][c["epoch"]] = c["correct"] / c["total"]
    return best


def rounded(x: float) -> float:
    return math.floor(x * 100 + 0.5 + 1e-9) / 100


def expected_swings(settings, checks) -> dict:
    best = {t: rounded(100 * max(e.values())) for t, e in best_of(checks).items()}
    out: dict = {}
    coarse = [s for s in settings if s["stage"] == "coarse" and s["trial_id"] in best and not math.isnan(s["lr"])]
    for a, b in combinations(coarse, 2):
        differ = [c for c in studies.SETTINGS if a[c] != b[c]]
        if a["study_id"] == b["study_id"] and len(differ) == 1:
            out.setdefault((a["study_id"], differ[0]), []).append(abs(best[a["trial_id"]] - best[b["trial_id"]]))
    return {k: (len(v), pytest.approx(max(v), abs=0.0051)) for k, v in out.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_swings_match_a_loop_over_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.study_id, r.setting): (r.n_pairs, r.swing_pts) for r in studies.setting_swing(spark, folder).collect()}
    assert got == expected_swings(*[[r.asDict() for r in f(spark, folder).collect()] for f in (runs.trials, runs.val_checks)])


def made_up_runs(spark):
    """Made up: several runs with equal settings, a missing rate, a run without checks and one whose check is empty."""
    base = {"study_id": 1, "stage": "coarse", "arch": "small", "opt": "sgd", "lr": 0.1, "wd": 0.0, "dropout": 0.5, "use_bn": True, "epochs": 5, "batch_size": 64}
    changes = [{}, {}, {"lr": 0.2}, {"lr": 0.2}, {"lr": 0.3}, {"lr": NAN}, {"wd": -0.0}, {"wd": 0.1}, {"arch": "Small"}, {"lr": 0.2, "wd": 0.1}, {"use_bn": False},
               {"epochs": 7}, {"study_id": 2}, {"study_id": 2, "stage": "fine", "lr": NAN}, {"study_id": 2, "stage": "fine"}, {"study_id": 2, "stage": "final"}]
    settings = [base | c | {"trial_id": i} for i, c in enumerate(changes)]
    checks = [{"trial_id": i, "epoch": e, "correct": (i * 37 + e * 11) % 90, "total": 100} for i in range(14) if i != 10 for e in (1, 2)]
    checks += [{"trial_id": 11, "epoch": 3, "correct": 0, "total": 0}, {"trial_id": 15, "epoch": 2, "correct": 7, "total": 9}, {"trial_id": 15, "epoch": 1, "correct": 8, "total": 9}]
    schema = "study_id long, stage string, arch string, opt string, lr double, wd double, dropout double, use_bn boolean, epochs int, batch_size int, trial_id long"
    return settings, checks, spark.createDataFrame(settings, schema), spark.createDataFrame(checks, "trial_id long, epoch int, correct int, total int")


def test_swings_of_repeated_settings(spark):
    settings, checks, s, c = made_up_runs(spark)
    got = studies.setting_swing_df(s, runs.best_per_trial(c.filter("total > 0"))).collect()
    assert {(r.study_id, r.setting): (r.n_pairs, r.swing_pts) for r in got} == expected_swings(settings, checks)


def test_report_of_made_up_studies(spark):
    _, checks, s, c = made_up_runs(spark)
    first, second = studies.study_report_df(s, c.filter("total > 0")).orderBy("study_id").collect()
    assert first.n_runs == 12 and first.fine_trial_id is None and first.final_pct is None and first.bn_gain_pts is None
    best = {t: max(e.values()) for t, e in best_of(checks).items()}
    assert first.coarse_pct == pytest.approx(100 * max(best[t] for t in best if t < 12))
    assert (second.n_runs, second.fine_trial_id, second.final_epochs, second.final_pct) == (4, 13, 2, 77.78)
    assert math.isnan(second.lr) and second.fine_pct == pytest.approx(100 * best[13])


def test_report_agrees_with_the_single_jobs(spark, sf001):
    report = {r.study_id: r for r in studies.study_report(spark, sf001).collect()}
    winners = {r.study_id: r.best_val_pct for r in runs.select_best(spark, sf001).collect()}
    gains = {r.study_id: r.diff_pts for r in runs.ablation(spark, sf001).collect()}
    top = {r.study_id: r.trial_id for r in runs.leaderboard(spark, sf001).filter("stage = 'fine' and rank = 1").collect()}
    assert report.keys() == {r.study_id for r in runs.trials(spark, sf001).collect()}
    for study, r in report.items():
        assert (r.coarse_pct, r.bn_gain_pts, r.fine_trial_id) == (winners.get(study), gains.get(study), top.get(study))


def test_published_tables_are_replaced_in_full(spark, odd, sf0001):
    """A run on other tables replaces all rows, and a rerun changes nothing."""
    studies.publish_results(spark, odd)
    counts = [{r.table_name: r.n_rows for r in studies.publish_results(spark, sf0001).collect()} for _ in range(2)]
    assert counts[0] == counts[1] and len(counts[0]) == 7
    tables = results(spark, "published")
    assert sorted(map(tuple, tables.read("leaderboard").collect())) == sorted(map(tuple, runs.leaderboard(spark, sf0001).collect()))
    ids = lambda name: {r.image_id for r in tables.read(name).select("image_id").collect()}
    assert not ids("images") & ids("refused_images")
    assert counts[0]["study_report"] == runs.trials(spark, sf0001).select("study_id").distinct().count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_audit_matches_a_loop_over_runs(spark, request, which):
    folder = request.getfixturevalue(which)
    settings, losses, checks = ([r.asDict() for r in f(spark, folder).collect()] for f in (runs.trials, runs.step_losses, runs.val_checks))
    # Made up: runs that stand in one table only, with a gap and a loss that is no number.
    new = [{"trial_id": -1, "epoch": 2, "batch": b, "loss": x} for b, x in ((0, 1.0), (2, math.inf))]
    losses += new
    settings.append(settings[0] | {"trial_id": -2})
    by = {name: defaultdict(dict) for name in ("losses", "checks")}
    for r in losses:
        by["losses"][r["trial_id"]][r["epoch"], r["batch"]] = r["loss"]
    for r in checks:
        by["checks"][r["trial_id"]][r["epoch"]] = r
    plans, expected = {s["trial_id"]: s for s in settings}, {}
    for t in plans.keys() | by["losses"].keys() | by["checks"].keys():
        s, own, seen = plans.get(t), by["losses"][t], by["checks"][t]
        epochs = {e for e, _ in own}
        last = max(epochs | seen.keys(), default=None)
        gaps = sum((e, b) not in own for e in range(1, max(epochs, default=0) + 1) for b in range(max((b for _, b in own), default=-1) + 1))
        bad = min((e for (e, _), x in own.items() if x is not None and not math.isfinite(x)), default=None)
        status = "unknown" if not s else "not started" if last is None else "diverged" if bad else "stopped" if last < s["epochs"] else "complete"
        expected[t] = (s and s["study_id"], s and s["stage"], s and s["epochs"], len(epochs), len(seen), last, sum(x is None for x in own.values()), gaps, bad, status)
    made_up = spark.createDataFrame(new, "trial_id long, epoch int, batch int, loss double")
    more = runs.trials(spark, folder).filter(f"trial_id = {settings[0]['trial_id']}").withColumn("trial_id", F.lit(-2).cast("long"))
    got = studies.audit_runs(
        runs.trials(spark, folder).unionByName(more), runs.step_losses(spark, folder).unionByName(made_up, allowMissingColumns=True),
        runs.val_checks(spark, folder)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)


def test_halving_drops_a_late_starter():
    """Made up: run 3 wins in the end, but is dropped after the first epoch; run 4 has no check until then."""
    rates = {1: [10.0, 30.0], 2: [10.0, 20.0], 3: [5.0, 90.0], 4: [None, 40.0]}
    rows = [(7, run, epoch, pct) for run, all_ in rates.items() for epoch, pct in enumerate(all_, 1) if pct is not None]
    found = studies.halve_runs(pd.DataFrame(rows, columns=["study_id", "trial_id", "epoch", "val_pct"]).sample(frac=1, random_state=1))
    assert found.iloc[0].tolist() == [7, 3, 90.0, 7, 1, 30.0, 5, 60.0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_halving_agrees_with_the_full_search(spark, request, which):
    folder = request.getfixturevalue(which)
    best = {r.study_id: (r.trial_id, r.best_val_pct) for r in runs.select_best(spark, folder).collect()}
    got = studies.halving_replay(spark, folder).collect()
    assert {r.study_id: (r.full_trial_id, r.full_pct) for r in got} == best and got
    assert all(r.lost_pts >= 0 and r.short_epochs <= r.full_epochs for r in got)
