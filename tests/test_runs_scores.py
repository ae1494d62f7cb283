"""Training-log, stored-score and image-table queries against their reference SQL."""

from __future__ import annotations

import pytest

from loupe.plans import images, runs, scores
from loupe.plans import runs_sql as Q
from tests.oracle import assert_matches

CASES = [
    (runs.epoch_log, Q.EPOCH_LOG_SQL, ["trial_id", "epoch"]),
    (runs.running_curve, Q.RUNNING_CURVE_SQL, ["trial_id", "epoch"]),
    (runs.probe_trial, Q.PROBE_TRIAL_SQL, ["trial_id"]),
    (runs.leaderboard, Q.LEADERBOARD_SQL, ["study_id", "stage", "rank"]),
    (runs.select_best, Q.SELECT_BEST_SQL, ["study_id"]),
    (runs.ablation, Q.ABLATION_SQL, ["study_id"]),
    (runs.fine_grid, Q.FINE_GRID_SQL, ["study_id", "idx"]),
    (scores.predict_class, Q.PREDICT_CLASS_SQL, ["image_id", "model"]),
    (scores.accuracy, Q.ACCURACY_SQL, ["model", "role"]),
    (scores.confusion_matrix, Q.CONFUSION_MATRIX_SQL, ["model", "label", "pred"]),
    (scores.cross_entropy, Q.CROSS_ENTROPY_SQL, ["model"]),
    (scores.align_columns, Q.ALIGN_COLUMNS_SQL, ["image_id"]),
    (images.ingest_image_rows, Q.VALID_IMAGES_SQL, ["image_id"]),
    (images.attach_label_names, Q.ATTACH_LABEL_NAMES_SQL, ["image_id"]),
    (images.union_rows, Q.UNION_ROWS_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), sql, data_dir, key)
