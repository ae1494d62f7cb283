"""Reference SQL (DuckDB dialect) for the training-log and stored-score queries."""

_CHECKS = """
checks AS (SELECT DISTINCT ON (trial_id, epoch) * FROM val_checks),
best AS (
  SELECT trial_id, round(100 * max(correct / total), 2) AS best_val_pct, CAST(count(*) AS INTEGER) AS n_epochs,
         max(correct / total) AS b
  FROM checks GROUP BY trial_id
),
best_epoch AS (
  SELECT c.trial_id, CAST(min(c.epoch) AS INTEGER) AS best_epoch
  FROM checks c JOIN best USING (trial_id) WHERE c.correct / c.total = best.b GROUP BY c.trial_id
)"""

EPOCH_LOG_SQL = """
WITH losses AS (SELECT DISTINCT ON (trial_id, epoch, batch) * FROM step_losses),
summary AS (
  SELECT trial_id, epoch, CAST(count(*) AS INTEGER) AS n_batches,
    CASE WHEN bool_or(isnan(loss)) THEN 'NaN'::DOUBLE ELSE round(avg(loss), 4) END AS train_loss,
    max(lr) AS lr
  FROM losses GROUP BY trial_id, epoch
),
checks AS (SELECT DISTINCT ON (trial_id, epoch) * FROM val_checks)
SELECT s.trial_id, s.epoch, s.n_batches, s.train_loss, s.lr, round(100 * c.correct / c.total, 2) AS val_acc_pct
FROM summary s LEFT JOIN checks c USING (trial_id, epoch)
"""

STREAM_EPOCH_LOG_SQL = """
WITH losses AS (SELECT DISTINCT ON (trial_id, epoch, batch) * FROM step_losses)
SELECT trial_id, epoch, CAST(count(*) AS INTEGER) AS n_batches,
  CASE WHEN bool_or(isnan(loss)) THEN 'NaN'::DOUBLE ELSE round(avg(loss), 4) END AS train_loss,
  max(lr) AS lr
FROM losses GROUP BY trial_id, epoch
"""

RUNNING_CURVE_SQL = """
WITH checks AS (SELECT DISTINCT ON (trial_id, epoch) * FROM val_checks)
SELECT trial_id, epoch, round(100 * correct / total, 2) AS val_pct,
  max(round(100 * correct / total, 2)) OVER (PARTITION BY trial_id ORDER BY epoch
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM checks
"""

PROBE_TRIAL_SQL = "WITH" + _CHECKS + """
SELECT b.trial_id, t.study_id, t.stage, b.best_val_pct, b.n_epochs, e.best_epoch
FROM best b JOIN best_epoch e USING (trial_id) JOIN trial_settings t USING (trial_id)
"""

LEADERBOARD_SQL = "WITH" + _CHECKS + """
SELECT t.study_id, t.stage,
  CAST(row_number() OVER (PARTITION BY t.study_id, t.stage ORDER BY b.best_val_pct DESC, b.trial_id) AS INTEGER) AS rank,
  b.trial_id, t.arch, t.opt, t.lr, t.wd, t.dropout, t.use_bn, b.best_val_pct
FROM best b JOIN trial_settings t USING (trial_id)
"""

_WINNERS = """,
coarse AS (
  SELECT t.study_id, b.trial_id, t.arch, t.opt, t.lr, t.wd, t.dropout, b.best_val_pct,
    row_number() OVER (PARTITION BY t.study_id ORDER BY b.best_val_pct DESC, b.trial_id) AS r
  FROM best b JOIN trial_settings t USING (trial_id) WHERE t.stage = 'coarse'
),
winners AS (SELECT study_id, trial_id, arch, opt, lr, wd, dropout, best_val_pct FROM coarse WHERE r = 1)"""

SELECT_BEST_SQL = "WITH" + _CHECKS + _WINNERS + "\nSELECT * FROM winners"

ABLATION_SQL = "WITH" + _CHECKS + """,
abl AS (
  SELECT t.study_id, t.use_bn, b.best_val_pct,
    row_number() OVER (PARTITION BY t.study_id, t.use_bn ORDER BY b.trial_id) AS r
  FROM best b JOIN trial_settings t USING (trial_id) WHERE t.stage = 'ablation'
)
SELECT a.study_id, a.best_val_pct AS bn_on_pct, o.best_val_pct AS bn_off_pct,
  round(a.best_val_pct - o.best_val_pct, 2) AS diff_pts
FROM abl a JOIN abl o ON a.study_id = o.study_id AND a.use_bn AND NOT o.use_bn AND a.r = 1 AND o.r = 1
"""

FINE_GRID_SQL = "WITH" + _CHECKS + _WINNERS + """
SELECT w.study_id, g.idx, w.arch, w.opt, w.lr * g.f AS lr, w.wd, coalesce(g.d, w.dropout) AS dropout, 7 AS epochs
FROM winners w,
  (VALUES (1, 1.5, NULL::DOUBLE), (2, 1.0, NULL), (3, 0.7, NULL), (4, 1.0, 0.2), (5, 1.0, 0.4)) g(idx, f, d)
"""

_VALID_IMAGES = """
imgs AS (
  SELECT DISTINCT ON (image_id) image_id, label, CASE WHEN batch_name = 'test_batch' THEN 'test' ELSE 'train_pool' END AS role,
         batch_name, pixels
  FROM image_rows
  WHERE pixels IS NOT NULL AND octet_length(pixels) = 3072 AND label IS NOT NULL AND label BETWEEN 0 AND 9
),
scores AS (SELECT DISTINCT ON (image_id, model) image_id, model, scores FROM model_scores),
pred AS (
  SELECT s.image_id, s.model, s.scores, i.label, i.role,
    CAST(list_position(s.scores, list_max(s.scores)) - 1 AS INTEGER) AS pred
  FROM scores s JOIN imgs i USING (image_id)
)"""

PREDICT_CLASS_SQL = """
WITH scores AS (SELECT DISTINCT ON (image_id, model) image_id, model, scores FROM model_scores)
SELECT image_id, model, CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) AS pred FROM scores
"""

ACCURACY_SQL = "WITH" + _VALID_IMAGES + """
SELECT model, role, CAST(count(*) FILTER (WHERE pred = label) AS BIGINT) AS correct, CAST(count(*) AS BIGINT) AS total,
  count(*) FILTER (WHERE pred = label) / count(*) AS acc
FROM pred GROUP BY model, role
"""

CONFUSION_MATRIX_SQL = "WITH" + _VALID_IMAGES + """
SELECT m.model, CAST(l.label AS INTEGER) AS label, CAST(p.pred AS INTEGER) AS pred, CAST(count(x.image_id) AS BIGINT) AS n
FROM (SELECT DISTINCT model FROM pred) m CROSS JOIN range(10) l(label) CROSS JOIN range(10) p(pred)
LEFT JOIN pred x ON x.model = m.model AND x.label = l.label AND x.pred = p.pred
GROUP BY m.model, l.label, p.pred
"""

CROSS_ENTROPY_SQL = "WITH" + _VALID_IMAGES + """
SELECT model, CAST(count(*) AS BIGINT) AS n,
  avg(list_max(CAST(scores AS DOUBLE[])) + ln(list_sum(list_transform(CAST(scores AS DOUBLE[]),
      lambda x: exp(x - list_max(CAST(scores AS DOUBLE[])))))) - CAST(scores[label + 1] AS DOUBLE)) AS mean_loss
FROM pred GROUP BY model
"""

ALIGN_COLUMNS_SQL = """
WITH scores AS (SELECT DISTINCT ON (image_id, model) image_id, model, scores FROM model_scores
                WHERE model IN ('logreg_pca100', 'svm_pca100', 'cnn_medium_bn'))
SELECT image_id,
  any_value(scores) FILTER (WHERE model = 'logreg_pca100') AS logreg_pca100,
  any_value(scores) FILTER (WHERE model = 'svm_pca100') AS svm_pca100,
  any_value(scores) FILTER (WHERE model = 'cnn_medium_bn') AS cnn_medium_bn
FROM scores GROUP BY image_id
"""

VALID_IMAGES_SQL = "WITH" + _VALID_IMAGES.split(",\nscores AS")[0] + "\nSELECT * FROM imgs"

ATTACH_LABEL_NAMES_SQL = "WITH" + _VALID_IMAGES.split(",\nscores AS")[0] + """
SELECT i.image_id, i.label, decode(c.name) AS name FROM imgs i LEFT JOIN class_names c USING (label)
"""

UNION_ROWS_SQL = """
SELECT image_id, batch_name, label, pixels FROM image_rows
WHERE batch_name IN ('data_batch_1', 'data_batch_2', 'data_batch_3', 'data_batch_4', 'data_batch_5')
"""
