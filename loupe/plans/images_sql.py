"""Reference SQL (DuckDB dialect) for the image splits."""

from loupe.plans.runs_sql import VALID_IMAGES_SQL

_IMGS = VALID_IMAGES_SQL.replace("\nSELECT * FROM imgs", "")


def _h(prefix: str, col: str = "image_id") -> str:
    return f"CAST(('0x' || substr(md5('{prefix}' || CAST({col} AS VARCHAR)), 1, 8)) AS UBIGINT)"


STRATIFIED_SPLIT_SQL = _IMGS + f""",
pool AS (SELECT image_id, label FROM imgs WHERE role = 'train_pool'),
tot AS (SELECT count(*) AS n, (count(*) + 9) // 10 AS v FROM pool),
cls AS (SELECT label, count(*) AS nc FROM pool GROUP BY label),
q AS (SELECT label, (v * nc) // n AS base, (v * nc) % n AS rem FROM cls, tot),
left_over AS (SELECT (SELECT v FROM tot) - sum(base) AS k FROM q),
quota AS (
  SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT k FROM left_over)
                            THEN 1 ELSE 0 END AS quota
  FROM q
),
ranked AS (
  SELECT image_id, label, row_number() OVER (PARTITION BY label ORDER BY {_h('42:')}, image_id) - 1 AS pos FROM pool
)
SELECT r.image_id, r.label, CASE WHEN r.pos < q.quota THEN 'validation' ELSE 'train' END AS split
FROM ranked r JOIN quota q USING (label)
UNION ALL
SELECT image_id, label, 'test' AS split FROM imgs WHERE role = 'test'
"""

_RANGE = _IMGS + """,
pool AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos FROM imgs WHERE role = 'train_pool'),
cut AS (SELECT (98 * count(*)) // 100 AS c FROM pool),
ranged AS (
  SELECT image_id, CASE WHEN pos < c THEN 'train' ELSE 'validation' END AS split FROM pool, cut
  UNION ALL
  SELECT image_id, 'test' AS split FROM imgs WHERE role = 'test'
)"""

RANGE_SPLIT_SQL = _RANGE + "\nSELECT * FROM ranged"

EPOCH_BATCHES_SQL = _RANGE + f""",
ordered AS (
  SELECT image_id, row_number() OVER (ORDER BY {_h('42:1:')}, image_id) - 1 AS position
  FROM ranged WHERE split = 'train'
)
SELECT image_id, 1 AS epoch, CAST(position AS BIGINT) AS position, CAST(position // 64 AS INTEGER) AS batch FROM ordered
"""
