"""Reference SQL (DuckDB dialect) for the fuel job's relational stages.

Each constant states in plain SQL what one stage returns, over views named
after the input tables; the tests run them in DuckDB and compare with the
Spark jobs.
"""

# Keyed hash: first 8 hex digits of md5(prefix || id) as an unsigned integer.
# Decimal pattern of parsable horsepower text.
_CLEAN_CTE = r"""
clean AS (
  SELECT DISTINCT
    record_id,
    CASE WHEN car_name = '?' THEN NULL ELSE car_name END AS car_name,
    CASE WHEN isnan(mpg) THEN NULL ELSE mpg END AS mpg,
    cylinders,
    CASE WHEN isnan(displacement) THEN NULL ELSE displacement END AS displacement,
    CASE WHEN regexp_full_match(regexp_replace(horsepower, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(regexp_replace(horsepower, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS horsepower,
    CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
    CASE WHEN isnan(acceleration) THEN NULL ELSE acceleration END AS acceleration,
    model_year,
    origin,
    CASE WHEN source_file = '?' THEN NULL ELSE source_file END AS source_file,
    loaded_at
  FROM car_specs
)"""

CLEAN_CAR_SPECS_SQL = "WITH" + _CLEAN_CTE + "\nSELECT * FROM clean"

SENTINEL_TO_NULL_SQL = """
SELECT record_id,
  CASE WHEN car_name = '?' THEN NULL ELSE car_name END AS car_name,
  CASE WHEN horsepower = '?' THEN NULL ELSE horsepower END AS horsepower,
  CASE WHEN source_file = '?' THEN NULL ELSE source_file END AS source_file
FROM car_specs
"""

COERCE_NUMERIC_SQL = r"""
SELECT record_id, horsepower AS horsepower_text,
  CASE WHEN regexp_full_match(regexp_replace(horsepower, '^\s+|\s+$', '', 'g'),
                              '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(regexp_replace(horsepower, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS horsepower
FROM car_specs
"""

SELECT_FEATURES_SQL = "WITH" + _CLEAN_CTE + """
SELECT record_id, cylinders, displacement, horsepower, weight, acceleration, model_year, origin, mpg
FROM clean
"""

MISSING_ROWS_SQL = "WITH" + _CLEAN_CTE + """,
counted AS (
  SELECT record_id, car_name, model_year, horsepower,
    CAST((mpg IS NULL)::INT + (cylinders IS NULL)::INT + (displacement IS NULL)::INT
       + (horsepower IS NULL)::INT + (weight IS NULL)::INT + (acceleration IS NULL)::INT
       + (model_year IS NULL)::INT + (origin IS NULL)::INT + (car_name IS NULL)::INT AS INTEGER) AS n_missing
  FROM clean
)
SELECT * FROM counted WHERE n_missing > 0
"""

FILTER_ROWS_SQL = "WITH" + _CLEAN_CTE + """
SELECT record_id, origin, horsepower, mpg FROM clean WHERE origin = 1 AND horsepower IS NOT NULL
"""

HOLDOUT_SPLIT_SQL = "WITH" + _CLEAN_CTE + """
SELECT record_id,
  CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459
       THEN 'test' ELSE 'train' END AS split
FROM clean
"""

_SPLIT_CTE = """,
split_rows AS (
  SELECT *,
    CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459 THEN 'test'
         WHEN CAST(('0x' || substr(md5('2:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459 THEN 'validation'
         ELSE 'train' END AS split
  FROM clean WHERE mpg IS NOT NULL
)"""

NESTED_SPLIT_SQL = "WITH" + _CLEAN_CTE + _SPLIT_CTE + """
SELECT s.split, CAST(count(r.record_id) AS BIGINT) AS n_rows
FROM (VALUES ('train'), ('validation'), ('test')) s(split)
LEFT JOIN split_rows r ON r.split = s.split
GROUP BY s.split
"""

ONE_HOT_SQL = "WITH" + _CLEAN_CTE + """
SELECT record_id,
  CASE WHEN origin = 2 THEN 1 ELSE 0 END AS origin_2,
  CASE WHEN origin = 3 THEN 1 ELSE 0 END AS origin_3
FROM clean
"""

IMPUTE_MEDIAN_SQL = "WITH" + _CLEAN_CTE + """,
s AS (
  SELECT *,
    CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459
         THEN 'test' ELSE 'train' END AS split
  FROM clean
),
m AS (SELECT median(horsepower) AS m FROM s WHERE split = 'train')
SELECT record_id, split, coalesce(horsepower, m.m) AS horsepower, m.m AS fill_value FROM s, m
"""

_PREPARED_CTE = _SPLIT_CTE + """,
fills AS (
  SELECT median(cylinders) AS cy, median(displacement) AS di, median(horsepower) AS hp,
         median(weight) AS we, median(acceleration) AS ac, median(model_year) AS my
  FROM split_rows WHERE split <> 'test'
),
prepared AS (
  SELECT record_id, split, mpg,
    coalesce(CAST(cylinders AS DOUBLE), cy) AS cylinders,
    coalesce(displacement, di) AS displacement,
    coalesce(horsepower, hp) AS horsepower,
    coalesce(weight, we) AS weight,
    coalesce(acceleration, ac) AS acceleration,
    coalesce(CAST(model_year AS DOUBLE), my) AS model_year,
    CASE WHEN origin = 2 THEN 1 ELSE 0 END AS origin_2,
    CASE WHEN origin = 3 THEN 1 ELSE 0 END AS origin_3
  FROM split_rows, fills
)"""

PREPARE_CAR_FEATURES_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + "\nSELECT * FROM prepared"


def _standardized_cte(fit_filter: str) -> str:
    cols = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year",
            "origin_2", "origin_3"]
    stats = ",\n    ".join(
        f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
        for c in cols
    )
    scaled = ",\n    ".join(f"({c} - m_{c}) / s_{c} AS {c}" for c in cols)
    return f""",
stats AS (
  SELECT {stats}
  FROM prepared WHERE {fit_filter}
),
std AS (
  SELECT record_id, split, mpg,
    {scaled}
  FROM prepared, stats
)"""


_DIST = " + ".join(
    f"(q.{c} - c.{c}) ^ 2"
    for c in ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year",
              "origin_2", "origin_3"]
)

STANDARDIZE_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + _standardized_cte("split = 'train'") + """
SELECT record_id, split, cylinders, displacement, horsepower, weight, acceleration, model_year,
       origin_2, origin_3 FROM std
"""

_NEIGHBOURS_CTE = """,
pairs AS (
  SELECT q.record_id AS query_id, c.record_id AS neighbor_id, c.mpg AS mpg,
         sqrt(""" + _DIST + """) AS distance
  FROM std q, std c WHERE c.split = 'train'
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS INTEGER) AS rank
  FROM pairs
)"""

KNN_JOIN_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + _standardized_cte("split = 'train'") + _NEIGHBOURS_CTE + """
SELECT query_id, rank, neighbor_id, distance FROM ranked WHERE rank <= 5
"""

KNN_REGRESSION_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + _standardized_cte("split = 'train'") + _NEIGHBOURS_CTE + """
SELECT s.record_id, s.split, s.mpg AS y_true, p.y_pred
FROM std s JOIN (SELECT query_id, avg(mpg) AS y_pred FROM ranked WHERE rank <= 5 GROUP BY query_id) p
  ON p.query_id = s.record_id
"""

KNN_PREFIX_MEANS_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + _standardized_cte("split = 'train'") + _NEIGHBOURS_CTE + """
SELECT r.query_id AS record_id, r.rank AS k, s.split, s.mpg AS y_true,
       avg(r.mpg) OVER (PARTITION BY r.query_id ORDER BY r.rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y_pred
FROM ranked r JOIN std s ON s.record_id = r.query_id
WHERE r.rank <= 30
"""

KNN_FUEL_HOLDOUT_SQL = "WITH" + _CLEAN_CTE + _PREPARED_CTE + _standardized_cte("split <> 'test'") + """,
pairs AS (
  SELECT q.record_id AS query_id, q.mpg AS y_true, c.record_id AS neighbor_id, c.mpg AS mpg,
         sqrt(""" + _DIST + """) AS distance
  FROM std q, std c WHERE q.split = 'test' AND c.split <> 'test'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id) AS rank FROM pairs
),
pred AS (
  SELECT query_id, any_value(y_true) AS y_true, avg(mpg) AS y_pred FROM ranked WHERE rank <= 5 GROUP BY query_id
),
agg AS (
  SELECT count(*) AS n, avg((y_true - y_pred) ^ 2) AS mse, avg(abs(y_true - y_pred)) AS mae,
         var_pop(y_true) AS v FROM pred
)
SELECT 'KNN (k=5)' AS model, CAST(n AS BIGINT) AS n_test, round(mse, 4) AS mse, round(sqrt(mse), 4) AS rmse,
       round(mae, 4) AS mae,
       round(CASE WHEN v = 0 THEN (CASE WHEN mse = 0 THEN 1.0 ELSE 0.0 END) ELSE 1 - mse / v END, 4) AS r2
FROM agg
"""

_FILLED = ",\n    ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT median(CAST({c} AS DOUBLE)) FROM clean WHERE mpg IS NOT NULL)) AS {c}"
    for c in ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year"]
)

PREDICT_MISSING_MPG_SQL = "WITH" + _CLEAN_CTE + """,
prepared AS (
  SELECT record_id, CASE WHEN mpg IS NULL THEN 'new' ELSE 'known' END AS split, mpg,
    """ + _FILLED + """,
    coalesce((origin = 2)::INT, 0) AS origin_2, coalesce((origin = 3)::INT, 0) AS origin_3
  FROM clean
)""" + _standardized_cte("split = 'known'") + """,
ranked AS (
  SELECT q.record_id, c.mpg, row_number() OVER (PARTITION BY q.record_id ORDER BY sqrt(""" + _DIST + """), c.record_id) AS rank
  FROM std q, std c WHERE q.split = 'new' AND c.split = 'known'
)
SELECT n.record_id, n.car_name, p.pred_mpg
FROM clean n LEFT JOIN (SELECT record_id, avg(mpg) AS pred_mpg FROM ranked WHERE rank <= 5 GROUP BY record_id) p USING (record_id)
WHERE n.mpg IS NULL
"""
