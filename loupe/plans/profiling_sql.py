"""Reference SQL (DuckDB dialect) for the profiling job, over the input views."""

from loupe.plans.fuel_sql import _CLEAN_CTE

_NUMERIC = ["mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin"]
_FEATURES = _NUMERIC[1:]

DESCRIBE_COLUMNS_SQL = "WITH" + _CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean,
  stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min,
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75,
  CAST(max({c}) AS DOUBLE) AS max FROM clean"""
    for c in _NUMERIC
)

VALUE_HISTOGRAM_SQL = "WITH" + _CLEAN_CTE + """,
st AS (SELECT min(mpg) AS lo, max(mpg) AS hi, (max(mpg) - min(mpg)) / 15 AS w FROM clean),
b AS (
  SELECT CASE WHEN st.w = 0 THEN 0 ELSE (
    SELECT max(e.i) FROM range(15) e(i) WHERE st.lo + e.i * st.w <= mpg) END AS bin
  FROM clean, st WHERE mpg IS NOT NULL
)
SELECT CAST(g.bin AS INTEGER) AS bin, st.lo + g.bin * st.w AS lo_edge, st.lo + (g.bin + 1) * st.w AS hi_edge,
       CAST(count(b.bin) AS BIGINT) AS n
FROM range(15) g(bin) CROSS JOIN st LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, st.lo, st.w
"""

DENSITY_CURVE_SQL = "WITH" + _CLEAN_CTE + """,
st AS (SELECT count(mpg) AS n, stddev_samp(mpg) AS s, min(mpg) AS lo, max(mpg) AS hi FROM clean),
pts AS (SELECT k, st.lo + k * (st.hi - st.lo) / 199 AS x FROM range(200) g(k), st),
h AS (SELECT n, s * pow(n, -0.2) AS h, lo, hi FROM st WHERE n >= 2 AND s > 0)
SELECT CAST(p.k AS INTEGER) AS k, p.x,
  sum(exp(-0.5 * ((p.x - c.mpg) / h.h) ^ 2)) / sqrt(2 * pi()) / (h.n * h.h) AS density,
  sum(exp(-0.5 * ((p.x - c.mpg) / h.h) ^ 2)) / sqrt(2 * pi()) / (h.n * h.h) * h.n * (h.hi - h.lo) / 15 AS scaled
FROM pts p, h, clean c WHERE c.mpg IS NOT NULL
GROUP BY p.k, p.x, h.n, h.h, h.hi, h.lo
"""


def _r(y: str, x: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


TARGET_CORRELATIONS_SQL = "WITH" + _CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_r('mpg', c)} AS r, CAST(regr_count(mpg, {c}) AS BIGINT) AS n_pairs FROM clean"
    for c in _FEATURES
)

SORT_BY_SCORE_SQL = "WITH" + _CLEAN_CTE + ",\ncorr AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {_r('mpg', c)} AS r FROM clean" for c in _FEATURES
) + """
)
SELECT CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS position, feature, r FROM corr
"""

CORRELATION_MATRIX_SQL = "WITH" + _CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_r(a, b)} AS r, CAST(regr_count({a}, {b}) AS BIGINT) AS n_pairs FROM clean"
    for i, a in enumerate(_FEATURES) for b in _FEATURES[:i]
)

GROUPED_CORRELATIONS_SQL = "WITH" + _CLEAN_CTE + ",\ng AS (\n" + "\nUNION ALL\n".join(
    f"SELECT origin, '{c}' AS feature, CAST(count(*) AS BIGINT) AS n_rows, {_r('mpg', c)} AS r "
    f"FROM clean WHERE origin IS NOT NULL GROUP BY origin"
    for c in _FEATURES[:-1]
) + """
)
SELECT origin, feature, n_rows, r,
  CAST(row_number() OVER (PARTITION BY origin ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM g
"""

FEATURE_TRENDS_SQL = "WITH" + _CLEAN_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature,
  CASE WHEN regr_count(mpg, {c}) >= 2 AND regr_sxx(mpg, {c}) > 0 THEN regr_slope(mpg, {c}) END AS slope,
  CASE WHEN regr_count(mpg, {c}) >= 2 AND regr_sxx(mpg, {c}) > 0 THEN regr_intercept(mpg, {c}) END AS intercept,
  {_r('mpg', c)} AS r,
  CAST(min(CASE WHEN mpg IS NOT NULL THEN {c} END) AS DOUBLE) AS x_min,
  CAST(max(CASE WHEN mpg IS NOT NULL THEN {c} END) AS DOUBLE) AS x_max,
  CAST(regr_count(mpg, {c}) AS BIGINT) AS n_pairs FROM clean"""
    for c in _FEATURES
)
