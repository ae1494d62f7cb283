"""Profiling: summaries, histograms, densities, correlations and trends.

Every profile is one or two partial-plus-final aggregates over the rows;
only a handful of numbers per column reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.operators.quantiles import column_quantiles

QUARTILES = [0.25, 0.5, 0.75]
SQRT_2PI = math.sqrt(2 * math.pi)


def describe(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per column.

    With ``approx_accuracy`` the quartiles come from ``percentile_approx``
    (rank error about 1/accuracy of the count) and are values of the column.
    """
    spark = df.sparkSession
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"), F.stddev_samp(x).alias(f"std_{c}"),
            F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}"),
        ]
        if approx_accuracy:
            aggs.append(F.percentile_approx(x, QUARTILES, approx_accuracy).alias(f"q_{c}"))
    row = df.agg(*aggs).first()
    exact = {} if approx_accuracy else column_quantiles(df, columns, QUARTILES)
    out = []
    for c in columns:
        q = exact[c] if exact else row[f"q_{c}"] or [None] * 3
        out.append((c, row[f"n_{c}"], row[f"mean_{c}"], row[f"std_{c}"], row[f"min_{c}"], q, row[f"max_{c}"]))
    rows = [
        (c, int(n), mean, std, mn, *(float(v) if v is not None else None for v in q), mx)
        for c, n, mean, std, mn, q, mx in out
    ]
    return spark.createDataFrame(
        rows,
        "column_name string, n bigint, mean double, std double, min double, q25 double, q50 double, "
        "q75 double, max double",
    )


def histogram(df: DataFrame, column: str, bins: int = 15) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin holds the maximum."""
    x = F.col(column).cast("double")
    stats = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lo_edge double, hi_edge double, n bigint")
    w = (hi - lo) / bins
    guess = F.floor((x - F.lit(lo)) / F.lit(w)) if w else F.lit(0)
    edge = lambda i: F.lit(lo) + i * F.lit(w)
    # The division may round across an edge, so the edges themselves decide.
    near = F.when(x < edge(guess), guess - 1).when(x >= edge(guess + 1), guess + 1).otherwise(guess)
    b = F.greatest(F.least(near, F.lit(bins - 1)), F.lit(0)).cast("int") if w else F.lit(0)
    counts = df.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return grid.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lo_edge"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("hi_edge"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
    )


def density_curve(df: DataFrame, column: str, bins: int = 15, points: int = 200) -> DataFrame:
    """Gaussian kernel density (bandwidth s n^-1/5) on evenly spaced points.

    Each row contributes to every grid point; the grid has a fixed size and
    the per-point sums combine map-side, so only ``points`` partial rows per
    task are shuffled.
    """
    spark = df.sparkSession
    x = F.col(column).cast("double")
    st = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    if n is None or n < 2 or not s:
        return spark.createDataFrame([], "k int, x double, density double, scaled double")
    h = s * n ** (-1 / 5)
    step = (hi - lo) / (points - 1)
    grid_x = F.lit(lo) + F.col("k") * F.lit(step)
    z = (grid_x - F.col("v")) / F.lit(h)
    sums = (
        df.select(x.alias("v")).filter(F.col("v").isNotNull())
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .groupBy("k").agg(F.sum(F.exp(-0.5 * z * z)).alias("acc"))
    )
    density = F.col("acc") / F.lit(SQRT_2PI) / F.lit(n * h)
    return sums.select(
        F.col("k").cast("int").alias("k"), grid_x.alias("x"), density.alias("density"),
        (density * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    )


def pearson(a: Column, b: Column) -> Column:
    """Pearson r over rows where both are present; NULL for < 2 pairs or a constant side."""
    sxx, syy, sxy = F.regr_sxx(b, a), F.regr_syy(b, a), F.regr_sxy(b, a)
    return F.when((F.regr_count(b, a) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """r of each feature with the target and the number of complete pairs."""
    y = F.col(target).cast("double")
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs += [pearson(x, y).alias(f"r_{c}"), F.regr_count(y, x).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `r_{c}`, `n_{c}`" for c in features)
    return wide.selectExpr(f"stack({len(features)}, {stack}) as (feature, r, n_pairs)").select(
        "feature", "r", F.col("n_pairs").cast("bigint").alias("n_pairs")
    )


def sort_by_score(scores: DataFrame, score: str = "r", name: str = "feature") -> DataFrame:
    """Positions from 1 by score descending, NULL last, ties by name."""
    w = Window.orderBy(F.desc_nulls_last(score), F.asc(name))
    return scores.select(F.row_number().over(w).cast("int").alias("position"), name, score)


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """r of every pair (a after b in ``columns``), pairwise complete."""
    aggs, pairs = [], []
    for i, a in enumerate(columns):
        for b in columns[:i]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            aggs += [pearson(xa, xb).alias(f"r_{a}__{b}"), F.regr_count(xa, xb).alias(f"n_{a}__{b}")]
            pairs.append((a, b))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', `r_{a}__{b}`, `n_{a}__{b}`" for a, b in pairs)
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (a, b, r, n_pairs)").select(
        "a", "b", "r", F.col("n_pairs").cast("bigint").alias("n_pairs")
    )


def grouped_correlations(df: DataFrame, group: str, features: list[str], target: str) -> DataFrame:
    """Per group: rows, r of each feature with the target, rank by r."""
    y = F.col(target).cast("double")
    aggs = [F.count("*").alias("n_rows")]
    for c in features:
        aggs.append(pearson(F.col(c).cast("double"), y).alias(f"r_{c}"))
    wide = df.filter(F.col(group).isNotNull()).groupBy(group).agg(*aggs)
    stack = ", ".join(f"'{c}', `r_{c}`" for c in features)
    long = wide.selectExpr(group, "n_rows", f"stack({len(features)}, {stack}) as (feature, r)")
    w = Window.partitionBy(group).orderBy(F.desc_nulls_last("r"), F.asc("feature"))
    return long.select(
        group, "feature", F.col("n_rows").cast("bigint").alias("n_rows"), "r",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def feature_trends(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """Straight-line fit of the target on each feature, with r and the feature range."""
    y = F.col(target).cast("double")
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        ok = (F.regr_count(y, x) >= 2) & (F.regr_sxx(y, x) > 0)
        aggs += [
            F.when(ok, F.regr_slope(y, x)).alias(f"slope_{c}"),
            F.when(ok, F.regr_intercept(y, x)).alias(f"icpt_{c}"),
            pearson(x, y).alias(f"r_{c}"),
            F.min(F.when(both, x)).alias(f"min_{c}"),
            F.max(F.when(both, x)).alias(f"max_{c}"),
            F.regr_count(y, x).alias(f"n_{c}"),
        ]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', `slope_{c}`, `icpt_{c}`, `r_{c}`, `min_{c}`, `max_{c}`, `n_{c}`" for c in features
    )
    return wide.selectExpr(
        f"stack({len(features)}, {stack}) as (feature, slope, intercept, r, x_min, x_max, n_pairs)"
    ).select("feature", "slope", "intercept", "r", "x_min", "x_max", F.col("n_pairs").cast("bigint").alias("n_pairs"))
