"""Exact quantiles with linear interpolation, by one method for every size.

Values are counted, the distinct ones are dealt out in ranges, and the counts of
the ranges tell which one holds a wanted rank. Only these range totals and the
values at the wanted ranks reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loupe.session import cut_lineage


def quantile_positions(n: int, probs: list[float]) -> list[tuple[int, int, float]]:
    """(lower rank, upper rank, weight of upper) of each p at 0-based p(n-1)."""
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def column_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of the non-NULL values of each column; None for a column without values."""
    entry = lambda i, c: F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v"))
    long = df.select(F.inline(F.array(*[entry(i, c) for i, c in enumerate(columns)]))).filter(F.col("v").isNotNull())
    counts = cut_lineage(
        long.groupBy("c", "v").agg(F.count("*").alias("n")).repartitionByRange("c", "v")
        .withColumn("part", F.spark_partition_id())
    )
    totals = sorted(map(tuple, counts.groupBy("c", "part").agg(F.sum("n")).collect()))
    sizes = {i: sum(n for c, _, n in totals if c == i) for i in range(len(columns))}
    places = {i: quantile_positions(n, probs) for i, n in sizes.items() if n}
    wanted = []
    for i, ranks in places.items():
        for rank in sorted({r for lo, hi, _ in ranks for r in (lo, hi)}):
            before = 0
            for part, n in ((p, n) for c, p, n in totals if c == i):
                if rank < before + n:
                    wanted.append((i, part, rank, rank - before))
                    break
                before += n
    if not wanted:
        return {c: [None for _ in probs] for c in columns}
    # One row per wanted rank, at most two for each probability and column.
    ranks = df.sparkSession.createDataFrame(wanted, "c int, part int, rank bigint, place bigint")
    reached = F.sum("n").over(Window.partitionBy("c", "part").orderBy("v"))
    found = counts.withColumn("reached", reached).join(F.broadcast(ranks), ["c", "part"]).filter(
        (F.col("place") < F.col("reached")) & (F.col("place") >= F.col("reached") - F.col("n")))
    at = {(r["c"], r["rank"]): r["v"] for r in found.collect()}
    return {
        c: [at[i, lo] + (at[i, hi] - at[i, lo]) * w if w else at[i, lo] for lo, hi, w in places[i]] if i in places
        else [None for _ in probs] for i, c in enumerate(columns)
    }


def exact_quantiles(df: DataFrame, col: str, probs: list[float]) -> list[float | None]:
    """Linearly interpolated quantiles of one column."""
    return column_quantiles(df, [col], probs)[col]


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns: the mean of the two middle values when their number is even."""
    return {c: q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}
