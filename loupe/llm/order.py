"""Exact positions in a sorted table, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def position(edges: Column, value: Column) -> Column:
    """How many sorted ``edges`` lie below ``value``, by binary search."""
    def halve(at: Column, power: Column) -> Column:
        ahead = at + power
        return F.when((ahead <= F.size(edges)) & (F.get(edges, ahead - 1) < value), ahead).otherwise(at)

    return F.aggregate(F.array(*[F.lit(1 << p) for p in range(20, -1, -1)]), F.lit(0), halve)


def range_edges(df: DataFrame, id_col: str) -> Column:
    """Values that cut the ids into about equal ranges, a few per shuffle partition."""
    n = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = df.agg(F.percentile_approx(id_col, [i / n for i in range(1, n)], 20 * n)).first()[0] or []
    return F.array(*map(F.lit, sorted(set(edges)))).cast("array<bigint>")


def number_in_groups(df: DataFrame, group: str, id_col: str, edges: Column) -> DataFrame:
    """Adds ``position``, from 0 on by rising id within the group, and ``n_nodes``, the rows of the group.

    The group may not be null. ``df`` is read twice, so its lineage should be short.
    """
    ranged = df.withColumn("_range", position(edges, F.col(id_col)))
    by_range = Window.partitionBy(group).orderBy("_range")
    counts = ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_range", (F.sum("_n").over(by_range) - F.col("_n")).alias("_before"),
        F.sum("_n").over(Window.partitionBy(group)).alias("n_nodes"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(id_col)) - 1
    return ranged.withColumn("_inside", inside).join(counts, [group, "_range"]).select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_inside") + F.col("_before")).alias("position"), "n_nodes")
