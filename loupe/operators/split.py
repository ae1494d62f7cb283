"""Reproducible splits, exact global positions and epoch batches.

Every random choice is a keyed hash of the row's id (see
``loupe.functions.hashing``), so splits do not depend on partitioning.
Exact positions in a global order are computed without a single-task window:
rows are cut into buckets that follow the order, each bucket is counted, the
small table of counts gives each bucket's offset, and rows are numbered inside
their bucket only.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.functions.hashing import fraction_threshold, keyed_hash

# Rows per bucket aimed at when numbering rows in a global order.
BUCKET_ROWS = 1 << 20


def holdout_split(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 1) -> DataFrame:
    """Adds ``split``: 'test' when the keyed hash falls below the test share."""
    h = keyed_hash(f"{seed}:", id_col)
    return df.withColumn(
        "split", F.when(h < fraction_threshold(test_fraction), "test").otherwise("train")
    )


def nested_split(
    df: DataFrame, id_col: str, test_fraction: float = 0.2, val_fraction: float = 0.2,
    test_seed: int = 1, val_seed: int = 2,
) -> DataFrame:
    """Adds ``split`` in train/validation/test with two independent hashes."""
    ht = keyed_hash(f"{test_seed}:", id_col)
    hv = keyed_hash(f"{val_seed}:", id_col)
    return df.withColumn(
        "split",
        F.when(ht < fraction_threshold(test_fraction), "test")
        .when(hv < fraction_threshold(val_fraction), "validation")
        .otherwise("train"),
    )


def split_sizes(df: DataFrame, names: tuple[str, ...] = ("train", "validation", "test")) -> DataFrame:
    """Row count per split name, zero for an empty split."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "split string, ord int")
    counts = df.groupBy("split").agg(F.count("*").alias("n_rows"))
    return (
        grid.join(F.broadcast(counts), "split", "left")
        .select("split", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


def _bucket_bits(n: int) -> int:
    return max(0, min(16, math.ceil(math.log2(max(1, n) / BUCKET_ROWS)))) if n > BUCKET_ROWS else 0


def positions_by_hash(
    df: DataFrame, hash_col: str, tie_col: str, group_cols: list[str] | None = None,
    out_col: str = "position",
) -> DataFrame:
    """0-based position of each row within its group, ordered by (hash, tie).

    ``hash_col`` holds uniform unsigned 32-bit values, so its high bits cut the
    order into equal buckets with no sampling. A group that holds a large
    share of all rows is spread over many buckets.
    """
    group_cols = list(group_cols or [])
    n = df.count()
    bits = _bucket_bits(n)
    bucket = (F.col(hash_col) / F.lit(1 << (32 - bits))).cast("int") if bits else F.lit(0)
    with_bucket = df.withColumn("_bucket", bucket)
    return _number_in_buckets(with_bucket, group_cols, [hash_col, tie_col], out_col)


def positions_by_order(
    df: DataFrame, order_col: str, group_cols: list[str] | None = None, out_col: str = "position",
) -> DataFrame:
    """0-based position of each row within its group, ordered by ``order_col``.

    Bucket edges come from approximate quantiles of ``order_col`` (a small
    list on the driver); positions stay exact because buckets are counted.
    """
    group_cols = list(group_cols or [])
    n = df.count()
    n_buckets = max(1, math.ceil(n / BUCKET_ROWS))
    if n_buckets == 1:
        with_bucket = df.withColumn("_bucket", F.lit(0))
    else:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        from pyspark.ml.feature import Bucketizer

        edges = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * n_buckets))))
        splits = [float("-inf")] + [float(e) for e in edges] + [float("inf")]
        # Bucketizer finds the bucket by binary search over the edges.
        with_bucket = Bucketizer(splits=splits, inputCol="_ord", outputCol="_b").transform(
            df.withColumn("_ord", F.col(order_col).cast("double"))
        ).withColumn("_bucket", F.col("_b").cast("int")).drop("_ord", "_b")
    return _number_in_buckets(with_bucket, group_cols, [order_col], out_col)


def _number_in_buckets(df: DataFrame, group_cols: list[str], order_cols: list[str], out_col: str) -> DataFrame:
    keys = group_cols + ["_bucket"]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols else Window.orderBy("_bucket")
    # One row per (group, bucket): a small table, so its window is cheap.
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        df.join(F.broadcast(offsets), keys, "inner")
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(local) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def stratified_split(
    df: DataFrame, id_col: str, label_col: str, role_col: str = "role", pool_role: str = "train_pool",
    val_fraction: float = 0.1, seed: int = 42,
) -> DataFrame:
    """Adds ``split``: pool rows become train/validation keeping class shares.

    V = ceil(val_fraction * N) validation rows are shared out by largest
    remainder of ``V * n_c / N`` (ties to the smaller label); inside a class the
    rows with the smallest keyed hash fill its quota. Rows outside the pool get
    split 'test'.
    """
    spark = df.sparkSession
    pool = df.filter(F.col(role_col) == pool_role)
    class_counts = {r[0]: r[1] for r in pool.groupBy(label_col).count().collect()}
    total = sum(class_counts.values())
    v = math.ceil(Fraction(str(val_fraction)) * total)
    quotas = {}
    if total:
        exact = {c: Fraction(v * n, total) for c, n in class_counts.items()}
        quotas = {c: math.floor(x) for c, x in exact.items()}
        left = v - sum(quotas.values())
        order = sorted(class_counts, key=lambda c: (-(exact[c] - quotas[c]), c))
        for c in order[:left]:
            quotas[c] += 1
    quota_df = spark.createDataFrame(
        [(int(c), int(q)) for c, q in quotas.items()], f"{label_col} int, _quota long"
    )
    # Only ids and hashes are ordered, to find the first row beyond each quota; wide rows are then compared with it.
    place = F.struct(keyed_hash(f"{seed}:", id_col).alias("h"), F.col(id_col).alias("id"))
    ranked = positions_by_hash(
        pool.select(label_col, id_col, keyed_hash(f"{seed}:", id_col).alias("_h")), "_h", id_col, [label_col], "_pos"
    )
    beyond = ranked.join(F.broadcast(quota_df), label_col).filter(F.col("_pos") == F.col("_quota")).select(
        label_col, F.struct(F.col("_h").alias("h"), F.col(id_col).alias("id")).alias("_beyond"))
    split = F.when(F.col(role_col) != pool_role, "test").when(place >= F.col("_beyond"), "train").otherwise("validation")
    # At most one row per class.
    return df.join(F.broadcast(beyond), label_col, "left").select(*df.columns, split.alias("split"))


def range_split(
    df: DataFrame, id_col: str, role_col: str = "role", pool_role: str = "train_pool",
    train_fraction: float = 0.98,
) -> DataFrame:
    """Adds ``split``: the first share of pool rows by id train, the rest validate."""
    pool = df.filter(F.col(role_col) == pool_role)
    n = pool.count()
    cut = math.floor(Fraction(str(train_fraction)) * n)
    # Only ids are ordered; wide rows are then compared with the first id beyond the training share.
    beyond = positions_by_order(pool.select(id_col), id_col, out_col="_pos").filter(F.col("_pos") == cut).first()
    is_train = F.col(id_col) < beyond[id_col] if beyond else F.lit(True)
    split = F.when(F.col(role_col) != pool_role, "test").when(is_train, "train").otherwise("validation")
    return df.withColumn("split", split)


def epoch_order_hash(id_col: str, seed: int, epoch: int | Column) -> Column:
    """Keyed hash that orders rows for one epoch of one seed."""
    e = F.lit(str(epoch)) if not isinstance(epoch, Column) else epoch.cast("string")
    return keyed_hash(F.concat(F.lit(f"{seed}:"), e, F.lit(":")), id_col)


def epoch_batches(df: DataFrame, id_col: str, seed: int, epoch: int, batch_size: int = 64) -> DataFrame:
    """Reshuffles rows for one epoch and cuts batches of ``batch_size``."""
    hashed = df.withColumn("_h", epoch_order_hash(id_col, seed, epoch))
    ranked = positions_by_hash(hashed, "_h", id_col)
    return ranked.select(
        id_col,
        F.lit(epoch).cast("int").alias("epoch"),
        "position",
        F.floor(F.col("position") / batch_size).cast("int").alias("batch"),
    )
