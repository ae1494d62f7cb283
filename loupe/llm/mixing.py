"""Mixing sources to target weights by Sainte-Laguë apportionment of equal token blocks.

The mix is cut into blocks of equal size. Sources receive blocks by highest
quotient, the shards of a source share its blocks in the same way, and inside a
shard the blocks are laid along the documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.session import cut_lineage


def apportion(df: DataFrame, weight: str, seats: str, group: list[str], tie: str, out: str) -> DataFrame:
    """Adds ``out``: the whole seats of each row, by highest quotients weight / (2 s + 1) within its group.

    A divisor slightly too large gives most seats at once, at most as many too
    few as there are rows; only the last quotients are ranked. Ties go to the
    lower ``tie``, a row without weight gets none.
    """
    every = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    total, n = F.sum(weight).over(every), F.count(F.lit(1)).over(every)
    sure = F.greatest(F.floor(F.col(weight) * (F.col(seats) - n / 2) / total + 0.5), F.lit(0))
    based = df.withColumn("_sure", F.when(total > 0, sure).otherwise(0).cast("bigint")).withColumn(
        "_more", F.when(total > 0, F.ceil(F.col(weight) * n / total) + 1).otherwise(0).cast("int"))
    based = based.withColumn("_left", F.col(seats) - F.sum("_sure").over(every))
    tried = based.withColumn("_try", F.explode_outer(F.when(F.col(weight) > 0, F.sequence(F.lit(1), F.col("_more")))))
    quotient = F.col(weight) / (2 * (F.col("_sure") + F.col("_try")) - 1)
    best = (Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))).orderBy(quotient.desc_nulls_last(), tie, "_try")
    won = F.col("_try").isNotNull() & (F.row_number().over(best) <= F.col("_left"))
    return (
        tried.withColumn("_won", won.cast("bigint")).groupBy(*df.columns)
        .agg((F.first("_sure") + F.sum("_won")).alias(out))
    )


def targets(sources: DataFrame, total: float | None, most: float) -> DataFrame:
    """Adds ``target``: the share of the mix by weight, at most ``most`` times the source's size.

    Sources are ordered by how soon they reach their limit. As long as the next
    one would exceed it, it gets the limit and the rest is shared anew. Without
    ``total`` the mix is the smallest in which no source falls below its size.
    """
    if total is None:
        level = F.max(F.col("source_size") / F.col("weight")).over(Window.partitionBy(F.lit(0)))
        return sources.withColumn("target", F.least(F.round(level * F.col("weight")), F.col("source_size") * most).cast("double"))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source_size") * most / F.col("weight"), "source_key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    cap = F.col("source_size") * most
    mix = F.lit(total) * F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    level = (mix - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    free = F.when(level * F.col("weight") < cap, level)
    # The level of the first source within its limit holds for all sources from there on.
    shared = F.first("_free", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return sources.withColumn("_free", free).withColumn(
        "target", F.coalesce(shared * F.col("weight"), cap).cast("double")).drop("_free")


def source_key(name: str) -> Column:
    """Sources as strings that are never null; null comes last."""
    return F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("~"))


def share_blocks(by_shard: DataFrame, weights: DataFrame, total: float | None, most: int, block: int) -> DataFrame:
    """One row per source: size, ``target``, its ``source_blocks`` by highest quotients, and ``full`` if it is used ``most`` times."""
    sources = by_shard.groupBy("source_key").agg(F.sum("shard_size").alias("source_size"))
    sources = targets(sources.join(weights.select(source_key("source").alias("source_key"), "weight"), "source_key"), total, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block).cast("bigint")
    sources = apportion(sources.withColumn("_blocks", blocks), "target", "_blocks", [], "source_key", "source_blocks")
    return sources.withColumn("full", F.col("target") >= F.col("source_size") * most)


def whole_documents(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
    total: float | None = None, most: int = 3, block: int = 32, seed: int = 42, shards: int | None = None,
) -> DataFrame:
    """One row per document: id and ``uses``, how often the mix holds the whole document.

    Sources receive blocks as in ``mix_sources``. They are laid along a source's
    documents in the order of a hash of their ids, over and over; the last
    round ends with the document that is nearest to the end of the last block.
    Shards are ranges of the hash with running totals over all of them, so their
    number does not change the mix. No document is left out of a source whose
    target is its size or more, and a source without tokens keeps each once.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.shiftright("_hash", 33) + (1 << 30)  # 0 to 2^31 - 1, in the order of the hash
    sized = docs.select(
        F.col(id_col).alias("_id"), source_key(source_col).alias("source_key"), F.col(size_col).cast("bigint").alias("size"),
        F.xxhash64(F.col(id_col), F.lit(seed)).alias("_hash"),
    ).withColumn("shard", F.shiftright(place * shards, 31).cast("int")).transform(cut_lineage)
    by_shard = sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"))
    sources = share_blocks(by_shard, weights, total, most, block)
    limit = F.col("source_size") * most
    least = F.when(F.col("target") >= F.col("source_size"), F.col("source_size")).otherwise(0)
    sources = sources.withColumn("quota", F.when(F.col("full"), limit).otherwise(F.greatest(F.least(F.col("source_blocks") * block, limit), least)))
    before = Window.partitionBy("source_key").orderBy("shard")
    offsets = by_shard.withColumn("_before", F.sum("shard_size").over(before) - F.col("shard_size")).join(sources, "source_key")
    order = Window.partitionBy("source_key", "shard").orderBy("_hash", "_id")
    placed = sized.withColumn("_start", F.sum("size").over(order) - F.col("size")).join(offsets, ["source_key", "shard"])
    whole = F.floor(F.col("quota") / F.col("source_size"))
    rest = F.col("quota") - whole * F.col("source_size")
    more = (2 * (F.col("_before") + F.col("_start")) + F.col("size") < 2 * rest).cast("int")
    return placed.select(F.col("_id").alias(id_col), F.when(F.col("source_size") > 0, whole + more).otherwise(1).cast("int").alias("uses"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size",
    total: float | None = 1.0, most: int = 3, block: int = 32, seed: int = 42, shards: int | None = None,
) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``taken``.

    ``weights`` holds ``source`` (null allowed) and a positive ``weight``. The
    mix is ``total`` times the summed sizes, or without it the smallest in which
    no source falls below its size; a source gives at most ``most`` times its
    own, what it cannot give goes to the others by weight. ``taken``
    counts a document's tokens in the mix with repeats, never above ``most``
    times its size. ``block`` is the size of a block, ``shards`` the number of
    shards per source (default: the session's shuffle partitions). Only ids,
    sources and sizes are shuffled; the same rows and seed give the same mix.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sized = docs.select(
        F.col(id_col).alias("_id"), source_key(source_col).alias("source_key"), F.col(size_col).cast("bigint").alias("size"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(shards)).cast("int").alias("shard"),
    ).transform(cut_lineage)
    by_shard = sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"))
    sources = share_blocks(by_shard, weights, total, most, block)
    quota = apportion(
        by_shard.join(sources.select("source_key", "source_size", "target", "source_blocks", "full"), "source_key"),
        "shard_size", "source_blocks", ["source_key"], "shard", "blocks",
    )
    limit = F.col("shard_size") * most
    quota = quota.select(
        "source_key", "shard", "source_size", "target", "shard_size",
        F.when(F.col("full"), limit).otherwise(F.least(F.col("blocks") * block, limit)).alias("quota"),
    )
    order = Window.partitionBy("source_key", "shard").orderBy(F.xxhash64(F.lit(seed), "_id"), "_id")
    placed = sized.withColumn("_start", F.sum("size").over(order) - F.col("size"))
    whole = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    part = F.greatest(F.least(F.col("size"), F.col("quota") - whole * F.col("shard_size") - F.col("_start")), F.lit(0))
    return placed.join(quota, ["source_key", "shard"]).select(
        F.col("_id").alias(id_col), "size", "source_size", "target", (whole * F.col("size") + part).cast("bigint").alias("taken"),
    )
