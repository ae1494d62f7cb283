"""A Merkle manifest of a table: one root, and for each row the siblings that lead to it.

Rows are leaves, in order within their group. Nodes stand in blocks of a whole
subtree each. The blocks find the way from their own root up in a butterfly
exchange: in each round those whose numbers differ in one digit (of base
``FANOUT``) swap the roots they know, and each of them hashes the common parent
itself. After as many rounds as there are digits every block knows all siblings
above it, with no pass back down, and no round gathers more than ``FANOUT`` rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.llm.order import number_in_groups, range_edges
from loupe.session import cut_lineage

FANOUT = 8
# Levels of the subtree in a block: 8 ** 4 = 4,096 leaves.
BLOCK_LEVELS = 4
PROOF = "array<struct<before: string, after: string>>"
SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])


def digest_fields(fields: list[Column]) -> Column:
    """SHA-256 of the fields: ``-`` for a null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(node: Column, proof: Column) -> Column:
    """The root that a node and the siblings of its proof hash to."""
    return F.aggregate(proof, node, lambda at, level: F.sha2(F.concat(level["before"], at, level["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in one text, level by level."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def subtree(nodes: list[str], levels: int | None) -> tuple[str, list[pa.Array]]:
    """Root of some neighbouring nodes and, per level, the siblings of each node of the level.

    Without a number of ``levels`` hashing ends at a single node.
    """
    proofs = []
    while len(nodes) > 1 if levels is None else len(proofs) < levels:
        runs = [nodes[i:i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        sides = [("".join(run[:i]), "".join(run[i + 1:])) for run in runs for i in range(len(run))]
        before, after = zip(*sides)
        proofs.append(pa.StructArray.from_arrays([pa.array(before), pa.array(after)], ["before", "after"]))
        nodes = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return nodes[0], proofs


def levels_of(table: pa.Table, levels: int) -> int | None:
    """A tree's only block is hashed up to a single node, others to the root of a full subtree."""
    return None if table.column("n_nodes")[0].as_py() <= FANOUT ** levels else levels


def exchange(blocks: DataFrame, most_blocks: int) -> DataFrame:
    """Completes ``root`` and ``upper``, the siblings above each block, in butterfly rounds.

    ``blocks`` has ``tree``, ``block`` (from 0 on), ``n_blocks`` and ``root``, the
    root of the block alone. Where the last subtree of a level is not full, its
    blocks also stand in for those that it lacks.
    """
    known = blocks.withColumn("upper", F.array().cast(PROOF))
    width = 1
    while width < most_blocks:
        place, run = F.col("block") % width, F.floor(F.col("block") / width)
        full = F.least(F.lit(width), F.col("n_blocks") - run * width)
        sent = known.withColumn("_run", run).withColumn("_own", place).withColumn(
            "_place", F.explode(F.sequence(place, F.lit(width - 1).cast("bigint"), full)))
        mine = F.struct(F.col("_run").alias("run"), "root", (F.col("_own") == F.col("_place")).alias("own"), "block", "n_blocks", "upper")
        met = sent.groupBy("tree", F.floor(F.col("_run") / FANOUT).alias("_parent"), "_place").agg(F.array_sort(F.collect_list(mine)).alias("met"))
        joined = lambda members: F.array_join(F.transform(members, lambda m: m["root"]), "")
        side = lambda test: joined(F.filter("met", test))
        at = met.select("tree", "met", F.explode(F.filter("met", lambda m: m["own"])).alias("me"))
        up = F.struct(side(lambda m: m["run"] < F.col("me.run")).alias("before"), side(lambda m: m["run"] > F.col("me.run")).alias("after"))
        grown = F.col("me.n_blocks") > width
        known = at.select(
            "tree", "me.block", "me.n_blocks", F.when(grown, F.sha2(joined(F.col("met")), 256)).otherwise(F.col("me.root")).alias("root"),
            F.when(grown, F.concat("me.upper", F.array(up))).otherwise(F.col("me.upper")).alias("upper"))
        width *= FANOUT
    return known


def in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("_block", F.floor(F.col("position") / FANOUT ** levels))


def block_paths(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each block of the trees in ``nodes`` the ``root`` of its tree and ``upper``, the siblings above the block.

    ``nodes`` has ``tree``, ``position`` (from 0 on), ``n_nodes`` of the tree and ``node``, a digest.
    """

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        first = table.slice(0, 1).to_pylist()[0]
        root, _ = subtree(table.column("node").to_pylist(), levels_of(table, levels))
        n_blocks = -(-first["n_nodes"] // FANOUT ** levels)
        return pa.Table.from_pylist([{"tree": first["tree"], "block": first["_block"], "n_blocks": n_blocks, "root": root}])

    narrow = in_blocks(nodes.select("tree", "position", "n_nodes", "node"), levels)
    blocks = cut_lineage(narrow.groupBy("tree", "_block").applyInArrow(top, "tree string, block bigint, n_blocks bigint, root string"))
    paths = exchange(blocks, blocks.agg(F.max("n_blocks")).first()[0] or 0)
    return cut_lineage(paths.select("tree", F.col("block").alias("_block"), "root", "upper"))


def attach_proofs(nodes: DataFrame, paths: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds ``proof`` and the columns of ``paths`` other than ``upper`` to the nodes."""
    placed, keys = in_blocks(nodes, levels), ["tree", "_block"]
    new = [c for c in paths.columns if c not in [*keys, "upper"]]

    def proofs(own: pa.Table, above: pa.Table) -> pa.Table:
        own, n = own.sort_by("position"), len(own)
        _, sides = subtree(own.column("node").to_pylist(), levels_of(own, levels))
        sides.append(pa.array(above.column("upper")[0].as_py(), SIBLINGS))
        starts = np.cumsum([0, *map(len, sides)])
        at = [starts[i] + np.arange(n) // FANOUT ** i for i in range(len(sides) - 1)] + [np.full(n, i) for i in range(starts[-2], starts[-1])]
        lists = pa.concat_arrays(sides).take(pa.array(np.array(at, np.int64).T.ravel()))
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * len(at), pa.int32()), lists)
        same = pa.array(np.zeros(n, np.int64))
        return pa.table([*own.columns, *[above.column(c).take(same) for c in new], proof], [*own.column_names, *new, "proof"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*placed.schema, *paths.select(*new).schema])
    return placed.groupBy(*keys).cogroup(paths.groupBy(*keys)).applyInArrow(proofs, f"{fields}, proof {PROOF}").drop("_block")


def build_manifest(leaves: DataFrame, group: str, id_col: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """Adds ``subroot`` of each row's group, ``root`` of all, and ``proof``, the siblings from the leaf to the root.

    ``leaves`` has the digest ``leaf``; other columns are carried over. Leaves
    stand by rising id within their group, the groups by their names in UTF-8
    bytes, null first. Groups may be of any size; there should be no more of them
    than one task can sort, as with languages. An empty table gives no rows. A
    block holds a subtree of so many ``levels``, which doesn't change the result.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    # A null group has a tree of its own, apart from the empty name, and comes first.
    tree = F.coalesce(F.concat(F.lit("g"), F.col(f"`{group}`").cast("string")), F.lit(""))
    own = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("own")
    leaves = cut_lineage(leaves.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), F.col("leaf").alias("node"), own))
    nodes = cut_lineage(number_in_groups(leaves, "tree", "id", range_edges(leaves, "id")))
    paths = block_paths(nodes, levels)
    every = Window.partitionBy(F.lit(0))
    roots = cut_lineage(paths.filter(F.col("_block") == 0).select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("node"),
        (F.row_number().over(every.orderBy("tree")) - 1).cast("bigint").alias("position"), F.count(F.lit(1)).over(every).alias("n_nodes")))
    above = attach_proofs(roots, block_paths(roots)).select(F.col("name").alias("tree"), F.col("root").alias("_top"), "proof")
    whole = paths.join(above, "tree").select(
        "tree", "_block", F.col("root").alias("subroot"), F.col("_top").alias("root"), F.concat("upper", "proof").alias("upper"))
    return attach_proofs(nodes, whole, levels).select("own.*", "subroot", "root", "proof")
