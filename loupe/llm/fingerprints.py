"""Document fingerprints that tell how two versions differ: invertible Bloom lookup sketches.

Each distinct paragraph digest of a text goes into three cells of a table that
keep a count and the exclusive or of their digests. Subtracting the tables of
two versions cancels what they share. Peeling then takes out digests that stand
alone in a cell until nothing is left. Pairs that get stuck are sketched again
with more cells. Cells of all pairs are rows of one DataFrame, so subtracting
and each step of peeling is one aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loupe.session import cut_lineage

SENTENCE_END = r"(?<=[.!?])\x20+"
SLOTS = 8  # cells per hash function in the fingerprint itself
ATTEMPTS = 6  # sketches per pair, each larger than the one before
TURNS = 6  # peeling steps, each over the cells of one hash function
FOUND = 3  # marks rows that hold recovered digests instead of cells
HASH_BITS = 44


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def digests(text: Column) -> Column:
    """The sorted distinct digests of a text's paragraphs, the first one cut into sentences.

    So even texts of one paragraph can be alike by degrees. Blank paragraphs do
    not count; null and blank texts have no digests. A digest is a 44-bit hash
    followed by a 16-bit check of it, so the exclusive or of several digests
    does not pass for one.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    first = F.split(F.get(lines, F.lit(0)), SENTENCE_END)
    passages = F.filter(F.concat(first, F.slice(lines, F.lit(2), F.size(lines))), lambda p: F.trim(p) != "")

    def digest(passage: Column) -> Column:
        return let(F.shiftrightunsigned(F.xxhash64(passage), 64 - HASH_BITS), with_check)

    return F.array_sort(F.array_distinct(F.transform(passages, digest)))


def with_check(hashed: Column) -> Column:
    return F.shiftleft(hashed, 16).bitwiseOR(F.xxhash64(hashed).bitwiseAND(0xFFFF))


def slot(digest: Column, function: int, slots: Column, attempt: int) -> Column:
    """The cell that one of three hash functions gives a digest; every attempt hashes anew."""
    return F.pmod(F.xxhash64(digest, F.lit(3 * attempt + function)), slots)


def fingerprint(digests: Column) -> Column:
    """The smallest sketch of a text as one string: each cell's count and exclusive or in hexadecimal."""
    placed = F.transform(digests, lambda k: F.struct(
        k.alias("k"), F.array(*[slot(k, f, F.lit(SLOTS), 0) + f * SLOTS for f in range(3)]).alias("cells")))

    def cell(keys: Column, c: Column) -> Column:
        own = F.filter(keys, lambda k: F.array_contains(k["cells"], c))
        x = F.aggregate(own, F.lit(0).cast("bigint"), lambda a, k: a.bitwiseXOR(k["k"]))
        return F.concat_ws("-", F.size(own).cast("string"), F.lower(F.hex(x)))

    return let(placed, lambda keys: F.array_join(
        F.transform(F.sequence(F.lit(0), F.lit(3 * SLOTS - 1)), lambda c: cell(keys, c.cast("bigint"))), "."))


def merged(cells: DataFrame, ids: list[str]) -> DataFrame:
    """Sums the counts and digests that fell in the same cell and drops what became empty."""
    summed = cells.groupBy(*ids, "slots", "function", "slot").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"))
    return summed.filter((F.col("n") != 0) | (F.col("x") != 0))


def rows_of(*rows: tuple) -> Column:
    return F.array(*[F.struct(
        F.lit(f).alias("function"), s.cast("bigint").alias("slot"), n.cast("bigint").alias("n"), x.alias("x")) for f, s, n, x in rows])


def peeled(pairs: DataFrame, ids: list[str], attempt: int) -> DataFrame:
    """Subtracts the sketches of each pair and peels them: ``differing`` holds what only one side has, null if stuck.

    Pairs without a difference give no row.
    """
    # Dealt out by pair before the digests become rows, so no aggregation below has to shuffle cells.
    sized = pairs.repartition(*ids).withColumn("slots", F.greatest((F.size("a") + F.size("b")) * 2 ** attempt, F.lit(SLOTS)))
    side = lambda c, n: F.transform(c, lambda k: F.struct(F.lit(n).alias("n"), k.alias("x")))
    keys = sized.select(*ids, "slots", F.explode(F.concat(side("a", 1), side("b", -1))).alias("k")).select(*ids, "slots", "k.*")
    place = lambda f, x="x": slot(F.col(x), f, F.col("slots"), attempt)
    cells = merged(keys.select(*ids, "slots", F.inline(rows_of(*[(f, place(f), F.col("n"), F.col("x")) for f in range(3)]))), ids)
    for turn in range(TURNS):
        function = turn % 3
        alone = (
            (F.col("function") == function) & (F.abs("n") == 1)
            & (with_check(F.shiftrightunsigned("x", 16)) == F.col("x")) & (place(function) == F.col("slot"))
        )
        # A digest alone in its cell leaves all three and is noted as found.
        itself = F.array(F.struct("function", "slot", "n", "x"))
        out = rows_of(*[(f, place(f), -F.col("n"), F.col("x")) for f in range(3)], (FOUND, F.col("x"), F.col("n"), F.lit(0).cast("bigint")))
        cells = merged(cells.select(*ids, "slots", F.inline(F.when(alone, F.concat(itself, out)).otherwise(itself))), ids)
    stuck = F.max((F.col("function") != FOUND).cast("int")) == 1
    return cells.groupBy(*ids).agg(F.when(~stuck, F.collect_list("slot")).alias("differing"))


def differences(pairs: DataFrame, ids: list[str]) -> DataFrame:
    """For each pair of digest arrays ``a`` and ``b`` that differ: ``differing``, the digests that only one of them holds.

    A sketch has as many slots per hash function as the pair has digests. What
    gets stuck is tried again with twice as many, and so on. Pairs left after
    the last attempt, which take a rare tie of all hashes, are compared directly.
    ``pairs`` is read once per attempt.
    """
    left, done = pairs.select(*ids, "a", "b"), None
    for attempt in range(ATTEMPTS):
        tried = peeled(left, ids, attempt).transform(cut_lineage)
        solved = tried.filter(F.col("differing").isNotNull())
        done = solved if done is None else done.unionByName(solved)
        stuck = tried.filter(F.col("differing").isNull()).select(*ids)
        left = pairs.join(stuck, ids, "left_semi").select(*ids, "a", "b")
        if stuck.isEmpty():
            return done
    exact = F.concat(F.array_except("a", "b"), F.array_except("b", "a"))
    return done.unionByName(left.select(*ids, exact.alias("differing")))


def likeness(pairs: DataFrame, ids: list[str]) -> DataFrame:
    """``likeness`` of each pair of digest arrays: shared paragraphs over all, 1 if both are empty."""
    both = pairs.select(*ids, (F.size("a") + F.size("b")).alias("both"))
    differing = differences(pairs, ids).select(*ids, F.size("differing").alias("d"))
    alike = (F.col("both") - F.col("d")) / (F.col("both") + F.col("d"))
    return both.join(differing, ids, "left").fillna(0, ["d"]).select(*ids, F.when(F.col("both") == 0, 1.0).otherwise(alike).alias("likeness"))
