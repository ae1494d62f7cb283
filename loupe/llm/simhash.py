"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

Fingerprints that differ in few bits agree in some of their parts, so only those
that share two parts are compared. The bits of a block of fingerprints are kept
as planes, one long integer per bit position. Shifting a plane against itself
compares all pairs of one spacing at once; carry-save counters add the
differing bits up, and a spacing is abandoned once all its pairs are too far
apart. Fingerprints in overfull groups are linked through the values one bit
away from them, which takes linear work.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loupe.llm.batches import WORD, add_from_text
from loupe.session import cut_lineage

BITS = 64
GROUP_LIMIT = 256  # distinct fingerprints per group that are compared in pairs


def hasher(shingle: int):
    """A function from a text to its fingerprint as a signed 64-bit integer."""
    import xxhash

    words_in, digest = re.compile(WORD.encode()).findall, xxhash.xxh64_intdigest

    def fingerprint(text: str) -> int:
        words = words_in(text.encode().lower())  # bytes: only A-Z change
        if not words:
            return 0
        joined = b" ".join(words)
        ends = list(accumulate(map((1).__add__, map(len, words))))
        starts, stops = [0, *ends], ends[shingle - 1:] or ends[-1:]
        ones, n = np.zeros(BITS, np.int64), len(stops)
        for at in range(0, n, 1 << 16):
            part = [digest(joined[a:b - 1], 42) for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])]
            bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])

    return fingerprint


def add_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``fingerprint`` (bigint) of the text's word shingles; a text without words has 0."""
    def make():
        fingerprint = hasher(shingle)
        return lambda texts: [[fingerprint(t) for t in texts.fill_null("").to_pylist()]]

    return add_from_text(docs, make, {"fingerprint": ("bigint", pa.int64())}, text_col, keep)


def near_pairs(values: np.ndarray, spacing: int, radius: int) -> Iterator[tuple[int, int]]:
    """Index pairs at most ``spacing`` apart whose 64-bit values differ in at most ``radius`` bits."""
    n = len(values)
    bits = np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = [int.from_bytes(np.packbits(bits[:, b], bitorder="little").tobytes(), "little") for b in range(BITS)]
    for gap in range(1, min(spacing, n - 1) + 1):
        every = (1 << (n - gap)) - 1
        # level[k] marks the pairs with more than k differing bits so far.
        level = [0] * (radius + 1)
        for plane in planes:
            carry = (plane ^ (plane >> gap)) & every
            for k in range(radius + 1):
                level[k], carry = level[k] | carry, level[k] & carry
                if not carry:
                    break
            if level[radius] == every:
                break
        near = every & ~level[radius]
        while near:
            low = near & -near
            i = low.bit_length() - 1
            yield i, i + gap
            near ^= low


def forest(pairs: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest member of each linked member's set, by joining sets pair by pair."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        while above.get(x, x) != x:
            above[x] = x = above.get(above[x], above[x])
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        above[b] = a
        above.setdefault(a, a)
    return {x: top(x) for x in above}


def compare_groups(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links near fingerprints within groups; rows come sorted by group."""
    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        band, key, value, node = rows
        new = np.flatnonzero(np.concatenate([[True], (band[1:] != band[:-1]) | (key[1:] != key[:-1])])) if len(band) else []
        sizes = np.diff([*new, len(band)])
        out: list[tuple[int, int]] = []
        # Groups of like size share a block, so few comparisons cross a border.
        for low, high in ((2, 4), (5, 16), (17, 64), (65, GROUP_LIMIT)):
            at = np.flatnonzero(np.repeat((sizes >= low) & (sizes <= high), sizes))
            if len(at):
                nodes = node[at].tolist()
                top = forest((nodes[i], nodes[j]) for i, j in near_pairs(value[at], high - 1, radius))
                out += [(a, b) for a, b in top.items() if a != b]
        high, low = zip(*out) if out else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["node", "other"])

    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [c.to_numpy() for c in batch.columns]
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        # The last group may go on in the next batch.
        last = int(np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1]))[-1:].sum() + 1) if len(held[0]) else 0
        if last > 1:
            yield links([c[:last] for c in held])
            held = [c[last:] for c in held]
    if held is not None:
        yield links(held)


def near_links(classes: DataFrame, radius: int) -> DataFrame:
    """Links ``node``, ``other`` that join all near rows of distinct ``fingerprint`` and ``node``."""
    parts, width = radius + 2, -(-BITS // (radius + 2))
    part = [F.shiftrightunsigned("fingerprint", p * width).bitwiseAND((1 << min(width, BITS - p * width)) - 1) for p in range(parts)]
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.shiftleft(part[a], width).bitwiseOR(part[b]).alias("key"))
                      for i, (a, b) in enumerate(combinations(range(parts), 2))])
    banded = classes.select(F.inline(bands), "fingerprint", "node")
    sizes = banded.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    grouped = banded.join(sizes, ["band", "key"]).transform(cut_lineage)
    compared = (
        grouped.filter(F.col("members") <= GROUP_LIMIT).select("band", "key", "fingerprint", "node")
        .repartition("band", "key").sortWithinPartitions("band", "key")
        .mapInArrow(lambda batches: compare_groups(batches, radius), "node bigint, other bigint")
    )
    crowded = grouped.filter(F.col("members") > GROUP_LIMIT).select("fingerprint", "node").distinct()
    return compared.unionByName(links_by_neighbours(crowded, radius)).distinct()


def links_by_neighbours(classes: DataFrame, radius: int) -> DataFrame:
    """Links fingerprints through the values at half the radius around them.

    Two fingerprints are near exactly if such a value is common to both (for an
    even radius), and no value has more of them around than it has neighbours.
    """
    if radius % 2:
        raise ValueError("the radius must be even")
    masks = [sum(1 << b for b in c) for k in range(radius // 2 + 1) for c in combinations(range(BITS), k)]
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    around = classes.select("node", F.explode(F.transform(F.lit(masks), lambda m: m.bitwiseXOR(F.col("fingerprint")))).alias("value"))
    first = F.min("node").over(Window.partitionBy("value"))
    return around.select("node", first.alias("other")).filter(F.col("node") != F.col("other"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that links lead to, for every linked node but the smallest.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour, then smaller ones do. Each round is written to the
    checkpoint folder; the driver sees only a count and a checksum.
    """
    def to_smallest(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return edges.join(least, "a")

    edges = links.select(F.greatest("node", "other").alias("a"), F.least("node", "other").alias("b")).distinct().transform(cut_lineage)
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = to_smallest(large)
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(small.select("a", F.col("least").alias("b")))
        edges = moved.filter(F.col("a") != F.col("b")).distinct().transform(cut_lineage)


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Documents link if their fingerprints differ in at most ``radius`` (even)
    bits. Null texts and texts without words have the fingerprint 0 and link
    like others. Ids are whole numbers.
    """
    marked = add_fingerprint(docs, shingle, text_col, [id_col]).transform(cut_lineage)
    classes = marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")).transform(cut_lineage)
    linked = classes.join(components(near_links(classes, radius)), "node", "left")
    named = linked.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")
