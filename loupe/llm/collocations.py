"""Phrases that stand together more often than their parts, found by dynamic itemset counting.

The texts lie in a few shards that are scanned in turn, over and over. Words are
counted from the start. A longer phrase is counted from the shard on that follows
after both phrases one word shorter have reached the threshold, and for one full
cycle. Phrases of all lengths are thus counted in the same scans, and scanning
ends one cycle after the last phrase has reached the threshold.

A phrase that occurs n times in all has at least n / shards occurrences in one of
the shards. So that share is the threshold within a scan, and no counts have to be
kept from one scan to the next. The few phrases that reach it are then counted by
their words in one more pass over all texts, which gives the exact numbers.

Which phrases have reached the threshold is told by a table of fixed size: for a
hash of the phrase, the number of the scan since when. Two phrases with one hash
only cause more phrases to be counted, never a wrong count. The table should have
more slots than there are frequent phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loupe.llm.batches import slices
from loupe.session import cut_lineage, scratch

SHARDS = 3
# The last pass joins so many tasks into one: its few phrases come up again and again, so longer tasks shuffle less.
JOINED_TASKS = 4
SLOTS = 1 << 24
LONGEST = 4
NEVER = 255
SLICE_BYTES = 4 << 20
# Bits of a phrase's hash that tell phrases apart within a scan.
KEY_BITS = 40
# What a byte of UTF-8 text becomes: a small letter, 10 between pieces or a space between words.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[ord("A"):ord("Z") + 1] += 32
BYTES[[*b".,;:!?\n\v\f\r"]] = 10
BYTES[ord("\t")] = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts in a row, the text and the piece that each one stands in."""
    texts = texts.cast(pa.string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = (texts.buffers()[2] or pa.py_buffer(b"")).slice(ends[0], ends[-1] - ends[0])
    # One more byte ends the last word.
    data, ends = np.append(BYTES[np.frombuffer(raw, np.uint8)], np.uint8(32)), ends - ends[0]
    inside = (data != 32) & (data != 10)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][np.diff(ends) > 0]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    letters = np.append(0, np.cumsum(inside))
    bounds = np.append(letters[starts], letters[-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[inside]))
    text = np.searchsorted(ends, starts, side="right") - 1
    return words, text, np.cumsum(data == 10)[starts] + text


def code(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 on for the distinct values, and where each of them occurs first."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    first = np.zeros(codes.max() + 1 if len(codes) else 0, np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


@dataclass
class Phrases:
    """The phrases of one length in some texts that may be frequent, by where their parts have become so."""

    at: np.ndarray      # the first word of each occurrence
    codes: np.ndarray   # the number of its phrase
    first: np.ndarray   # for each phrase, the place of an occurrence in ``at``
    hashes: np.ndarray  # for each occurrence
    start: np.ndarray   # the scan from which on it counts


def grow_phrases(words: pa.Array, lang: np.ndarray, lang_names: list[str], piece: np.ndarray, since: np.ndarray) -> Iterator[Phrases]:
    """The phrases of one word, then of two, up to ``LONGEST``."""
    import xxhash

    digest = lambda names: np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in names], np.uint64)
    known, n = words.dictionary_encode(), len(words)
    indices = known.indices.to_numpy()
    codes, first = code(indices.astype(np.int64) * len(lang_names) + lang)
    word_hash = ((digest(known.dictionary.to_pylist())[indices[first]] ^ digest(lang_names)[lang[first]]) * MIX)[codes]
    now = Phrases(np.arange(n), codes, first, word_hash, np.zeros(n, np.uint8))
    yield now
    for length in range(2, LONGEST + 1):
        # Both parts one word shorter have to be frequent, and the piece may not end in between. A part whose slot
        # was taken earlier by another phrase is ready once it is counted itself.
        ready, codes_at = np.full(n + 1, NEVER, np.uint8), np.zeros(n, np.int64)
        ready[now.at] = np.maximum(since[slot_of(now.hashes, since)], now.start)
        codes_at[now.at] = now.codes
        start = np.maximum(ready[now.at], ready[now.at + 1])
        keep = start < NEVER
        keep[keep] = piece[now.at[keep]] == piece[np.minimum(now.at[keep] + length - 1, n - 1)]
        keep &= now.at + length <= n
        at, hashes = now.at[keep], now.hashes[keep]
        codes, first = code(codes_at[at] * n + codes_at[at + 1])
        now = Phrases(at, codes, first, (hashes ^ (hashes >> np.uint64(29))) * MIX + word_hash[at + length - 1], start[keep])
        yield now


def slot_of(hashes: np.ndarray, since: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - len(since).bit_length())).astype(np.int64)


def map_texts(texts: DataFrame, since: np.ndarray, count: Callable, schema: str) -> DataFrame:
    """Runs ``count(since, words, lang, lang names, piece)`` on the words of bounded slices of ``lang`` and ``text``."""
    packed = texts.sparkSession.sparkContext.broadcast(zlib.compress(since, 1))  # mostly one value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.frombuffer(zlib.decompress(packed.value), np.uint8)
        for batch in batches:
            for some in slices(batch, 1, SLICE_BYTES):
                words, text, piece = words_of(some.column(1))
                if len(words):
                    langs = some.column(0).cast(pa.string()).dictionary_encode()
                    yield from count(table, words, langs.indices.to_numpy()[text], langs.dictionary.to_pylist(), piece)

    return texts.select("lang", "text").mapInArrow(run, schema)


def scan_shard(texts: DataFrame, since: np.ndarray, scan: int, shards: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the phrases due in this scan that occur ``least`` times in the shard: those of the longest ones, and others."""

    def count(since, *found) -> Iterator[pa.RecordBatch]:
        for length, p in enumerate(grow_phrases(*found, since), 1):
            n = np.bincount(p.codes[scan < p.start.astype(int) + shards], minlength=len(p.first))
            some = np.flatnonzero(n)
            keys = (p.hashes[p.first[some]] >> np.uint64(64 - KEY_BITS)).astype(np.int64)
            yield pa.record_batch([keys, np.full(len(some), length == LONGEST), n[some]], ["key", "longest", "n"])

    counts = map_texts(texts, since, count, "key bigint, longest boolean, n bigint").groupBy("key", "longest").agg(F.sum("n").alias("n"))
    slot = F.shiftright("key", KEY_BITS + 1 - len(since).bit_length())
    maps = counts.filter(F.col("n") >= least).groupBy("longest", F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    found = np.zeros((2, len(since) + (1 << 15)), bool)
    for longest, bucket, bits in maps.collect():
        # Bucket b holds the numbers from (b - 1) * 2 ** 15 + 1 on, bucket 0 the number 0 alone.
        on = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        found[int(longest), on + ((bucket - 1 << 15) + 1 if bucket else 0)] = True
    return found[1, :len(since)], found[0, :len(since)]


def count_by_words(texts: DataFrame, since: np.ndarray) -> DataFrame:
    """Exact counts of the phrases in ``since``; the row without words has the number of all words of a language."""

    def count(since, words, lang, lang_names, piece) -> Iterator[pa.RecordBatch]:
        names = ["lang", "n_words", "phrase", "n"]
        total = np.bincount(lang, minlength=len(lang_names))
        yield pa.record_batch([pa.array(lang_names), np.zeros(len(total), np.int32), pa.array([""] * len(total)), total], names)
        for length, p in enumerate(grow_phrases(words, lang, lang_names, piece, since), 1):
            some = np.flatnonzero(since[slot_of(p.hashes[p.first], since)] < NEVER)
            places = p.at[p.first[some]]
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(places + i)) for i in range(length)], " ")
            spoken = pa.array(lang_names).take(pa.array(lang[places]))
            yield pa.record_batch([spoken, np.full(len(some), length, np.int32), phrase, np.bincount(p.codes, minlength=len(p.first))[some]], names)

    fewer = texts.coalesce(max(1, texts.rdd.getNumPartitions() // JOINED_TASKS))
    counted = map_texts(fewer, since, count, "lang string, n_words int, phrase string, n bigint")
    return counted.groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, least: int = 30, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Exact counts of the phrases of up to four words that occur ``least`` times in a language.

    ``texts`` has ``lang``, not null, and ``text``. Returns ``lang``, ``n_words``,
    ``phrase`` and ``n``; the row with no words counts all words of a language.
    ``slots`` is a power of two.
    """
    kept = scratch(texts.sparkSession, "collocations")
    sharded = texts.withColumn("shard", F.pmod(F.monotonically_increasing_id(), F.lit(shards)))
    sharded.write.partitionBy("shard").parquet(kept.path("texts"))
    stored = texts.sparkSession.read.schema("lang string, text string, shard int").parquet(kept.path("texts"))
    since = np.full(slots, NEVER, np.uint8)
    scan = last = 0
    while scan < last + shards:
        longest, others = scan_shard(stored.filter(F.col("shard") == scan % shards), since, scan, shards, -(-least // shards))
        scan += 1
        if (others & (since == NEVER)).any():
            last = scan
        since[(longest | others) & (since == NEVER)] = scan
    return cut_lineage(count_by_words(stored, since).filter((F.col("n_words") == 0) | (F.col("n") >= least)))


def part(phrase: Column, first: int | Column, length: int | Column) -> Column:
    """Some words of a phrase, the first one being 1."""
    return F.array_join(F.slice(F.split(phrase, " ", -1), first, length), " ")


def top_rows(df: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first ``most`` rows of each group with their ``rank``; parts of a group are ranked first."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for keys in ([group, "_salt"], [group]):
        salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= most)
    return salted.drop("_salt")


def find_collocations(texts: DataFrame, least: int = 30, most: int = 2000, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The phrases of two to four words that hold together best, up to ``most`` per language.

    ``texts`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Letters A
    to Z are lower-cased; phrases don't cross punctuation or line ends. With a for
    the occurrences of a phrase, and l and r for those of its two parts where it
    is cut, the score is floor(2,000,000 a / (l + r)) for the cut with the lowest
    one. A phrase is left out if a longer one that holds it occurs at least 80% as
    often. ``n`` counts all words of the language. Repeated rows count as often as
    they come; an empty table gives no rows.
    """
    counts = count_phrases(texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), least, shards, slots)
    sizes, phrases = counts.filter(F.col("n_words") == 0).select("lang", "n"), counts.filter(F.col("n_words") > 0)
    found = phrases.filter(F.col("n_words") > 1).withColumnRenamed("n", "a")
    # Both parts of a frequent phrase are frequent too, so all of them are there.
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).withColumns({
        "left": part(F.col("phrase"), 1, F.col("k")), "right": part(F.col("phrase"), F.col("k") + 1, F.col("n_words") - F.col("k"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(2000000BD * cast(a as decimal(19, 0))) div cast(l + r as decimal(20, 0))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = [(n, i, m) for n in range(3, LONGEST + 1) for m in range(2, n) for i in range(1, n - m + 2)]
    inside = F.array_compact(F.array(*[F.when(F.col("n_words") == n, part(F.col("phrase"), i, m)) for n, i, m in inner]))
    longer = found.select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer")).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * 80))
    ranked = top_rows(alone.select("lang", "phrase", "a", "cut.*"), "lang", [F.desc("score"), F.desc("a"), F.col("phrase")], most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
