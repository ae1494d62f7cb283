"""Packing of tokenized documents into sequences of fixed capacity by minimum bin slack.

Only the lengths of the pieces decide how they fit together, and there are at
most as many lengths as the capacity. So the counts per length, a table of that
bounded size, are packed first: each bin starts with the longest piece left, and
a subset-sum over bitsets finds the fullest combination with the other lengths
that are left. The combination is used as often as the counts allow. Every piece
then finds its place from its number among the pieces of its length, which is
counted in parts, so that no task gathers all pieces of a frequent length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loupe.llm.batches import add_from_text
from loupe.session import cut_lineage

PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
# First UTF-8 bytes of characters that surely are visible; 0xC2 and 0xE1 to 0xE3 also begin white space.
STARTS_WORD = np.array([b > 32 and b not in (0x7F, 0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
# How the byte-level vocabulary splits text into words.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes up to which a chunk is encoded from the ranks.
SHORT_CHUNK = 256


class Tokenizer:
    """A byte-level vocabulary with its whole tokenizer and the same vocabulary as ranks.

    Ranks encode short chunks several times faster. Long ones and those with
    special tokens go through the whole tokenizer, which has no trouble with
    endless white space.
    """

    def __init__(self, path: str, ranks_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        import tokenizers

        self.whole = tokenizers.Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, chunks: pa.Array) -> list[list[int]]:
        """The ids of each chunk, as the whole tokenizer gives them without begin and end tokens."""
        table = list(map(self.ranks.encode_ordinary, pc.if_else(hard := self.is_hard(chunks), "", chunks).to_pylist()))
        for i in np.flatnonzero(hard.to_numpy(zero_copy_only=False)):
            table[i] = self.whole.encode(chunks[i].as_py(), add_special_tokens=False).ids
        return table

    def is_hard(self, chunks: pa.Array) -> pa.Array:
        hard = pc.greater(pc.binary_length(chunks), SHORT_CHUNK)
        for token in self.special:
            hard = pc.or_(hard, pc.match_substring(chunks, token))
        return hard


@lru_cache(maxsize=1)
def load_tokenizer(path: str, ranks_path: str) -> Tokenizer:
    return Tokenizer(path, ranks_path)


def cut_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Chunks of the texts and the number of the first chunk of each text, and of the end.

    A byte-level tokenizer starts a new word at a space that a visible character
    follows, so chunks that start there can be encoded one by one. Where the next
    character might be white space beyond ASCII the text isn't cut.
    """
    texts = texts.cast(pa.string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    raw = (texts.buffers()[2] or pa.py_buffer(b"")).slice(ends[0], ends[-1] - ends[0])
    data, ends = np.frombuffer(raw, np.uint8), ends - ends[0]
    spaces = np.flatnonzero(data[:-1] == 32)
    filled = ends[:-1][np.diff(ends) > 0]
    cut = np.zeros(len(data), bool)
    cut[spaces[STARTS_WORD[data[spaces + 1]]]] = True
    cut[filled[1:] - 1] = False  # what follows is another text
    cut[filled] = True
    starts = np.flatnonzero(cut)
    chunks = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32)), raw)
    return chunks, np.searchsorted(starts, ends)


def encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to all their ids in a row and the bounds of each text's ids."""

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        chunks, firsts = cut_at_spaces(texts)
        used = chunks.dictionary_encode()
        table = tokenizer.encode(used.dictionary)
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        flat = pa.array(np.fromiter(chain.from_iterable(table), np.uint32, sizes.sum()))
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes))), flat)
        ends = np.append(0, np.cumsum(sizes[used.indices.to_numpy()]))
        return lists.take(used.indices).flatten().to_numpy(), ends[firsts]

    return encode


def cut_documents(
    docs: DataFrame, tokenizer_path: str, ranks_path: str, end_id: int, capacity: int = 1024, text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per piece of each document: ``piece``, ``start``, ``length`` and ``ids``, 4 bytes each, lowest first.

    A document is the ids of its text followed by ``end_id``; a null text counts
    as empty. Documents longer than ``capacity`` are cut so that only the first
    piece may be shorter. Both files hold the same vocabulary and have to exist on
    the executors. The columns in ``keep`` (by default all) are carried
    over unless they have the name of an added one.
    """
    added = ["piece", "start", "length", "ids"]

    def make():
        encode = encoder(load_tokenizer(tokenizer_path, ranks_path))

        def cut(texts: pa.Array) -> list:
            ids, bounds = encode(texts)
            ids = np.insert(ids, bounds[1:], np.uint32(end_id)).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            n_pieces = -(-sizes // capacity)
            ends = np.concatenate([[0], np.cumsum(n_pieces)])
            piece = np.arange(ends[-1]) - np.repeat(ends[:-1], n_pieces)
            first = np.repeat((sizes - 1) % capacity + 1, n_pieces)
            start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
            length = np.where(piece == 0, first, capacity)
            # Pieces follow each other without gaps, so their lengths alone give the bounds in all the ids.
            stops = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
            raw = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(stops), pa.py_buffer(ids.tobytes())])
            rows = pa.StructArray.from_arrays([pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), raw], added)
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)]

        return cut

    kept = [c for c in (docs.columns if keep is None else keep) if c not in added]
    kind = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    cut = add_from_text(docs, make, {"_pieces": (kind, PIECES)}, text_col, kept, slice_bytes=16 << 20)
    return cut.select(*[F.col(f"`{c}`") for c in kept], F.inline("_pieces"))


def fullest_bin(left: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length make the fullest bin that holds the longest piece left.

    Bit t of a bitset tells whether the lengths tried so far can add up to t.
    Longer pieces come first, so that short ones stay for the bins to come.
    """
    seed = max(left)
    reach, steps = 1 << seed, []
    inside = (1 << capacity + 1) - 1
    for length in sorted(left, reverse=True):
        more, copies = min(left[length] - (length == seed), (capacity - seed) // length), 1
        while more > 0 and not reach >> capacity & 1:
            copies = min(copies, more)
            steps.append((length, copies, reach))
            reach |= reach << length * copies & inside
            more, copies = more - copies, 2 * copies
    total, used = reach.bit_length() - 1, {seed: 1}
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            total -= length * copies
            used[length] = used.get(length, 0) + copies
    return used


def plan_bins(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where the pieces of each length go, by their number within it from ``first`` on.

    ``per_bin`` of them stand side by side from ``offset`` on in each of the
    bins that start with number ``bin``.
    """
    left, taken = {k: n for k, n in counts.items() if n}, dict.fromkeys(counts, 0)
    rows, n_bins = [], 0
    while left:
        used, offset = fullest_bin(left, capacity), 0
        times = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            rows.append((length, taken[length], n, n_bins, offset))
            offset += length * n
            taken[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        n_bins += times
    return pd.DataFrame(rows, columns=["length", "first", "per_bin", "bin", "offset"], dtype="int64")


def pack_pieces(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    The pieces of a sequence follow each other without gaps from 0 on. ``order``
    names columns that tell the pieces apart; rows that are equal in them are
    packed as well, in any order. All other columns are carried over.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_lineage(pieces.drop("sequence_id", "offset").withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts))))
    counts = cut_lineage(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    plan = plan_bins({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}, capacity).sort_values(["length", "first"])
    # A length and a number in one key: numbers stay far below 2 ** 50.
    keys, table = (plan["length"].to_numpy() << 50) + plan["first"].to_numpy(), plan.to_numpy()

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = table[np.searchsorted(keys, (length.to_numpy() << 50) + number.to_numpy(), side="right") - 1]
        bins, beside = np.divmod(number.to_numpy() - at[:, 1], at[:, 2])
        return pd.DataFrame({"sequence_id": at[:, 3] + bins, "offset": at[:, 4] + beside * at[:, 0]})

    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    number = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order)) - 1
    numbered = pieces.withColumn("_number", number).join(counts.select("length", "_part", before.alias("_before")), ["length", "_part"])
    placed = numbered.withColumn("_at", place("length", F.col("_number") + F.col("_before")))
    return placed.select(*[F.col(f"`{c}`") for c in pieces.columns if c != "_part"], "_at.*")
