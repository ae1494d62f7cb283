"""Token counts that look most words up instead of merging them.

Some vocabulary strings encode alone as exactly one token. Which ones is proved
against the model before any text is read. A word found among them counts one;
only the others go through the model's merges, each distinct one once per slice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loupe.llm.batches import add_from_text
from loupe.llm.pieces import MARK, load_model, marked_words, splits_at_markers, word_ids


@lru_cache(maxsize=2)
def whole_tokens(model_path: str) -> pa.Array:
    """The marked words, without their first marker, that the model encodes as one token of their own."""
    model = load_model(model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    words = pa.array([p[1:].replace(MARK, " ") for p in pieces if p.startswith(MARK)])
    return words.filter(pa.array([len(ids) == 1 for ids in word_ids(model, words)]))


def counter(model_path: str) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to their numbers of tokens."""
    model = load_model(model_path)
    if not splits_at_markers(model):
        return lambda texts: np.array([len(ids) for ids in model.encode(texts.fill_null("").to_pylist(), num_threads=1)])
    whole = whole_tokens(model_path)

    def count(texts: pa.Array) -> np.ndarray:
        words = marked_words(texts)
        flat = words.flatten()
        tokens = np.ones(len(flat), np.int64)
        merge = pc.invert(pc.is_in(flat, whole))
        rest = flat.filter(merge).dictionary_encode()
        lengths = np.array([len(ids) for ids in word_ids(model, rest.dictionary)], np.int64)
        tokens[merge.to_numpy(zero_copy_only=False)] = lengths[rest.indices.to_numpy()]
        ends = np.cumsum(words.value_lengths())
        return np.diff(np.concatenate([[0], np.cumsum(tokens)])[np.concatenate([[0], ends])])

    return count


def count_tokens(
    docs: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None, limit: int = 4096,
) -> DataFrame:
    """Adds ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens); a null text has none.

    No begin, end or other special tokens are counted. ``model_path`` has to
    exist on the executors. Columns of the added names are replaced.
    """

    def make():
        count = counter(model_path)
        return lambda texts: [count(texts)]

    counted = add_from_text(docs, make, {"n_tokens": ("bigint", pa.int64())}, text_col, keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
