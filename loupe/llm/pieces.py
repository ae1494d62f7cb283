"""SentencePiece encoding and decoding with a table of distinct chunks.

In many piece vocabularies no piece holds a whitespace marker after another
character. Merges then never cross the start of a marked word, so a text may be
cut there. Each distinct word of a slice of texts is segmented once, and the ids
of a text are those of its words joined back by position. A model without this
property encodes whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loupe.llm.batches import add_from_text

MARK = "▁"
FIRST_SPACE = re.compile("(?<! ) ")
IDS = pa.list_(pa.int32())


@lru_cache(maxsize=2)
def load_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def splits_at_markers(model) -> bool:
    """Whether no piece crosses the start of a marked word and the model keeps white space as it is."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces) and model.normalize(" a  b ") == "▁▁a▁▁b▁"


def marked_words(texts: pa.Array) -> pa.ListArray:
    """Cuts texts before each marked word, whose first marker is left out.

    Further spaces in front of a word stay with it, so the word ``x`` of
    ``"w  x"`` comes as ``" x"``. A lone marker comes as an empty word, an
    empty text has no words.
    """
    texts = texts.fill_null("")
    words = pc.split_pattern(texts, " ")
    odd = pc.equal(texts, "")
    for test, part in ((pc.match_substring, "  "), (pc.match_substring, MARK), (pc.starts_with, " "), (pc.ends_with, " ")):
        odd = pc.or_(odd, test(texts, part))
    where = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    if not len(where):
        return words
    others = [FIRST_SPACE.split(" " + t.replace(MARK, " "))[1:] if t else [] for t in texts.take(pa.array(where)).to_pylist()]
    order = np.arange(len(texts))
    order[where] = len(texts) + np.arange(len(where))
    return pa.concat_arrays([words, pa.array(others, words.type)]).take(pa.array(order))


def word_ids(model, words: pa.Array) -> list[list[int]]:
    """The ids of each marked word; the model itself puts the first marker back."""
    marker = [model.piece_to_id(MARK)]
    return [ids or marker for ids in model.encode(words.to_numpy(zero_copy_only=False).tolist(), num_threads=1)]


def encoder(model) -> Callable[[pa.Array], pa.ListArray]:
    """A function from texts to their ids, equal to ``model.encode``."""
    if not splits_at_markers(model):
        return lambda texts: pa.array(model.encode(texts.fill_null("").to_pylist(), num_threads=1), IDS)

    def encode(texts: pa.Array) -> pa.ListArray:
        words = marked_words(texts)
        used = words.flatten().dictionary_encode()
        table = word_ids(model, used.dictionary)
        ends = np.cumsum([0, *map(len, table)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(table), np.int32, ends[-1])))
        joined = ids.take(used.indices)
        starts = np.concatenate([[0], np.cumsum(joined.value_lengths())])
        per_text = np.concatenate([[0], np.cumsum(words.value_lengths())])
        return pa.ListArray.from_arrays(pa.array(starts[per_text], pa.int32()), joined.flatten())

    return encode


def encode_and_decode(
    docs: DataFrame, model_path: str, text_col: str = "text", keep: list[str] | None = None, end_id: bool = True,
) -> DataFrame:
    """Adds ``ids`` (array of int) and ``decoded``, the text that the ids give back.

    A null text counts as empty, which encodes to the end id alone. ``model_path``
    has to exist on the executors. Columns named ``ids`` or ``decoded`` are replaced.
    """

    def make():
        model = load_model(model_path)
        encode, end = encoder(model), [model.eos_id()] if end_id else []

        def both(texts: pa.Array) -> list:
            found = encode(texts)
            ends = found.offsets.to_numpy()[1:]
            ids = np.insert(found.values.to_numpy(), np.repeat(ends, len(end)), end * len(ends))
            ends = np.concatenate([[0], ends + len(end) * np.arange(1, len(ends) + 1)])
            decoded = [model.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), decoded]

        return both

    return add_from_text(docs, make, {"ids": ("array<int>", IDS), "decoded": ("string", pa.string())}, text_col, keep)
