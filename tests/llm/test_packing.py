"""Packing: ids equal the tokenizer's own, places fit without gaps, and few sequences are used."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from loupe.llm import packing, queries


@pytest.fixture(scope="module")
def vocabulary() -> tuple[str, str]:
    base = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    return f"{base}.json", f"{base}.tiktoken"


def test_chunks_give_the_ids_of_whole_texts(vocabulary):
    tokenizer = packing.load_tokenizer(*vocabulary)
    rng = random.Random(1)
    letters = " \n\t 　ab'ls.é9\x1c\x85<"
    texts = [None, "", " ", "a  ", "  a b", "<|endoftext|> a <|endoftext|>", " " * 50_000 + "b", "a" * 3000 + " é" * 300]
    texts += ["".join(rng.choices(letters, k=rng.randrange(12))) for _ in range(5000)]
    for part in (pa.array(texts), pa.array(texts).slice(3)):
        ids, bounds = packing.encoder(tokenizer)(part)
        for i, text in enumerate(part.to_pylist()):
            assert ids[bounds[i]:bounds[i + 1]].tolist() == tokenizer.whole.encode(text or "", add_special_tokens=False).ids


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """By trying every place for every piece."""
    def fits(rest: list[int], bins: list[int]) -> bool:
        if not rest:
            return True
        tried = set()
        for i, room in enumerate(bins):
            if room >= rest[0] and room not in tried:
                tried.add(room)
                if fits(rest[1:], bins[:i] + [room - rest[0]] + bins[i + 1:]):
                    return True
        return False

    n = -(-sum(lengths) // capacity)
    while not fits(sorted(lengths, reverse=True), [capacity] * n):
        n += 1
    return n


def test_plan_uses_nearly_as_few_bins_as_possible():
    rng = random.Random(2)
    for _ in range(60):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(0, 9))]
        counts = {x: lengths.count(x) for x in lengths}
        plan, places = packing.plan_bins(counts, 20), {}
        for length, n in counts.items():
            rows = plan[plan.length == length].sort_values("first")
            for number in range(n):
                row = rows[rows["first"] <= number].iloc[-1]
                step, beside = divmod(number - row["first"], row.per_bin)
                places.setdefault(row.bin + step, []).append((row.offset + beside * length, length))
        for found in places.values():
            ends = np.cumsum([0] + [length for _, length in sorted(found)])
            assert [at for at, _ in sorted(found)] == ends[:-1].tolist() and ends[-1] <= 20
        assert len(places) <= fewest_bins(lengths, 20) + 1


def test_every_document_is_packed_whole(spark, odd, vocabulary):
    import pyarrow.parquet as pq

    tokenizer = packing.load_tokenizer(*vocabulary).whole
    rows = queries.pack_documents(spark, odd).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    docs = pq.read_table(f"{odd}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    assert len(docs) == len(by_doc)
    for d in docs:
        ids = np.array(tokenizer.encode(d["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        pieces = sorted(by_doc[d["doc_id"]], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in pieces] + [len(ids)] == np.cumsum([0] + [r.length for r in pieces]).tolist()
        assert all(r.length == 1024 for r in pieces[1:])
        assert [r.ids_crc32 for r in pieces] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in pieces]
    for found in by_sequence.values():
        found.sort(key=lambda r: r.offset)
        ends = np.cumsum([0] + [r.length for r in found])
        assert [r.offset for r in found] == ends[:-1].tolist() and ends[-1] <= 1024
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 1024 + 1


def test_odd_tables(spark, vocabulary):
    empty = spark.createDataFrame([], "text string, length string")
    cut = packing.cut_documents(empty, *vocabulary, end_id=2)
    assert cut.columns == ["text", "piece", "start", "length", "ids"]
    assert packing.pack_pieces(cut.select("length", "piece"), ["piece"]).count() == 0
    # Equal rows, a hot length and a column named like an added one.
    same = spark.createDataFrame([(1, 700, 9)] * 40 + [(2, 324, 9)] * 40, "id int, length bigint, offset int")
    rows = packing.pack_pieces(same, ["id"]).collect()
    assert len(rows) == 80 and len({r.sequence_id for r in rows}) == 40 and len({(r.sequence_id, r.offset) for r in rows}) == 80
