"""Collocations against counts of every phrase."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loupe.llm import collocations, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for n in range(1, 5):
                counts["und" if lang is None else lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        covered = {p[i:i + m] for p, n in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if 100 * n >= 80 * f[p[i:i + m]]}
        ranked = []
        for p in often.keys() - covered:
            score, _, left, right = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), left, right))
        total = sum(n for p, n in f.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_documents(spark, odd):
    rows = [(r["lang"], r["text"]) for r in pq.read_table(f"{odd}/documents.parquet", columns=["lang", "text"]).to_pylist()]
    got = queries.mine_phrases(spark, odd)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 30, 2000)


@pytest.mark.parametrize("slots", [64, 1 << 16])
def test_many_phrases_in_few_slots(spark, slots):
    """Made-up texts: phrases that become frequent late, shared slots, repeats, clashes of languages, odd characters."""
    rows = [("a", "Red fox jumps high. red FOX"), ("b", "red fox\tjumps high"), (None, "la la la la la"), ("a", None), ("a", ""), ("a", " .,\n")] * 4
    rows += [("b", f"x{i} yé z! z yé x{i}") for i in range(30)] + [("a", "late bird sings")] * 5 + [("a", "of the of the\vof the")]
    table = spark.createDataFrame(rows, "lang string, text string").coalesce(3)
    got = collocations.find_collocations(table, least=4, most=3, shards=3, slots=slots)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 3)


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
