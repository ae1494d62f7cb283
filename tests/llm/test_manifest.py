"""The manifest against a tree built row by row."""

from __future__ import annotations

import string
import zlib
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loupe.llm import manifest, queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(row: dict, text: str | None) -> str:
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def hash_up(nodes: list[tuple[str, list]], proofs: dict) -> tuple[str, list]:
    """One node from (digest, members) pairs; notes the siblings of every member on the way."""
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 8):
            run = nodes[at:at + 8]
            for i, (_, members) in enumerate(run):
                for m in members:
                    proofs.setdefault(m, []).append(("".join(h for h, _ in run[:i]), "".join(h for h, _ in run[i + 1:])))
            above.append((digest("".join(h for h, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0]


def expected(rows: list[dict]) -> dict:
    groups, proofs, tops = {}, {}, []
    for r in rows:
        groups.setdefault(r["lang"], []).append((r["doc_id"], leaf(r, r["text"])))
    subroots = {}
    for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode())):
        tops.append(hash_up([(h, [i]) for i, h in sorted(groups[lang])], proofs))
        subroots |= dict.fromkeys(tops[-1][1], tops[-1][0])
    root = hash_up(tops, proofs)[0]
    out = {}
    for r in rows:
        i, own = r["doc_id"], leaf(r, r["text"])
        node = leaf(r, r["text"] and r["text"].translate(LOWER)) if zlib.crc32(str(i).encode()) % 3 == 0 else own
        proof = proofs.get(i, [])
        for before, after in proof:
            node = digest(before + node + after)
        out[i] = (own, subroots[i], root, digest("".join(b + a for b, a in proof)), node, node == root)
    return out


def test_documents(spark, odd):
    got = {r[0]: tuple(r)[1:] for r in queries.verify_documents(spark, odd).collect()}
    assert got == expected(pq.read_table(f"{odd}/documents.parquet").to_pylist())


@pytest.mark.parametrize("n", [1, 8, 9, 65, 513, 700])
def test_exchange_between_many_small_blocks(spark, n):
    """Blocks of eight leaves; a full tree, ragged ones, and a single row under the null group."""
    rows = [{"id": 3 * i, "lang": None if i == 0 else "", "leaf": digest(str(i))} for i in range(n + 1)]
    proofs: dict = {}
    tops = [hash_up([(r["leaf"], [r["id"]]) for r in part], proofs) for part in (rows[:1], rows[1:])]
    root = hash_up(tops, proofs)[0]
    got = manifest.build_manifest(spark.createDataFrame(rows, "id long, lang string, leaf string"), "lang", "id", levels=1)
    got = got.withColumn("folded", manifest.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == n + 1
    for r in got:
        assert r.root == root == r.folded and r.subroot == tops[r.id > 0][0]
        assert [tuple(p) for p in r.proof] == proofs[r.id]


def test_empty_table_and_clashing_names(spark):
    empty = spark.createDataFrame([], "id long, lang string, leaf string, root int, tree int, position int, node int")
    found = manifest.build_manifest(empty, "lang", "id")
    assert found.columns == ["id", "lang", "leaf", "tree", "position", "node", "subroot", "root", "proof"] and found.count() == 0
