"""Merkle manifests against trees that are built node by node, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from salesframe.llm import manifest

DOCS = "doc_id bigint, lang string, text string, root string, n bigint"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in fields))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of some nodes, and what stands left and right of each one's branch."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        get = lambda i: nodes[i] if i < len(nodes) else ""
        for i, a in enumerate(at):
            proofs[i].append((get(a - 1), "") if a % 2 else ("", get(a + 1)))
        nodes, at = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [a // 2 for a in at]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    first = lambda x: (x is not None, x)
    groups = {}
    for doc_id, lang, text, *_ in rows:
        groups.setdefault(lang, []).append((first(doc_id), leaf(doc_id, text)))
    groups = {k: sorted(groups[k]) for k in sorted(groups, key=first)}
    subtrees = [tree([x for _, x in g]) for g in groups.values()]
    root, above = tree([x for x, _ in subtrees])
    return sorted(
        ((doc_id, x, subroot, root, proof + top) for g, (subroot, proofs), top in zip(groups.values(), subtrees, above)
         for ((_, doc_id), x), proof in zip(g, proofs)),
        key=repr,
    )


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    ids = [0, 1, 62, 63, 64, 65, 127, 128, 5000, -1, -64, -65, (1 << 62) + 7, None, None, 63, 63, 64]
    rows = [(x, "a", f"t{i}", None, i) for i, x in enumerate(ids)]
    rows += [rows[0], (1, None, None, "x", None), (2, "", "", "x", 1), (3, "é", "ü" * 40_000, "x", 1), (4, "é", "y", "x", 1), (9, "é", "z", "x", 1)]
    found = manifest.seal_rows(spark.createDataFrame(rows, DOCS), manifest.leaf_digest("doc_id", "text"), note=F.col("text")).collect()
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found]
    assert sorted(got, key=repr) == expected(rows)
    assert all(leaf(r["doc_id"], r["note"]) == r["leaf"] for r in found)


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = [(i, "ab"[i % 2], f"t{i}", None, i) for i in range(9)]
    docs = spark.createDataFrame(rows, DOCS)
    changed = F.when(F.col("doc_id") % 4 == 0, manifest.leaf_digest("doc_id", F.lit("other"))).otherwise(manifest.leaf_digest("doc_id", "text"))
    sealed = manifest.seal_rows(docs, manifest.leaf_digest("doc_id", "text"), note=changed)
    assert {r["doc_id"] for r in sealed.where(manifest.fold("note") == F.col("root")).collect()} == {1, 2, 3, 5, 6, 7}
    assert sealed.where(manifest.fold("leaf") != F.col("root")).count() == 0
    assert manifest.seal_rows(docs.limit(0), manifest.leaf_digest("doc_id")).count() == 0
