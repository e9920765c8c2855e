"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of a tree and the steps from each leaf to it."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    parents = [digest(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
    top, above = plain_tree(parents)
    return top, [[("".join(leaves[k // 2 * 2:k]), "".join(leaves[k + 1:k // 2 * 2 + 2])), *above[k // 2]] for k in range(len(leaves))]


def plain_manifest(rows):
    """``(tree, id, digest) -> (subroot, root, proof)`` of made-up leaves."""
    trees = {}
    for tree, own, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        trees.setdefault(tree, []).append((tree, own, leaf))
    built = [plain_tree([leaf for *_, leaf in own]) for own in trees.values()]
    root, above = plain_tree([top for top, _ in built])
    return sorted((str(row), top, root, steps + more) for own, (top, paths), more in zip(trees.values(), built, above) for row, steps in zip(own, paths))


@pytest.mark.parametrize("height", [1, 2, 10])
def test_every_leaf_has_its_proof(spark, monkeypatch, height):
    monkeypatch.setattr(manifest, "HEIGHT", height)
    rows = [("en", k, digest(str(k))) for k in range(37)] + [(None, k, digest("n", str(k))) for k in range(4)]
    rows += [("é", 1, digest("a")), ("z", 5, digest("b")), ("z", 5, digest("b")), ("z", None, digest("c")), ("", 9, digest("d"))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "tree string, id long, digest string, root_of string").repartition(5)
    got = manifest.manifest(table).withColumn("folded", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert sorted((str((r.tree, r.id, r.digest)), r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root and r.root_of == "x" for r in got)


def test_a_changed_leaf_leads_elsewhere(spark):
    table = spark.createDataFrame([("a", k, digest(str(k))) for k in range(5)], "tree string, id long, digest string")
    rows = manifest.manifest(table).withColumn("folded", manifest.folded(F.lit(digest("changed")), F.col("proof"))).collect()
    assert len(rows) == 5 and all(r.folded != r.root for r in rows)
    one = manifest.manifest(table.where("id = 0")).first()
    assert one.subroot == one.root == digest("0") and one.proof == []


def test_no_leaves(spark):
    assert manifest.manifest(spark.createDataFrame([], "tree string, id long, digest string")).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é")], "a long, b string, c string").select(
        manifest.row_digest([F.col("a"), F.col("b"), F.col("c")]).alias("own"), manifest.proof_digest(F.expr("array(struct('a' AS before, 'b' AS after))")).alias("proof")).first()
    assert row.own == digest("2:12-2:é") and row.proof == digest("ab")
