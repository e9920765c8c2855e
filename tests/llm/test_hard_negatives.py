"""Hard negatives against a full comparison of all vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import hard_negatives

KIND = "vec_id long, embedding array<float>, label int, rank string"


def made_up_vectors():
    """Vectors around a few directions, with copies, ties, a zero vector and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(k, [float(x) for x in centres[k % 4] + 0.3 * rng.normal(size=6)], int(rng.integers(0, 3))) for k in range(240)]
    rows += [(300 + k, rows[10][1], k % 2) for k in range(60)] + [(400, [0.0] * 6, 1)]
    return rows + [(410, None, 1), (420, rows[0][1], None), (430, [1.0, None] * 3, 1), (440, [float("nan")] * 6, 0), (450, [1.0] * 7, 0), (None, rows[0][1], 0)]


def compared(rows, scale=256):
    """The same answer from the full matrix of scores."""
    known = sorted((i, np.floor(scale * np.array(v, np.float32).astype(float)).astype(int), y) for i, v, y in rows
                   if i is not None and y is not None and v and len(v) == 6 and None not in v and np.isfinite(v).all())
    out = []
    for i, v, y in known:
        if i % 10:
            continue
        scores = sorted((-int(v @ w), j, z) for j, w, z in known if j != i)
        for p, j, _ in [s for s in scores if s[2] == y][:5]:
            hard = [s for s in scores if s[2] != y and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out += [(i, j, n + 1, k, -p, -s) for n, (s, k, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("block, step, sample", [(4096, 256, 2000), (7, 5, 20)])
def test_equal_to_a_full_comparison(spark, monkeypatch, block, step, sample):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives, "SAMPLE", sample)
    monkeypatch.setattr(hard_negatives, "MEMBERS", step)
    rows = made_up_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], KIND).repartition(3)
    expected = compared(rows)
    assert len(expected) > 300
    assert sorted(map(tuple, hard_negatives.mine(table, "vec_id % 10 = 0").collect())) == expected


def test_walks_end_early():
    rng = np.random.default_rng(5)
    centres = 1000 * np.eye(8)
    vectors = (centres[np.arange(4000) % 8] + rng.normal(size=(4000, 8)) * 20).astype(int)
    anchors = hard_negatives.clustered(np.arange(16), np.zeros(16, int), vectors[:16])
    everyone, offered = np.arange(16), []

    class Counting(hard_negatives.Best):
        def add(self, queries, scores, vec_ids):
            offered.append(scores.size)
            super().add(queries, scores, vec_ids)

    best = Counting(everyone, 5, np.full(16, hard_negatives.LEAST + 1))
    wanted = hard_negatives.Wanted(everyone, np.full(16, hard_negatives.LEAST), np.full(16, hard_negatives.LEAST + 1))
    hard_negatives.walk(anchors, wanted, best, np.arange(4000), np.zeros(4000, int), vectors)
    assert sum(offered) < 0.3 * 16 * 4000


def test_no_anchors_or_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 0, "x"), (2, [1.0], 1, "x")], KIND)
    assert hard_negatives.mine(table, "vec_id = 5").count() == 0
    assert hard_negatives.mine(table, "vec_id = 1").count() == 0
    assert hard_negatives.mine(table.where("vec_id < 0"), "vec_id = 1").count() == 0
