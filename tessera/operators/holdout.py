"""Held-out error of low-rank imputation: hide known cells, impute them and measure how far off they are.

Rows are numbered, and the cell of row i and variable j is hidden in fold
``(i + j) mod folds``, so every known cell is hidden exactly once.  One
aggregate by row number modulo ``folds`` and missing pattern serves all folds:
hiding a cell only takes it away from what the fit may use.  Each fold and rank
is fitted in a task of its own from that summary, whose size is bounded by
``folds * 2 ** p`` whatever the number of rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import pca
from tessera.session import checkpoint_dir

FOLDS = 20
MAX_ROUNDS = 1000
TOLERANCE = 1e-6


def numbered(rows: DataFrame, order: str, out: str) -> DataFrame:
    """Add ``out``, the position from 0 by ``order`` over all rows, without gathering them in one task."""
    checkpoint_dir(rows.sparkSession)
    place = F.monotonically_increasing_id()  # partition in the upper bits, position within it in the lower 33
    placed = rows.repartitionByRange(order).sortWithinPartitions(order).withColumn("_place", place).checkpoint()
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    offsets = placed.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        out, F.col("_offset") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_place", "_offset")


def shrunk_projection(corr: np.ndarray, rank: int, n: int) -> np.ndarray:
    """Projection onto the top ``rank`` eigenvectors, each shrunk by the noise that the others show."""
    p = len(corr)
    w, v = np.linalg.eigh(corr)
    w, v = w[::-1], v[:, ::-1]
    noise = min(w[rank], n * w[rank:].sum() / ((n - 1 - rank) * (p - rank)))
    return (v[:, :rank] * (w[:rank] - noise) / w[:rank]) @ v[:, :rank].T


def fold_error(st: pca.PatternStats, hidden: np.ndarray, rank: int) -> float:
    """Sum of squared errors of the ``hidden`` cells, in units of each variable's observed deviation.

    Every unknown cell is an affine function (``A``, ``a``) of its row's known
    cells.  It starts at the variable's mean and moves to the shrunk low-rank
    fit of the completed matrix, round by round, until the known cells are
    fitted equally well twice.
    """
    present, n, eye = ~st.masks, st.n[:, None], np.eye(st.masks.shape[1])
    squares = np.diagonal(st.scatter, axis1=1, axis2=2)
    count = (n * present).sum(0)
    centre = (n * st.mean).sum(0) / count
    variance = ((squares + n * (st.mean - centre) ** 2) * present).sum(0) / (count - 1)

    known = present & ~hidden
    seen = pca.PatternStats(~known, st.patterns, st.n, st.mean * known, st.scatter * (known[:, :, None] & known[:, None, :]))
    if not (n * known).sum(0).all():
        raise pca.DegenerateColumnError("a variable has no known cell left in a fold")
    A, a = eye * known[:, None, :], ~known * ((n * seen.mean).sum(0) / (n * known).sum(0))
    last = np.inf
    for _ in range(MAX_ROUNDS if rank else 0):
        m, cov, centres = pca._completed_moments(seen, A, a)
        sd = np.sqrt(np.diag(cov))
        pca._check_spread(sd)
        K = sd[:, None] * shrunk_projection(cov / np.outer(sd, sd), rank, int(st.n.sum())) / sd
        off, shift = (eye - K) @ A, (centres - m) @ (eye - K).T
        rss = float(((((off @ seen.scatter) * off).sum(-1) + n * shift ** 2) * known / sd ** 2).sum())
        A, a = np.where(known[:, :, None], A, A - off), np.where(known, a, a @ K.T + (eye - K) @ m)
        if abs(last - rss) < TOLERANCE * last < np.inf:
            break
        last = rss
    off = A - eye
    shift = np.einsum("gjk,gk->gj", off, st.mean) + a
    return float(((((off @ st.scatter) * off).sum(-1) + n * shift ** 2) * hidden / variance).sum())


def holdout_errors(matrix: DataFrame, variables, order: str, ranks=range(6), folds: int = FOLDS) -> DataFrame:
    """``rank``, ``hidden_cells``, ``rmse`` and ``best`` (least error, the smaller rank on ties).

    Ranks that the matrix cannot support (above its rows less two, or not
    below its variables) have no row.
    """
    variables = list(variables)
    p = len(variables)
    rows = numbered(matrix, order, "_number").withColumn("_residue", F.col("_number") % folds)
    summary = pca.pattern_summary(rows, variables, keys=["_residue"])
    summary = summary.withColumn("pattern", F.col("_residue") * (1 << p) + F.col("pattern"))
    fits = summary.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).withColumn(
        "rank", F.explode(F.array(*[F.lit(k) for k in ranks if k < p])))
    # the summary is small but each fit takes a while, so the tasks must not be merged for their size
    fits = fits.repartition(folds * len(ranks), "fold", "rank")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fold, rank = int(pdf["fold"].iloc[0]), int(pdf["rank"].iloc[0])
        st = pca.pattern_stats(pdf, p)
        hidden = (((st.patterns >> p)[:, None] + np.arange(p)) % folds == fold) & ~st.masks
        some = [] if rank > st.n.sum() - 2 else [(rank, int((st.n[:, None] * hidden).sum()), fold_error(st, hidden, rank))]
        return pd.DataFrame(some, columns=["rank", "cells", "squares"])

    errors = fits.groupBy("fold", "rank").applyInPandas(run, "rank int, cells long, squares double")
    total = errors.groupBy("rank").agg(F.sum("cells").alias("hidden_cells"), F.sqrt(F.sum("squares") / F.sum("cells")).alias("rmse"))
    return total.withColumn("best", F.row_number().over(Window.orderBy("rmse", "rank")) == 1)  # one row per rank
