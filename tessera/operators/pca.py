"""Low-rank imputation and principal component analysis of wide matrices.

Imputation
----------
Iterative PCA imputation starts from column means and repeats: standardise
the completed matrix, reconstruct it at rank ``ncp`` and overwrite only the
missing cells.  Starting from mean filling, every round keeps each row's
missing cells an affine function of its observed cells, and the function
depends only on the row's *missing pattern* (which cells are null).  So the
rounds can run on a per-pattern summary instead of the rows:

1. one Spark aggregate, grouped by pattern, gives the count, means and
   covariances of the observed cells (at most ``2 ** p`` groups, computed
   with map-side partial aggregation whatever the row count);
2. the rounds run on those summaries in NumPy, exactly, until the affine
   maps stop changing (the fixed point the row-wise rounds converge to).
   Rows known only in variables that nearly move together approach it very
   slowly, so late rounds are taken in strides of many at once;
3. one projection pass applies each pattern's map to its rows, with the
   small map table broadcast (its size is bounded by the pattern count).

The same summaries give the generalised cross-validation error used to pick
the rank, and the moments of the completed matrix.  A matrix with more than
``MAX_PATTERNS`` patterns is completed row by row instead (``row_imputation``).

PCA
---
The moments of the completed matrix come with its imputation.  The driver
eigen-decomposes their p-by-p correlation matrix.  Scores and
observation diagnostics are column expressions with the loadings as
literals, so they stay row-local; variable diagnostics are p-by-p tables.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import row_imputation
from tessera.operators.scan import ordered_scan
from tessera.session import stored

MAX_PATTERNS = 1 << 16
#: Rounds before later ones are taken in strides, and how far a stride may move a correlation.
PLAIN_ROUNDS, STRIDE = 3000, 0.1
#: Cells that still grow after so many strides have no limit; they end where a round changes them by no more than this.
MAX_STRIDES, GROWTH = 250, 1e-9


class TooManyPatternsError(ValueError):
    """The rows lack their values in more different ways than are summarised."""


class DegenerateColumnError(ValueError):
    """A variable has no observed values or no spread."""


# ---------------------------------------------------------------------------
# Pattern summaries


def pattern_summary(matrix: DataFrame, variables, keys=()) -> DataFrame:
    """Per (keys, missing pattern): row count, means and population covariances of the cells.

    Missing cells count as 0, so their means and covariances are 0.  Bit j
    of ``pattern`` is set when variable j is null.
    """
    variables = list(variables)
    bits = sum(F.when(F.col(v).isNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, v in enumerate(variables))
    u = {v: F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in variables}
    filled = matrix.select(*keys, bits.cast("int").alias("pattern"), *[u[v].alias(f"_u{j}") for j, v in enumerate(variables)])
    p = len(variables)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(f"_u{j}").alias(f"m{j}") for j in range(p)]
    aggs += [F.covar_pop(f"_u{j}", f"_u{k}").alias(f"c{j}_{k}") for j in range(p) for k in range(j, p)]
    return filled.groupBy(*keys, "pattern").agg(*aggs)


@dataclass
class PatternStats:
    masks: np.ndarray     # (G, p) True where missing
    patterns: np.ndarray  # (G,) pattern ids
    n: np.ndarray         # (G,) rows
    mean: np.ndarray      # (G, p) means of the zero-filled cells
    scatter: np.ndarray   # (G, p, p) sums of centred products (n * population covariance)


def pattern_stats(pdf: pd.DataFrame, p: int) -> PatternStats:
    """Arrays from the rows of :func:`pattern_summary` (one group's rows)."""
    pdf = pdf.sort_values("pattern")
    patterns = pdf["pattern"].to_numpy(dtype=np.int64)
    masks = ((patterns[:, None] >> np.arange(p)[None, :]) & 1).astype(bool)
    n = pdf["n"].to_numpy(dtype=np.float64)
    mean = np.stack([pdf[f"m{j}"].to_numpy(dtype=np.float64) for j in range(p)], axis=1)
    cov = np.zeros((len(pdf), p, p))
    for j in range(p):
        for k in range(j, p):
            c = np.nan_to_num(pdf[f"c{j}_{k}"].to_numpy(dtype=np.float64))
            cov[:, j, k] = c
            cov[:, k, j] = c
    return PatternStats(masks, patterns, n, mean, cov * n[:, None, None])


def collect_patterns(summary: DataFrame, p: int) -> PatternStats:
    """Bring one group's pattern summary to the driver (at most ``2 ** p`` rows, checked)."""
    pdf = summary.limit(MAX_PATTERNS + 1).toPandas()
    if len(pdf) > MAX_PATTERNS:
        raise TooManyPatternsError(f"more than {MAX_PATTERNS} missing patterns")
    return pattern_stats(pdf, p)


# ---------------------------------------------------------------------------
# Imputation on summaries


@dataclass
class ImputationModel:
    """Affine maps per missing pattern: a completed row is ``A u + a`` (u = zero-filled row)."""

    stats: PatternStats
    A: np.ndarray          # (G, p, p)
    a: np.ndarray          # (G, p)
    ncp: int
    rounds: int
    converged: bool
    last_change: float
    mean: np.ndarray       # column means of the completed matrix
    sd: np.ndarray         # column sample standard deviations of the completed matrix
    corr: np.ndarray       # correlation matrix of the completed matrix
    n_rows: int
    regularized: bool = False


class NotConvergedError(RuntimeError):
    """An iteration that must reach its fixed point ran out of rounds."""


def _completed_moments(st: PatternStats, A: np.ndarray, a: np.ndarray):
    """Mean and sample covariance of the completed matrix, from the maps (between + within)."""
    N = st.n.sum()
    xbar = np.einsum("gjk,gk->gj", A, st.mean) + a
    m = (st.n[:, None] * xbar).sum(0) / N
    within = (A @ st.scatter @ A.transpose(0, 2, 1)).sum(0)
    d = xbar - m
    between = np.einsum("g,gj,gm->jm", st.n, d, d)
    cov = (within + between) / (N - 1)
    return m, cov, xbar


def _projection(corr: np.ndarray, ncp: int, regularized: bool) -> np.ndarray:
    """Projection onto the top ``ncp`` eigenvectors of a correlation matrix.

    The regularised form shrinks each direction by the share of its
    eigenvalue that is noise, taken as the mean of the eigenvalues left out.
    """
    w, V = np.linalg.eigh(corr)
    w, V = w[::-1], V[:, ::-1]
    top = V[:, :ncp]
    if not regularized or ncp == len(w):
        return top @ top.T
    return (top * np.maximum(w[:ncp] - w[ncp:].mean(), 0.0) / w[:ncp]) @ top.T


def _check_spread(sd: np.ndarray, names=None) -> None:
    bad = np.where(~(sd > 1e-12 * np.maximum(1.0, np.abs(sd).max(initial=0.0))) | ~np.isfinite(sd))[0]
    if len(bad):
        label = ", ".join(str(names[j]) if names else str(j) for j in bad)
        raise DegenerateColumnError(f"variables without spread: {label}")


class Strides:
    """The path of the rounds in long strides, for matrices that need too many of them.

    A stride over ``t`` rounds is one implicit Euler step: missing cells end
    at ``x' = x + t * (fit(x') - x')``.  It follows the same path to the same
    fixed point, however slow the rounds are.  Given the moments of the
    completed matrix at its end, a stride is a small linear system per
    pattern, so only moments that agree with their own outcome are searched.
    ``maps`` hold, per pattern, ``A`` and the completed mean row.
    """

    def __init__(self, st: PatternStats, A: np.ndarray, a: np.ndarray, ncp: int, regularized: bool):
        self.st, self.ncp, self.regularized = st, ncp, regularized
        self.maps = np.dstack([A, np.einsum("gjk,gk->gj", A, st.mean) + a])
        self.missing, self.upper = st.masks[:, :, None], np.triu_indices(A.shape[1])
        self.length = 10.0

    def affine(self) -> tuple[np.ndarray, np.ndarray]:
        A = self.maps[:, :, :-1]
        return A, self.maps[:, :, -1] - np.einsum("gjk,gk->gj", A, self.st.mean)

    def _moments(self, maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, A, rows = self.st.n, maps[:, :, :-1], maps[:, :, -1]
        m = n @ rows / n.sum()
        within = (A @ self.st.scatter @ A.transpose(0, 2, 1)).sum(0)
        return m, (within + ((rows - m) * n[:, None]).T @ (rows - m)) / (n.sum() - 1)

    def _standardised(self, m: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Deviations, projection and standardised maps under the given moments."""
        sd = np.sqrt(np.diag(cov))
        z = self.maps / sd[:, None]
        z[:, :, -1] -= m / sd
        return sd, _projection(cov / np.outer(sd, sd), self.ncp, self.regularized), z

    def _change(self, step: np.ndarray, maps: np.ndarray) -> float:
        """Largest root mean square of a ``step`` that led to ``maps``, relative to theirs."""
        squares = [np.maximum(((x[:, :, :-1] @ self.st.scatter) * x[:, :, :-1]).sum(-1) / self.st.n[:, None], 0.0) + x[:, :, -1] ** 2
                   for x in (step, maps)]
        return float(np.sqrt(squares[0] / np.maximum(squares[1], 1e-300))[self.st.masks].max())

    def round(self, names=None) -> float:
        """One plain round; returns its largest relative change."""
        m, cov = self._moments(self.maps)
        _check_spread(np.sqrt(np.diag(cov)), names)
        sd, P, z = self._standardised(m, cov)
        step = np.where(self.missing, P @ z - z, 0.0) * sd[:, None]
        self.maps = self.maps + step
        return self._change(step, self.maps)

    def stride(self) -> float:
        """Go on by ``length`` rounds and return the relative change per round.

        If that is too far at once, shorten ``length`` and return infinity.
        """
        m0, cov0 = self._moments(self.maps)
        sd0, p = np.sqrt(np.diag(cov0)), len(m0)
        units, masks = np.outer(sd0, sd0), self.st.masks
        begin = guess = np.append(np.zeros(p), (cov0 / units)[self.upper])
        ends, gaps = [], []
        for _ in range(30):
            cov = np.zeros((p, p))
            cov[self.upper] = guess[p:]
            cov = (cov + np.triu(cov, 1).T) * units
            if not (np.isfinite(guess).all() and (np.diag(cov) > 0).all()):
                break
            m = m0 + sd0 * guess[:p]
            sd, P, z = self._standardised(m, cov)
            pull = self.length * np.where(self.missing, P, 0.0)
            system = np.eye(p) * (1 + self.length * masks)[:, :, None] - pull * masks[:, None, :]
            maps = np.linalg.solve(system, z + (pull * ~masks[:, None, :]) @ z) * sd[:, None]
            maps[:, :, -1] += m
            maps = np.where(self.missing, maps, self.maps)
            m, cov = self._moments(maps)
            end = np.append((m - m0) / sd0, (cov / units)[self.upper])
            gap, moved = end - guess, np.abs(end - begin).max()
            if np.abs(gap).max() <= 1e-12 + 1e-4 * min(moved, 1.0):
                if moved > 3 * STRIDE:
                    break
                pace = self._change((maps - self.maps) / self.length, maps)
                self.maps = maps
                self.length = min(self.length * min(4.0, STRIDE / max(moved, STRIDE / 4)), 1e10)
                return pace
            # Anderson mixing: the combination of earlier guesses whose gaps cancel out best is the next one
            mixed = end
            if gaps:
                mixed = end + np.linalg.lstsq((np.array(gaps) - gap).T, -gap, rcond=1e-12)[0] @ (np.array(ends) - end)
            ends, gaps, guess = [*ends, end], [*gaps, gap], mixed
        self.length /= 4
        return float("inf")


def impute_model(st: PatternStats, ncp: int, tol: float = 1e-12, max_rounds: int = 100_000,
                 names=None, regularized: bool = False) -> ImputationModel:
    """Run iterative PCA imputation to its fixed point on pattern summaries.

    Round t: with m, s the column means and sample standard deviations of
    the current completed matrix and P the projection onto its top ``ncp``
    correlation eigenvectors, missing cells become m + s * (P z) where z is
    the standardised row.  The stop test is the root mean square change of
    each pattern's missing cells relative to their root mean square value,
    below ``tol`` (so the largest change over a pattern's rows is at most
    ``tol * sqrt(rows)`` relative).  With ``regularized`` the projection is
    shrunk by the noise level, which also keeps the iteration from drifting
    between directions of nearly equal weight.  After ``PLAIN_ROUNDS`` rounds
    a stride over many leads to each further one.  A row with few known cells
    can grow without limit, ever more slowly; after ``MAX_STRIDES`` strides it
    ends where a round changes it by no more than ``GROWTH``.  Raises
    ``NotConvergedError`` when the fixed point is not reached.
    """
    masks, n = st.masks, st.n
    G, p = masks.shape
    obs = ~masks
    N = n.sum()
    if N < 2:
        raise DegenerateColumnError("at least two rows are needed")
    observed = (n[:, None] * obs).sum(0)
    if (observed == 0).any():
        empty = [names[j] if names else j for j in np.where(observed == 0)[0]]
        raise DegenerateColumnError(f"variables without values: {empty}")
    col_mean = (n[:, None] * st.mean).sum(0) / observed
    A = np.zeros((G, p, p))
    A[:, np.arange(p), np.arange(p)] = obs
    a = masks * col_mean[None, :]
    eye = np.eye(p)
    rounds, converged, change = 0, False, float("nan")
    if ncp > 0 and masks.any():
        while rounds < min(PLAIN_ROUNDS, max_rounds):
            m, cov, xbar = _completed_moments(st, A, a)
            sd = np.sqrt(np.diag(cov))
            _check_spread(sd, names)
            K = sd[:, None] * _projection(cov / np.outer(sd, sd), ncp, regularized) / sd[None, :]
            Gm = np.where(masks[:, :, None], K[None, :, :], eye[None, :, :])
            A_new = Gm @ A
            a_new = np.einsum("gjk,gk->gj", Gm, a) + masks * ((eye - K) @ m)[None, :]
            dA, da = A_new - A, a_new - a
            shift = np.einsum("gjk,gk->gj", dA, st.mean) + da
            msd = ((dA @ st.scatter) * dA).sum(-1) / n[:, None] + shift ** 2
            xnew = np.einsum("gjk,gk->gj", A_new, st.mean) + a_new
            msx = ((A_new @ st.scatter) * A_new).sum(-1) / n[:, None] + xnew ** 2
            rel = np.sqrt(np.maximum(msd, 0.0) / np.maximum(msx, 1e-300))
            change = float(rel[masks].max()) if masks.any() else 0.0
            A, a = A_new, a_new
            rounds += 1
            if change <= tol:
                converged = True
                break
        if not converged:
            late = Strides(st, A, a, ncp, regularized)
            while rounds < max_rounds and not converged:
                pace = late.stride()
                change = late.round(names)
                rounds += 1
                converged = change <= tol or (rounds > PLAIN_ROUNDS + MAX_STRIDES and pace <= GROWTH)
            A, a = late.affine()
        if not converged:
            raise NotConvergedError(f"imputation at rank {ncp} still changes by {change:.3g} after {rounds} rounds")
    else:
        converged, change = True, 0.0
    m, cov, _ = _completed_moments(st, A, a)
    sd = np.sqrt(np.diag(cov))
    _check_spread(sd, names)
    return ImputationModel(st, A, a, ncp, rounds, converged, change, m, sd, cov / np.outer(sd, sd), int(N), regularized)


def gcv_error(model: ImputationModel) -> tuple[float, float]:
    """Observed-cell residual sum of squares (standardised units) and its GCV criterion.

    The fit of a row is m + s * (P z); only observed cells count.  The
    criterion is N_obs * RSS / (N_obs - df)^2 with df = p + k (n - 1) + k (p - k)
    free parameters for rank k (means, scores and loadings); it is infinite
    when df reaches N_obs.
    """
    st, k = model.stats, model.ncp
    G, p = st.masks.shape
    D, Dinv = np.diag(model.sd), np.diag(1.0 / model.sd)
    K = D @ _projection(model.corr, k, model.regularized) @ Dinv
    rss = 0.0
    eye = np.eye(p)
    xbar = np.einsum("gjk,gk->gj", model.A, st.mean) + model.a
    for g in range(G):
        Eo = np.diag((~st.masks[g]).astype(float))
        W = Dinv @ Eo @ (eye - K) @ model.A[g]
        w = Dinv @ Eo @ (eye - K) @ (xbar[g] - model.mean)
        rss += float(np.trace(W @ st.scatter[g] @ W.T) + st.n[g] * w @ w)
    n_obs = float((st.n[:, None] * ~st.masks).sum())
    n = model.n_rows
    df = p + k * (n - 1) + k * (p - k)
    crit = n_obs * rss / (n_obs - df) ** 2 if n_obs > df else float("inf")
    return rss, crit


def estimate_ncp(st: PatternStats, ncp_min: int = 0, ncp_max: int = 5, names=None, tol: float = 1e-9) -> pd.DataFrame:
    """GCV criterion of the regularised fit per rank; the chosen rank is the smallest with the least criterion.

    Every rank is run to its fixed point, and every rank competes.
    """
    p = st.masks.shape[1]
    rows = []
    for k in range(ncp_min, min(ncp_max, p - 1) + 1):
        model = impute_model(st, k, tol=tol, names=names, regularized=True)
        rss, crit = gcv_error(model)
        rows.append({"ncp": k, "rss": rss, "gcv": crit, "rounds": model.rounds, "converged": model.converged})
    return with_choice(rows)


def with_choice(fits: list[dict]) -> pd.DataFrame:
    """One row per rank; ``chosen`` marks the smallest rank with the least criterion, or the first if none has one."""
    out = pd.DataFrame(fits)
    finite = out[np.isfinite(out["gcv"])]
    best = finite.loc[finite["gcv"].idxmin(), "ncp"] if not finite.empty else out["ncp"].iloc[0]
    out["chosen"] = out["ncp"] == best
    return out


def map_table(spark, model: ImputationModel, keys: dict | None = None) -> DataFrame:
    """The per-pattern maps as a small table: pattern, then ``coef`` = [a_j, A_j0 .. A_j,p-1] per j."""
    st = model.stats
    p = st.masks.shape[1]
    rows = []
    for g, pat in enumerate(st.patterns):
        coef = np.concatenate([np.concatenate([[model.a[g, j]], model.A[g, j]]) for j in range(p)])
        rows.append((*(keys or {}).values(), int(pat), [float(x) for x in coef]))
    fields = [T.StructField(k, T.StringType()) for k in (keys or {})]
    fields += [T.StructField("pattern", T.IntegerType()), T.StructField("coef", T.ArrayType(T.DoubleType()))]
    return spark.createDataFrame(rows, T.StructType(fields))


def apply_maps(matrix: DataFrame, variables, maps: DataFrame, keys=()) -> DataFrame:
    """Fill missing cells with their pattern's map; observed cells are kept as they are.

    ``maps`` has one row per pattern (bounded by ``2 ** p``), so it is
    broadcast and the rows never shuffle.
    """
    variables = list(variables)
    p = len(variables)
    bits = sum(F.when(F.col(v).isNull(), F.lit(1 << j)).otherwise(F.lit(0)) for j, v in enumerate(variables))
    u = [F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in variables]
    tagged = matrix.withColumn("_pattern", bits.cast("int"))
    joined = tagged.join(F.broadcast(maps.withColumnRenamed("pattern", "_pattern")), [*keys, "_pattern"], "left")
    width = p + 1
    filled = {
        v: F.coalesce(
            F.col(v).cast("double"),
            F.col("coef")[j * width] + sum(F.col("coef")[j * width + 1 + k] * u[k] for k in range(p)),
        )
        for j, v in enumerate(variables)
    }
    return joined.withColumns(filled).drop("_pattern", "coef").select(*matrix.columns)


def few_patterns(matrix: DataFrame, variables) -> bool:
    """Whether the missing patterns of ``matrix`` can be summarised."""
    if 1 << len(variables) <= MAX_PATTERNS:
        return True
    gaps = matrix.select(F.concat(*[F.col(f"`{v}`").isNull().cast("int").cast("string") for v in variables]).alias("gaps")).distinct()
    return len(variables) < 31 and gaps.limit(MAX_PATTERNS + 1).count() <= MAX_PATTERNS


def _by_rows(cells: DataFrame, ncp: int, names, regularized: bool) -> row_imputation.RowModel:
    model = row_imputation.fit(cells, ncp, lambda corr, k: _projection(corr, k, regularized), lambda sd: _check_spread(sd, names))
    if model is None:
        raise NotConvergedError(f"imputation at rank {ncp} did not settle")
    return model


def impute(matrix: DataFrame, variables, ncp: int, tol: float = 1e-12, regularized: bool = False) -> tuple[DataFrame, ImputationModel | row_imputation.RowModel]:
    """Complete ``matrix`` by iterative PCA imputation at rank ``ncp`` (0 is mean filling)."""
    variables = list(variables)
    if not few_patterns(matrix, variables):
        model = _by_rows(stored(matrix.select(row_imputation.as_array(variables).alias("cells")), "cells"), ncp, variables, regularized)
        return row_imputation.apply(matrix, variables, model), model
    st = collect_patterns(pattern_summary(matrix, variables), len(variables))
    model = impute_model(st, ncp, tol=tol, names=variables, regularized=regularized)
    maps = map_table(matrix.sparkSession, model)
    return apply_maps(matrix, variables, maps), model


def choose_rank(matrix: DataFrame, variables, ncp_max: int = 5) -> pd.DataFrame:
    """``estimate_ncp`` for a matrix with any number of missing patterns."""
    variables = list(variables)
    if few_patterns(matrix, variables):
        return estimate_ncp(collect_patterns(pattern_summary(matrix, variables), len(variables)), 0, ncp_max, names=variables)
    cells = stored(matrix.select(row_imputation.as_array(variables).alias("cells")), "cells")
    fits = [_by_rows(cells, k, variables, True) for k in range(min(ncp_max, len(variables) - 1) + 1)]
    return with_choice([{"ncp": m.ncp, "rss": rss, "gcv": gcv, "rounds": m.rounds, "converged": True}
                        for m in fits for rss, gcv in [row_imputation.gcv_error(cells, m)]])


def impute_mean(matrix: DataFrame, variables) -> DataFrame:
    """Fill each null cell with its column's mean over the observed cells; an empty column stays null."""
    means = matrix.agg(*[F.avg(v).alias(v) for v in variables]).first()
    return matrix.withColumns({v: F.coalesce(F.col(v).cast("double"), F.lit(means[v]).cast("double")) for v in variables})


# ---------------------------------------------------------------------------
# PCA


@dataclass
class PcaModel:
    variables: list
    n: int
    mean: np.ndarray
    sd: np.ndarray
    eigenvalues: np.ndarray   # components 1 .. min(n - 1, p), descending
    loadings: np.ndarray      # (p, k), unit columns, largest-magnitude entry positive

    @property
    def k(self) -> int:
        return len(self.eigenvalues)


def eigen_from_correlation(corr: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Descending eigenvalues and sign-fixed eigenvectors, for min(n - 1, p) components."""
    w, V = np.linalg.eigh(corr)
    order = np.argsort(w)[::-1]
    w, V = w[order], V[:, order]
    k = min(n - 1, corr.shape[0])
    w, V = w[:k], V[:, :k]
    idx = np.argmax(np.abs(V), axis=0)
    signs = np.sign(V[idx, np.arange(V.shape[1])])
    signs[signs == 0] = 1.0
    return np.maximum(w, 0.0), V * signs


def pca_from_imputation(model: ImputationModel, variables) -> PcaModel:
    """The PCA of a matrix completed by ``model``, from the moments the imputation already holds.

    They are the exact means, standard deviations and correlations of the
    completed matrix, so no further pass over its rows is needed.
    """
    w, V = eigen_from_correlation(model.corr, model.n_rows)
    return PcaModel(list(variables), model.n_rows, model.mean.copy(), model.sd.copy(), w, V)


def score_columns(model: PcaModel) -> list[Column]:
    """Score on each component as a column expression over the variable columns."""
    z = _z(model)
    return [_score(model, z, k) for k in range(model.k)]


def _z(model: PcaModel) -> list[Column]:
    return [(F.col(v) - F.lit(float(model.mean[j]))) / F.lit(float(model.sd[j])) for j, v in enumerate(model.variables)]


def _score(model: PcaModel, z: list[Column], k: int) -> Column:
    return sum(z[j] * F.lit(float(model.loadings[j, k])) for j in range(len(z)))


def standardize(matrix: DataFrame, model: PcaModel, id_col: str) -> DataFrame:
    """``(id, variable, value, z)`` with the model's centre and scale."""
    z = _z(model)
    rows = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"), z[j].alias("z"))
        for j, v in enumerate(model.variables)
    ]))
    return matrix.select(id_col, rows.alias("s")).select(id_col, "s.*")


def scores(matrix: DataFrame, model: PcaModel, id_cols) -> DataFrame:
    """``(ids..., component, score, cos2, contribution)``, one row per row and component.

    cos2 divides by the row's squared distance over all variables; the
    contribution is 100 * score^2 / (n * eigenvalue).
    """
    z = _z(model)
    dist = sum(zj * zj for zj in z)
    comps = F.explode(F.array(*[
        F.struct(F.lit(k + 1).alias("component"), _score(model, z, k).alias("score"),
                 F.lit(float(model.eigenvalues[k])).alias("_lambda"))
        for k in range(model.k)
    ]))
    out = matrix.select(*id_cols, dist.alias("_dist"), comps.alias("c")).select(*id_cols, "_dist", "c.*")
    return out.select(
        *id_cols, "component", "score",
        F.try_divide(F.col("score") * F.col("score"), F.col("_dist")).alias("cos2"),
        F.try_divide(F.lit(100.0) * F.col("score") * F.col("score"),
                     F.lit(float(model.n)) * F.col("_lambda")).alias("contribution"),
    )


def model_tables(spark, model: PcaModel) -> dict[str, DataFrame]:
    """Small tables of the fit: scree and per (variable, component) loadings and diagnostics."""
    w = model.eigenvalues
    pct = 100.0 * w / w.sum()
    scree = pd.DataFrame({
        "component": np.arange(1, model.k + 1, dtype=np.int32), "sdev": np.sqrt(w), "eigenvalue": w,
        "percent": pct, "cumulative_percent": np.cumsum(pct),
    })
    var_rows = []
    for j, v in enumerate(model.variables):
        for k in range(model.k):
            load = float(model.loadings[j, k])
            coord = load * float(np.sqrt(w[k]))
            var_rows.append((v, k + 1, load, coord, coord * coord, 100.0 * load * load))
    variables = pd.DataFrame(var_rows, columns=["variable", "component", "loading", "coord", "cos2", "contribution"])
    variables["component"] = variables["component"].astype(np.int32)
    return {"scree": spark.createDataFrame(scree), "variables": spark.createDataFrame(variables)}


def rank_within(df: DataFrame, key: str, metric: str, tie: str) -> DataFrame:
    """Add ``rank``: 1 for the largest ``metric`` within ``key``, ties by ``tie`` ascending.

    Uses the distributed ordered scan, so a key never sits whole in one task.
    """
    keyed = df.withColumn("_neg", -F.col(metric))
    return ordered_scan(keyed, [key], ["_neg", tie]).withColumn("rank", F.col("idx").cast("int")).drop("_neg", "idx")
