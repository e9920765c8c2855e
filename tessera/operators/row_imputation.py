"""Low-rank imputation row by row, for matrices with more missing patterns than can be summarised.

At the fixed point of iterative PCA imputation a row's missing cells equal
their own reconstruction from the whole row.  Given the column means,
deviations and the projection, this is a small linear system for each row,
solved where the row lies.  A round therefore needs no memory of the round
before: tasks complete their rows and add up first and second moments, and
only these sums, whose size is the square of the number of variables, reach
the driver, which derives the next projection.  A dozen rounds usually settle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class RowModel:
    """Moments of the completed matrix and the projection that completes a row."""

    mean: np.ndarray
    sd: np.ndarray
    corr: np.ndarray
    projection: np.ndarray
    ncp: int
    n_rows: int
    rounds: int = 0
    last_change: float = float("inf")


def as_array(variables) -> Column:
    return F.array(*[F.col(f"`{v}`").cast("double") for v in variables])


def completed_rows(x: np.ndarray, model: RowModel) -> np.ndarray:
    """Rows with their missing cells (NaN) solved for.

    A row with fewer known cells than components leaves the solution open; it
    gets the one nearest to the means, so a row without any cell gets these.
    """
    missing = np.isnan(x)
    out, z = x.copy(), np.where(missing, 0.0, (x - model.mean) / model.sd)
    gaps = missing.any(axis=1)
    open_rows = gaps & ((~missing).sum(axis=1) < model.ncp)
    eye = np.eye(x.shape[1])
    for own, solve in ((gaps & ~open_rows, np.linalg.solve), (open_rows, lambda a, b: np.linalg.pinv(a, hermitian=True) @ b)):
        if own.any():
            gap = missing[own]
            both = gap[:, :, None] & gap[:, None, :]
            system = np.where(both, eye - model.projection, np.where(gap[:, :, None] | gap[:, None, :], 0.0, eye))
            known = np.where(gap, z[own] @ model.projection, 0.0)
            out[own] = np.where(gap, model.mean + model.sd * solve(system, known[:, :, None])[:, :, 0], x[own])
    return out


def _cells(column: pa.Array, p: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, p)


def _sums(rows: DataFrame, model: RowModel) -> tuple[int, np.ndarray, np.ndarray, int, float]:
    """Rows, sums and products of the completed rows about the model's means, known cells and their squared standardised residuals."""
    p = len(model.mean)

    def run(batches):
        total = np.zeros(p * p + p + 3)
        for batch in batches:
            x = _cells(batch["cells"], p)
            z = completed_rows(x, model) - model.mean
            scaled, known = z / model.sd, ~np.isnan(x)
            residual = (scaled - scaled @ model.projection)[known]
            total += np.concatenate([(z.T @ z).ravel(), z.sum(axis=0), [len(x), known.sum(), residual @ residual]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(p * p + p + 3)
    for r in parts:
        total[r["place"]] = r["value"]
    return int(total[-3]), total[p * p:-3], total[:p * p].reshape(p, p), int(total[-2]), float(total[-1])


def fit(cells: DataFrame, ncp: int, project, check, tol: float = 1e-10, max_rounds: int = 2000) -> RowModel | None:
    """Run rounds until means (in deviations) and correlations change by at most ``tol``.

    ``cells`` has one array of values per row in the column ``cells``.
    ``project`` derives the projection from a correlation matrix, and
    ``check`` refuses deviations without spread.  Returns None if the values
    still change after ``max_rounds`` rounds.
    """
    p = len(cells.first()["cells"])
    means = cells.agg(*[F.avg(F.col("cells")[j]) for j in range(p)]).first()
    start = np.array([np.nan if m is None else m for m in means], float)
    check(start * 0 + 1)  # a variable without values has no mean
    model = RowModel(start, np.ones(p), np.eye(p), np.zeros((p, p)), 0, 0)  # fills gaps with means
    for rounds in range(1, max_rounds + 1):
        n, sums, products, _, _ = _sums(cells, model)
        shift = sums / n
        cov = (products - n * np.outer(shift, shift)) / (n - 1)
        sd = np.sqrt(np.diag(cov))
        check(sd)
        corr = cov / np.outer(sd, sd)
        change = max(np.abs(shift / sd).max(), np.abs(corr - model.corr).max(), np.abs(sd / model.sd - 1).max())
        settled = rounds > 1 and change <= tol
        model = RowModel(model.mean + shift, sd, corr, project(corr, ncp), ncp, n, rounds, float(change))
        if settled or ncp == 0:
            return model
    return None


def gcv_error(cells: DataFrame, model: RowModel) -> tuple[float, float]:
    """Squared standardised residuals of the known cells and their generalised cross-validation criterion."""
    n, _, _, known, rss = _sums(cells, model)
    p, k = len(model.mean), model.ncp
    free = p + k * (n - 1) + k * (p - k)
    return rss, known * rss / (known - free) ** 2 if known > free else float("inf")


def apply(matrix: DataFrame, variables, model: RowModel) -> DataFrame:
    """Fill the missing cells of ``variables``; known cells and all other columns stay as they are."""

    @F.pandas_udf("array<double>")
    def filled(cells: pd.Series) -> pd.Series:
        x = np.array([np.asarray(c, float) for c in cells]).reshape(-1, len(model.mean))
        return pd.Series(list(completed_rows(x, model)))

    done = matrix.withColumn("_filled", filled(as_array(variables)))
    return done.withColumns({v: F.coalesce(F.col(f"`{v}`").cast("double"), F.col("_filled")[j]) for j, v in enumerate(variables)}).select(
        *[f"`{c}`" for c in matrix.columns])
