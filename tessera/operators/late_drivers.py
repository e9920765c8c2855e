"""Which traits go with late loans when all are weighed together.

A ridge-penalised logistic regression with one effect per value of every
factor.  Loans with the same values are one row with two counts, and each
Newton step is one distributed sum over these rows.  Only the sums, whose size
depends on the number of different values, reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import stored

#: Newton steps, halved ones included, after which the fit counts as failed.
STEPS = 200


def _sums(effects: np.ndarray, places: list[dict], factors: list[str]):
    """Objective, gradient and curvature of a partition's rows, as ``place``-``value`` rows."""
    size = len(effects)

    def run(batches):
        total = np.zeros(1 + size + size * size)
        for batch in batches:
            loans, late = (batch[c].to_numpy().astype(float) for c in ("loans", "late"))
            at = np.array([[0] * batch.num_rows, *[[own[v] for v in batch[f].to_pylist()] for f, own in zip(factors, places)]])
            odds = effects[at].sum(axis=0)
            chance = np.exp(-np.logaddexp(0, -odds))
            total[0] += late @ odds - loans @ np.logaddexp(0, odds)
            for a in at:
                np.add.at(total, 1 + a, late - loans * chance)
                for b in at:
                    np.add.at(total, 1 + size + a * size + b, loans * chance * np.exp(-np.logaddexp(0, odds)))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["place", "value"])

    return run


def late_drivers(loans: DataFrame, factors: list[str], late: str) -> DataFrame:
    """Loans, late share and effect of every value of every factor.

    loans: the ``factors`` (null is a value of its own) and the boolean column
    ``late``.  The log-odds of being late are a base plus one effect per factor;
    they maximise the log-likelihood minus half the sum of squared effects, so
    a factor's effects sum to zero.  Returns ``factor``, ``level``, ``loans``,
    ``late``, ``late_percent`` and ``effect``, which is null if all loans or
    none are late.
    """
    spark = loans.sparkSession
    alike = stored(loans.groupBy(*[F.col(f).cast("string").alias(f) for f in factors]).agg(
        F.count("*").alias("loans"), F.count_if(F.col(late)).alias("late")), "alike-loans")
    level = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in factors]))
    levels = alike.select(level.alias("l"), "loans", "late").groupBy("l.factor", "l.level").agg(F.sum("loans").alias("loans"), F.sum("late").alias("late")).collect()
    places = [{} for _ in factors]
    for k, row in enumerate(levels):
        places[factors.index(row["factor"])][row["level"]] = k + 1

    whole, hit = (sum(r[c] for r in levels if r["factor"] == factors[0]) for c in ("loans", "late"))
    effects = np.zeros(len(levels) + 1)
    penalty = np.ones(len(effects))
    penalty[0] = 0

    def measure(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        total = np.zeros(1 + len(at) + len(at) ** 2)
        for r in alike.mapInArrow(_sums(at, places, factors), "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            total[r["place"]] = r["value"]
        return (total[0] - penalty @ at**2 / 2, total[1:1 + len(at)] - penalty * at,
                total[1 + len(at):].reshape(len(at), -1) + np.diag(penalty))

    fitted = 0 < hit < whole
    if fitted:
        effects[0] = np.log(hit / (whole - hit))
        (best, slope, curve), share = measure(effects), 1.0
        for _ in range(STEPS):
            if np.abs(slope).max() <= 1e-10 * whole:
                break
            tried = effects + share * np.linalg.solve(curve, slope)
            found = measure(tried)
            if found[0] >= best - 1e-12 * abs(best):
                effects, (best, slope, curve), share = tried, found, 1.0
            else:
                share /= 2
        else:
            raise RuntimeError(f"the effects have not settled after {STEPS} steps")
    rows = [(r["factor"], r["level"], r["loans"], r["late"], 100 * r["late"] / r["loans"], float(effects[k + 1]) if fitted else None)
            for k, r in enumerate(levels)]
    return spark.createDataFrame(rows, "factor string, level string, loans long, late long, late_percent double, effect double")
