"""Learning curve of tabular Q learning with slowly moving target values, replayed over a whole log.

Every update uses all steps, and equal steps have equal errors.  So the log is
first counted by outcome, which leaves a table that grows with the states and
no longer with the steps.  States of different environments never meet:
each task takes whole environments and runs all updates over them at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CURVE = "update int, steps long, squares double, absolute double, largest double"


def replay(rows: pd.DataFrame, gamma: float, share: float, updates: int) -> pd.DataFrame:
    """All updates over counted outcomes: sums of squared and absolute errors and the largest target change."""
    pairs, pair = np.unique(rows[["state", "action"]].to_numpy(np.int64), axis=0, return_inverse=True)
    pair = pair.reshape(-1)
    first = np.flatnonzero(np.append(True, pairs[1:, 0] != pairs[:-1, 0]))
    states, following = pairs[first, 0], rows["next_state"].to_numpy()
    place = np.minimum(np.searchsorted(states, following), len(states) - 1)
    goes_on = (states[place] == following) & ~rows["done"].to_numpy(bool)
    place = np.where(goes_on, place, len(states))  # the last place stays zero
    reward, n = rows["reward"].to_numpy(float), rows["n"].to_numpy(float)
    total = np.bincount(pair, weights=n)
    q, target, best = np.zeros(len(pairs)), np.zeros(len(pairs)), np.zeros(len(states) + 1)
    out = np.empty((updates, 3))
    for k in range(updates):
        best[:-1] = np.maximum.reduceat(target, first)
        y = reward + gamma * best[place]
        error = y - q[pair]
        q = np.bincount(pair, weights=n * y) / total
        change = share * (q - target)
        target = target + change
        out[k] = n @ (error * error), n @ np.abs(error), np.abs(change).max()
    curve = pd.DataFrame(out, columns=["squares", "absolute", "largest"])
    curve.insert(0, "steps", int(n.sum()))
    curve.insert(0, "update", np.arange(1, updates + 1))
    return curve


def learning_curve(steps: DataFrame, gamma: float = 0.99, share: float = 0.01, updates: int = 10_000) -> DataFrame:
    """Errors after each update over distinct ``steps``; action values and targets start at 0.

    In an update every action value becomes the mean of its steps' goals, then
    every target moves by ``share`` towards it.  Returns ``update`` (from 1),
    ``mse`` and ``mae`` over all steps and ``largest_change`` of a target.
    """
    outcomes = steps.groupBy("env_id", "state", "action", "next_state", F.coalesce("done", F.lit(False)).alias("done"), "reward").agg(
        F.count(F.lit(1)).alias("n"))
    tasks = int(steps.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        parts = [b for b in batches if len(b)]
        if parts:
            yield replay(pd.concat(parts), gamma, share, updates)

    sums = outcomes.repartition(tasks, "env_id").mapInPandas(run, CURVE)
    n = F.sum("steps")
    return sums.groupBy("update").agg(
        (F.sum("squares") / n).alias("mse"), (F.sum("absolute") / n).alias("mae"),
        F.when(F.max("largest") < 1e-9, 0.0).otherwise(F.max("largest")).alias("largest_change"))
