"""Action values over continuous observations, learned offline from a log by averaging within cells.

Each observation value is cut at its quantiles, which divides all observations
into a bounded number of cells.  Spark counts once how often each action led
from one cell to another, and with what reward.  Fitted Q iteration then runs
on these counts: a cell's value for an action is the mean of the targets
``reward + gamma * max_a Q(next cell, a)`` (just the reward on a done frame)
of its frames.  Averages never spread values apart, so each round shrinks the
error by ``gamma`` and the values settle on any log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The table of counts has at most a row for each action and pair of cells.
MOST_CELLS = 1024
LAST = -1  # stands for the next cell of a done frame


class NotSettledError(RuntimeError):
    """The learned values still changed in the last round."""


@dataclass
class CellValues:
    """Learned values of each cell and action, and the cuts that tell cells apart."""

    cuts: list[list[float]]             # ascending, for each observation value
    values: np.ndarray                  # (cells, actions)
    frames: np.ndarray                  # frames learned from, likewise
    actions: list[int]
    history: list = field(default_factory=list)  # largest change of each round

    @property
    def rounds(self) -> int:
        return len(self.history)

    @property
    def last_change(self) -> float:
        return self.history[-1] if self.history else 0.0


def cell_of(obs: Column, cuts: list[list[float]]) -> Column:
    """Number of the cell that holds an observation; null if the observation or one of its values is."""
    cell = F.when(obs.isNotNull(), F.lit(0))
    for k, own in enumerate(cuts):
        passed = sum(((obs[k] > F.lit(c)).cast("int") for c in own), F.lit(0) * obs[k].cast("int"))
        cell = cell * (len(own) + 1) + passed
    return cell


def cell_bounds(cell: int, cuts: list[list[float]]) -> tuple[list[float | None], list[float | None]]:
    """Lower (exclusive) and upper bounds of a cell's observations; null is no bound."""
    low, high = [], []
    for own in reversed(cuts):
        cell, k = divmod(cell, len(own) + 1)
        low.append(own[k - 1] if k else None)
        high.append(own[k] if k < len(own) else None)
    return low[::-1], high[::-1]


def quantile_cuts(log: DataFrame, obs: str, dims: int, bins: int) -> list[list[float]]:
    """Values that cut each observation value into ``bins`` about equally full parts; fewer where values repeat."""
    names = [f"o{k}" for k in range(dims)]
    values = log.select(*[F.col(obs)[k].cast("double").alias(n) for k, n in enumerate(names)])
    return [sorted(set(own)) for own in values.approxQuantile(names, [k / bins for k in range(1, bins)], 0.001)]


def settle(frames: np.ndarray, reward: np.ndarray, source: np.ndarray, target: np.ndarray, count: np.ndarray,
           gamma: float, tol: float, rounds: int) -> tuple[np.ndarray, list[float]]:
    """Repeat the update until no value changes by more than ``tol``.

    ``frames`` and ``reward`` are sums for each (cell, action).  The other
    arrays list moves between cells: the flat place of a (cell, action), the
    next cell and the number of such moves.
    """
    values, history = np.zeros(frames.shape), []
    seen, by_action = frames > 0, np.maximum(frames.sum(axis=0), 1)
    for _ in range(rounds):
        later = np.bincount(source, count * values.max(axis=1)[target], frames.size).reshape(frames.shape)
        total = reward + gamma * later
        # a cell in which an action was never tried takes that action's mean
        new = np.where(seen, total / np.maximum(frames, 1), total.sum(axis=0) / by_action)
        history.append(float(np.abs(new - values).max()))
        values = new
        if history[-1] <= tol:
            return values, history
    raise NotSettledError(f"the values still change by {history[-1]:.3g} after {rounds} rounds")


def fit(log: DataFrame, obs: str = "obs", next_obs: str = "next_obs", action: str = "action", reward: str = "reward",
        done: str = "done", dims: int = 4, bins: int = 4, gamma: float = 0.99, tol: float = 1e-6, rounds: int = 100_000,
        actions=(0, 1)) -> CellValues:
    """Learn from all rows of ``log`` with a whole observation and one of the ``actions``.

    Rows that go on without a whole next observation are left out too.  An
    empty log gives zeros.  Raises ``NotSettledError`` if the values have not
    settled after ``rounds`` rounds, which ``gamma`` below one prevents.
    """
    if bins**dims > MOST_CELLS:
        raise ValueError(f"{bins} bins of {dims} values make more than {MOST_CELLS} cells")
    cuts, actions = quantile_cuts(log, obs, dims, bins), sorted(actions)
    after = F.when(F.col(done), F.lit(LAST)).otherwise(cell_of(F.col(next_obs), cuts))
    moves = log.where(F.col(action).isin(actions)).select(
        cell_of(F.col(obs), cuts).alias("cell"), F.col(action).cast("int").alias("action"), after.alias("next"), F.col(reward).cast("double").alias("reward"),
    ).where("cell IS NOT NULL AND next IS NOT NULL").groupBy("cell", "action", "next").agg(F.count("*").alias("n"), F.sum("reward").alias("reward")).toArrow()
    cell, act, after, n, reward_sum = (moves[c].to_numpy() for c in ("cell", "action", "next", "n", "reward"))
    shape = (int(np.prod([len(own) + 1 for own in cuts])), len(actions))
    place = cell * len(actions) + np.searchsorted(actions, act)
    sums = lambda x: np.bincount(place, x, shape[0] * shape[1]).reshape(shape)
    goes_on = after != LAST
    frames = sums(n)
    values, history = settle(frames, sums(reward_sum), place[goes_on], after[goes_on], n[goes_on], gamma, tol, rounds)
    return CellValues(cuts, values, frames, actions, history)


def q_columns(model: CellValues, obs: Column) -> dict[int, Column]:
    """The learned value of each action at an observation; null without a whole observation."""
    cell = cell_of(obs, model.cuts)
    return {a: F.get(F.lit(model.values[:, k].tolist()), cell) for k, a in enumerate(model.actions)}


def save(spark: SparkSession, model: CellValues, path: str) -> None:
    """Write the model below the new folder ``path``: ``values`` for each cell and action, ``cuts`` and ``history``."""
    rows = [(cell, a, *cell_bounds(cell, model.cuts), int(model.frames[cell, k]), float(model.values[cell, k]))
            for cell in range(len(model.values)) for k, a in enumerate(model.actions)]
    spark.createDataFrame(rows, "cell int, action int, above array<double>, up_to array<double>, frames long, value double").write.parquet(f"{path}/values")
    spark.createDataFrame(list(enumerate(model.cuts)), "place int, cuts array<double>").write.parquet(f"{path}/cuts")
    spark.createDataFrame(list(enumerate(model.history, 1)), "round int, largest_change double").write.parquet(f"{path}/history")


def load(spark: SparkSession, path: str) -> CellValues:
    """The model that ``save`` wrote to ``path``."""
    rows = spark.read.parquet(f"{path}/values").orderBy("cell", "action").collect()  # a row for each cell and action
    actions = sorted({r.action for r in rows})
    table = lambda name: np.array([r[name] for r in rows], float).reshape(-1, len(actions))
    cuts = [r.cuts for r in spark.read.parquet(f"{path}/cuts").orderBy("place").collect()]
    history = [r.largest_change for r in spark.read.parquet(f"{path}/history").orderBy("round").collect()]
    return CellValues(cuts, table("value"), table("frames"), actions, history)
