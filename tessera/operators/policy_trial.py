"""Exact results of playing a policy in a known environment for a limited number of steps.

The policy and the transition table give one chain of states.  Its expected
score, length and chance of an end follow by stepping back from the last
step, so no episode is sampled.  Environments up to ``max_local_rows`` chain
rows are stepped in one task each; larger ones by one join and one aggregate
per step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.mdp import DEFAULT_MAX_LOCAL_ROWS
from tessera.session import checkpoint_dir, stored

RESULT = "env_id long, state long, score double, steps double, finished double"


def policy_chain(transitions: DataFrame, policy: DataFrame) -> DataFrame:
    """Chance of each next state and the reward that comes with it, per state.

    policy: distinct ``state``, ``action`` pairs, taken equally often.  Pairs that
    the table lacks are ignored; a state left with none takes all its actions.
    Rows with no chance don't count, and a pair's chances are scaled to sum to one.
    """
    pair, state = Window.partitionBy("env_id", "state", "action"), Window.partitionBy("env_id", "state")
    outcomes = transitions.where("prob > 0").groupBy("env_id", "state", "action", "next_state").agg(
        F.sum("prob").alias("prob"), F.sum(F.col("prob") * F.col("reward")).alias("gain"))
    first = (F.row_number().over(pair.orderBy("next_state")) == 1).cast("int")
    marked = outcomes.join(policy.select("state", "action", F.lit(1).alias("chosen")), ["state", "action"], "left").select(
        "*", F.sum("prob").over(pair).alias("whole"), first.alias("first"))
    chosen, actions = F.sum(F.col("first") * F.col("chosen")).over(state), F.sum("first").over(state)
    share = F.when(chosen > 0, F.coalesce("chosen", F.lit(0)) / chosen).otherwise(1 / actions) / F.col("whole")
    return marked.withColumn("share", share).where("share > 0").groupBy("env_id", "state", "next_state").agg(
        F.sum(F.col("share") * F.col("prob")).alias("prob"), F.sum(F.col("share") * F.col("gain")).alias("gain"))


def _steps_back(limit: int):
    def run(chain: pd.DataFrame) -> pd.DataFrame:
        states, at = np.unique(chain["state"], return_inverse=True)
        after = np.searchsorted(states, chain["next_state"])
        after[(after == len(states)) | (states[np.minimum(after, len(states) - 1)] != chain["next_state"])] = len(states)
        prob, n = chain["prob"].to_numpy(), len(states)
        gain = np.bincount(at, chain["gain"], n)
        # the last place stands for all states without rows, where an episode has ended
        score, steps, finished = np.zeros(n + 1), np.zeros(n + 1), np.append(np.zeros(n), 1.0)
        for _ in range(limit):
            score[:n] = gain + np.bincount(at, prob * score[after], n)
            steps[:n] = 1 + np.bincount(at, prob * steps[after], n)
            finished[:n] = np.bincount(at, prob * finished[after], n)
        return pd.DataFrame({"env_id": chain["env_id"].iloc[0], "state": states, "score": score[:n], "steps": steps[:n],
                             "finished": np.minimum(finished[:n], 1.0)})

    return run


def _steps_back_by_joins(chain: DataFrame, limit: int) -> DataFrame:
    values = chain.select("env_id", "state").distinct().select("env_id", "state", *[F.lit(0.0).alias(c) for c in ("score", "steps", "finished")])
    for step in range(1, limit + 1):
        after = values.select("env_id", F.col("state").alias("next_state"), "score", "steps", "finished")
        later = lambda c, ended: F.sum(F.col("prob") * F.coalesce(c, F.lit(ended)))
        values = chain.join(after, ["env_id", "next_state"], "left").groupBy("env_id", "state").agg(
            (F.sum("gain") + later("score", 0.0)).alias("score"), (1 + later("steps", 0.0)).alias("steps"),
            F.least(later("finished", 1.0), F.lit(1.0)).alias("finished"))
        if step % 5 == 0:
            values = values.checkpoint()
    return values


def play(transitions: DataFrame, policy: DataFrame, limit: int = 1000, max_local_rows: int = DEFAULT_MAX_LOCAL_ROWS) -> DataFrame:
    """Expected results of an episode from every state that has transitions.

    An episode ends in a state without transitions or after ``limit`` steps.
    Returns ``env_id``, ``state``, ``score`` (undiscounted rewards), ``steps`` and
    ``finished``, the chance that it ends before the limit cuts it off.
    """
    checkpoint_dir(transitions.sparkSession)
    chain = stored(policy_chain(transitions, policy), "policy-chain")
    sizes = stored(chain.groupBy("env_id").agg((F.count("*") > max_local_rows).alias("large")), "chain-sizes")
    small, large = (chain.join(sizes.where(c), "env_id", "left_semi") for c in ("NOT large", "large"))
    results = small.groupBy("env_id").applyInPandas(_steps_back(limit), RESULT)
    return results if sizes.where("large").isEmpty() else results.unionByName(_steps_back_by_joins(large, limit))
