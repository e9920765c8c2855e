"""Named decision-analytics queries and whole jobs over transition tables and step logs.

Queries take ``(spark, data_dir)`` and read ``transitions`` and/or
``grid_steps`` from that folder.  The true model is solved once per query
with ``tessera.operators.mdp.solve``; the model estimated from the log goes
through the same solver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import mdp, policy_trial
from tessera.operators import steps as st
from tessera.operators import target_learning
from tessera.session import scratch_path
from tessera.sources.tables import read_table

GAMMA = 0.9            # discount of the grid decision process
TARGET_GAMMA = 0.99    # discount of the learning agents' targets
VALUE_TOL = 1e-5
EXACT_TOL = 1e-10      # for values that must be close to the exact fixed point


@dataclass
class JobResult:
    """A job's main output table and the facts it reports."""

    table: DataFrame
    facts: dict


def _transitions(spark, data_dir):
    return read_table(spark, data_dir, "transitions")


def _steps(spark, data_dir):
    return st.distinct_rows(read_table(spark, data_dir, "grid_steps"), "step_id")


def solve_values(transitions: DataFrame, **kw) -> mdp.Solution:
    return mdp.solve(transitions, method="value", gamma=GAMMA, tol=VALUE_TOL, max_sweeps=1000, **kw)


def _write_pair(table: DataFrame, output_dir: str, name: str) -> DataFrame:
    path = f"{output_dir.rstrip('/')}/{name}"
    table.write.mode("errorifexists").parquet(path)
    return table.sparkSession.read.parquet(path)


# -- solved true model -------------------------------------------------------

def grid_value_iteration_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> JobResult:
    """Solve every environment by value iteration; store the values and the policy tables."""
    out = output_dir or scratch_path(spark, "grid_value_iteration")
    solution = solve_values(_transitions(spark, data_dir))
    policy = mdp.greedy_policy(solution)
    _write_pair(solution.values, out, "state_values")
    stored = _write_pair(policy.select("env_id", "state", "best_action", "best_actions", "value"), out, "policy")
    facts = {"sweeps": solution.sweeps, "tolerance_met": solution.converged, "last_change": solution.last_change}
    return JobResult(stored.select("env_id", "state", "value", "best_action", "best_actions"), facts)


def grid_value_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_value_iteration_job(spark, data_dir).table


def grid_policy_iteration_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> JobResult:
    """Alternate evaluation of the tied best-action sets and greedy improvement until stable."""
    out = output_dir or scratch_path(spark, "grid_policy_iteration")
    solution = mdp.solve(_transitions(spark, data_dir), method="policy", gamma=GAMMA, tol=VALUE_TOL,
                         max_sweeps=100, max_rounds=100)
    policy = mdp.greedy_policy(solution)
    _write_pair(solution.values, out, "state_values")
    stored = _write_pair(policy.select("env_id", "state", "best_action", "best_actions", "value"), out, "policy")
    facts = {"rounds": solution.sweeps, "sets_stable": solution.converged}
    return JobResult(stored.select("env_id", "state", "value", "best_action", "best_actions"), facts)


def grid_policy_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_policy_iteration_job(spark, data_dir).table


def policy_iteration_rounds(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sweeps, last change and changed states of every round of policy iteration, stored as a table."""
    rounds = mdp.policy_rounds(_transitions(spark, data_dir), gamma=GAMMA, tol=VALUE_TOL)
    table = rounds.withColumn("last_change", F.when(F.col("last_change") < 1e-12, 0.0).otherwise(F.col("last_change"))).withColumn(
        "finished", F.col("changed_states") == 0)
    return _write_pair(table, output_dir or scratch_path(spark, "policy_iteration"), "rounds")


def _q_table(transitions: DataFrame, solution: mdp.Solution) -> DataFrame:
    pairs = transitions.groupBy("state", "action").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("prob") * F.col("reward")).alias("expected_reward")
    )
    return solution.q.join(pairs, ["state", "action"]).select(
        "env_id", "state", "action", "rows", "expected_reward", "q"
    )


def optimal_q(spark: SparkSession, data_dir: str) -> DataFrame:
    """Optimal action values from value iteration run close to the exact fixed point."""
    t = _transitions(spark, data_dir)
    return _q_table(t, mdp.solve(t, method="value", gamma=GAMMA, tol=EXACT_TOL, max_sweeps=100_000, must_converge=True))


def q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return optimal_q(spark, data_dir)


def uniform_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of picking each of a state's actions with equal probability."""
    solution = mdp.solve(_transitions(spark, data_dir), method="evaluate", gamma=GAMMA, tol=EXACT_TOL,
                         max_sweeps=100_000, must_converge=True)
    return solution.values.select("env_id", "state", "value")


def behaviour_policy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value under the true model of the action frequencies the logged actors used."""
    t = _transitions(spark, data_dir)
    logged = _steps(spark, data_dir)
    weights = logged.groupBy("state", "action").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    solution = mdp.solve(t, method="evaluate", gamma=GAMMA, tol=EXACT_TOL, max_sweeps=100_000, must_converge=True, weights=weights)
    per_state = logged.groupBy("state").agg(F.count(F.lit(1)).alias("logged_steps"))
    return solution.values.join(per_state, "state", "left").select(
        "env_id", "state", F.coalesce(F.col("logged_steps"), F.lit(0)).cast("bigint").alias("logged_steps"), "value"
    )


# -- model estimated from the log -------------------------------------------

def transition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.transition_model(read_table(spark, data_dir, "grid_steps"))


def estimated_model_solution(spark: SparkSession, data_dir: str) -> mdp.Solution:
    model = st.transition_model(read_table(spark, data_dir, "grid_steps"))
    rows = model.select("env_id", "state", "action", "next_state", "prob",
                        (F.col("prob") * F.col("mean_reward")).alias("gain"))
    return mdp.solve(None, method="value", gamma=GAMMA, tol=VALUE_TOL, max_sweeps=1000, rows=rows)


def estimated_model_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdp.greedy_policy(estimated_model_solution(spark, data_dir)).select(
        "env_id", "state", "value", "best_action", "best_actions"
    )


def model_policy_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per environment: how often the log-learned best action is optimal under the true model."""
    est = estimated_model_values(spark, data_dir).where(F.col("best_action").isNotNull())
    true = mdp.greedy_policy(solve_values(_transitions(spark, data_dir))).where(F.col("best_action").isNotNull())
    both = true.alias("t").join(est.alias("e"), "state").select(
        F.col("t.env_id").alias("env_id"),
        F.array_contains(F.col("t.best_actions"), F.col("e.best_action")).alias("agrees"),
        (F.col("t.value") - F.col("e.value")).alias("gap"),
    )
    return both.groupBy("env_id").agg(
        F.count(F.lit(1)).alias("states"),
        F.count_if("agrees").alias("agreeing"),
        (F.count_if("agrees") / F.count(F.lit(1))).alias("share"),
        F.avg("gap").alias("value_gap"),
    )


# -- exploration policies ----------------------------------------------------

def boltzmann_policy(spark: SparkSession, data_dir: str, tau: float = 1.0) -> DataFrame:
    """Softmax of the optimal action values per state; stable by subtracting the state's max."""
    q = optimal_q(spark, data_dir)
    w = Window.partitionBy("state")
    scaled = q.withColumn("_e", F.exp((F.col("q") - F.max("q").over(w)) / F.lit(tau)))
    return scaled.select("state", "action", "q", (F.col("_e") / F.sum("_e").over(w)).alias("prob"))


def epsilon_at(frames_seen: int, start: float = 0.5, end: float = 0.1, horizon: int = 100_000) -> float:
    """Linearly decayed exploration rate after ``frames_seen`` frames."""
    return max(end, start - (start - end) * frames_seen / horizon)


def epsilon_greedy_policy(spark: SparkSession, data_dir: str, frames_seen: int = 50_000,
                          start: float = 0.5, end: float = 0.1, horizon: int = 100_000) -> DataFrame:
    """Action probabilities of an epsilon-greedy actor over the optimal action values."""
    eps = epsilon_at(frames_seen, start, end, horizon)
    t = _transitions(spark, data_dir)
    solution = solve_values(t)
    best = mdp.greedy_policy(solution).select("state", "best_action")
    q = optimal_q(spark, data_dir)
    n_actions = F.count(F.lit(1)).over(Window.partitionBy("state"))
    return q.join(best, "state", "left").select(
        "state", "action", F.lit(eps).alias("epsilon"),
        (F.lit(eps) / n_actions
         + F.when(F.col("action") == F.col("best_action"), F.lit(1.0 - eps)).otherwise(F.lit(0.0))).alias("prob"),
    )


# -- temporal-difference errors and offline learning -------------------------

def td_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-step TD error of every logged step against the optimal action values."""
    q = optimal_q(spark, data_dir).select("state", "action", "q")
    best_next = q.groupBy("state").agg(F.max("q").alias("next_best")).withColumnRenamed("state", "next_state")
    logged = _steps(spark, data_dir)
    target = F.when(F.col("done"), F.col("reward")).otherwise(
        F.col("reward") + F.lit(TARGET_GAMMA) * F.coalesce(F.col("next_best"), F.lit(0.0))
    )
    return (
        logged.join(q, ["state", "action"], "left")
        .join(best_next, "next_state", "left")
        .select("step_id", "env_id", "state", "action", "q", target.alias("target"))
        .withColumn("td_error", F.col("target") - F.col("q"))
    )


def td_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = td_errors(spark, data_dir).where(F.col("td_error").isNotNull())
    return errors.groupBy("env_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(F.col("td_error") * F.col("td_error")).alias("mse"),
        F.avg(F.abs("td_error")).alias("mae"),
    )


def offline_q_rows(logged: DataFrame) -> DataFrame:
    """Solver rows for fitted Q iteration on a log: mean reward, and continuation to the next state
    weighted by the share of the pair's steps that did not end the episode there."""
    grouped = logged.groupBy("env_id", "state", "action", "next_state", "done").agg(
        F.count(F.lit(1)).alias("c"), F.sum("reward").alias("rs")
    )
    n = F.sum("c").over(Window.partitionBy("state", "action"))
    return grouped.select(
        "env_id", "state", "action", "next_state",
        F.when(F.col("done"), F.lit(0.0)).otherwise(F.col("c") / n).alias("prob"),
        (F.col("rs") / n).alias("gain"),
    )


def grid_offline_q_learning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                                gamma: float = TARGET_GAMMA, tol: float = 1e-9) -> JobResult:
    """Learn action values and a greedy policy from the step log alone (fitted Q iteration,
    tabular, full target update), run to its fixed point; store the action-value table."""
    out = output_dir or scratch_path(spark, "grid_offline_q_learning")
    logged = _steps(spark, data_dir)
    solution = mdp.solve(None, method="value", gamma=gamma, tol=tol, max_sweeps=200_000, must_converge=True,
                         rows=offline_q_rows(logged))
    visits = logged.groupBy("state", "action").agg(F.count(F.lit(1)).alias("visits"))
    best = F.max("q").over(Window.partitionBy("state"))
    table = (
        solution.q.join(visits, ["state", "action"])
        .withColumn("greedy", F.col("q") >= best - F.lit(mdp.TIE_TOLERANCE))
        .select("env_id", "state", "action", "visits", "q", "greedy")
    )
    stored = _write_pair(table, out, "action_values")
    return JobResult(stored, {"rounds": solution.sweeps, "last_change": solution.last_change,
                              "converged": solution.converged})


def grid_offline_q_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_offline_q_learning_job(spark, data_dir).table


def learned_policy_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play the policy learned from the log alone in the true environments, from every start."""
    # the distance to the fixed point is at most 99 times the last change
    learned = grid_offline_q_learning_job(spark, data_dir, tol=1e-12).table
    return policy_trial.play(_transitions(spark, data_dir), learned.where("greedy"), limit=1000)


def grid_learning_curve(spark: SparkSession, data_dir: str, updates: int = 10_000) -> DataFrame:
    """Error of the agent with slowly moving targets after each update over the whole log."""
    return target_learning.learning_curve(_steps(spark, data_dir), gamma=TARGET_GAMMA, updates=updates)


# -- episodes and replay -----------------------------------------------------

def episode_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.number_episodes(read_table(spark, data_dir, "grid_steps")).select(
        "step_id", "actor_id", "episode_no", "step_no", "done"
    )


def episode_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = st.number_episodes(read_table(spark, data_dir, "grid_steps"))
    return st.episode_summary(numbered, {"env_id": F.min_by("env_id", F.col("idx"))}).select(
        "actor_id", "episode_no", "env_id", "steps", "total_reward", "completed", "start_ts", "end_ts"
    )


STEP_COLUMNS = ("step_id", "actor_id", "env_id", "ts", "state", "action", "reward", "next_state", "done")


def training_sample(spark: SparkSession, data_dir: str, n: int = 128, seed: int = 42) -> DataFrame:
    return st.training_sample(read_table(spark, data_dir, "grid_steps"), n, seed).select(*STEP_COLUMNS)


def recent_transitions(spark: SparkSession, data_dir: str, n: int = 100_000) -> DataFrame:
    return st.recent_steps(read_table(spark, data_dir, "grid_steps"), n).select(*STEP_COLUMNS)
