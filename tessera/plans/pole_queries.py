"""Named queries over the balancing task's frame log.

Frames come from collectors (actors) in batches of 100; each actor belongs
to one training run.  Every query first keeps one row per ``frame_id``
(repeats are exact copies) and orders an actor's frames by
``(ts, frame_id)``, never by file order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cell_values
from tessera.operators import steps as st
from tessera.session import scratch_path
from tessera.sources.tables import read_table

CURVE_BATCHES = 1_000      # 100,000 frames of 100-frame batches
TARGET_STEPS = 475


@dataclass
class JobResult:
    """A job's main output table and the facts it reports."""

    table: DataFrame
    facts: dict


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.distinct_rows(read_table(spark, data_dir, "pole_frames"), "frame_id")


def episode_stats(log: DataFrame) -> DataFrame:
    """Length, best step count, return and completion of every episode of a log, which may hold repeated frames."""
    numbered = st.number_episodes(log.select("frame_id", "run_name", "actor_id", "ts", "reward", "step_count", "done"),
                              "frame_id")
    return numbered.groupBy("actor_id", "episode_no").agg(
        F.min("run_name").alias("run_name"),
        F.count(F.lit(1)).alias("frames"),
        F.max("step_count").alias("max_step_count"),
        F.sum("reward").alias("total_reward"),
        F.max_by("done", "idx").alias("completed"),
    ).select("run_name", "actor_id", "episode_no", "frames", "max_step_count", "total_reward", "completed")


def success_curve(log: DataFrame, window_batches: int = CURVE_BATCHES, target: int = TARGET_STEPS) -> DataFrame:
    """Best step count over each actor's trailing ``window_batches`` batches, and whether it passes ``target``.

    Frames are first reduced to one row per (actor, batch) with map-side
    aggregation, so the window runs over a table a hundred times smaller.
    Repeated frames are exact copies and cannot change a maximum, so the
    raw log needs no de-duplication shuffle here.
    """
    per_batch = log.groupBy("actor_id", "batch_no").agg(
        F.min("run_name").alias("run_name"), F.max("step_count").alias("batch_best")
    )
    curve = st.trailing_max(per_batch, ["actor_id"], "batch_no", "batch_best", window_batches, "best_steps")
    return curve.select(
        "run_name", "actor_id", "batch_no", F.col("best_steps").cast("int").alias("best_steps"),
        (F.col("best_steps") > F.lit(target)).alias("solved"),
    )


def batch_counts(log: DataFrame) -> DataFrame:
    """Per (actor, batch): run, best step count, distinct frames and distinct done frames.

    Repeats of a frame share its actor and batch, so they are dropped inside
    a partitioning by (actor, batch) that the count then reuses: one shuffle,
    and no group is larger than a batch.
    """
    distinct = log.repartition("actor_id", "batch_no").dropDuplicates(["actor_id", "batch_no", "frame_id"])
    return distinct.groupBy("actor_id", "batch_no").agg(
        F.min("run_name").alias("run_name"), F.max("step_count").alias("batch_best"),
        F.count(F.lit(1)).alias("n_frames"), F.count_if("done").alias("n_done"),
    )


def time_to_target(log: DataFrame, window_batches: int = CURVE_BATCHES, target: int = TARGET_STEPS) -> DataFrame:
    """Per actor: first solved batch, and the frames and finished episodes up to it (all when never solved).

    ``log`` may hold repeated frames; they are counted once.
    """
    per_batch = batch_counts(log)
    curve = st.trailing_max(per_batch, ["actor_id"], "batch_no", "batch_best", window_batches, "best_steps")
    first = curve.groupBy("actor_id").agg(
        F.min("run_name").alias("run_name"),
        F.min(F.when(F.col("best_steps") > F.lit(target), F.col("batch_no"))).alias("target_batch"),
    )
    used = per_batch.join(first.select("actor_id", "target_batch"), "actor_id").where(
        F.col("target_batch").isNull() | (F.col("batch_no") <= F.col("target_batch"))
    ).groupBy("actor_id").agg(F.sum("n_frames").alias("frames"), F.sum("n_done").alias("episodes"))
    return first.join(used, "actor_id").select(
        "run_name", "actor_id", "target_batch", F.col("frames").cast("bigint"), F.col("episodes").cast("bigint")
    )


def pole_episode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return episode_stats(read_table(spark, data_dir, "pole_frames"))


def pole_success_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return success_curve(read_table(spark, data_dir, "pole_frames"))


def pole_time_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_target(read_table(spark, data_dir, "pole_frames"))


# -- offline learning ---------------------------------------------------------

def pole_offline_q_learning_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, gamma: float = 0.99) -> JobResult:
    """Learn action values over the four observations from the frame log alone.

    Stores the model and returns its table: the value of each action within
    each cell of observations.
    """
    model = cell_values.fit(frames(spark, data_dir), gamma=gamma)
    out = (output_dir or scratch_path(spark, "pole_offline_q_learning")).rstrip("/")
    cell_values.save(spark, model, out)
    return JobResult(spark.read.parquet(f"{out}/values"), {"rounds": model.rounds, "last_change": model.last_change, "path": out})


def pole_offline_q_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    return pole_offline_q_learning_job(spark, data_dir).table


def action_choice(log: DataFrame, model: cell_values.CellValues, gamma: float = 0.99) -> DataFrame:
    """Learned values and the better action at each frame's observation, and the frame's own target.

    A missing observation has no values and no best action.
    """
    q, q_next = (cell_values.q_columns(model, F.col(c)) for c in ("obs", "next_obs"))
    return log.select(
        "frame_id", "action", q[0].alias("q0"), q[1].alias("q1"),
        F.when(q[0].isNotNull(), (q[1] > q[0]).cast("int")).alias("best_action"),
        (F.col("reward") + F.when(F.col("done"), 0.0).otherwise(gamma * F.greatest(q_next[0], q_next[1]))).alias("target"),
    )


def pole_action_choice_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> JobResult:
    """Learn the balancing task from the frame log, store the model and choose an action for every frame."""
    learned = pole_offline_q_learning_job(spark, data_dir, output_dir)
    return JobResult(action_choice(frames(spark, data_dir), cell_values.load(spark, learned.facts["path"])), learned.facts)


def pole_action_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return pole_action_choice_job(spark, data_dir).table
