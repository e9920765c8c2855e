"""Step and frame logs: de-duplication, episodes, transition estimates and replay samples.

Logs arrive out of time order and with exact repeats.  Every operator here
first keeps one row per step id (repeats share the id, so this is exact),
then orders an actor's steps by ``(ts, step id)``; file order plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.scan import ordered_scan


def distinct_rows(log: DataFrame, id_col: str) -> DataFrame:
    """One row per id; rows sharing an id are copies, so any of them is kept."""
    return log.dropDuplicates([id_col])


def number_episodes(log: DataFrame, id_col: str = "step_id", actor: str = "actor_id",
                    ts: str = "ts", done: str = "done") -> DataFrame:
    """Add ``episode_no`` and ``step_no`` to a log; of repeated steps one is kept.

    Repeats agree in actor, time and id, so they lie side by side in this
    order and need no shuffle of their own.  An episode ends with, and includes, a done step; steps after an actor's
    last done step form an unfinished episode.  ``episode_no`` counts from 1
    per actor and ``step_no`` from 1 per episode.
    """
    return ordered_scan(log, [actor], [ts, id_col], flag=done, copies=True).withColumns({
        "episode_no": (F.col("flags_before") + 1).cast("int"),
        "step_no": (F.col("idx") - F.col("last_flag")).cast("int"),
    }).drop("flags_before", "last_flag")


def episode_summary(numbered: DataFrame, extra: dict | None = None, actor: str = "actor_id") -> DataFrame:
    """One row per (actor, episode): length, return, completion and first/last time."""
    first, last = F.col("idx"), F.col("idx")
    aggs = [
        F.count(F.lit(1)).alias("steps"),
        F.sum("reward").alias("total_reward"),
        F.max_by("done", last).alias("completed"),
        F.min_by("ts", first).alias("start_ts"),
        F.max_by("ts", last).alias("end_ts"),
    ]
    aggs += [expr.alias(name) for name, expr in (extra or {}).items()]
    return numbered.groupBy(actor, "episode_no").agg(*aggs)


def transition_model(steps: DataFrame) -> DataFrame:
    """Outcome probabilities and mean rewards per observed (state, action, next state).

    ``prob`` is the share of the pair's distinct steps that reached the next
    state; the window runs over the aggregated rows, one per outcome.
    """
    counts = distinct_rows(steps, "step_id").groupBy("env_id", "state", "action", "next_state").agg(
        F.count(F.lit(1)).alias("visits"), F.avg("reward").alias("mean_reward")
    )
    pair_total = F.sum("visits").over(Window.partitionBy("state", "action"))
    return counts.select(
        "env_id", "state", "action", "next_state", "visits",
        (F.col("visits") / pair_total).alias("prob"), "mean_reward",
    )


def training_sample(steps: DataFrame, n: int = 128, seed: int = 42, id_col: str = "step_id") -> DataFrame:
    """A repeatable uniform sample of ``n`` distinct steps, without replacement.

    Each step gets a pseudo-random rank from a hash of ``(seed, id)``; the
    ``n`` smallest ranks win.  Only ids are compared; whole rows are then read
    for the ``n`` winners alone.
    """
    ids = steps.select(F.col(id_col).alias("_id")).distinct()
    chosen = ids.orderBy(F.xxhash64(F.lit(seed), F.col("_id")), "_id").limit(n)
    return distinct_rows(steps.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("_id")), "left_semi"), id_col)


def recent_steps(steps: DataFrame, n: int = 100_000, id_col: str = "step_id", ts: str = "ts",
                 buckets: int = 10_000) -> DataFrame:
    """The ``n`` distinct steps that come last in ``(ts, id)`` order: a bounded replay buffer.

    Rows are counted in equal spans of time, of which the latest that hold
    enough steps are kept.  Only their rows are de-duplicated and ordered;
    repeats of a step share its time, so none is parted from its copy.
    """
    order = [F.col(ts).desc(), F.col(id_col).desc()]
    seconds = F.col(ts).cast("double")
    low, high = steps.agg(F.min(seconds), F.max(seconds)).first()
    if low is not None and low < high:
        bucket = F.floor((seconds - low) * (buckets / (high - low)))
        counts = sorted(steps.where(F.col(ts).isNotNull()).groupBy(bucket.alias("bucket")).count().collect(), reverse=True)
        total, seen, wanted = sum(c for _, c in counts), 0, n
        for first, count in counts:
            seen += count
            if seen >= wanted and seen < total:
                recent = distinct_rows(steps.where(bucket >= first), id_col)
                if recent.count() >= n:
                    return recent.orderBy(*order).limit(n)
                wanted = 2 * seen  # many rows were repeats
    return distinct_rows(steps, id_col).orderBy(*order).limit(n)


def trailing_max(per_key: DataFrame, keys: list[str], pos: str, value: str, width: int, out: str) -> DataFrame:
    """Largest ``value`` over positions ``pos - width + 1 .. pos`` within ``keys``.

    Positions are cut into blocks of ``width``; every row also joins the
    next block's group, so each group holds at most two blocks and a range
    window inside it sees every row of the trailing span.  No key is ever
    gathered whole into one task.
    """
    block = F.floor(F.col(pos) / F.lit(width)).cast("long")
    home = per_key.withColumn("_block", block)
    spread = home.withColumn("_group", F.explode(F.array(F.col("_block"), F.col("_block") + 1)))
    w = Window.partitionBy(*keys, "_group").orderBy(F.col(pos)).rangeBetween(-(width - 1), 0)
    return (
        spread.withColumn(out, F.max(value).over(w))
        .where(F.col("_group") == F.col("_block"))
        .drop("_block", "_group")
    )
