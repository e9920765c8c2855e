"""Structured Streaming jobs over frame and step logs.

Both jobs read Parquet files as a stream with a declared schema and keep
their progress (source offsets and operator state) in a checkpoint folder,
so a stopped job restarts where it left off without losing or repeating
rows.  Repeated rows share their id and may arrive in any later micro-batch,
so every id has to be remembered.  Ids count up, so they are kept as bits:
one compressed bitmap for each block of ids instead of one state row for
each id.  Blocks are spread over the shuffle partitions by their number, and
their rows are summed where the bitmap is, so only sums leave the operator.

* ``episode_monitor`` adds each micro-batch to the running totals per
  training run, a small table that every batch writes anew.
* ``transition_model_stream`` stores the counts of each micro-batch as a
  delta of the model table, with the rows that the batch touched.  Every
  few batches the deltas so far are merged into a new base.  Readers add the
  deltas since the newest base to it.

Outputs are write-once: each batch writes a fresh ``attempt=<id>`` folder
under its own number, and only complete attempts count.  A batch replayed
after a failure finds its attempt and stores nothing.  Nothing is ever
overwritten or deleted; older batches can be pruned by the table's retention
policy.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import GRID_STEPS, POLE_FRAMES

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MODEL_KEYS = ("env_id", "state", "action", "next_state")
COUNTS = "env_id long, state long, action int, next_state long, visits long, reward_sum double"
TOTALS = "run_name string, frames long, episodes_finished long, best_step_count int"
#: Ids that share one bitmap, as a power of two.
BLOCK_BITS = 12
#: Batches after which the model's deltas are merged.
COMPACT_EVERY = 20


def _use_rocksdb(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def _stream_path(spark: SparkSession, path: str) -> str:
    """The path to stream from: a folder or glob as given; a single file as a glob matching only it.

    The file source treats a plain path as its base folder, so a table kept
    as one file is passed as a pattern with its last character bracketed.
    """
    if any(ch in path for ch in "*?[{"):
        return path
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def _stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(_stream_path(spark, path))


def _run_only(batch: DataFrame) -> None:
    """Run a batch whose result is stored already, because Spark waits for its state."""
    batch.write.format("noop").mode("overwrite").save()


def sums_of_new_rows(rows: DataFrame, id_col: str, sums: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """``sums`` of the rows whose id no earlier row of the stream had, for each block of ids by itself."""
    width = 1 << BLOCK_BITS

    def update(key, batches, state):
        seen = np.frombuffer(zlib.decompress(state.get[0]), np.uint8) if state.exists else np.zeros(width // 8, np.uint8)
        known = np.unpackbits(seen).astype(bool)
        for batch in batches:
            own = batch.drop_duplicates("_place")
            own = own[~known[own["_place"]]]
            if len(own):
                known[own["_place"]] = True
                yield sums(own)
        state.update((zlib.compress(np.packbits(known).tobytes()),))

    place = F.col(id_col).bitwiseAND(F.lit(width - 1)).cast("int")
    return rows.select("*", place.alias("_place"), F.shiftright(id_col, BLOCK_BITS).alias("_block")).groupBy("_block").applyInPandasWithState(
        update, schema, "seen binary", "append", "NoTimeout")


# -- running totals per training run ------------------------------------------------

def episode_sums(frames: pd.DataFrame) -> pd.DataFrame:
    """Frames, finished episodes and best step count per run."""
    return frames.groupby("run_name", as_index=False, dropna=False).agg(
        frames=("done", "size"), episodes_finished=("done", "sum"), best_step_count=("step_count", "max"))


def episode_monitor(spark: SparkSession, source_path: str, output_path: str, checkpoint_path: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    processing_time: str | None = None):
    """Start the running-totals stream; returns the started query.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs on ``processing_time`` triggers until stopped.  After
    every micro-batch the whole totals table (one row per run) is written
    below ``output_path`` as the last one plus the batch.
    """
    _use_rocksdb(spark)
    frames = _stream(spark, source_path, POLE_FRAMES, max_files_per_trigger).select("frame_id", "run_name", "step_count", "done")
    new = sums_of_new_rows(frames, "frame_id", episode_sums, TOTALS)

    def store(batch: DataFrame, batch_id: int) -> None:
        if _complete_attempt(spark, _batch_path(output_path, "batch", batch_id)):
            _run_only(batch)
            return
        earlier = _latest(spark, output_path, "batch", before=batch_id)
        both = batch.unionByName(spark.read.schema(TOTALS).parquet(earlier)) if earlier else batch
        totals = both.groupBy("run_name").agg(
            F.sum("frames").alias("frames"), F.sum("episodes_finished").alias("episodes_finished"), F.max("best_step_count").alias("best_step_count"))
        totals.write.mode("errorifexists").parquet(_new_attempt(output_path, "batch", batch_id))

    writer = new.writeStream.outputMode("append").foreachBatch(store) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """The totals written after the latest completed micro-batch."""
    latest = _latest(spark, output_path, "batch")
    if latest is None:
        raise FileNotFoundError(f"no totals under {output_path}")
    return spark.read.parquet(latest).select(
        "run_name", F.col("frames").cast("bigint"), F.col("episodes_finished").cast("bigint"),
        F.col("best_step_count").cast("int"),
    )


# -- transition model merged batch by batch ---------------------------------------

def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batch_path(base: str, kind: str, number: int) -> str:
    return f"{base.rstrip('/')}/{kind}={number}"


def _new_attempt(base: str, kind: str, number: int) -> str:
    return f"{_batch_path(base, kind, number)}/attempt={uuid.uuid4().hex}"


def _complete_attempt(spark: SparkSession, batch_path: str) -> str | None:
    """A completely written attempt folder under ``batch_path``, or None."""
    fs, p = _hadoop_fs(spark, batch_path)
    if not fs.exists(p):
        return None
    for status in fs.listStatus(p):
        if status.getPath().getName().startswith("attempt=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            return status.getPath().toString()
    return None


def _numbers(spark: SparkSession, base: str, kind: str) -> list[int]:
    fs, p = _hadoop_fs(spark, base)
    if not fs.exists(p):
        return []
    prefix = f"{kind}="
    return sorted(int(s.getPath().getName()[len(prefix):]) for s in fs.listStatus(p)
                  if s.getPath().getName().startswith(prefix))


def _latest(spark: SparkSession, base: str, kind: str, before: int | None = None) -> str | None:
    """The complete attempt of the highest-numbered batch (below ``before`` when given)."""
    for number in reversed(_numbers(spark, base, kind)):
        if before is not None and number >= before:
            continue
        found = _complete_attempt(spark, _batch_path(base, kind, number))
        if found:
            return found
    return None


def step_counts(steps: pd.DataFrame) -> pd.DataFrame:
    """Visits and reward sums per (env, state, action, next state)."""
    return steps.groupby(list(MODEL_KEYS), as_index=False, dropna=False).agg(visits=("reward", "size"), reward_sum=("reward", "sum"))


def merged(counts: DataFrame) -> DataFrame:
    """Counts with equal model keys added up."""
    return counts.groupBy(*MODEL_KEYS).agg(F.sum("visits").alias("visits"), F.sum("reward_sum").alias("reward_sum"))


def stored_counts(spark: SparkSession, model_path: str) -> DataFrame | None:
    """The newest base of the model and all deltas since; None if nothing is stored."""
    bases = [b for b in _numbers(spark, model_path, "base") if _complete_attempt(spark, _batch_path(model_path, "base", b))]
    parts = [("base", b) for b in bases[-1:]]
    parts += [("delta", d) for d in _numbers(spark, model_path, "delta") if not bases or d > bases[-1]]
    found = [p for p in (_complete_attempt(spark, _batch_path(model_path, *part)) for part in parts) if p]
    return merged(spark.read.schema(COUNTS).parquet(*found)) if found else None


def model_from_counts(counts: DataFrame) -> DataFrame:
    """Outcome probabilities and mean rewards from stored counts."""
    pair_total = F.sum("visits").over(Window.partitionBy("state", "action"))
    return counts.select(
        *MODEL_KEYS, F.col("visits").cast("bigint").alias("visits"),
        (F.col("visits") / pair_total).alias("prob"),
        (F.col("reward_sum") / F.col("visits")).alias("mean_reward"),
    )


def transition_model_stream(spark: SparkSession, source_path: str, model_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True,
                            processing_time: str | None = None, compact_every: int = COMPACT_EVERY):
    """Start the stream that merges each micro-batch into the stored model counts.

    Batch ``b`` adds ``delta=b`` to the table at ``model_path``, and every
    ``compact_every`` batches also ``base=b``, which stands for all deltas up
    to it.  Returns the started query.
    """
    _use_rocksdb(spark)
    steps = _stream(spark, source_path, GRID_STEPS, max_files_per_trigger).select("step_id", *MODEL_KEYS, "reward")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if _complete_attempt(spark, _batch_path(model_path, "delta", batch_id)):
            _run_only(batch)
        else:
            merged(batch).write.mode("errorifexists").parquet(_new_attempt(model_path, "delta", batch_id))
        if (batch_id + 1) % compact_every == 0 and not _complete_attempt(spark, _batch_path(model_path, "base", batch_id)):
            stored_counts(spark, model_path).write.mode("errorifexists").parquet(_new_attempt(model_path, "base", batch_id))

    writer = sums_of_new_rows(steps, "step_id", step_counts, COUNTS).writeStream.outputMode("append").foreachBatch(merge) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "10 seconds")
    return writer.start()


def read_model(spark: SparkSession, model_path: str) -> DataFrame:
    """The transition model from the stored counts."""
    counts = stored_counts(spark, model_path)
    if counts is None:
        raise FileNotFoundError(f"no model under {model_path}")
    return model_from_counts(counts)
