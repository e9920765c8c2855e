"""Streaming jobs equal their batch forms, across micro-batch splits and a restart."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import decision_queries as dq
from tessera.plans import pole_queries as pq
from tessera.plans import stream_queries as sq
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tests.frames import _norm


def _split_with_repeats(spark, data_dir, table, id_col, parts, folder):
    """Write the table as ``parts`` files, in shuffled order, and repeat some rows in a later file."""
    df = read_table(spark, data_dir, table)
    shuffled = df.withColumn("_part", (F.xxhash64(F.col(id_col)) % parts + parts) % parts)
    paths = []
    for i in range(parts):
        chunk = shuffled.where(F.col("_part") == i).drop("_part")
        if i > 0:
            chunk = chunk.unionByName(shuffled.where(F.col("_part") == i - 1).drop("_part").limit(25))
        path = os.path.join(folder, f"part-{i:02d}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _rows(df, cols):
    return sorted(tuple(_norm(r[c]) for c in cols) for r in df.collect())


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tessera-stream-")


def test_episode_monitor_survives_restart_and_equals_batch(spark, odd_dir, folder):
    parts = _split_with_repeats(spark, odd_dir, "pole_frames", "frame_id", 4, os.path.join(folder, "staged"))
    source = os.path.join(folder, "source")
    os.makedirs(source)
    out, ckpt = os.path.join(folder, "totals"), os.path.join(folder, "ckpt")
    for path in parts[:2]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    jobs.episode_monitor(spark, source + "/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
    for path in parts[2:]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    query = jobs.episode_monitor(spark, source + "/*", out, ckpt, max_files_per_trigger=1)
    query.awaitTermination()
    got = jobs.read_totals(spark, out)
    frames = pq.frames(spark, odd_dir)
    exp = frames.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("frames"), F.count_if("done").alias("episodes_finished"),
        F.max("step_count").alias("best_step_count"))
    cols = ["run_name", "frames", "episodes_finished", "best_step_count"]
    assert _rows(got, cols) == _rows(exp, cols)
    blocks = frames.select(F.shiftright("frame_id", jobs.BLOCK_BITS)).distinct().count()
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == blocks < frames.count() / 100, "one state row for each block of ids"


def test_transition_model_stream_survives_restart_and_equals_batch(spark, odd_dir, folder):
    parts = _split_with_repeats(spark, odd_dir, "grid_steps", "step_id", 4, os.path.join(folder, "staged"))
    source = os.path.join(folder, "source")
    os.makedirs(source)
    model, ckpt = os.path.join(folder, "model"), os.path.join(folder, "ckpt")
    os.rename(parts[0], os.path.join(source, os.path.basename(parts[0])))
    jobs.transition_model_stream(spark, source + "/*", model, ckpt, max_files_per_trigger=1, compact_every=3).awaitTermination()
    for path in parts[1:]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    jobs.transition_model_stream(spark, source + "/*", model, ckpt, max_files_per_trigger=1, compact_every=3).awaitTermination()
    got = jobs.read_model(spark, model)
    exp = dq.transition_model(spark, odd_dir)
    cols = ["env_id", "state", "action", "next_state", "visits", "prob", "mean_reward"]
    g, e = _rows(got, cols), _rows(exp, cols)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[:5] == b[:5] and a[5] == pytest.approx(b[5]) and a[6] == pytest.approx(b[6])
    assert {n.split("=")[0] for n in os.listdir(model)} == {"base", "delta"}
    assert jobs.stored_counts(spark, model).inputFiles() and not any("delta=0" in f for f in jobs.stored_counts(spark, model).inputFiles())


def test_stream_queries_over_a_table_folder(spark, sf001):
    got = sq.pole_episode_monitor(spark, sf001)
    assert got.count() == pq.frames(spark, sf001).select("run_name").distinct().count()
    assert sq.transition_model_stream(spark, sf001).count() == dq.transition_model(spark, sf001).count()


def test_each_task_writes_the_totals_that_it_summed(spark, folder):
    frames = spark.range(400).selectExpr("id AS frame_id", "concat('run ', id % 40) AS run_name", "int(id % 7) AS step_count", "id % 7 = 6 AS done")
    source, out = os.path.join(folder, "source"), os.path.join(folder, "totals")
    frames.write.parquet(source)
    jobs.episode_monitor(spark, source, out, os.path.join(folder, "ckpt")).awaitTermination()
    totals = jobs.read_totals(spark, out)
    assert len(totals.inputFiles()) > 1, "a task that sums all partitions holds the memory of each"
    assert _rows(totals, ["run_name", "frames"]) == sorted((f"run {k}", 10) for k in range(40))


def test_replayed_batches_change_nothing(spark, odd_dir, folder):
    parts = _split_with_repeats(spark, odd_dir, "grid_steps", "step_id", 3, os.path.join(folder, "staged"))
    source = os.path.join(folder, "source")
    os.makedirs(source)
    model, ckpt = os.path.join(folder, "model"), os.path.join(folder, "ckpt")

    def run():
        jobs.transition_model_stream(spark, source + "/*", model, ckpt, max_files_per_trigger=1, compact_every=2).awaitTermination()
        return {(r.env_id, r.state, r.action, r.next_state): r.visits for r in jobs.stored_counts(spark, model).collect()}

    for path in parts[:2]:
        os.rename(path, os.path.join(source, os.path.basename(path)))
    before, commits = run(), os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # as if the job had stopped before it noted the batch as done
        os.remove(os.path.join(commits, name))
    assert run() == before
    os.rename(parts[2], os.path.join(source, os.path.basename(parts[2])))
    steps = read_table(spark, odd_dir, "grid_steps").select("step_id").distinct().count()
    assert sum(run().values()) == steps > sum(before.values())


def test_replayed_totals_change_nothing(spark, odd_dir, folder):
    parts = _split_with_repeats(spark, odd_dir, "pole_frames", "frame_id", 2, os.path.join(folder, "source"))
    out, ckpt = os.path.join(folder, "totals"), os.path.join(folder, "ckpt")
    for _ in parts:  # the second run repeats the last batch, as if the first had stopped before it noted it as done
        jobs.episode_monitor(spark, os.path.join(folder, "source") + "/*", out, ckpt, max_files_per_trigger=1).awaitTermination()
        commits = os.path.join(ckpt, "commits")
        last = max(int(n) for n in os.listdir(commits) if n.isdigit())
        for name in (str(last), f".{last}.crc"):
            os.remove(os.path.join(commits, name))
    totals = jobs.read_totals(spark, out).agg(F.sum("frames")).first()[0]
    assert last == 1 and totals == read_table(spark, odd_dir, "pole_frames").select("frame_id").distinct().count()
