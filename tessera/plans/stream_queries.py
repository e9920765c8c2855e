"""Streaming jobs run to completion over the files present in a data folder.

Each call takes a fresh output and checkpoint folder under the session's
checkpoint folder, processes every file available now, and returns the
stored result.  A long-running deployment starts the same jobs from
``tessera.streaming.jobs`` with a processing-time trigger and a fixed
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path
from tessera.sources.tables import table_path
from tessera.streaming import jobs


def pole_episode_monitor(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    base = scratch_path(spark, "pole_episode_monitor")
    query = jobs.episode_monitor(spark, table_path(data_dir, "pole_frames"), f"{base}/totals", f"{base}/checkpoint",
                                 max_files_per_trigger)
    query.awaitTermination()
    return jobs.read_totals(spark, f"{base}/totals")


def transition_model_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    base = scratch_path(spark, "transition_model_stream")
    query = jobs.transition_model_stream(spark, table_path(data_dir, "grid_steps"), f"{base}/model",
                                         f"{base}/checkpoint", max_files_per_trigger)
    query.awaitTermination()
    return jobs.read_model(spark, f"{base}/model")
