"""Streaming readers for the source tables and a runner for restartable,
run-to-completion streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path


def stream_path(path: str) -> str:
    """A file stream needs a folder or a glob; a single Parquet file is
    streamed through a one-file glob of its own name."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    return path[:-1] + f"[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files under ``path`` with the schema of what is there
    now (a file stream needs a fixed schema)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(base_dir, name), max_files_per_trigger)


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``handler`` (called once
    per micro-batch with its id), keeping progress in ``checkpoint``; a rerun
    with the same checkpoint resumes where the last run stopped."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
