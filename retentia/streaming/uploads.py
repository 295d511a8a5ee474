"""Streaming batch scoring: upload lines and manifest rows arrive as
streams, in any order and micro-batch split. Every micro-batch is logged;
each upload it touches is re-scored from all of its lines so far (its
quantiles depend on all of its rows) and its output partition replaced.
When every line has arrived the output equals batch scoring of all uploads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..plans.uploads import score_uploads
from ..session import saved, scratch_path
from ..sources.uploads import strip_cr
from .merge_log import MergeLog
from .sources import run_to_completion, stream_table

SCORED = ("upload_id string, line_no int, customer_id string, churn_probability double, segment string, "
          "recommended_action string, priority_level string, expected_revenue_saved double")
OUTPUT_COLUMNS = [field.split()[0] for field in SCORED.split(", ")]


def run_batch_score_stream(spark: SparkSession, base_dir: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    lines_log = MergeLog(spark, os.path.join(root, "lines"), ["upload_id", "line_no"], ["line_no"])
    files_log = MergeLog(spark, os.path.join(root, "files"), ["upload_id"], ["uploaded_at"])
    output = os.path.join(root, "scored")
    lines = stream_table(spark, base_dir, "upload_lines", max_files_per_trigger).select(
        F.lit("line").alias("kind"), "upload_id", "line_no", "line",
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("timestamp").alias("uploaded_at"))
    files = stream_table(spark, base_dir, "upload_files", max_files_per_trigger).select(
        F.lit("file").alias("kind"), "upload_id", F.lit(None).cast("int").alias("line_no"),
        F.lit(None).cast("string").alias("line"), "file_name", "uploaded_at")
    arrivals = lines.unionByName(files)

    def update(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        lines_log.append(batch.where(F.col("kind") == "line").select("upload_id", "line_no", "line"),
                         batch_id)
        files_log.append(batch.where(F.col("kind") == "file").select("upload_id", "file_name", "uploaded_at"),
                         batch_id)
        touched = batch.select("upload_id").distinct()
        all_files, all_lines = files_log.state(), lines_log.state()
        if all_files is None or all_lines is None:
            batch.unpersist()
            return
        f = all_files.join(touched, "upload_id", "left_semi")
        ln = (all_lines.join(touched, "upload_id", "left_semi")
              .withColumn("line", strip_cr(F.col("line"))))
        scored = score_uploads(f, ln, None, with_clusters=False).select(*OUTPUT_COLUMNS)
        saved(scored, output, "upload_id")
        batch.unpersist()

    run_to_completion(arrivals, update, os.path.join(root, "checkpoint"))
    if not storage.exists(spark, output):  # no upload has arrived yet
        return spark.createDataFrame([], SCORED)
    return spark.read.schema(SCORED).parquet(output).select(*OUTPUT_COLUMNS)


def streaming_batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_batch_score_stream(spark, base_dir, scratch_path(spark, "upload-stream"))
