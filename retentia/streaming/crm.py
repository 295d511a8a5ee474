"""Continuous CRM upsert: record versions stream in by sync; the current
state keeps the newest version of each (provider, record_id), applies
deletions (tombstones stay in the state, so a late older version never
resurrects a record) and survives restarts and redelivered micro-batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators.dedup import latest_per_key
from ..plans.crm import current_records
from ..session import scratch_path
from .merge_log import MergeLog
from .sources import run_to_completion, stream_table

KEYS = ["provider", "record_id"]
ORDER = ["modified_at", "synced_at", "sync_id"]
STATE_COLUMNS = KEYS + ORDER + ["object", "customer_id", "status", "amount", "is_deleted"]


def crm_state_log(spark: SparkSession, root: str) -> MergeLog:
    return MergeLog(spark, os.path.join(root, "state"), KEYS, ORDER)


def run_crm_upsert(spark: SparkSession, base_dir: str, root: str,
                   max_files_per_trigger: int | None = None, compact: bool = True) -> DataFrame:
    """Apply all CRM rows available now; returns the live records."""
    log = crm_state_log(spark, root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # Reduce the micro-batch to one version per record before logging it.
        log.append(latest_per_key(batch.select(*STATE_COLUMNS), KEYS, ORDER), batch_id)

    stream = stream_table(spark, base_dir, "crm_records", max_files_per_trigger)
    run_to_completion(stream, upsert, os.path.join(root, "checkpoint"), None)
    if compact:
        log.compact()
    return current_records(log.state())


def streaming_crm_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the CRM extract into a fresh state and return its live records."""
    return run_crm_upsert(spark, base_dir, scratch_path(spark, "crm-stream"))
