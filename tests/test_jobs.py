"""Writing jobs: outputs land where they should and reruns are harmless."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from retentia.plans import crm


def _folder(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"retentia-{prefix}-")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_crm_sync_job_versions_state_and_keeps_history(spark, small_dir):
    target = _folder("crm")
    first = crm.run_crm_sync(spark, small_dir, target)
    second = crm.run_crm_sync(spark, small_dir, target)
    assert first.count() <= 25 and second.count() <= 25
    history = spark.read.parquet(os.path.join(target, "crm_sync_history"))
    assert history.count() == crm.crm_sync(spark, small_dir).count()
    versions = sorted(os.listdir(os.path.join(target, "crm_state")))
    assert versions == ["v=0", "v=1"]
    live = crm.current_records(spark.read.parquet(os.path.join(target, "crm_state", "v=1")))
    assert _rows(live) == _rows(crm.crm_state_upsert(spark, small_dir))
    feed = crm.write_recommendation_feed(spark, small_dir, target)
    assert feed.where(F.col("recommended_action") == "no action needed").count() == 0
