"""Streaming merges end equal to their batch versions, across a stop and
restart, with micro-batches in shuffled order and one delivered twice."""

from __future__ import annotations

import os
import random
import shutil
import tempfile

import pytest

from retentia.plans import crm
from retentia.streaming import crm as crm_stream
from retentia.streaming import snapshots as snap_stream

from .compare import assert_same_rows

PIECES = 4


def _split_tables(spark, source_dir, names, work):
    """Copy tables into ``work/all/<name>.parquet/`` as several files each."""
    for name in names:
        df = spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))
        df.repartition(PIECES).write.mode("overwrite").parquet(os.path.join(work, "all", f"{name}.parquet"))


def _deliver(work, names, fraction, seed, repeat_one=False):
    """Move a share of each table's files (in shuffled order) into the
    streamed folder ``work/live``; optionally deliver one file twice."""
    for name in names:
        src = os.path.join(work, "all", f"{name}.parquet")
        dst = os.path.join(work, "live", f"{name}.parquet")
        os.makedirs(dst, exist_ok=True)
        files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
        random.Random(seed).shuffle(files)
        have = set(os.listdir(dst))
        todo = [f for f in files if f not in have]
        take = todo if fraction >= 1 else todo[: max(1, int(len(files) * fraction))]
        for f in take:
            shutil.copy(os.path.join(src, f), os.path.join(dst, f))
        if repeat_one and take:
            shutil.copy(os.path.join(src, take[0]), os.path.join(dst, "again-" + take[0]))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="retentia-stream-")


def _run_twice(spark, sf_dir, work, names, runner):
    _split_tables(spark, sf_dir, names, work)
    root = os.path.join(work, "state")
    _deliver(work, names, 0.5, seed=1)
    runner(os.path.join(work, "live"), root)
    _deliver(work, names, 1.0, seed=2, repeat_one=True)
    return runner(os.path.join(work, "live"), root)


def test_crm_stream_equals_batch_merge(spark, sf_dir, work):
    got = _run_twice(spark, sf_dir, work, ["crm_records"],
                     lambda base, root: crm_stream.run_crm_upsert(spark, base, root, max_files_per_trigger=1))
    expected = crm.crm_state_upsert(spark, sf_dir)
    assert_same_rows(got.toPandas(), expected.toPandas(), ["provider", "record_id"])


def test_snapshot_upsert_keeps_newest_row_per_customer(spark, sf_dir, duck, work):
    got = _run_twice(spark, sf_dir, work, ["account_snapshots"],
                     lambda base, root: snap_stream.run_snapshot_upsert(spark, base, root, max_files_per_trigger=1))
    expected = duck.execute("""
        SELECT customer_id, snapshot_id, snapshot_date, ingested_at FROM account_snapshots
        QUALIFY row_number() OVER (PARTITION BY customer_id
                                   ORDER BY snapshot_date DESC, ingested_at DESC, snapshot_id DESC) = 1""").fetchdf()
    assert_same_rows(got.select("customer_id", "snapshot_id", "snapshot_date", "ingested_at").toPandas(),
                     expected, ["customer_id"])
