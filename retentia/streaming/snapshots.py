"""Streaming snapshot jobs: the newest snapshot per customer, and monthly
portfolio figures that stay correct while snapshots, corrections and late
rows arrive.

Both keep their input in a merge log (one folder per micro-batch, replays
overwrite their own folder), so a restart with the same checkpoint neither
loses nor double counts rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.dedup import SNAPSHOT_KEYS, SNAPSHOT_ORDER, latest_per_key
from ..operators.enrich import score_and_enrich
from ..plans.portfolio import kpis
from ..session import saved, scratch_path
from ..sources.tables import normalize_doubles
from .merge_log import MergeLog
from .sources import run_to_completion, stream_table

KPIS = ("snapshot_date date, total_customers long, predicted_churn_rate double, high_risk_customers long, "
        "total_monthly_recurring_revenue double, total_estimated_clv double, revenue_at_risk double, "
        "expected_revenue_saved double, average_satisfaction_score double, average_nps_score double")
KPI_COLUMNS = [field.split()[0] for field in KPIS.split(", ")]
NEWEST_ORDER = ["snapshot_date", "ingested_at", "snapshot_id"]


def run_snapshot_upsert(spark: SparkSession, base_dir: str, root: str,
                        max_files_per_trigger: int | None = None, compact: bool = True) -> DataFrame:
    """Merge deliveries into a table keyed by customer_id: a row replaces the
    stored one only when its (snapshot_date, ingested_at, snapshot_id) is
    greater, so late rows never overwrite a newer month."""
    log = MergeLog(spark, os.path.join(root, "current"), ["customer_id"], NEWEST_ORDER)

    def merge(batch: DataFrame, batch_id: int) -> None:
        log.append(latest_per_key(batch, ["customer_id"], NEWEST_ORDER), batch_id)

    stream = stream_table(spark, base_dir, "account_snapshots", max_files_per_trigger)
    run_to_completion(stream, merge, os.path.join(root, "checkpoint"))
    if compact:
        log.compact()
    return log.state()


def snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    state = run_snapshot_upsert(spark, base_dir, scratch_path(spark, "snapshot-upsert"))
    return state.select("customer_id", "snapshot_id", "snapshot_date", "ingested_at")


def run_portfolio_kpis(spark: SparkSession, base_dir: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly KPIs current. Each micro-batch is logged (partitioned by
    month), then every month it touches is recomputed from all of that
    month's rows so far: the current row per customer month, the month's
    quantiles, the rules and the KPI aggregate. KPI rows are replaced per
    month."""
    log = MergeLog(spark, os.path.join(root, "snapshots"), list(SNAPSHOT_KEYS), list(SNAPSHOT_ORDER),
                   partition_by=["snapshot_date"])
    output = os.path.join(root, "kpis")

    def update(batch: DataFrame, batch_id: int) -> None:
        reduced = latest_per_key(batch, SNAPSHOT_KEYS, SNAPSHOT_ORDER)
        log.append(reduced, batch_id)
        months = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        if not months:
            return
        month_rows = log.rows().where(F.col("snapshot_date").isin(months))
        current = latest_per_key(normalize_doubles(month_rows), SNAPSHOT_KEYS, SNAPSHOT_ORDER)
        figures = kpis(score_and_enrich(current, None, "snapshot_date", len(months)))
        saved(figures, output, "snapshot_date")

    stream = stream_table(spark, base_dir, "account_snapshots", max_files_per_trigger)
    run_to_completion(stream, update, os.path.join(root, "checkpoint"))
    if not storage.exists(spark, output):  # no snapshot has arrived yet
        return spark.createDataFrame([], KPIS)
    return spark.read.schema(KPIS).parquet(output)


def streaming_portfolio_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    out = run_portfolio_kpis(spark, base_dir, scratch_path(spark, "portfolio-stream"))
    return out.select(*KPI_COLUMNS)
