"""How long changes in the CRM systems take to arrive, and how many arrive too late to count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.running import group_quantiles, running_before
from .crm import normalized_object, read_crm

QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}


def sync_lag(crm: DataFrame) -> DataFrame:
    """Delay between change and sync per provider and object, and the share of late versions.

    A version is late when an earlier sync had already delivered a newer one of
    the same record. Versions are walked through in order of arrival, older
    changes of a sync first, so a sync never makes its own versions late."""
    versions = crm.distinct().select(
        "provider", normalized_object(F.col("object")).alias("object"), "record_id", "synced_at", "modified_at",
        ((F.unix_micros("synced_at") - F.unix_micros("modified_at")) / 1e6).alias("delay"))
    arrived = running_before(versions, ["provider", "record_id"], [F.col("synced_at"), F.col("modified_at")],
                             maxima={"newest": F.col("modified_at")})
    keys = ["provider", "object"]
    figures = arrived.groupBy(*keys).agg(
        F.count("*").alias("versions"), F.min("delay").alias("min_delay"), F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"), F.count_if(F.col("newest") > F.col("modified_at")).alias("late_versions"))
    return figures.join(group_quantiles(versions, keys, "delay", QUANTILES), keys).select(
        *keys, "versions", "min_delay", "mean_delay", *QUANTILES, "max_delay", "late_versions",
        (F.col("late_versions") / F.col("versions")).alias("late_share"))


def crm_sync_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return sync_lag(read_crm(spark, base_dir))


CRM_SYNC_LAG_SQL = """
WITH versions AS (
  SELECT *, lower(regexp_replace(object, '^\\s+|\\s+$', '', 'g')) AS kind,
         (epoch_us(synced_at) - epoch_us(modified_at)) / 1e6 AS delay
  FROM (SELECT DISTINCT * FROM crm_records)
),
late AS (
  SELECT DISTINCT v.provider, v.record_id, v.synced_at, v.modified_at
  FROM versions v JOIN versions e USING (provider, record_id)
  WHERE e.synced_at < v.synced_at AND e.modified_at > v.modified_at
)
SELECT provider, kind AS object, count(*) AS versions, min(delay) AS min_delay, avg(delay) AS mean_delay,
       quantile_cont(delay, 0.5) AS p50_delay, quantile_cont(delay, 0.9) AS p90_delay,
       quantile_cont(delay, 0.99) AS p99_delay, max(delay) AS max_delay, count(l.record_id) AS late_versions,
       count(l.record_id) / count(*) AS late_share
FROM versions v LEFT JOIN late l USING (provider, record_id, synced_at, modified_at) GROUP BY ALL"""
