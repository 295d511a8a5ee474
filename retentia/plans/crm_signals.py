"""What the CRM knew about each customer at the time of each snapshot."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum, r2
from ..operators.running import running_before
from ..session import saved, scratch_path
from . import snapshots as snap
from .crm import normalized_id, normalized_object, read_crm

OPEN_CASE = ("new", "open", "escalated")
DAY_MICROS = 86_400_000_000


def current_spans(crm: DataFrame) -> DataFrame:
    """Every version of a record with the days on which it is the current one.

    A version is known from the day after its sync (``since``) and holds up to
    and including the day (``until``) on which a newer version was synced, null
    if none was. Versions overtaken before they arrived have no such day.
    One record may have any number of versions."""
    versions = crm.distinct().withColumn("since", F.floor(F.unix_micros("synced_at") / F.lit(DAY_MICROS)).cast("int"))
    newest_first = [F.col(name).desc() for name in ("modified_at", "synced_at", "sync_id")]
    spans = running_before(versions, ["provider", "record_id"], newest_first, maxima={"_sooner": -F.col("since")})
    until = -F.col("_sooner")
    return spans.withColumn("until", until).where(until.isNull() | (until > F.col("since"))).drop("_sooner")


def signals(crm: DataFrame, months: list) -> DataFrame:
    """Open cases, opportunities and the latest change per customer and month.

    Records that are current in the same months are added up first, so the
    rows per customer depend on the number of months, not of records."""
    day = F.unix_date
    known = F.filter(F.array(*[F.lit(m) for m in months]).cast("array<date>"), lambda m: (day(m) > F.col("since")) & (
        F.col("until").isNull() | (day(m) <= F.col("until"))))
    kind, status = normalized_object(F.col("object")), F.col("status")
    case, opportunity = kind == "support_cases", (kind == "opportunities") & (status == "open")
    live = current_spans(crm).where(~F.col("is_deleted")).select(
        normalized_id(F.col("customer_id")).alias("customer_id"), known.alias("months"), "modified_at",
        (case & status.isin(*OPEN_CASE)).alias("open_case"), (case & (status == "escalated")).alias("escalated"),
        opportunity.alias("opportunity"), F.when(opportunity, F.col("amount")).alias("amount"))
    alike = live.where("customer_id is not null and size(months) > 0").groupBy("customer_id", "months").agg(
        F.count_if("open_case").alias("open_support_cases"), F.count_if("escalated").alias("escalated_cases"),
        F.count_if("opportunity").alias("open_opportunities"), exact_sum("amount").alias("amount"),
        F.max("modified_at").alias("last_change_at"))
    counts = ("open_support_cases", "escalated_cases", "open_opportunities")
    return alike.withColumn("snapshot_date", F.explode("months")).groupBy("customer_id", "snapshot_date").agg(
        *[F.sum(name).alias(name) for name in counts], r2(exact_sum("amount")).alias("open_opportunity_amount"),
        F.max("last_change_at").alias("last_change_at"))


def crm_features(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the CRM signals of every customer month, with its churn label, for training.

    A row sees only what was synced before its snapshot date began (UTC), so
    later syncs never change it."""
    rows = snap.deduplicated(spark, base_dir, columns=["churn"])
    months = sorted(r[0] for r in snap.raw_snapshots(spark, base_dir).select("snapshot_date").distinct().collect())
    known = signals(read_crm(spark, base_dir), months)
    counts = ["open_support_cases", "escalated_cases", "open_opportunities", "open_opportunity_amount"]
    features = rows.join(known, ["customer_id", "snapshot_date"], "left").fillna(0, counts).select(
        "snapshot_id", "customer_id", "snapshot_date", "churn", *counts, "last_change_at")
    return saved(features, os.path.join(target_dir or scratch_path(spark, "crm-features"), "crm_features"))


CRM_FEATURES_SQL = """
WITH snapshots AS (
  SELECT snapshot_id, customer_id, snapshot_date, churn FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY ingested_at DESC, snapshot_id DESC) = 1
),
known AS (
  SELECT m.snapshot_date, c.*, lower(regexp_replace(object, '^\\s+|\\s+$', '', 'g')) AS kind,
         upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS account
  FROM (SELECT DISTINCT snapshot_date FROM snapshots) m
  JOIN crm_records c ON timezone('UTC', c.synced_at) < m.snapshot_date
  QUALIFY row_number() OVER (PARTITION BY m.snapshot_date, provider, record_id
                             ORDER BY modified_at DESC, synced_at DESC, sync_id DESC) = 1
),
signals AS (
  SELECT account AS customer_id, snapshot_date,
         count(*) FILTER (kind = 'support_cases' AND status IN ('new', 'open', 'escalated')) AS open_support_cases,
         count(*) FILTER (kind = 'support_cases' AND status = 'escalated') AS escalated_cases,
         count(*) FILTER (kind = 'opportunities' AND status = 'open') AS open_opportunities,
         round(sum(amount) FILTER (kind = 'opportunities' AND status = 'open'), 2) AS open_opportunity_amount,
         max(modified_at) AS last_change_at
  FROM known WHERE NOT is_deleted GROUP BY 1, 2
)
SELECT snapshot_id, customer_id, snapshot_date, churn, coalesce(open_support_cases, 0) AS open_support_cases,
       coalesce(escalated_cases, 0) AS escalated_cases, coalesce(open_opportunities, 0) AS open_opportunities,
       coalesce(open_opportunity_amount, 0) AS open_opportunity_amount, last_change_at
FROM snapshots LEFT JOIN signals USING (customer_id, snapshot_date)"""
