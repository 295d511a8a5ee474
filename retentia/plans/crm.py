"""CRM extracts: match records to known customers, keep the current state of
every record, report per sync and feed recommendations back.

A CRM customer id matches a known customer when, trimmed of white space and
upper-cased, it equals a snapshot customer id exactly. Known ids are the
distinct snapshot ids (one row per key), so the id join is a join against a
unique side; a hot account key on the CRM side is split by adaptive
execution's skew-join handling, and every report aggregates records before
joining where it can.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import storage
from ..functions.numeric import round_even
from ..operators.dedup import latest_per_key
from ..session import saved, scratch_path
from ..sources.tables import read_table
from . import snapshots as snap

NO_ACTION = "no action needed"
STATE_COLUMNS = ["provider", "record_id", "object", "customer_id", "status", "amount",
                 "modified_at", "sync_id"]


def normalized_id(col: Column) -> Column:
    """Trim white space and upper-case; nothing else is normalized."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def normalized_object(col: Column) -> Column:
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def read_crm(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crm_records")


def known_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct customer ids of the snapshot table."""
    return (read_table(spark, base_dir, "account_snapshots")
            .select(F.col("customer_id").alias("_known_id")).distinct())


def with_match(df: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``matched``: the normalized CRM id is a known customer id."""
    keyed = df.withColumn("_norm_id", normalized_id(F.col("customer_id")))
    hits = known.withColumn("_hit", F.lit(True))
    out = keyed.join(hits, keyed["_norm_id"] == hits["_known_id"], "left")
    return out.withColumn("matched", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit", "_known_id")


def sync_versions(crm: DataFrame) -> DataFrame:
    """Each record's version within a sync: its latest modified_at row
    (identical repeats collapse)."""
    df = crm.withColumn("object", normalized_object(F.col("object")))
    return latest_per_key(df.select("sync_id", "provider", "object", "record_id", "modified_at",
                                    "customer_id"),
                          ["sync_id", "provider", "object", "record_id"], ["modified_at"])


def match_per_sync(crm: DataFrame, known: DataFrame) -> DataFrame:
    versions = with_match(sync_versions(crm), known)
    return versions.groupBy("sync_id", "provider", "object").agg(
        F.count(F.lit(1)).alias("records_received"),
        F.count_if("matched").alias("records_matched"))


def _rate(matched: str, received: str) -> Column:
    return round_even(F.col(matched) / F.greatest(F.col(received), F.lit(1)), 3)


def crm_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sync, provider and object: records received, matched and the rate."""
    per = match_per_sync(read_crm(spark, base_dir), known_customers(spark, base_dir))
    return per.withColumn("match_rate", _rate("records_matched", "records_received"))


def sync_outcomes(crm: DataFrame, known: DataFrame) -> DataFrame:
    per = match_per_sync(crm, known)
    totals = per.groupBy("sync_id").agg(
        F.sum("records_received").alias("records_received"),
        F.sum("records_matched").alias("records_matched"))
    info = (crm.withColumn("_object", normalized_object(F.col("object")))
            .groupBy("sync_id").agg(
                F.max("provider").alias("provider"), F.max("synced_at").alias("synced_at"),
                F.count_distinct(F.when(F.col("_object") == "accounts", F.col("record_id")))
                 .alias("account_records")))
    return (info.join(totals, "sync_id")
            .select("sync_id", "provider", "synced_at", "account_records", "records_received",
                    "records_matched", _rate("records_matched", "records_received").alias("match_rate"),
                    F.lit("completed").alias("status")))


def crm_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome row per CRM sync."""
    return sync_outcomes(read_crm(spark, base_dir), known_customers(spark, base_dir))


def merge_state(state: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge CRM record versions into a state keyed by (provider, record_id).

    The state keeps the newest version of every record, deleted ones included
    (as tombstones), so a late, older version never replaces a newer one and a
    replay changes nothing: the newest version is the greatest
    (modified_at, synced_at, sync_id), an order-independent choice.
    """
    cols = ["provider", "record_id", "modified_at", "synced_at", "sync_id", "object",
            "customer_id", "status", "amount", "is_deleted"]
    rows = incoming.select(*cols)
    if state is not None:
        rows = state.select(*cols).unionByName(rows)
    return latest_per_key(rows, ["provider", "record_id"], ["modified_at", "synced_at", "sync_id"])


def current_records(state: DataFrame) -> DataFrame:
    """Live records of a merged state: tombstones dropped, object normalized."""
    return (state.where(~F.col("is_deleted"))
            .withColumn("object", normalized_object(F.col("object")))
            .select(*STATE_COLUMNS))


def crm_state_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_records(merge_state(None, read_crm(spark, base_dir)))


def update_crm_state(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the extract into the stored state, as a new version of it, and
    return the records that are live then."""
    state_root = os.path.join(target_dir or scratch_path(spark, "crm"), "crm_state")
    merged = merge_state(_latest_version(spark, state_root), read_crm(spark, base_dir))
    path = os.path.join(state_root, f"v={_next_version(spark, state_root)}")
    merged.write.parquet(path)
    return current_records(spark.read.parquet(path))


def record_crm_syncs(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the extract into the stored state, append the outcome of each sync
    that the sync history lacks, and return the history."""
    target_dir = target_dir or scratch_path(spark, "crm")
    update_crm_state(spark, base_dir, target_dir)
    path = os.path.join(target_dir, "crm_sync_history")
    outcomes = crm_sync(spark, base_dir)
    columns = outcomes.columns
    if storage.is_complete(spark, path):
        outcomes = outcomes.join(spark.read.parquet(path).select("sync_id"), "sync_id", "left_anti")
    outcomes.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*columns)


def run_crm_sync(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """CRM sync job: update the stored state and the sync history, and return
    the newest 25 syncs."""
    history = record_crm_syncs(spark, base_dir, target_dir)
    w = Window.orderBy(F.col("synced_at").desc(), F.col("sync_id"))
    return history.orderBy(F.col("synced_at").desc(), F.col("sync_id")).limit(25) \
        .withColumn("rank", F.row_number().over(w))


def _next_version(spark: SparkSession, root: str) -> int:
    versions = [int(d.split("=", 1)[1]) for d in storage.list_names(spark, root) if d.startswith("v=")]
    return max(versions, default=-1) + 1


def _latest_version(spark: SparkSession, root: str) -> DataFrame | None:
    done = [int(d.split("=", 1)[1]) for d in storage.list_names(spark, root)
            if d.startswith("v=") and storage.is_complete(spark, f"{root}/{d}")]
    if not done:
        return None
    return spark.read.parquet(f"{root}/v={max(done)}")


def crm_feed(spark: SparkSession, base_dir: str, month=snap.LATEST, target_dir: str | None = None) -> DataFrame:
    """Write the month's recommendation feed, and count per provider the accounts,
    opportunities and cases currently synced and the customers in the feed."""
    feed = write_recommendation_feed(spark, base_dir, target_dir or scratch_path(spark, "crm-feed"), month)
    current = with_match(crm_state_upsert(spark, base_dir), known_customers(spark, base_dir))
    matched_id = F.when(F.col("matched"), F.col("_norm_id"))
    synced = current.groupBy("provider").agg(
        F.count_distinct(F.when(F.col("object") == "accounts", matched_id)).alias("accounts_synced"),
        F.count_if(F.col("object") == "opportunities").alias("opportunities_synced"),
        F.count_if(F.col("object") == "support_cases").alias("support_cases_synced"))
    pushed = feed.groupBy("provider").agg(F.count("*").alias("recommendations_pushed"))
    return synced.join(pushed, "provider", "left").fillna(0, "recommendations_pushed")


def write_recommendation_feed(spark: SparkSession, base_dir: str, target_dir: str,
                              month=snap.LATEST) -> DataFrame:
    """Write the recommendation feed: one row per matched customer and
    provider with the month's recommended action."""
    current = with_match(crm_state_upsert(spark, base_dir), known_customers(spark, base_dir))
    scored = snap.scored(spark, base_dir, month).select(
        F.col("customer_id").alias("_rec_id"), "recommended_action", "priority_level",
        "recommendation_explanation")
    feed = (current.where("matched").select("provider", F.col("_norm_id").alias("customer_id")).distinct()
            .join(scored, F.col("customer_id") == F.col("_rec_id")).drop("_rec_id")
            .where(F.col("recommended_action") != NO_ACTION))
    return saved(feed, os.path.join(target_dir, "crm_recommendation_feed"), "provider")


def crm_unmatched_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """CRM customer ids (as typed) that match no known customer. Rows are
    first reduced to one per distinct id, so the id join sees each id once."""
    crm = read_crm(spark, base_dir)
    per_id = crm.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("provider", "record_id").alias("records"),
        F.count_distinct("provider").alias("providers"))
    matched = with_match(per_id, known_customers(spark, base_dir))
    return matched.where(~F.col("matched")).select("customer_id", "rows", "records", "providers")


def approx_crm_distinct_accounts(spark: SparkSession, base_dir: str,
                                 relative_error: float = 0.01) -> DataFrame:
    """Per provider: exact rows and a HyperLogLog++ estimate of distinct
    normalized customer ids (relative standard deviation 1%)."""
    crm = read_crm(spark, base_dir)
    return crm.groupBy("provider").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(normalized_id(F.col("customer_id")), relative_error)
         .alias("approx_customers"))


# ------------------------------------------------------- reference SQL --

_NORM_ID = "upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g'))"
_NORM_OBJ = "lower(regexp_replace(object, '^\\s+|\\s+$', '', 'g'))"

CRM_MATCH_CTE = f"""
WITH known AS (SELECT DISTINCT customer_id AS known_id FROM account_snapshots),
versions AS (
  SELECT sync_id, provider, {_NORM_OBJ} AS object, record_id, customer_id
  FROM crm_records
  QUALIFY row_number() OVER (PARTITION BY sync_id, provider, {_NORM_OBJ}, record_id
                             ORDER BY modified_at DESC) = 1
),
matched AS (
  SELECT v.*, k.known_id IS NOT NULL AS matched
  FROM versions v LEFT JOIN known k ON {_NORM_ID.replace('customer_id', 'v.customer_id')} = k.known_id
),
per AS (
  SELECT sync_id, provider, object, CAST(count(*) AS BIGINT) AS records_received,
         CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS records_matched
  FROM matched GROUP BY sync_id, provider, object
)
"""

CRM_MATCH_SQL = CRM_MATCH_CTE + """
SELECT sync_id, provider, object, records_received, records_matched,
       round_even(records_matched / greatest(records_received, 1), 3) AS match_rate
FROM per"""

CRM_SYNC_SQL = CRM_MATCH_CTE + f""",
info AS (
  SELECT sync_id, max(provider) AS provider, max(synced_at) AS synced_at,
         CAST(count(DISTINCT record_id) FILTER (WHERE {_NORM_OBJ} = 'accounts') AS BIGINT) AS account_records
  FROM crm_records GROUP BY sync_id
),
totals AS (
  SELECT sync_id, CAST(sum(records_received) AS BIGINT) AS records_received,
         CAST(sum(records_matched) AS BIGINT) AS records_matched
  FROM per GROUP BY sync_id
)
SELECT i.sync_id, i.provider, i.synced_at, i.account_records, t.records_received, t.records_matched,
       round_even(t.records_matched / greatest(t.records_received, 1), 3) AS match_rate,
       'completed' AS status
FROM info i JOIN totals t USING (sync_id)"""

CRM_STATE_CTE = f"""
WITH latest AS (
  SELECT * FROM crm_records
  QUALIFY row_number() OVER (PARTITION BY provider, record_id
                             ORDER BY modified_at DESC, synced_at DESC, sync_id DESC) = 1
),
state AS (
  SELECT provider, record_id, {_NORM_OBJ} AS object, customer_id, status, amount, modified_at, sync_id
  FROM latest WHERE NOT is_deleted
)
"""

CRM_STATE_UPSERT_SQL = CRM_STATE_CTE + "SELECT * FROM state"


def crm_feed_sql() -> str:
    from .scored_snapshots_sql import SCORED_SNAPSHOTS_CTE
    body = SCORED_SNAPSHOTS_CTE.rstrip() + f""",
known AS (SELECT DISTINCT customer_id AS known_id FROM account_snapshots),
crm_latest AS (
  SELECT * FROM crm_records
  QUALIFY row_number() OVER (PARTITION BY provider, record_id
                             ORDER BY modified_at DESC, synced_at DESC, sync_id DESC) = 1
),
crm_state AS (
  SELECT provider, record_id, {_NORM_OBJ} AS object,
         {_NORM_ID} AS norm_id
  FROM crm_latest WHERE NOT is_deleted
),
crm_matched AS (
  SELECT s.*, CASE WHEN k.known_id IS NOT NULL THEN s.norm_id END AS matched_id
  FROM crm_state s LEFT JOIN known k ON s.norm_id = k.known_id
),
pushed AS (SELECT customer_id FROM current_month WHERE recommended_action <> 'no action needed')
SELECT provider,
       CAST(count(DISTINCT matched_id) FILTER (WHERE object = 'accounts') AS BIGINT) AS accounts_synced,
       CAST(count(*) FILTER (WHERE object = 'opportunities') AS BIGINT) AS opportunities_synced,
       CAST(count(*) FILTER (WHERE object = 'support_cases') AS BIGINT) AS support_cases_synced,
       CAST(count(DISTINCT matched_id) FILTER (WHERE matched_id IN (SELECT customer_id FROM pushed))
            AS BIGINT) AS recommendations_pushed
FROM crm_matched GROUP BY provider"""
    return body


CRM_FEED_SQL = crm_feed_sql()

CRM_UNMATCHED_IDS_SQL = f"""
WITH known AS (SELECT DISTINCT customer_id AS known_id FROM account_snapshots)
SELECT customer_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (provider, record_id)) AS BIGINT) AS records,
       CAST(count(DISTINCT provider) AS BIGINT) AS providers
FROM crm_records
WHERE customer_id IS NULL OR {_NORM_ID} NOT IN (SELECT known_id FROM known)
GROUP BY customer_id"""
