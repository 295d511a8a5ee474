"""Row-level jobs over the current snapshots: deduplication, derived
features, the stand-in score, value, quantiles and the business rules.

Every function takes ``(spark, base_dir)`` where ``base_dir`` holds the
source tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..operators.dedup import dedup_snapshots_with_counts
from ..operators.thresholds import approx_batch_thresholds, batch_thresholds
from ..session import saved, scratch_path
from . import snapshots as snap
from .scored_snapshots_sql import (REASONS_ARRAY_SQL, explanation_sql, rationale_sql,
                                   scored_query, strategy_sql)


def snapshot_dedup(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the current row of every customer and month, all columns kept, and
    list the rows with their version counts."""
    current = dedup_snapshots_with_counts(snap.raw_snapshots(spark, base_dir))
    return saved(current, target_dir or scratch_path(spark, "current-snapshots")).select(
        "customer_id", "snapshot_date", "snapshot_id", "ingested_at", "versions", "delivered_rows")


def derived_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight derived features of every current snapshot."""
    return snap.scored(spark, base_dir).select(
        "snapshot_id", "customer_id", "snapshot_date", "engagement_score",
        "support_pressure_score", "payment_risk_score", "revenue_per_product",
        "customer_age_group", "tenure_group", "renewal_risk_flag", "high_value_customer_flag")


def fixed_churn_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stand-in churn probability of every current snapshot."""
    return snap.valued(spark, base_dir).select(
        "snapshot_id", "customer_id", "snapshot_date", "churn_probability")


def lifetime_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.valued(spark, base_dir).select(
        "snapshot_id", "estimated_clv", "revenue_at_risk", "potential_revenue_saved")


def population_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated revenue and CLV quantiles per month."""
    return batch_thresholds(snap.valued(spark, base_dir), "snapshot_date")


def approx_population_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same quantiles from bounded-error sketches (rank error 1e-4 * n)."""
    return approx_batch_thresholds(snap.valued(spark, base_dir), "snapshot_date")


def rule_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.scored(spark, base_dir).select("snapshot_id", "segment", "segment_strategy")


def customer_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means cluster (k = 7) of each current snapshot within its month."""
    from ..operators.clusters import assign_clusters
    valued = snap.valued(spark, base_dir)
    return assign_clusters(valued, "snapshot_date", "snapshot_id").select(
        "snapshot_id", "snapshot_date", "cluster_id")


def churn_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.valued(spark, base_dir).select(
        "snapshot_id", rules.top_churn_reasons().alias("top_churn_reasons"))


def risk_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.valued(spark, base_dir).select(
        "snapshot_id", "churn_probability", rules.risk_level().alias("risk_level"))


def with_explanation(df: DataFrame) -> DataFrame:
    """Add risk_level, the trimmed ``reasons`` array and the explanation."""
    out = df.withColumn("risk_level", rules.risk_level())
    if "top_churn_reasons" not in out.columns:
        out = out.withColumn("top_churn_reasons", rules.top_churn_reasons())
    out = out.withColumn("reasons", rules.reasons_array())
    return out.withColumn("explanation", rules.churn_explanation())


def churn_explanation(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_explanation(snap.valued(spark, base_dir)).select(
        "snapshot_id", "risk_level", "reasons", "explanation")


def next_best_action(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.scored(spark, base_dir).select(
        "snapshot_id", "recommended_action", "recommendation_explanation",
        "expected_success_probability")


def priority_level(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.valued(spark, base_dir).select(
        "snapshot_id", rules.priority_level().alias("priority_level"))


def action_economics(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.scored(spark, base_dir).select(
        "snapshot_id", "recommended_action", "estimated_action_cost",
        "expected_success_probability", "expected_revenue_impact", "expected_revenue_saved")


# ------------------------------------------------------- reference SQL --
# DuckDB statements over the source tables, used by the tests to check the
# jobs above row by row.

SNAPSHOT_DEDUP_SQL = """
WITH counts AS (
  SELECT customer_id, snapshot_date, CAST(count(DISTINCT snapshot_id) AS INTEGER) AS versions,
         CAST(count(*) AS BIGINT) AS delivered_rows
  FROM account_snapshots GROUP BY customer_id, snapshot_date
),
kept AS (
  SELECT customer_id, snapshot_date, snapshot_id, ingested_at FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
                             ORDER BY ingested_at DESC, snapshot_id DESC) = 1
)
SELECT k.customer_id, k.snapshot_date, k.snapshot_id, k.ingested_at, c.versions, c.delivered_rows
FROM kept k JOIN counts c USING (customer_id, snapshot_date)
"""

DERIVED_FEATURES_SQL = scored_query("""
SELECT snapshot_id, customer_id, snapshot_date, engagement_score, support_pressure_score,
       payment_risk_score, revenue_per_product, customer_age_group, tenure_group,
       renewal_risk_flag, high_value_customer_flag
FROM scored""")

FIXED_CHURN_SCORE_SQL = scored_query(
    "SELECT snapshot_id, customer_id, snapshot_date, churn_probability FROM scored")

LIFETIME_VALUE_SQL = scored_query(
    "SELECT snapshot_id, estimated_clv, revenue_at_risk, potential_revenue_saved FROM scored")

POPULATION_THRESHOLDS_SQL = scored_query(
    "SELECT snapshot_date, CAST(rows AS BIGINT) AS rows, revenue_p50, revenue_p75, clv_p70, clv_p90"
    " FROM thresholds")

RULE_SEGMENTS_SQL = scored_query(
    f"SELECT snapshot_id, segment, {strategy_sql()} AS segment_strategy FROM scored")

CHURN_REASONS_SQL = scored_query("SELECT snapshot_id, top_churn_reasons FROM scored")

RISK_LEVEL_SQL = scored_query("SELECT snapshot_id, churn_probability, risk_level FROM scored")

CHURN_EXPLANATION_SQL = scored_query(f"""
SELECT snapshot_id, risk_level, reasons, {explanation_sql()} AS explanation
FROM (SELECT *, {REASONS_ARRAY_SQL} AS reasons FROM scored)""")

NEXT_BEST_ACTION_SQL = scored_query(
    f"SELECT snapshot_id, recommended_action, {rationale_sql()} AS recommendation_explanation,"
    " expected_success_probability FROM scored")

PRIORITY_LEVEL_SQL = scored_query("SELECT snapshot_id, priority_level FROM scored")

ACTION_ECONOMICS_SQL = scored_query(
    "SELECT snapshot_id, recommended_action, estimated_action_cost, expected_success_probability,"
    " expected_revenue_impact, expected_revenue_saved FROM scored")
