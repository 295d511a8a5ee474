"""Trends over months: revenue at risk per segment against the previous
month, and retention of customer cohorts by first snapshot month (overall
and by acquisition channel).

Both reduce rows first (per month and segment; per customer) and join only
the reduced tables: the per-segment table has months x 7 rows, and a
customer's months sit together after one shuffle by customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_even, sum_rounded
from . import snapshots as snap
from .scored_snapshots_sql import scored_query


def risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and segment: customers and revenue at risk, the previous
    calendar month's figures (null when that month has no such segment) and
    the change in revenue at risk."""
    scored = snap.scored(spark, base_dir)
    per = scored.groupBy("snapshot_date", "segment").agg(
        F.count(F.lit(1)).alias("customers"), sum_rounded("revenue_at_risk").alias("revenue_at_risk"))
    previous = per.select(F.add_months("snapshot_date", 1).alias("snapshot_date"), "segment",
                          F.col("customers").alias("previous_customers"),
                          F.col("revenue_at_risk").alias("previous_revenue_at_risk"))
    joined = per.join(previous, ["snapshot_date", "segment"], "left")
    return joined.select(
        "snapshot_date", "segment", "customers", "revenue_at_risk", "previous_customers",
        "previous_revenue_at_risk",
        round_even(F.col("revenue_at_risk") - F.col("previous_revenue_at_risk"), 2)
        .alias("revenue_at_risk_change"))


def retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped by the month of their first current snapshot; for
    each later month offset, how many still have a snapshot then and their
    share of the cohort."""
    months = snap.deduplicated(spark, base_dir, columns=[]).select("customer_id", "snapshot_date")
    per_customer = Window.partitionBy("customer_id")
    tagged = months.withColumn("cohort_month", F.min("snapshot_date").over(per_customer))
    tagged = tagged.withColumn(
        "months_since_first", F.months_between("snapshot_date", "cohort_month").cast("int"))
    counts = tagged.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        "cohort_month", F.col("customers").alias("cohort_size"))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since_first", "customers", "cohort_size",
                    round_even(F.col("customers") / F.col("cohort_size"), 4).alias("retention_rate")))


def retention_cohorts_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort table split by the acquisition channel recorded on each
    customer's first current snapshot (null channel is its own group)."""
    months = snap.deduplicated(spark, base_dir, columns=["acquisition_channel"]).select(
        "customer_id", "snapshot_date", "acquisition_channel")
    per_customer = Window.partitionBy("customer_id")
    first = F.min(F.struct("snapshot_date", "acquisition_channel")).over(per_customer)
    tagged = (months.withColumn("_first", first)
              .withColumn("cohort_month", F.col("_first.snapshot_date"))
              .withColumn("first_channel", F.col("_first.acquisition_channel"))
              .withColumn("months_since_first",
                          F.months_between("snapshot_date", "cohort_month").cast("int")))
    counts = tagged.groupBy("cohort_month", "first_channel", "months_since_first").agg(
        F.count(F.lit(1)).alias("customers"))
    sizes = counts.where(F.col("months_since_first") == 0).select(
        F.col("cohort_month").alias("_month"), F.col("first_channel").alias("_channel"),
        F.col("customers").alias("cohort_size"))
    # A null channel is a group of its own, so match it null-safely.
    same = (F.col("cohort_month") == F.col("_month")) & F.col("first_channel").eqNullSafe(F.col("_channel"))
    return (counts.join(sizes, same, "left")
            .select("cohort_month", F.col("first_channel").alias("acquisition_channel"),
                    "months_since_first", "customers", "cohort_size",
                    round_even(F.col("customers") / F.col("cohort_size"), 4).alias("retention_rate")))


# ------------------------------------------------------- reference SQL --

RISK_TREND_SQL = scored_query("""
, per AS (
  SELECT snapshot_date, segment, CAST(count(*) AS BIGINT) AS customers,
         coalesce(round_even(sum(revenue_at_risk), 2), 0) AS revenue_at_risk
  FROM scored GROUP BY snapshot_date, segment
)
SELECT a.snapshot_date, a.segment, a.customers, a.revenue_at_risk, b.customers AS previous_customers,
       b.revenue_at_risk AS previous_revenue_at_risk,
       round_even(a.revenue_at_risk - b.revenue_at_risk, 2) AS revenue_at_risk_change
FROM per a LEFT JOIN per b
  ON a.segment = b.segment AND a.snapshot_date = CAST(b.snapshot_date + INTERVAL 1 MONTH AS DATE)""").replace(
    "current_month AS (SELECT s.* FROM scored s, latest WHERE s.snapshot_date = latest.m)\n\n,",
    "current_month AS (SELECT s.* FROM scored s, latest WHERE s.snapshot_date = latest.m),")

RETENTION_COHORTS_SQL = """
WITH months AS (SELECT DISTINCT customer_id, snapshot_date FROM account_snapshots),
tagged AS (
  SELECT customer_id, snapshot_date, min(snapshot_date) OVER (PARTITION BY customer_id) AS cohort_month
  FROM months
),
counts AS (
  SELECT cohort_month,
         CAST(date_diff('month', cohort_month, snapshot_date) AS INTEGER) AS months_since_first,
         CAST(count(*) AS BIGINT) AS customers
  FROM tagged GROUP BY ALL
)
SELECT c.cohort_month, c.months_since_first, c.customers, s.customers AS cohort_size,
       round_even(c.customers / s.customers, 4) AS retention_rate
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since_first = 0"""

RETENTION_COHORTS_BY_CHANNEL_SQL = """
WITH months AS (
  SELECT customer_id, snapshot_date, acquisition_channel FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
                             ORDER BY ingested_at DESC, snapshot_id DESC) = 1
),
firsts AS (
  SELECT customer_id, snapshot_date AS cohort_month, acquisition_channel AS first_channel FROM months
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date) = 1
),
counts AS (
  SELECT f.cohort_month, f.first_channel,
         CAST(date_diff('month', f.cohort_month, m.snapshot_date) AS INTEGER) AS months_since_first,
         CAST(count(*) AS BIGINT) AS customers
  FROM months m JOIN firsts f USING (customer_id) GROUP BY ALL
)
SELECT c.cohort_month, c.first_channel AS acquisition_channel, c.months_since_first, c.customers,
       s.customers AS cohort_size, round_even(c.customers / s.customers, 4) AS retention_rate
FROM counts c JOIN counts s
  ON s.cohort_month = c.cohort_month AND s.first_channel IS NOT DISTINCT FROM c.first_channel
 AND s.months_since_first = 0"""
