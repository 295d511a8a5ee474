"""How recurring revenue moves from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import r4, sum_rounded
from ..operators.joins import distinct_keys_at_most, join_per_batch
from . import snapshots as snap


def movements(rows: DataFrame) -> DataFrame:
    """Per month, the revenue of won, returning, grown, shrunk and lost customers.

    ``rows`` holds one row per customer and month; missing revenue counts as 0.
    The previous month is the latest earlier one that has any row. Each row
    counts in its own month and, as opening or lost revenue, in the next, so
    customers are shuffled once and months are summed before they move."""
    in_time = Window.orderBy("snapshot_date")
    months = rows.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(in_time).alias("last_month"),
        F.lead("snapshot_date").over(in_time).alias("next_month"))
    own = Window.partitionBy("customer_id").orderBy("snapshot_date")
    customers = rows.select("customer_id", "snapshot_date", F.coalesce("monthly_revenue", F.lit(0.0)).alias("revenue"))
    customers = customers.withColumns({
        "seen": F.lag("snapshot_date").over(own), "before": F.lag("revenue").over(own),
        "seen_next": F.lead("snapshot_date").over(own)})
    dated = join_per_batch(customers, months, "snapshot_date", distinct_keys_at_most(rows, "snapshot_date"))

    revenue, change = F.col("revenue"), F.col("revenue") - F.col("before")
    new, stayed = F.col("seen").isNull(), F.col("seen") == F.col("last_month")
    lost = ~F.col("seen_next").eqNullSafe(F.col("next_month"))
    now = F.struct(
        F.col("snapshot_date").alias("month"), revenue.alias("closing"), F.when(new, revenue).alias("new"),
        F.when(~new & ~stayed, revenue).alias("returning"),
        F.when(stayed & (change > 0), change).alias("expansion"),
        F.when(stayed & (change < 0), -change).alias("contraction"),
        F.lit(None).cast("double").alias("opening"), F.lit(None).cast("double").alias("lost"))
    nothing = {name: F.lit(None).cast("double") for name in ("closing", "new", "returning", "expansion", "contraction")}
    then = F.struct(
        F.col("next_month").alias("month"), *[value.alias(name) for name, value in nothing.items()],
        revenue.alias("opening"), F.when(lost, revenue).alias("lost"))
    parts = dated.select(F.explode(F.array(now, then)).alias("part")).select("part.*").where("month is not null")
    money = ("opening", "new", "returning", "expansion", "contraction", "lost", "closing")
    sums = parts.groupBy(F.col("month").alias("snapshot_date")).agg(
        *[sum_rounded(name).alias(f"{name}_revenue") for name in money],
        F.count("new").alias("new_customers"), F.count("lost").alias("lost_customers"))
    opening = F.col("opening_revenue")
    kept = opening + F.col("expansion_revenue") - F.col("contraction_revenue") - F.col("lost_revenue")
    return sums.withColumn("net_revenue_retention", F.when(opening > 0, r4(kept / opening)))


def revenue_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return movements(snap.deduplicated(spark, base_dir, columns=["monthly_revenue"]))


REVENUE_MOVEMENTS_SQL = """
WITH revenue AS (
  SELECT customer_id, snapshot_date,
         CASE WHEN monthly_revenue IS NULL OR isnan(monthly_revenue) THEN 0 ELSE monthly_revenue END AS v
  FROM account_snapshots
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY ingested_at DESC, snapshot_id DESC) = 1
),
months AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous
  FROM (SELECT DISTINCT snapshot_date FROM revenue)
),
firsts AS (SELECT customer_id, min(snapshot_date) AS first_date FROM revenue GROUP BY 1),
pairs AS (
  SELECT m.snapshot_date, n.v AS now, NULL AS was, f.first_date = n.snapshot_date AS is_new
  FROM months m JOIN revenue n USING (snapshot_date) JOIN firsts f USING (customer_id)
  WHERE NOT EXISTS (FROM revenue p WHERE p.customer_id = n.customer_id AND p.snapshot_date = m.previous)
  UNION ALL
  SELECT m.snapshot_date, n.v, p.v, false
  FROM months m JOIN revenue p ON p.snapshot_date = m.previous
  LEFT JOIN revenue n ON n.customer_id = p.customer_id AND n.snapshot_date = m.snapshot_date
),
sums AS (
  SELECT snapshot_date, coalesce(round(sum(was), 2), 0) AS opening_revenue,
         coalesce(round(sum(now) FILTER (was IS NULL AND is_new), 2), 0) AS new_revenue,
         coalesce(round(sum(now) FILTER (was IS NULL AND NOT is_new), 2), 0) AS returning_revenue,
         coalesce(round(sum(now - was) FILTER (now > was), 2), 0) AS expansion_revenue,
         coalesce(round(sum(was - now) FILTER (now < was), 2), 0) AS contraction_revenue,
         coalesce(round(sum(was) FILTER (now IS NULL), 2), 0) AS lost_revenue,
         coalesce(round(sum(now), 2), 0) AS closing_revenue,
         count(*) FILTER (was IS NULL AND is_new) AS new_customers,
         count(*) FILTER (now IS NULL) AS lost_customers
  FROM pairs GROUP BY 1
)
SELECT *, CASE WHEN opening_revenue > 0 THEN round(
         (opening_revenue + expansion_revenue - contraction_revenue - lost_revenue) / opening_revenue, 4)
         END AS net_revenue_retention
FROM sums"""
