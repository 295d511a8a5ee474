"""Monthly figures as first reported, beside what is known today."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import sum_rounded
from ..operators.dedup import SNAPSHOT_KEYS, SNAPSHOT_ORDER
from ..operators.enrich import score_rows
from ..schema import SCORING_INPUTS
from . import snapshots as snap
from .scored_snapshots_sql import SCORED_SNAPSHOTS_CTE

REPORT_DAYS = 10


def restate(snapshots: DataFrame, report_days: int = REPORT_DAYS) -> DataFrame:
    """Per month, customers and money as the first report saw them and as of now.

    The first report sees what had landed ``report_days`` after the month's
    first day. One grouping keeps the newest delivery for each of the two
    reports, so the table is read and shuffled once."""
    delivery = F.struct(*SNAPSHOT_ORDER, *SCORING_INPUTS)
    in_time = F.col("ingested_at") < F.date_add("snapshot_date", report_days).cast("timestamp")
    kept = snapshots.groupBy(*SNAPSHOT_KEYS).agg(
        F.max(F.when(in_time, delivery)).alias("first"), F.max(delivery).alias("current"))
    first_id, current_id = F.col("first.snapshot_id"), F.col("current.snapshot_id")
    reports = kept.withColumns({"late": first_id.isNull(), "corrected": F.coalesce(first_id != current_id, F.lit(False))})
    reports = reports.select("snapshot_date", "late", "corrected", F.explode(F.array(
        F.struct(F.lit(True).alias("is_first"), F.col("first").alias("kept")),
        F.struct(F.lit(False).alias("is_first"), F.col("current").alias("kept")))).alias("report"))
    rows = score_rows(reports.where("report.kept is not null").select(
        "snapshot_date", "late", "corrected", "report.is_first", "report.kept.*"))
    first, current = F.col("is_first"), ~F.col("is_first")
    return rows.groupBy("snapshot_date").agg(
        F.count_if(first).alias("first_customers"), F.count_if(current).alias("current_customers"),
        F.count_if(current & F.col("late")).alias("late_customers"),
        F.count_if(current & F.col("corrected")).alias("corrected_customers"),
        *[sum_rounded(F.when(report, F.col(money))).alias(f"{name}_{money}")
          for money in ("monthly_revenue", "revenue_at_risk") for name, report in (("first", first), ("current", current))])


def restated_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return restate(snap.raw_snapshots(spark, base_dir))


def _report_sql(condition: str) -> str:
    rows = SCORED_SNAPSHOTS_CTE.replace("FROM account_snapshots", f"FROM account_snapshots WHERE {condition}", 1)
    return rows + "SELECT customer_id, snapshot_date, snapshot_id, monthly_revenue, revenue_at_risk FROM scored"


RESTATED_KPIS_SQL = f"""
WITH first AS ({_report_sql("timezone('UTC', ingested_at) < snapshot_date + INTERVAL 10 DAY")}),
current AS ({_report_sql("true")})
SELECT c.snapshot_date, count(f.snapshot_id) AS first_customers, count(*) AS current_customers,
       count(*) FILTER (f.snapshot_id IS NULL) AS late_customers,
       count(*) FILTER (f.snapshot_id <> c.snapshot_id) AS corrected_customers,
       coalesce(round(sum(f.monthly_revenue), 2), 0) AS first_monthly_revenue,
       coalesce(round(sum(c.monthly_revenue), 2), 0) AS current_monthly_revenue,
       coalesce(round(sum(f.revenue_at_risk), 2), 0) AS first_revenue_at_risk,
       coalesce(round(sum(c.revenue_at_risk), 2), 0) AS current_revenue_at_risk
FROM current c LEFT JOIN first f USING (customer_id, snapshot_date) GROUP BY c.snapshot_date"""
