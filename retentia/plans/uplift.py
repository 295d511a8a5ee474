"""Uplift proxy per customer month, its monthly summary, the top targets and
the stored dashboard report.

The score is a heuristic (no uplift model is fitted): probability x the
recommended action's lift x value relative to the month's CLV p90.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import avg_rounded, sum_rounded
from ..session import saved, scratch_path
from . import snapshots as snap
from .history import append_runs
from .scored_snapshots_sql import scored_query
from .serving import top_per_batch


def uplift_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return snap.scored(spark, base_dir).select(
        "snapshot_id", "customer_id", "snapshot_date", "recommended_action", "uplift_score",
        "incremental_revenue_opportunity")


def summarize_uplift(scored: DataFrame, group_cols=("snapshot_date",)) -> DataFrame:
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("customers"),
        avg_rounded("uplift_score", 4).alias("average_uplift_score"),
        sum_rounded("incremental_revenue_opportunity").alias("total_incremental_revenue_opportunity"))


def uplift_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summarize_uplift(snap.scored(spark, base_dir))


def rank_targets(scored: DataFrame, k: int = 20) -> DataFrame:
    df = scored.where(F.col("incremental_revenue_opportunity").isNotNull())
    ranked = top_per_batch(df, "snapshot_date",
                           [F.col("incremental_revenue_opportunity").desc(),
                            F.col("customer_id").asc()], k)
    return ranked.select("snapshot_date", F.col("rank").cast("int"), "customer_id", "segment",
                         "recommended_action", "uplift_score", "incremental_revenue_opportunity")


def uplift_targets(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return rank_targets(snap.scored(spark, base_dir), k)


def uplift_report(spark: SparkSession, base_dir: str, month=snap.LATEST, k: int = 20,
                  target_dir: str | None = None) -> DataFrame:
    """One row for the current month: summary plus the ranked top-k ids. The
    report is written for the dashboard and appended to the run log."""
    target_dir = target_dir or scratch_path(spark, "uplift")
    scored = snap.scored(spark, base_dir, month)
    summary = summarize_uplift(scored)
    top = (rank_targets(scored, k).groupBy("snapshot_date")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "customer_id"))).alias("_top")))
    report = (summary.join(top, "snapshot_date", "left")
            .select("snapshot_date", "average_uplift_score", "total_incremental_revenue_opportunity",
                    F.coalesce(F.transform("_top", lambda e: e["customer_id"]),
                               F.array().cast("array<string>")).alias("top_customers")))
    report = saved(report, f"{target_dir}/uplift_report")
    append_runs(spark, f"{target_dir}/model_runs", report, "uplift", None,
                ["average_uplift_score", "total_incremental_revenue_opportunity"])
    return report


# ------------------------------------------------------- reference SQL --

UPLIFT_SCORES_SQL = scored_query("""
SELECT snapshot_id, customer_id, snapshot_date, recommended_action, uplift_score,
       incremental_revenue_opportunity
FROM scored""")

UPLIFT_SUMMARY_SQL = scored_query("""
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS customers,
       round_even(avg(uplift_score), 4) AS average_uplift_score,
       coalesce(round_even(sum(incremental_revenue_opportunity), 2), 0)
         AS total_incremental_revenue_opportunity
FROM scored GROUP BY snapshot_date""")

UPLIFT_TARGETS_SQL = scored_query("""
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, customer_id, segment, recommended_action,
       uplift_score, incremental_revenue_opportunity
FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_date
                                   ORDER BY incremental_revenue_opportunity DESC, customer_id) AS rank
      FROM scored WHERE incremental_revenue_opportunity IS NOT NULL)
WHERE rank <= 20""")

UPLIFT_REPORT_SQL = scored_query("""
, ranked AS (
  SELECT customer_id, row_number() OVER (ORDER BY incremental_revenue_opportunity DESC, customer_id) AS rank
  FROM current_month WHERE incremental_revenue_opportunity IS NOT NULL
)
SELECT (SELECT m FROM latest) AS snapshot_date,
       (SELECT round_even(avg(uplift_score), 4) FROM current_month) AS average_uplift_score,
       (SELECT coalesce(round_even(sum(incremental_revenue_opportunity), 2), 0) FROM current_month)
         AS total_incremental_revenue_opportunity,
       (SELECT list(customer_id ORDER BY rank) FROM ranked WHERE rank <= 20) AS top_customers""").replace(
    "current_month AS (SELECT s.* FROM scored s, latest WHERE s.snapshot_date = latest.m)\n\n,",
    "current_month AS (SELECT s.* FROM scored s, latest WHERE s.snapshot_date = latest.m),")
