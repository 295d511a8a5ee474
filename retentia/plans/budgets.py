"""Which recommended actions a monthly budget pays for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import sum_rounded
from ..operators.running import running_before
from . import snapshots as snap
from .crm import NO_ACTION
from .scored_snapshots_sql import scored_query

#: Share of the cost of all candidates that is spent when no budget is given.
BUDGET_SHARE = 0.25


def plan_actions(scored: DataFrame, budgets: DataFrame | None = None, share: float = BUDGET_SHARE) -> DataFrame:
    """Per month, rank the actions that save money by saving per cost and mark
    those that the budget covers, in that order.

    ``budgets`` has one row per month (``snapshot_date``, ``budget``); without
    it, each month spends ``share`` of what all its candidates would cost. A
    month missing from ``budgets`` has none to spend."""
    saved, cost = F.col("expected_revenue_saved"), F.col("estimated_action_cost")
    candidates = scored.where((F.col("recommended_action") != NO_ACTION) & (saved > 0)).select(
        "snapshot_date", "customer_id", "recommended_action", "estimated_action_cost", "expected_revenue_saved")
    order = [(saved / cost).desc(), saved.desc(), F.col("customer_id")]
    ranked = running_before(candidates, ["snapshot_date"], order, sums={"plan_rank": F.lit(1), "running_cost": cost})
    ranked = ranked.withColumns({"plan_rank": F.col("plan_rank") + 1, "running_cost": F.col("running_cost") + cost})
    if budgets is None:
        budgets = ranked.groupBy("snapshot_date").agg((F.sum(cost) * share).alias("budget"))
    planned = F.col("running_cost") <= F.coalesce("budget", F.lit(0.0))
    plan = ranked.join(budgets.select("snapshot_date", "budget"), "snapshot_date", "left").withColumn("planned", planned)
    totals = plan.groupBy("snapshot_date").agg(
        sum_rounded(F.when(F.col("planned"), saved)).alias("saving_captured"),
        sum_rounded(F.when(~F.col("planned"), saved)).alias("saving_uncovered"))
    return plan.drop("budget").join(totals, "snapshot_date")


def action_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The actions of every month that a quarter of their total cost pays for."""
    return plan_actions(snap.scored(spark, base_dir))


ACTION_PLAN_SQL = scored_query("""
, candidates AS (
  SELECT *, sum(estimated_action_cost) OVER (PARTITION BY snapshot_date) * 0.25e0 AS budget,
         row_number() OVER best AS plan_rank,
         sum(estimated_action_cost) OVER (best ROWS UNBOUNDED PRECEDING) AS running_cost
  FROM scored WHERE recommended_action <> 'no action needed' AND expected_revenue_saved > 0
  WINDOW best AS (PARTITION BY snapshot_date ORDER BY expected_revenue_saved / estimated_action_cost DESC,
                  expected_revenue_saved DESC, customer_id)
)
SELECT snapshot_date, customer_id, recommended_action, estimated_action_cost, expected_revenue_saved, plan_rank,
       running_cost, running_cost <= budget AS planned,
       coalesce(round(sum(expected_revenue_saved) FILTER (running_cost <= budget) OVER month, 2), 0) AS saving_captured,
       coalesce(round(sum(expected_revenue_saved) FILTER (running_cost > budget) OVER month, 2), 0) AS saving_uncovered
FROM candidates WINDOW month AS (PARTITION BY snapshot_date)""")
