"""One row per current customer for an account review: risk, value and next
action beside what the CRM systems and the running experiments say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import sum_rounded
from ..sources.tables import read_table
from . import snapshots as snap
from .crm import CRM_STATE_CTE, crm_state_upsert, normalized_id
from .scored_snapshots_sql import scored_query

SCORED = ["customer_id", "churn_probability", "segment", "priority_level", "recommended_action", "revenue_at_risk"]
OPEN_CASES = ("new", "open", "escalated")


def crm_figures(records: DataFrame) -> DataFrame:
    """Open opportunities and support cases per customer id, from current CRM records."""
    opportunity = (F.col("object") == "opportunities") & (F.col("status") == "open")
    case = F.col("object") == "support_cases"
    return records.groupBy(normalized_id(F.col("customer_id")).alias("customer_id")).agg(
        F.count_if(opportunity).alias("open_opportunities"),
        sum_rounded(F.when(opportunity, F.col("amount"))).alias("open_opportunity_amount"),
        F.count_if(case & F.col("status").isin(*OPEN_CASES)).alias("open_support_cases"),
        F.count_if(case & (F.col("status") == "escalated")).alias("escalated_cases"))


def running_experiments(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """The running experiments that each customer takes part in, in whatever arm."""
    running = experiments.where(F.col("status") == "running").select("experiment_id")
    return assignments.join(running, "experiment_id", "left_semi").groupBy(
        normalized_id(F.col("customer_id")).alias("customer_id")).agg(
        F.array_sort(F.collect_set("experiment_id")).alias("running_experiments"))


def review(scored: DataFrame, records: DataFrame, assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """CRM records and assignments are reduced to one row per customer before
    they meet the customers; those without either stay, with zeros and an empty list."""
    joined = scored.select(*SCORED).join(crm_figures(records), "customer_id", "left").join(
        running_experiments(assignments, experiments), "customer_id", "left")
    none = F.array().cast("array<string>")
    return joined.fillna(0, ["open_opportunities", "open_opportunity_amount", "open_support_cases", "escalated_cases"]
                         ).withColumn("running_experiments", F.coalesce("running_experiments", none))


def customer_360(spark: SparkSession, base_dir: str) -> DataFrame:
    return review(snap.scored(spark, base_dir, snap.LATEST), crm_state_upsert(spark, base_dir),
                  read_table(spark, base_dir, "experiment_assignments"), read_table(spark, base_dir, "experiments"))


CUSTOMER_360_SQL = scored_query(CRM_STATE_CTE.replace("WITH latest", ", crm_latest").replace(
    "FROM latest", "FROM crm_latest") + """
, crm AS (
  SELECT upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS customer_id,
         count(*) FILTER (object = 'opportunities' AND status = 'open') AS open_opportunities,
         round(sum(amount) FILTER (object = 'opportunities' AND status = 'open'), 2) AS open_opportunity_amount,
         count(*) FILTER (object = 'support_cases' AND status IN ('new', 'open', 'escalated')) AS open_support_cases,
         count(*) FILTER (object = 'support_cases' AND status = 'escalated') AS escalated_cases
  FROM state GROUP BY 1
),
tests AS (
  SELECT upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g')) AS customer_id,
         list_sort(list(DISTINCT experiment_id)) AS running_experiments
  FROM experiment_assignments JOIN experiments USING (experiment_id) WHERE status = 'running' GROUP BY 1
)
SELECT customer_id, churn_probability, segment, priority_level, recommended_action, revenue_at_risk,
       coalesce(open_opportunities, 0) AS open_opportunities,
       coalesce(open_opportunity_amount, 0) AS open_opportunity_amount,
       coalesce(open_support_cases, 0) AS open_support_cases, coalesce(escalated_cases, 0) AS escalated_cases,
       coalesce(running_experiments, []) AS running_experiments
FROM current_month LEFT JOIN crm USING (customer_id) LEFT JOIN tests USING (customer_id)""")
