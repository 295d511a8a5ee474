"""Alerts on customers who have newly become high risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_even
from ..functions.scoring import fixed_churn_terms
from . import snapshots as snap
from .scored_snapshots_sql import scored_query

#: From this churn probability on, a customer is high risk.
HIGH_RISK = 0.55


def newly_high_risk(valued: DataFrame, threshold: float = HIGH_RISK) -> DataFrame:
    """Snapshots that reach ``threshold`` when the customer's previous one did not.

    ``drivers`` names the inputs that raised the log-odds since then, the
    largest rise first. A customer's first snapshot, and one without a
    probability now or before, raises no alert."""
    terms = fixed_churn_terms()
    rows = valued.select("snapshot_id", "customer_id", "snapshot_date", "churn_probability", "revenue_at_risk",
                         F.struct(*[value.alias(name) for name, value in terms.items()]).alias("terms"))
    own = Window.partitionBy("customer_id").orderBy("snapshot_date")
    rows = rows.withColumns({"previous_probability": F.lag("churn_probability").over(own),
                             "previous": F.lag("terms").over(own)})
    risen = rows.where((F.col("churn_probability") >= threshold) & (F.col("previous_probability") < threshold))
    falls = F.array(*[F.struct(round_even(F.col(f"previous.{name}") - F.col(f"terms.{name}"), 6).alias("fall"),
                               F.lit(name).alias("name")) for name in terms])
    drivers = F.transform(F.array_sort(F.filter(falls, lambda term: term["fall"] < 0)), lambda term: term["name"])
    return risen.select("snapshot_id", "customer_id", "snapshot_date", "previous_probability", "churn_probability",
                        "revenue_at_risk", drivers.alias("drivers"))


def risk_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return newly_high_risk(snap.valued(spark, base_dir))


RISK_ALERTS_SQL = scored_query("""
, terms AS (
  SELECT snapshot_id, customer_id, snapshot_date, churn_probability, revenue_at_risk, unnest([
    {'name': 'satisfaction_score', 'value': -0.4e0 * satisfaction_score},
    {'name': 'unresolved_tickets', 'value': 0.45e0 * unresolved_tickets},
    {'name': 'late_payments', 'value': 0.4e0 * late_payments},
    {'name': 'feature_usage_score', 'value': -0.015e0 * feature_usage_score},
    {'name': 'contract_type', 'value': CASE WHEN contract_type = 'Monthly' THEN 0.6e0 ELSE 0 END},
    {'name': 'renewal_due_in_days', 'value': CASE WHEN renewal_due_in_days <= 45 THEN 0.5e0 ELSE 0 END}]) AS term
  FROM scored
),
rises AS (
  SELECT *, lag(churn_probability) OVER before AS previous_probability,
         round_even(term.value - lag(term.value) OVER before, 6) AS rise
  FROM terms WINDOW before AS (PARTITION BY customer_id, term.name ORDER BY snapshot_date)
)
SELECT snapshot_id, any_value(customer_id) AS customer_id, any_value(snapshot_date) AS snapshot_date,
       any_value(previous_probability) AS previous_probability, any_value(churn_probability) AS churn_probability,
       any_value(revenue_at_risk) AS revenue_at_risk,
       coalesce(list(term.name ORDER BY rise DESC, term.name) FILTER (rise > 0), []) AS drivers
FROM rises WHERE churn_probability >= 0.55 AND previous_probability < 0.55 GROUP BY snapshot_id""")
