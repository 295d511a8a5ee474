"""Reference SQL (DuckDB dialect) for the scored snapshot table.

``SCORED_SNAPSHOTS_CTE`` is a ``WITH`` list over the ``account_snapshots``
view that ends in a relation ``scored`` with every derived, value and rule
column. The per-query reference statements append a final ``SELECT`` to it;
tests run them in DuckDB and compare with the Spark jobs.

Float literals are written as ``...e0`` so that both engines compute in
binary floating point, in the same operand order as the Spark expressions.
"""

from __future__ import annotations


def _clip(x: str, lo: str, hi: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE least(greatest(({x}), {lo}), {hi}) END)"


def _round(x: str, places: int) -> str:
    scale = f"1{'0' * places}e0"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


def _floor0(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL THEN NULL ELSE greatest(({x}), 0e0) END)"


def _r2(x: str) -> str:
    return _round(x, 2)


def _r4(x: str) -> str:
    return _round(x, 4)


_DOUBLES = ["monthly_revenue", "total_revenue", "average_session_duration",
            "feature_usage_score", "satisfaction_score", "marketing_email_open_rate",
            "campaign_click_rate"]

_NAN_AS_NULL = ",\n    ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES)

_ENGAGEMENT = _r2(_clip(
    "number_of_logins_last_30_days / 80 * 35e0 + average_session_duration / 95 * 15e0"
    " + feature_usage_score / 100 * 30e0 + marketing_email_open_rate * 10e0"
    " + campaign_click_rate * 10e0", "0e0", "100e0"))
_PRESSURE = _r2(_clip(
    "support_tickets_last_90_days * 8 + unresolved_tickets * 18 + (10 - satisfaction_score) * 4e0",
    "0e0", "100e0"))
_PAYMENT = ("CAST(" + _clip(
    "late_payments * 18 + CASE WHEN discount_used THEN 8 WHEN NOT discount_used THEN 0 END",
    "0", "100") + " AS DOUBLE)")
_PER_PRODUCT = _r2(
    "monthly_revenue / CASE WHEN number_of_products_used = 0 THEN 1 ELSE number_of_products_used END")
_AGE_GROUP = ("CASE WHEN age > 17 AND age <= 29 THEN '18-29' WHEN age > 29 AND age <= 44 THEN '30-44'"
              " WHEN age > 44 AND age <= 59 THEN '45-59' WHEN age > 59 AND age <= 90 THEN '60+'"
              " ELSE 'nan' END")
_TENURE_GROUP = ("CASE WHEN tenure_months > 0 AND tenure_months <= 6 THEN 'New'"
                 " WHEN tenure_months > 6 AND tenure_months <= 18 THEN 'Developing'"
                 " WHEN tenure_months > 18 AND tenure_months <= 36 THEN 'Established'"
                 " WHEN tenure_months > 36 AND tenure_months <= 120 THEN 'Long-Term' ELSE 'nan' END")
_Z = ("1.5e0 - 0.4e0 * satisfaction_score + 0.45e0 * unresolved_tickets + 0.4e0 * late_payments"
      " - 0.015e0 * feature_usage_score"
      " + CASE WHEN contract_type = 'Monthly' THEN 0.6e0 ELSE 0e0 END"
      " + CASE WHEN renewal_due_in_days <= 45 THEN 0.5e0 ELSE 0e0 END")
_P = _r4(f"1e0 / (1e0 + exp(-({_Z})))")

_CONTRACT = ("CAST(CASE WHEN contract_type = 'Monthly' THEN 8 WHEN contract_type = 'Annual' THEN 18"
             " WHEN contract_type = 'Two-Year' THEN 30 ELSE 10 END AS DOUBLE)")
_MONTHS = _clip(
    f"{_CONTRACT} * {_clip('1 + tenure_months / 60', '1e0', '2.2e0')}"
    f" * {_clip('0.65e0 + engagement_score / 100', '0.65e0', '1.65e0')}"
    f" * {_clip('0.75e0 + satisfaction_score / 10', '0.85e0', '1.75e0')}", "3e0", "72e0")
_PRODUCT_F = _clip("0.85e0 + number_of_products_used * 0.07e0", "0.9e0", "1.45e0")
_CLV = _r2(f"(monthly_revenue * {_PRODUCT_F}) * {_MONTHS} * (1 - churn_probability)")

_REASONS = [
    ("Low satisfaction score", "greatest(0e0, 10 - satisfaction_score) / 10"),
    ("Low login activity", "greatest(0e0, 35 - number_of_logins_last_30_days) / 35"),
    ("Many support tickets", "support_tickets_last_90_days / 12"),
    ("Unresolved support tickets", "unresolved_tickets / 6"),
    ("Short tenure", "greatest(0e0, 8 - tenure_months) / 8"),
    ("Renewal date approaching soon", "CASE WHEN renewal_due_in_days <= 45 THEN 1e0 ELSE 0e0 END"),
    ("High number of late payments", "late_payments / 5"),
    ("Low product usage", "greatest(0e0, 4 - number_of_products_used) / 4"),
    ("Low marketing engagement", "greatest(0e0, 0.35e0 - marketing_email_open_rate) / 0.35e0"),
    ("Strong engagement lowers risk",
     "CASE WHEN engagement_score >= 65 THEN engagement_score / 100 ELSE 0e0 END"),
    ("High satisfaction lowers risk",
     "CASE WHEN satisfaction_score >= 8 THEN satisfaction_score / 10 ELSE 0e0 END"),
]
_REASON_LIST = "[" + ", ".join(
    f"{{'w': CAST(coalesce({w}, 0) AS DOUBLE), 'label': '{label}'}}" for label, w in _REASONS) + "]"
_TOP_REASONS = (f"array_to_string(list_transform(list_slice(list_sort({_REASON_LIST}, 'DESC'), 1, 5),"
                " lambda x: x.label), '; ')")

_SEGMENT = ("CASE WHEN estimated_clv >= clv_p70 AND churn_probability >= 0.5e0 THEN 'At-Risk High-Value Customers'"
            " WHEN estimated_clv >= clv_p70 AND churn_probability < 0.35e0 THEN 'Loyal High-Value Customers'"
            " WHEN tenure_months <= 6 AND engagement_score < 45 THEN 'New Low-Engagement Customers'"
            " WHEN discount_used AND monthly_revenue < revenue_p50 THEN 'Price-Sensitive Customers'"
            " WHEN support_pressure_score >= 45 THEN 'Support-Heavy Customers'"
            " WHEN engagement_score >= 55 AND number_of_products_used <= 3 AND churn_probability < 0.45e0"
            " THEN 'Growth Opportunity Customers' ELSE 'Low-Value Stable Customers' END")

_ACTION = ("CASE WHEN churn_probability >= 0.6e0 AND estimated_clv >= clv_p70 THEN 'assign customer success manager'"
           " WHEN support_pressure_score >= 45 THEN 'prioritize support follow-up'"
           " WHEN engagement_score < 40 THEN 'send re-engagement campaign'"
           " WHEN satisfaction_score < 6.5e0 THEN 'offer product training'"
           " WHEN payment_risk_score >= 35 OR discount_used THEN 'offer personalized discount'"
           " WHEN renewal_due_in_days <= 45 THEN 'send renewal reminder'"
           " WHEN segment = 'Growth Opportunity Customers' THEN 'cross-sell relevant product'"
           " WHEN segment = 'Loyal High-Value Customers' THEN 'offer loyalty reward'"
           " WHEN contract_type = 'Monthly' AND churn_probability < 0.45e0 THEN 'propose annual plan upgrade'"
           " ELSE 'no action needed' END")

_ACTION_TABLE = [
    ("assign customer success manager", "0.38e0", "450e0", "0.18e0"),
    ("prioritize support follow-up", "0.32e0", "120e0", "0.15e0"),
    ("send re-engagement campaign", "0.22e0", "35e0", "0.09e0"),
    ("offer product training", "0.28e0", "160e0", "0.12e0"),
    ("offer personalized discount", "0.24e0", "220e0", "0.10e0"),
    ("send renewal reminder", "0.18e0", "25e0", "0.06e0"),
    ("cross-sell relevant product", "0.20e0", "70e0", "0.05e0"),
    ("offer loyalty reward", "0.14e0", "90e0", "0.04e0"),
    ("propose annual plan upgrade", "0.16e0", "80e0", "0.05e0"),
    ("no action needed", "0.05e0", "0e0", "0e0"),
]


def _action_case(index: int, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN recommended_action = '{row[0]}' THEN {row[index]}" for row in _ACTION_TABLE)
    return f"CASE {whens} ELSE {default} END"


_PRIORITY = ("CASE WHEN churn_probability >= 0.75e0 AND revenue_at_risk >= 2500 THEN 'Critical'"
             " WHEN churn_probability >= 0.55e0 OR revenue_at_risk >= 1500 THEN 'High'"
             " WHEN churn_probability >= 0.35e0 OR estimated_clv >= 5000 THEN 'Medium' ELSE 'Low' END")
_RISK_LEVEL = ("CASE WHEN churn_probability >= 0.75e0 THEN 'Critical' WHEN churn_probability >= 0.55e0"
               " THEN 'High' WHEN churn_probability >= 0.35e0 THEN 'Medium' ELSE 'Low' END")
_UPLIFT = ("CASE WHEN clv_p90 = 0 THEN NULL ELSE " + _clip(
    f"churn_probability * ({_action_case(3, '0.03e0')}) * (estimated_clv / clv_p90)", "0e0", "1e0")
    + " END")

SCORED_SNAPSHOTS_CTE = f"""
WITH raw AS (
  SELECT * REPLACE (
    {_NAN_AS_NULL})
  FROM account_snapshots
),
dedup AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date
                             ORDER BY ingested_at DESC, snapshot_id DESC) = 1
),
f1 AS (
  SELECT *,
    {_ENGAGEMENT} AS engagement_score,
    {_PRESSURE} AS support_pressure_score,
    {_PAYMENT} AS payment_risk_score,
    {_PER_PRODUCT} AS revenue_per_product,
    {_AGE_GROUP} AS customer_age_group,
    {_TENURE_GROUP} AS tenure_group,
    renewal_due_in_days <= 45 AS renewal_risk_flag,
    {_P} AS churn_probability
  FROM dedup
),
f2 AS (SELECT *, {_CLV} AS estimated_clv FROM f1),
f3 AS (SELECT *, {_r2('estimated_clv * churn_probability')} AS revenue_at_risk FROM f2),
valued AS (SELECT *, {_r2('revenue_at_risk * 0.35e0')} AS potential_revenue_saved FROM f3),
thresholds AS (
  SELECT snapshot_date, count(*) AS rows,
    quantile_cont(monthly_revenue, 0.5) AS revenue_p50,
    quantile_cont(monthly_revenue, 0.75) AS revenue_p75,
    quantile_cont(estimated_clv, 0.7) AS clv_p70,
    quantile_cont(estimated_clv, 0.9) AS clv_p90
  FROM valued GROUP BY snapshot_date
),
f5 AS (
  SELECT v.*, t.revenue_p50, t.revenue_p75, t.clv_p70, t.clv_p90
  FROM valued v JOIN thresholds t USING (snapshot_date)
),
f6 AS (
  SELECT *, monthly_revenue >= revenue_p75 AS high_value_customer_flag,
    {_SEGMENT} AS segment,
    {_TOP_REASONS} AS top_churn_reasons,
    {_RISK_LEVEL} AS risk_level,
    {_PRIORITY} AS priority_level
  FROM f5
),
f7 AS (SELECT *, {_ACTION} AS recommended_action FROM f6),
f8 AS (
  SELECT *, {_action_case(1)} AS expected_success_probability,
    {_action_case(2)} AS estimated_action_cost
  FROM f7
),
f9 AS (
  SELECT *, {_r2('estimated_clv * expected_success_probability')} AS expected_revenue_impact,
    {_r2(_floor0('churn_probability * estimated_clv * expected_success_probability - estimated_action_cost'))}
      AS expected_revenue_saved,
    {_UPLIFT} AS uplift_score
  FROM f8
),
scored AS (
  SELECT *, {_r2('uplift_score * estimated_clv')} AS incremental_revenue_opportunity FROM f9
),
latest AS (SELECT max(snapshot_date) AS m FROM account_snapshots),
current_month AS (SELECT s.* FROM scored s, latest WHERE s.snapshot_date = latest.m)
"""


def scored_query(select: str) -> str:
    """A full reference statement: the scored CTE plus a final SELECT."""
    return SCORED_SNAPSHOTS_CTE + select


def _text_case(column: str, mapping: dict) -> str:
    whens = " ".join(
        "WHEN {c} = '{k}' THEN '{v}'".format(c=column, k=k.replace("'", "''"), v=v.replace("'", "''"))
        for k, v in mapping.items())
    return f"CASE {whens} END"


def strategy_sql(column: str = "segment") -> str:
    from ..functions.rules import SEGMENT_STRATEGIES
    return _text_case(column, SEGMENT_STRATEGIES)


def rationale_sql(column: str = "recommended_action") -> str:
    from ..functions.rules import ACTION_RATIONALE
    return _text_case(column, ACTION_RATIONALE)


REASONS_ARRAY_SQL = ("list_filter(list_transform(string_split(top_churn_reasons, ';'), lambda s: trim(s)),"
                     " lambda s: s <> '')")


def explanation_sql(reasons: str = "reasons") -> str:
    named = f"array_to_string(list_transform({reasons}[1:4], lambda s: lower(s)), ', ')"
    return ("CASE WHEN churn_probability IS NULL OR churn_probability < 0.35e0 THEN "
            f"'Churn risk is stable (' || risk_level || '); factors to keep an eye on: ' || {named} || '.'"
            f" ELSE 'Churn risk is elevated (' || risk_level || '); the main drivers are: ' || {named} || '.' END")
