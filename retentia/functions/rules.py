"""Business rules of the scored table: lifetime value, segments, churn
reasons, risk level, next best action, priority, action economics and the
uplift proxy. All are native column expressions; the ordered rules are
``CASE WHEN`` chains in which a condition on a null value is false.

Inputs are the column names of the scored table; ``p`` is the rounded
``churn_probability`` and every step reads the rounded output of the one
before it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import clip, r2


def _p() -> Column:
    return F.col("churn_probability")


def _clv() -> Column:
    return F.col("estimated_clv")

# ---------------------------------------------------------------- value --

# Expected remaining contract months by contract type (anything else: 10).
CONTRACT_MONTHS = {"Monthly": 8, "Annual": 18, "Two-Year": 30}
DEFAULT_CONTRACT_MONTHS = 10


def contract_months() -> Column:
    expr = F.lit(DEFAULT_CONTRACT_MONTHS)
    chain = None
    for name, months in CONTRACT_MONTHS.items():
        cond = F.col("contract_type") == name
        chain = F.when(cond, F.lit(months)) if chain is None else chain.when(cond, F.lit(months))
    return chain.otherwise(expr).cast("double")


def expected_months_raw() -> Column:
    """Contract months scaled by tenure, engagement and satisfaction (unclipped)."""
    tenure_f = clip(1 + F.col("tenure_months") / 60, 1, 2.2)
    engagement_f = clip(0.65 + F.col("engagement_score") / 100, 0.65, 1.65)
    satisfied_f = clip(0.75 + F.col("satisfaction_score") / 10, 0.85, 1.75)
    return contract_months() * tenure_f * engagement_f * satisfied_f


def estimated_clv(months_raw=None) -> Column:
    months_raw = expected_months_raw() if months_raw is None else months_raw
    product_f = clip(0.85 + F.col("number_of_products_used") * 0.07, 0.9, 1.45)
    months = clip(months_raw, 3, 72)
    return r2((F.col("monthly_revenue") * product_f) * months * (1 - _p()))


def revenue_at_risk() -> Column:
    return r2(_clv() * _p())


def potential_revenue_saved() -> Column:
    return r2(F.col("revenue_at_risk") * 0.35)


# ------------------------------------------------------------- segments --

SEGMENTS = [
    "At-Risk High-Value Customers",
    "Loyal High-Value Customers",
    "New Low-Engagement Customers",
    "Price-Sensitive Customers",
    "Support-Heavy Customers",
    "Growth Opportunity Customers",
    "Low-Value Stable Customers",
]

# One retention strategy per segment.
SEGMENT_STRATEGIES = {
    "At-Risk High-Value Customers":
        "Protect this revenue first: named executive sponsor, a success plan and a save offer before renewal.",
    "Loyal High-Value Customers":
        "Keep them close: recognise loyalty, invite them to advisory and reference programmes, expand carefully.",
    "New Low-Engagement Customers":
        "Finish onboarding: guided setup, first-value milestones and a check-in call in the first weeks.",
    "Price-Sensitive Customers":
        "Show value for money: usage reviews, right-sized plans and time-limited incentives tied to commitment.",
    "Support-Heavy Customers":
        "Fix the friction: close open tickets fast, assign an owner and run a root-cause review.",
    "Growth Opportunity Customers":
        "Grow the account: suggest adjacent products and higher tiers matched to current usage.",
    "Low-Value Stable Customers":
        "Serve efficiently: automated nurture, self-service content and periodic health checks.",
}


def segment(clv_p70="clv_p70", revenue_p50="revenue_p50") -> Column:
    clv_p70 = F.col(clv_p70) if isinstance(clv_p70, str) else clv_p70
    revenue_p50 = F.col(revenue_p50) if isinstance(revenue_p50, str) else revenue_p50
    engagement = F.col("engagement_score")
    return (F.when((_clv() >= clv_p70) & (_p() >= 0.5), SEGMENTS[0])
            .when((_clv() >= clv_p70) & (_p() < 0.35), SEGMENTS[1])
            .when((F.col("tenure_months") <= 6) & (engagement < 45), SEGMENTS[2])
            .when(F.col("discount_used") & (F.col("monthly_revenue") < revenue_p50), SEGMENTS[3])
            .when(F.col("support_pressure_score") >= 45, SEGMENTS[4])
            .when((engagement >= 55) & (F.col("number_of_products_used") <= 3) & (_p() < 0.45),
                  SEGMENTS[5])
            .otherwise(SEGMENTS[6]))


def segment_strategy(segment_col="segment") -> Column:
    return _lookup(F.col(segment_col), SEGMENT_STRATEGIES)


# -------------------------------------------------------------- reasons --

def reason_weights() -> list[tuple[str, Column]]:
    """The eleven weighted churn reasons; a null input weighs 0."""
    sat = F.col("satisfaction_score")
    eng = F.col("engagement_score")
    pairs = [
        ("Low satisfaction score", F.greatest(F.lit(0.0), 10 - sat) / 10),
        ("Low login activity",
         F.greatest(F.lit(0.0), 35 - F.col("number_of_logins_last_30_days").cast("double")) / 35),
        ("Many support tickets", F.col("support_tickets_last_90_days") / 12),
        ("Unresolved support tickets", F.col("unresolved_tickets") / 6),
        ("Short tenure", F.greatest(F.lit(0.0), 8 - F.col("tenure_months").cast("double")) / 8),
        ("Renewal date approaching soon",
         F.when(F.col("renewal_due_in_days") <= 45, F.lit(1.0)).otherwise(F.lit(0.0))),
        ("High number of late payments", F.col("late_payments") / 5),
        ("Low product usage",
         F.greatest(F.lit(0.0), 4 - F.col("number_of_products_used").cast("double")) / 4),
        ("Low marketing engagement",
         F.greatest(F.lit(0.0), 0.35 - F.col("marketing_email_open_rate")) / 0.35),
        ("Strong engagement lowers risk", F.when(eng >= 65, eng / 100).otherwise(F.lit(0.0))),
        ("High satisfaction lowers risk", F.when(sat >= 8, sat / 10).otherwise(F.lit(0.0))),
    ]
    # greatest() skips nulls, so guard each weight on its inputs explicitly.
    guarded = []
    for label, weight in pairs:
        guarded.append((label, F.coalesce(_null_if_input_null(label, weight), F.lit(0.0))))
    return guarded


_REASON_INPUTS = {
    "Low satisfaction score": "satisfaction_score",
    "Low login activity": "number_of_logins_last_30_days",
    "Short tenure": "tenure_months",
    "Low product usage": "number_of_products_used",
    "Low marketing engagement": "marketing_email_open_rate",
}


def _null_if_input_null(label: str, weight: Column) -> Column:
    source = _REASON_INPUTS.get(label)
    if source is None:
        return weight
    return F.when(F.col(source).isNull(), F.lit(None)).otherwise(weight)


def top_reason_list(k: int = 5) -> Column:
    """The k strongest reasons: weight descending, then label descending."""
    entries = F.array(*[F.struct(w.cast("double").alias("w"), F.lit(label).alias("label"))
                        for label, w in reason_weights()])
    ranked = F.slice(F.sort_array(entries, asc=False), 1, k)
    return F.transform(ranked, lambda e: e["label"])


def top_churn_reasons(k: int = 5) -> Column:
    return F.array_join(top_reason_list(k), "; ")


def reasons_array(reasons_col="top_churn_reasons") -> Column:
    """Split a joined reason string on ';', trim each part, drop empty parts."""
    parts = F.transform(F.split(F.col(reasons_col), ";"), lambda s: F.trim(s))
    return F.filter(parts, lambda s: s != "")


# ----------------------------------------------------------- risk level --

def risk_level() -> Column:
    return (F.when(_p() >= 0.75, "Critical")
            .when(_p() >= 0.55, "High")
            .when(_p() >= 0.35, "Medium")
            .otherwise("Low"))


# Half-open probability bands used by the risk filters.
RISK_BANDS = {
    "Low": (0.0, 0.35),
    "Medium": (0.35, 0.55),
    "High": (0.55, 0.75),
    "Critical": (0.75, None),
}


def risk_band_predicate(band: str | None) -> Column | None:
    """Predicate for a named band, or None (no filter) for an unknown band."""
    if not band or band not in RISK_BANDS:
        return None
    low, high = RISK_BANDS[band]
    cond = _p() >= low
    if high is not None:
        cond = cond & (_p() < high)
    return cond


def churn_explanation(reasons_col="reasons", risk_col="risk_level") -> Column:
    """One sentence: stable or elevated risk, naming the first four reasons."""
    reasons = F.col(reasons_col)
    named = F.array_join(F.transform(F.slice(reasons, 1, 4), lambda s: F.lower(s)), ", ")
    stable = _p().isNull() | (_p() < 0.35)
    return (F.when(stable, F.concat(F.lit("Churn risk is stable ("), F.col(risk_col),
                                     F.lit("); factors to keep an eye on: "), named, F.lit(".")))
            .otherwise(F.concat(F.lit("Churn risk is elevated ("), F.col(risk_col),
                                F.lit("); the main drivers are: "), named, F.lit("."))))


# -------------------------------------------------------------- actions --

# The ten retention actions: success probability, cost and uplift lift.
ACTIONS = [
    ("assign customer success manager", 0.38, 450.0, 0.18),
    ("prioritize support follow-up", 0.32, 120.0, 0.15),
    ("send re-engagement campaign", 0.22, 35.0, 0.09),
    ("offer product training", 0.28, 160.0, 0.12),
    ("offer personalized discount", 0.24, 220.0, 0.10),
    ("send renewal reminder", 0.18, 25.0, 0.06),
    ("cross-sell relevant product", 0.20, 70.0, 0.05),
    ("offer loyalty reward", 0.14, 90.0, 0.04),
    ("propose annual plan upgrade", 0.16, 80.0, 0.05),
    ("no action needed", 0.05, 0.0, 0.0),
]
ACTION_SUCCESS = {a: s for a, s, _, _ in ACTIONS}
ACTION_COST = {a: c for a, _, c, _ in ACTIONS}
ACTION_LIFT = {a: lift for a, _, _, lift in ACTIONS}
UNKNOWN_ACTION_LIFT = 0.03

# Why each action was chosen (free wording).
ACTION_RATIONALE = {
    "assign customer success manager":
        "High churn probability on a top-value account warrants a dedicated owner.",
    "prioritize support follow-up":
        "Heavy or unresolved support load is the clearest risk driver.",
    "send re-engagement campaign":
        "Product engagement is low; bring the customer back to core features.",
    "offer product training":
        "Satisfaction is below par; training can unlock more value.",
    "offer personalized discount":
        "Payment friction or price sensitivity suggests a tailored offer.",
    "send renewal reminder":
        "The renewal date is close; confirm intent early.",
    "cross-sell relevant product":
        "Engaged, low-risk customer with room for more products.",
    "offer loyalty reward":
        "Valuable and loyal; reward to reinforce the relationship.",
    "propose annual plan upgrade":
        "Low-risk monthly customer; a longer contract locks in value.",
    "no action needed":
        "No strong risk or growth signal; keep monitoring.",
}


def recommended_action(clv_p70="clv_p70") -> Column:
    clv_p70 = F.col(clv_p70) if isinstance(clv_p70, str) else clv_p70
    seg = F.col("segment")
    names = [a for a, _, _, _ in ACTIONS]
    return (F.when((_p() >= 0.6) & (_clv() >= clv_p70), names[0])
            .when(F.col("support_pressure_score") >= 45, names[1])
            .when(F.col("engagement_score") < 40, names[2])
            .when(F.col("satisfaction_score") < 6.5, names[3])
            .when((F.col("payment_risk_score") >= 35) | F.col("discount_used"), names[4])
            .when(F.col("renewal_due_in_days") <= 45, names[5])
            .when(seg == SEGMENTS[5], names[6])
            .when(seg == SEGMENTS[1], names[7])
            .when((F.col("contract_type") == "Monthly") & (_p() < 0.45), names[8])
            .otherwise(names[9]))


def recommendation_explanation(action_col="recommended_action") -> Column:
    return _lookup(F.col(action_col), ACTION_RATIONALE)


def expected_success_probability(action_col="recommended_action") -> Column:
    return _lookup(F.col(action_col), ACTION_SUCCESS).cast("double")


def estimated_action_cost(action_col="recommended_action") -> Column:
    return _lookup(F.col(action_col), ACTION_COST).cast("double")


def expected_revenue_impact() -> Column:
    return r2(_clv() * F.col("expected_success_probability"))


def expected_revenue_saved_raw() -> Column:
    return _p() * _clv() * F.col("expected_success_probability") - F.col("estimated_action_cost")


def expected_revenue_saved(gross=None) -> Column:
    gross = expected_revenue_saved_raw() if gross is None else gross
    return r2(F.when(gross.isNull(), F.lit(None)).otherwise(F.greatest(gross, F.lit(0.0))))


def priority_level() -> Column:
    risk = F.col("revenue_at_risk")
    return (F.when((_p() >= 0.75) & (risk >= 2500), "Critical")
            .when((_p() >= 0.55) | (risk >= 1500), "High")
            .when((_p() >= 0.35) | (_clv() >= 5000), "Medium")
            .otherwise("Low"))


# --------------------------------------------------------------- uplift --

def action_lift(action_col="recommended_action") -> Column:
    return F.coalesce(_lookup(F.col(action_col), ACTION_LIFT).cast("double"),
                      F.lit(UNKNOWN_ACTION_LIFT))


def uplift_raw(clv_p90="clv_p90") -> Column:
    clv_p90 = F.col(clv_p90) if isinstance(clv_p90, str) else clv_p90
    relative = F.when(clv_p90 == 0, F.lit(None)).otherwise(_clv() / clv_p90)
    return _p() * action_lift() * relative


def uplift_score(raw=None) -> Column:
    raw = uplift_raw() if raw is None else raw
    return F.when(raw.isNull(), F.lit(None)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)))


def incremental_revenue_opportunity() -> Column:
    return r2(F.col("uplift_score") * _clv())


# --------------------------------------------------------------- helper --

def _lookup(key: Column, mapping: dict) -> Column:
    """Literal map lookup (one reference to the key); a missing key gives null."""
    entries = []
    for k, v in mapping.items():
        entries += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*entries), key)
