"""The eight derived customer features, as column expressions.

Each expression reads the raw columns of a snapshot or upload row; NaN must
already be null (``sources.tables.normalize_doubles``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import clip, r2


def engagement_raw() -> Column:
    return (F.col("number_of_logins_last_30_days") / 80 * 35
           + F.col("average_session_duration") / 95 * 15
           + F.col("feature_usage_score") / 100 * 30
           + F.col("marketing_email_open_rate") * 10
           + F.col("campaign_click_rate") * 10)


def engagement_score(raw=None) -> Column:
    return r2(clip(engagement_raw() if raw is None else raw, 0, 100))


def support_pressure_raw() -> Column:
    return (F.col("support_tickets_last_90_days").cast("double") * 8
            + F.col("unresolved_tickets").cast("double") * 18
            + (10 - F.col("satisfaction_score")) * 4)


def support_pressure_score(raw=None) -> Column:
    return r2(clip(support_pressure_raw() if raw is None else raw, 0, 100))


def payment_risk_score() -> Column:
    discount_points = (F.when(F.col("discount_used"), F.lit(8))
                       .when(~F.col("discount_used"), F.lit(0)))
    raw = F.col("late_payments").cast("double") * 18 + discount_points
    return clip(raw.cast("double"), 0, 100)


def revenue_per_product() -> Column:
    products = F.when(F.col("number_of_products_used") == 0, F.lit(1)) \
        .otherwise(F.col("number_of_products_used"))
    return r2(F.col("monthly_revenue") / products)


def customer_age_group() -> Column:
    age = F.col("age")
    return (F.when((age > 17) & (age <= 29), "18-29")
            .when((age > 29) & (age <= 44), "30-44")
            .when((age > 44) & (age <= 59), "45-59")
            .when((age > 59) & (age <= 90), "60+")
            .otherwise("nan"))


def tenure_group() -> Column:
    tenure = F.col("tenure_months")
    return (F.when((tenure > 0) & (tenure <= 6), "New")
            .when((tenure > 6) & (tenure <= 18), "Developing")
            .when((tenure > 18) & (tenure <= 36), "Established")
            .when((tenure > 36) & (tenure <= 120), "Long-Term")
            .otherwise("nan"))


def renewal_risk_flag() -> Column:
    return F.col("renewal_due_in_days") <= 45


def high_value_customer_flag(revenue_p75="revenue_p75") -> Column:
    threshold = F.col(revenue_p75) if isinstance(revenue_p75, str) else revenue_p75
    return F.col("monthly_revenue") >= threshold


def row_feature_inputs() -> dict[str, Column]:
    """Unclipped sums, computed once so the clipped features reference them
    as columns instead of repeating the whole sum."""
    return {"_engagement_raw": engagement_raw(), "_pressure_raw": support_pressure_raw()}


def row_features() -> dict[str, Column]:
    """The seven features that depend on the row alone (after
    ``row_feature_inputs``)."""
    return {
        "engagement_score": engagement_score(F.col("_engagement_raw")),
        "support_pressure_score": support_pressure_score(F.col("_pressure_raw")),
        "payment_risk_score": payment_risk_score(),
        "revenue_per_product": revenue_per_product(),
        "customer_age_group": customer_age_group(),
        "tenure_group": tenure_group(),
        "renewal_risk_flag": renewal_risk_flag(),
    }
