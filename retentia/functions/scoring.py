"""The fixed stand-in churn scorer.

A logistic formula over six inputs. It lets every downstream rule run and be
checked without a trained model, and it is the default scorer of the
enrichment pipeline; a trained model plugs in through ``plans.training``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import r4


def fixed_churn_terms() -> dict[str, Column]:
    """What each input adds to the log-odds, by column name."""
    return {
        "satisfaction_score": F.lit(-0.4) * F.col("satisfaction_score"),
        "unresolved_tickets": F.lit(0.45) * F.col("unresolved_tickets"),
        "late_payments": F.lit(0.4) * F.col("late_payments"),
        "feature_usage_score": F.lit(-0.015) * F.col("feature_usage_score"),
        "contract_type": F.when(F.col("contract_type") == "Monthly", F.lit(0.6)).otherwise(F.lit(0.0)),
        "renewal_due_in_days": F.when(F.col("renewal_due_in_days") <= 45, F.lit(0.5)).otherwise(F.lit(0.0)),
    }


def fixed_churn_logit() -> Column:
    return sum(fixed_churn_terms().values(), F.lit(1.5))


def fixed_churn_probability() -> Column:
    """r4(1 / (1 + exp(-z))); null when a required input is null."""
    z = fixed_churn_logit()
    return r4(F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))
