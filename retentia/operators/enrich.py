"""The enrichment pipeline: customer rows -> the scored table.

    rows -> 7 row features -> churn_probability (any scorer)
         -> lifetime value, revenue at risk, potential saving
         -> per-batch quantiles (one aggregate, joined back)
         -> value flag, segment, reasons, action, priority, economics, uplift

Everything is a native column expression except the per-batch quantiles,
which are one grouped aggregate whose result (one row per batch) is joined
back. The rows feed both the aggregate and the join from the same plan, so
Spark reuses the upstream shuffle instead of computing it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.features import high_value_customer_flag, row_feature_inputs, row_features
from ..functions.scoring import fixed_churn_probability
from ..session import materialize as checkpoint_once
from .joins import BROADCAST_ROW_BOUND, join_per_batch
from .thresholds import batch_thresholds, clv_thresholds, revenue_thresholds

Scorer = Callable[[DataFrame], DataFrame]


def fixed_scorer(df: DataFrame) -> DataFrame:
    """Add ``churn_probability`` from the fixed logistic formula."""
    return df.withColumn("churn_probability", fixed_churn_probability())


def add_row_features(df: DataFrame) -> DataFrame:
    staged = df.withColumns(row_feature_inputs())
    return staged.withColumns(row_features()).drop(*row_feature_inputs().keys())


def add_features(rows: DataFrame, batch_col: str = "snapshot_date", batch_count: int | None = None,
                 bound: int = BROADCAST_ROW_BOUND, large_batches=()) -> DataFrame:
    """All eight derived features; the value flag compares with the revenue p75 of the batch."""
    features = add_row_features(rows)
    revenue = revenue_thresholds(features, batch_col, large_batches)
    return join_per_batch(features, revenue, batch_col, batch_count, bound).withColumn(
        "high_value_customer_flag", high_value_customer_flag())


def add_value(df: DataFrame) -> DataFrame:
    """Lifetime value, revenue at risk and potential saving (each reads the
    rounded result of the one before)."""
    return (df.withColumn("_months_raw", rules.expected_months_raw())
              .withColumn("estimated_clv", rules.estimated_clv(F.col("_months_raw")))
              .drop("_months_raw")
              .withColumn("revenue_at_risk", rules.revenue_at_risk())
              .withColumn("potential_revenue_saved", rules.potential_revenue_saved()))


def score_rows(df: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """Row features, churn probability and value: everything that needs no
    batch statistics."""
    return add_value((scorer or fixed_scorer)(add_row_features(df)))


def apply_rules(df: DataFrame) -> DataFrame:
    """Rules that read the joined batch quantiles (clv_p70, clv_p90,
    revenue_p50, revenue_p75). Columns that do not depend on each other are
    added in the same projection."""
    if "high_value_customer_flag" in df.columns:
        df = df.drop("high_value_customer_flag")
    df = df.withColumns({
        "high_value_customer_flag": high_value_customer_flag(),
        "segment": rules.segment(),
        "top_churn_reasons": rules.top_churn_reasons(),
        "priority_level": rules.priority_level(),
    })
    df = df.withColumns({
        "segment_strategy": rules.segment_strategy(),
        "recommended_action": rules.recommended_action(),
    })
    df = df.withColumns({
        "recommendation_explanation": rules.recommendation_explanation(),
        "estimated_action_cost": rules.estimated_action_cost(),
        "expected_success_probability": rules.expected_success_probability(),
        "_uplift_raw": rules.uplift_raw(),
    })
    df = df.withColumns({
        "expected_revenue_impact": rules.expected_revenue_impact(),
        "_saved_raw": rules.expected_revenue_saved_raw(),
        "uplift_score": rules.uplift_score(F.col("_uplift_raw")),
    })
    return df.withColumns({
        "expected_revenue_saved": rules.expected_revenue_saved(F.col("_saved_raw")),
        "incremental_revenue_opportunity": rules.incremental_revenue_opportunity(),
    }).drop("_saved_raw", "_uplift_raw")


def enrich(valued: DataFrame, batch_col: str = "snapshot_date",
           batch_count: int | None = None, bound: int = BROADCAST_ROW_BOUND,
           large_batches=()) -> DataFrame:
    """Join per-batch quantiles to scored rows and apply every rule.

    ``batch_count`` is the number of distinct batches when the caller has
    checked it (it decides whether the quantile table is broadcast).
    """
    thresholds = batch_thresholds(valued, batch_col, large_batches).drop("rows")
    joined = join_per_batch(valued, thresholds, batch_col, batch_count, bound)
    return apply_rules(joined)


def score_and_enrich(rows: DataFrame, scorer: Scorer | None = None, batch_col: str = "snapshot_date",
                     batch_count: int | None = None, materialize: bool = False,
                     bound: int = BROADCAST_ROW_BOUND, large_batches=()) -> DataFrame:
    """Raw customer rows -> the scored table.

    The fixed scorer needs no batch statistics, so one quantile pass follows
    scoring. A trained model reads ``high_value_customer_flag``, which needs
    the batch's revenue p75 first: then revenue quantiles are computed before
    scoring and CLV quantiles after it (two aggregates over the batch key).
    ``materialize`` checkpoints the scored rows, so an expensive model is
    applied once although two branches read its output. ``large_batches``
    lists batches big enough for the bracketed quantile method.
    """
    if scorer is None:
        valued = score_rows(rows, None)
        if materialize:
            valued = checkpoint_once(valued)
        return enrich(valued, batch_col, batch_count, bound, large_batches)
    valued = add_value(scorer(add_features(rows, batch_col, batch_count, bound, large_batches)))
    if materialize:
        valued = checkpoint_once(valued)
    clv = clv_thresholds(valued, batch_col, large_batches)
    return apply_rules(join_per_batch(valued, clv, batch_col, batch_count, bound))
