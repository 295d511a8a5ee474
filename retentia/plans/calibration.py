"""Churn scores as probabilities that match observed churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.calibration import calibrate
from ..session import materialize
from . import snapshots as snap


def calibrated_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current snapshot's churn probability beside its calibrated one,
    fitted on all months whose outcome is known."""
    scored = materialize(snap.valued(spark, base_dir, extra=["churn"]).select(
        "snapshot_id", "customer_id", "snapshot_date", "churn_probability", "churn"))
    return calibrate(scored, "churn_probability", "churn", "calibrated_probability").drop("churn")
