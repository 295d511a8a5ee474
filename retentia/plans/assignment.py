"""Start a retention experiment: who gets the action, and who is left to compare with."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.running import running_before
from ..session import saved, scratch_path
from ..sources.tables import read_table
from . import snapshots as snap
from .crm import normalized_id

ASSIGNED = "experiment_id string, customer_id string, segment string, arm string"


def under_test(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    """Customers with an assignment, in whatever arm, in a running experiment."""
    running = experiments.where(F.col("status") == "running").select("experiment_id")
    return assignments.join(running, "experiment_id", "left_semi").select(
        normalized_id(F.col("customer_id")).alias("customer_id")).distinct()


def assign_arms(eligible: DataFrame, experiment_id: str) -> DataFrame:
    """Give each customer an arm by chance, alike in both arms by segment and risk.

    Within a segment, neighbours in churn probability form pairs, and the
    hash of the experiment and the pair's first customer decides which of the
    two is treated. The arms of a segment therefore differ by one customer at
    most. A segment may hold any number of customers."""
    places = running_before(eligible.select("customer_id", "segment", "churn_probability"), ["segment"],
                            [F.col("churn_probability"), F.col("customer_id")], sums={"place": F.lit(1)})
    coin = F.xxhash64(F.lit(experiment_id), "segment", F.floor(F.col("place") / 2))
    treated = F.pmod(coin + F.col("place"), F.lit(2)) == 1
    return places.select(F.lit(experiment_id).alias("experiment_id"), "customer_id", "segment",
                         F.when(treated, "treatment").otherwise("control").alias("arm"))


def assign_experiment(spark: SparkSession, base_dir: str, experiment_id: str = "exp-followup-next",
                      action: str = "prioritize support follow-up", target_dir: str | None = None) -> DataFrame:
    """Assign the newest month's customers who are due for ``action`` and not under
    test yet, and write the assignments. An experiment that has assignments
    already keeps them, whoever has become eligible since."""
    path = os.path.join(target_dir or scratch_path(spark, "experiment"), "assignments")
    own = F.col("experiment_id") == experiment_id
    if storage.is_complete(spark, path):
        assigned = spark.read.schema(ASSIGNED).parquet(path).where(own)
        if not assigned.isEmpty():
            return assigned.select("experiment_id", "customer_id", "segment", "arm")
    due = snap.scored(spark, base_dir, snap.LATEST).where(F.col("recommended_action") == action)
    busy = under_test(read_table(spark, base_dir, "experiment_assignments"), read_table(spark, base_dir, "experiments"))
    arms = assign_arms(due.join(busy, "customer_id", "left_anti"), experiment_id)
    return saved(arms, path, "experiment_id").where(own)
