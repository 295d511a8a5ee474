"""Which customers an action keeps, learned from a finished experiment.

Each arm gets its own model of retention. What the treatment model expects of a
customer beyond the control model is the action's effect on that customer."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import storage
from ..operators.model import fit_preprocessing
from ..operators.running import running_before
from ..schema import MODEL_INPUTS
from ..session import materialize, saved, scratch_path
from ..sources.tables import read_table
from .experiments import counted_assignments
from .training import features_table, probability

EXPERIMENT = "exp-csm-assignment"
ARMS = {"treatment": "retention_if_treated", "control": "retention_if_control"}


def state_at_assignment(counted: DataFrame, features: DataFrame) -> DataFrame:
    """Each customer's latest snapshot from the day of assignment or before, with
    arm and outcome; customers without one are left out."""
    known = counted.join(features, (F.col("customer") == F.col("customer_id"))
                         & (F.col("snapshot_date") <= F.to_date("assigned_at")))
    latest = known.groupBy("customer_id", "arm", "retained").agg(
        F.max(F.struct("snapshot_date", *MODEL_INPUTS)).alias("latest"))
    return latest.select("customer_id", "arm", "retained", "latest.*")


def fit_arm(rows: DataFrame, preprocessing: list, path: str) -> PipelineModel | float | None:
    """A saved model of ``retained`` for one arm; the outcome itself if there is
    only one, null without rows."""
    least, most, n = rows.agg(F.min("retained"), F.max("retained"), F.count("*")).first()
    if least == most:
        storage.write_text(rows.sparkSession, os.path.join(path, "constant.txt"), str(least))
        return None if least is None else float(least)
    # Only a trace of penalty, none of it on the intercept: predictions average to what was observed.
    logistic = LogisticRegression(labelCol="retained", regParam=1.0 / n, standardization=False, maxIter=500, tol=1e-9)
    model = Pipeline(stages=[*preprocessing, logistic]).fit(rows.withColumn("retained", F.col("retained") * 1.0))
    model.write().overwrite().save(path)
    return model


def predict_uplift(rows: DataFrame, models: dict[str, PipelineModel | float | None]) -> DataFrame:
    """``rows`` with the expected retention under either arm, and their difference."""
    for arm, column in ARMS.items():
        model = models[arm]
        rows = probability(model, rows, column, rounded=False) if isinstance(model, PipelineModel) else rows.withColumn(
            column, F.lit(model).cast("double"))
    return rows.withColumn("uplift", F.col("retention_if_treated") - F.col("retention_if_control"))


def train_uplift_model(spark: SparkSession, base_dir: str, experiment_id: str = EXPERIMENT,
                       target_dir: str | None = None) -> DataFrame:
    """Fit and save one model per arm, write the current customers ranked by
    predicted uplift (``ranked_customers``), and return the predictions for the
    experiment's own customers."""
    target_dir = target_dir or scratch_path(spark, "uplift-model")
    features = materialize(features_table(spark, base_dir).select("customer_id", "snapshot_date", *MODEL_INPUTS))
    assignments = read_table(spark, base_dir, "experiment_assignments").where(F.col("experiment_id") == experiment_id)
    rows = materialize(state_at_assignment(counted_assignments(assignments), features))
    stages = fit_preprocessing(rows).stages()
    models = {arm: fit_arm(rows.where(F.col("arm") == arm), stages, os.path.join(target_dir, "models", arm))
              for arm in ARMS}
    current = features.where(F.col("snapshot_date") == F.lit(features.agg(F.max("snapshot_date")).first()[0]))
    scored = predict_uplift(current, models).select("snapshot_date", "customer_id", *ARMS.values(), "uplift")
    ranked = running_before(scored, ["snapshot_date"], [F.col("uplift").desc_nulls_last(), F.col("customer_id")],
                            sums={"rank": F.lit(1)})
    saved(ranked.withColumn("rank", F.col("rank") + 1), os.path.join(target_dir, "ranked_customers"))
    return predict_uplift(rows, models).select("customer_id", "arm", "retained", *ARMS.values(), "uplift")
