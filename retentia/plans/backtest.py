"""How scheduled retraining would have done in the past."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import r4
from ..operators import model as mdl
from ..schema import MODEL_INPUTS
from ..session import materialize, saved, scratch_path
from .history import log_run
from .training import TreeParams, features_table, fit_trees, labeled_split, probability, training_window

AS_OF = (dt.date(2025, 3, 1), dt.date(2025, 7, 1), dt.date(2025, 11, 1))
GUARDRAIL = 0.7

PERIODS = ("as_of date, training_rows long, holdout_roc_auc double, promoted boolean, model_version string, "
           "scored_rows long, churners long, later_roc_auc double")


@dataclass
class Run:
    """One retraining: how many rows it saw, its model, and how well that ranks the rows held out."""
    rows: int
    model: PipelineModel | None = None
    auc: float | None = None


def _train(window: DataFrame, params: TreeParams) -> Run:
    split = materialize(labeled_split(window))
    rows, train = split.count(), split.where("split = 'train'")
    if train.isEmpty():
        return Run(rows)
    model = fit_trees(train, params)
    scored = probability(model, split.where("split = 'test'"), "p", rounded=False)
    return Run(rows, model, mdl.exact_auc(scored, "p").first()["roc_auc_raw"])


def backtest(features: DataFrame, as_of: Sequence[dt.date], lookback_days: int, guardrail: float, target_dir: str,
             params: TreeParams = TreeParams()) -> DataFrame:
    """Replay retraining at each date of ``as_of`` and score what came after it.

    The first model is promoted, later ones only if their hold-out AUC reaches
    the guardrail. The model active after a date scores the labeled rows from
    then on up to the next date; it has seen none of them. A window without
    rows trains no model. Writes the models, the scores of each period with
    their model's version, and the run history."""
    spark, dates = features.sparkSession, sorted(as_of)
    # The runs don't depend on each other; training them side by side fills the cluster.
    with ThreadPoolExecutor(len(dates)) as pool:
        runs = list(pool.map(lambda day: _train(training_window(features, day, lookback_days), params), dates))
    active: Run | None = None
    version, periods = None, []
    for (day, until), run in zip(pairwise([*dates, None]), runs):
        promoted = run.model is not None and (active is None or run.auc is not None and run.auc >= guardrail)
        if promoted:
            active, version = run, f"model-{day}"
            run.model.write().overwrite().save(os.path.join(target_dir, "models", version))
        later = features.where(F.col("churn").isNotNull() & (F.col("snapshot_date") > F.lit(day)))
        if until:
            later = later.where(F.col("snapshot_date") <= F.lit(until))
        figures = {"scored_rows": 0, "churners": 0, "auc": None}
        if active:
            scores = saved(probability(active.model, later, "churn_probability", rounded=False).select(
                "snapshot_id", "customer_id", "snapshot_date", "churn", "churn_probability",
                F.lit(version).alias("model_version")), os.path.join(target_dir, "scores", f"after={day}"))
            auc = mdl.exact_auc(scores, "churn_probability").first()
            figures = {"scored_rows": auc.positives + auc.negatives, "churners": auc.positives, "auc": auc.roc_auc_raw}
        log_run(spark, os.path.join(target_dir, "model_runs"), "retraining",
                {"roc_auc": run.auc, "later_roc_auc": figures["auc"], "training_rows": run.rows},
                {"as_of": str(day), "model_version": version or ""})
        periods.append((day, run.rows, run.auc, promoted, version, *figures.values()))
    return spark.createDataFrame(periods, PERIODS).withColumns(
        {name: r4(name) for name in ("holdout_roc_auc", "later_roc_auc")})


def retraining_backtest(spark: SparkSession, base_dir: str, as_of: Sequence[dt.date] = AS_OF, lookback_days: int = 90,
                        guardrail: float = GUARDRAIL, target_dir: str | None = None,
                        params: TreeParams = TreeParams()) -> DataFrame:
    features = materialize(features_table(spark, base_dir).select(
        "snapshot_id", "customer_id", "snapshot_date", "churn", *MODEL_INPUTS))
    return backtest(features, as_of, lookback_days, guardrail, target_dir or scratch_path(spark, "backtest"), params)
