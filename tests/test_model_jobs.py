"""Uplift models and the retraining backtest, with few trees."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from retentia.plans import backtest, uplift_model
from retentia.plans.training import TreeParams
from retentia.schema import MODEL_INPUTS
from retentia.session import scratch_path


def test_uplift_models_learn_from_what_was_known(spark, sf_dir):
    target = scratch_path(spark, "test-uplift")
    got = uplift_model.train_uplift_model(spark, sf_dir, target_dir=target).cache()
    assert got.count() == got.select("customer_id").distinct().count() > 50
    for arm, column in uplift_model.ARMS.items():
        observed, expected = got.where(F.col("arm") == arm).agg(F.avg("retained"), F.avg(column)).first()
        assert expected == pytest.approx(observed, abs=0.01)
        assert PipelineModel.load(os.path.join(target, "models", arm))
    assert got.where("abs(retention_if_treated - retention_if_control - uplift) > 1e-12").count() == 0
    ranked = spark.read.parquet(os.path.join(target, "ranked_customers")).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert [r.uplift for r in ranked] == sorted((r.uplift for r in ranked), reverse=True)


def test_no_snapshot_after_the_assignment_is_used(spark):
    """Made-up customers: one with a later snapshot only, one with three."""
    inputs = [F.lit(None).cast("double").alias(c) for c in MODEL_INPUTS if c != "age"]
    snapshots = spark.createDataFrame(
        [("A", dt.date(2025, 5, 1), 1), ("B", dt.date(2025, 3, 1), 2), ("B", dt.date(2025, 4, 1), 3),
         ("B", dt.date(2025, 5, 1), 4)], "customer_id string, snapshot_date date, age int").select("*", *inputs)
    counted = spark.createDataFrame([(c, "control", dt.datetime(2025, 4, 1, 9), 1) for c in "ABC"],
                                    "customer string, arm string, assigned_at timestamp, retained int")
    assert [(r.customer_id, r.age) for r in uplift_model.state_at_assignment(counted, snapshots).collect()] == [("B", 3)]
    assert uplift_model.fit_arm(counted, [], scratch_path(spark, "test-arm")) == 1.0
    assert uplift_model.fit_arm(counted.where("false"), [], scratch_path(spark, "test-arm")) is None
