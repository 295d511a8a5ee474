"""Figures and parsers on values far outside the usual range. All rows are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from retentia.functions.features import support_pressure_score
from retentia.functions.numeric import avg_rounded, sum_rounded
from retentia.operators.model import exact_auc, medians
from retentia.operators.thresholds import bracketed_quantiles
from retentia.plans import snapshots as snap


def test_auc_of_a_million_distinct_scores(spark):
    rows = spark.range(1_000_000).select(
        (F.rand(1) * 0.999999).alias("p"), (F.rand(2) < 0.3).cast("int").alias("churn"))
    rows = rows.withColumn("p", F.when(F.col("churn") == 1, F.sqrt("p")).otherwise(F.col("p"))).cache()
    data = rows.toPandas()
    rank = data.p.rank().to_numpy()
    y = data.churn.to_numpy() == 1
    expected = (rank[y].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (~y).sum())
    for parts in (3, 17):
        assert np.isclose(exact_auc(rows.repartition(parts), "p").first()[0], expected, atol=1e-12)


def test_tied_values_are_counted_not_collected(spark):
    rows = spark.range(200_001).select(
        F.lit(0).alias("b"), (F.col("id") % 3 == 0).alias("flag"), (F.col("id") % 2).alias("half"),
        F.when(F.col("id") % 5 > 0, F.rand(3)).alias("free"), F.when(F.col("id") < 2, F.col("id")).alias("two"),
        F.lit(None).cast("int").alias("none")).cache()
    names = ["flag", "half", "free", "two", "none"]
    exact = rows.agg(*[F.percentile(F.col(c).cast("double"), 0.5) for c in names]).first()
    assert [m for _, _, m in medians(rows, names)] == list(exact)
    tied = bracketed_quantiles(rows, "b", "half", [0.5, 0.75])
    assert tied.first()["_q"] == [0.0, 1.0]
    plan = tied._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"keys=\[b#\d+, [^\]]*_x#", plan)


def test_figures_survive_huge_values(spark):
    tickets = spark.sql("SELECT 150000000 unresolved_tickets, 1 support_tickets_last_90_days, 5.0D satisfaction_score")
    assert tickets.select(support_pressure_score()).first()[0] == 100
    money = spark.createDataFrame([(1e30,), (2.5,), (None,)], "m double")
    total, mean = money.agg(sum_rounded("m"), avg_rounded("m", 2)).first()
    assert np.isclose(total, 1e30) and np.isclose(mean, 5e29)


def test_free_text_is_not_read_for_scores(spark, small_dir):
    plan = snap.scored(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan
