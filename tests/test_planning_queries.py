"""Budget plans, restated figures, CRM delays, account reviews and the
customers that experiments still need, against reference SQL."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retentia.operators.calibration import calibrate
from retentia.operators.running import group_quantiles, running_before
from retentia.plans import account_review, budgets, calibration, experiments, restatement, sync_lag

from .compare import assert_same_rows
from .conftest import data_root, duck_for

CASES = [
    (budgets.action_plan, budgets.ACTION_PLAN_SQL, ["snapshot_date", "customer_id"]),
    (restatement.restated_kpis, restatement.RESTATED_KPIS_SQL, ["snapshot_date"]),
    (sync_lag.crm_sync_lag, sync_lag.CRM_SYNC_LAG_SQL, ["provider", "object"]),
    (account_review.customer_360, account_review.CUSTOMER_360_SQL, ["customer_id"]),
    (experiments.experiment_power, experiments.EXPERIMENT_POWER_SQL, ["experiment_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, query, sql, key, folder):
    base = f"{data_root()}/{folder}"
    expected = duck_for(base).execute(sql).df()
    got = query(spark, base)
    assert_same_rows(got.select(*expected.columns).toPandas(), expected, key)


def test_running_figures_of_one_large_group(spark):
    rows = [(i // 9000, random.Random(i).randrange(5000), i) for i in range(10_000)]
    df = spark.createDataFrame(rows, "g int, v int, id int").repartition(5)
    got = running_before(df, ["g"], [F.col("v").desc(), F.col("id")], sums={"total": F.col("v")},
                         maxima={"top": F.col("id")})
    want, total, top = [], {0: 0, 1: 0}, {0: None, 1: None}
    for g, v, i in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        want.append((g, v, i, total[g], top[g]))
        total[g], top[g] = total[g] + v, max(i, top[g] or 0)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    quantiles = {r.g: (r.low, r.mid) for r in group_quantiles(df, ["g"], "v", {"low": 0.25, "mid": 0.5}).collect()}
    plain = df.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5))).alias("q")).collect()
    assert quantiles == {r.g: tuple(r.q) for r in plain}


def _least_squares(points: list[tuple[float, int]]) -> dict[float, float]:
    """The best rising fit by its max-min formula."""
    scores = sorted({p for p, _ in points})

    def mean(a, b):
        hits = [y for p, y in points if scores[a] <= p <= scores[b]]
        return sum(hits) / len(hits)

    return {scores[k]: max(min(mean(a, b) for b in range(k, len(scores))) for a in range(k + 1))
            for k in range(len(scores))}


@pytest.mark.parametrize("partitions", [1, 7])
def test_calibration_is_the_best_rising_fit(spark, partitions):
    pick = random.Random(3)
    points = [(p := pick.randrange(40) / 40, int(pick.random() < p)) for _ in range(120)]
    rows = [(i, p, y) for i, (p, y) in enumerate(points)] + [(900, None, 1), (901, 0.5125, None), (902, 7.0, None),
                                                            (903, -1.0, None)]
    df = spark.createDataFrame(rows, "id int, p double, y int").repartition(partitions)
    got = {r.id: r.c for r in calibrate(df, "p", "y", "c").collect()}
    fit = _least_squares(points)
    assert len(got) == len(rows)
    assert all(got[i] == pytest.approx(fit[p], abs=1e-12) for i, (p, _) in enumerate(points))
    low, high = max(p for p in fit if p < 0.5125), min(p for p in fit if p > 0.5125)
    between = fit[low] + (fit[high] - fit[low]) * (0.5125 - low) / (high - low)
    assert (got[900], got[901], got[902], got[903]) == (
        None, pytest.approx(between), pytest.approx(max(fit.values())), pytest.approx(min(fit.values())))
    assert {r.c for r in calibrate(df.where("y is null"), "p", "y", "c").collect()} == {None}


def test_calibrated_churn_adds_up(spark, sf_dir):
    scored = calibration.calibrated_scores(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/account_snapshots.parquet").select("snapshot_id", "churn").distinct()
    known = scored.join(labels, "snapshot_id").where("churn is not null and churn_probability is not null")
    total, churned = known.agg(F.sum("calibrated_probability"), F.sum("churn")).first()
    assert total == pytest.approx(churned)
