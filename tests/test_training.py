"""Churn-model jobs: split laws, train-split statistics against pandas,
logistic optimality, metrics against SQL, and the saved-model round trip."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from retentia.operators import model as mdl
from retentia.plans import snapshots as snap
from retentia.plans import training
from retentia.schema import CATEGORICAL_MODEL_INPUTS, DERIVED_COLUMNS, NUMERIC_MODEL_INPUTS


@pytest.fixture(scope="module")
def split_rows(spark, sf_dir):
    return training.labeled_split(training.features_table(spark, sf_dir)).toPandas()


def test_split_laws(spark, sf_dir, split_rows):
    n = len(split_rows)
    test = split_rows[split_rows["split"] == "test"]
    assert abs(len(test) - 0.22 * n) <= 1
    for cls, group in split_rows.groupby("churn"):
        share = (group["split"] == "test").sum()
        assert abs(share - 0.22 * len(group)) < 1
    again = training.stratified_split(spark, sf_dir).toPandas()
    moved = mdl.stratified_split(snap.deduplicated(spark, sf_dir).repartition(7)
                                 .where("churn IS NOT NULL")).select("snapshot_id", "split").toPandas()
    a = again.set_index("snapshot_id")["split"]
    b = moved.set_index("snapshot_id")["split"]
    assert a.sort_index().equals(b.sort_index())
    assert set(a.index) == set(split_rows["snapshot_id"])


def test_train_statistics_match_pandas(spark, sf_dir, split_rows):
    train = split_rows[split_rows["split"] == "train"]
    medians = training.impute_numeric(spark, sf_dir).toPandas().set_index("feature")["median"]
    for c in NUMERIC_MODEL_INPUTS:
        values = train[c].astype(float).dropna()
        assert math.isclose(medians[c], values.median(), rel_tol=1e-12, abs_tol=1e-12), c
    modes = training.impute_categorical(spark, sf_dir).toPandas().set_index("feature")
    for c in CATEGORICAL_MODEL_INPUTS:
        counts = train[c].dropna().value_counts()
        best = sorted(counts[counts == counts.max()].index, key=lambda s: s.encode())[0]
        assert modes.loc[c, "mode"] == best and modes.loc[c, "rows"] == counts.max()
    weights = training.class_weights(spark, sf_dir).toPandas()
    n0, n1 = (train["churn"] == 0).sum(), (train["churn"] == 1).sum()
    lw = weights[weights.model == "logistic"].set_index("churn")["weight"]
    assert math.isclose(lw[1], (n0 + n1) / (2 * n1)) and math.isclose(lw[0], (n0 + n1) / (2 * n0))
    bw = weights[weights.model == "boosted_trees"].set_index("churn")["weight"]
    assert bw[0] == 1.0 and math.isclose(bw[1], max(1.0, n0 / n1))
    layout = training.feature_matrix(spark, sf_dir).toPandas()
    onehot = training.one_hot(spark, sf_dir).toPandas()
    assert len(layout) == 25 + len(onehot)
    assert list(layout["name"][:25]) == NUMERIC_MODEL_INPUTS


def test_logistic_is_optimal(spark, sf_dir):
    path = training.trained_model_dir(spark, sf_dir)
    logistic, _, meta = training.load_models(path)
    train = training.labeled_split(training.features_table(spark, sf_dir)).where("split = 'train'")
    encoded = logistic.stages[0].transform(train)
    encoded = logistic.stages[1].transform(encoded).select("features", "churn").toPandas()
    x = np.array([v.toArray() for v in encoded["features"]])
    y = encoded["churn"].to_numpy(float)
    n1, n0 = y.sum(), len(y) - y.sum()
    w = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * n0))
    lr = logistic.stages[-1]
    beta = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    xa = np.hstack([np.ones((len(x), 1)), x])

    def objective(b):
        z = xa @ b
        return float(np.sum(w * (np.logaddexp(0, z) - y * z)) + 0.5 * np.sum(b[1:] ** 2))

    # Newton's method from the returned point reaches the minimum.
    b = beta.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-(xa @ b)))
        grad = xa.T @ (w * (p - y)) + np.concatenate([[0], b[1:]])
        hess = (xa * (w * p * (1 - p))[:, None]).T @ xa + np.diag([0] + [1] * (len(b) - 1))
        b = b - np.linalg.solve(hess, grad)
    assert objective(beta) <= objective(b) * (1 + 1e-4)


def test_metrics_and_auc_match_sql(spark, duck, sf_dir):
    from retentia.plans.scored_snapshots_sql import scored_query
    got = training.classification_metrics(spark, sf_dir).toPandas().set_index("threshold")
    for t in (0.25, 0.45, 0.5, 0.55):
        tn, fp, fn, tp = duck.execute(scored_query(f"""
            SELECT count(*) FILTER (WHERE churn = 0 AND churn_probability < {t}),
                   count(*) FILTER (WHERE churn = 0 AND churn_probability >= {t}),
                   count(*) FILTER (WHERE churn = 1 AND churn_probability < {t}),
                   count(*) FILTER (WHERE churn = 1 AND churn_probability >= {t})
            FROM scored WHERE churn IS NOT NULL AND churn_probability IS NOT NULL""")).fetchall()[0]
        row = got.loc[t]
        assert (row.tn, row.fp, row.fn, row.tp) == (tn, fp, fn, tp)
        assert math.isclose(row.accuracy, round((tp + tn) / (tp + tn + fp + fn), 4), abs_tol=1e-4)
    auc = training.roc_auc(spark, sf_dir).first()
    pairs = duck.execute(scored_query("""
        SELECT sum(CASE WHEN a.churn_probability > b.churn_probability THEN 1
                        WHEN a.churn_probability = b.churn_probability THEN 0.5 ELSE 0 END) / (count(*))
        FROM (SELECT churn_probability FROM scored WHERE churn = 1 AND churn_probability IS NOT NULL) a,
             (SELECT churn_probability FROM scored WHERE churn = 0 AND churn_probability IS NOT NULL) b""")
                         ).fetchall()[0][0]
    assert math.isclose(auc["roc_auc"], round(float(pairs), 4), abs_tol=1e-4)


def test_model_comparison_laws(spark, sf_dir, split_rows):
    rows = training.model_comparison(spark, sf_dir).toPandas().set_index("model")
    test = split_rows[split_rows["split"] == "test"]
    for model in ("logistic", "boosted_trees"):
        r = rows.loc[model]
        assert r.tn + r.fp + r.fn + r.tp == len(test)
        assert r.tn + r.fp == (test["churn"] == 0).sum()
        assert r.roc_auc > 0.6
    importance = training.feature_importance(spark, sf_dir).toPandas()
    assert len(importance) == 20 and importance["importance"].is_monotonic_decreasing
    assert (importance["importance"] >= 0).all() and importance["feature"].is_unique


def test_roundtrip_and_missing_model(spark, sf_dir):
    rows = training.model_roundtrip(spark, sf_dir, training.TreeParams(max_iter=5)).toPandas()
    assert len(rows) == snap.deduplicated(spark, sf_dir).count()
    assert (rows["churn_probability_saved"] == rows["churn_probability_loaded"]).all()
    assert rows["churn_probability_saved"].between(0, 1).all()
    with pytest.raises(FileNotFoundError):
        training.load_models(tempfile.mkdtemp(prefix="no-model-"))


def test_training_rows_carry_the_features_and_no_scores(spark, small_dir):
    features = training.features_table(spark, small_dir)
    scored = snap.scored(spark, small_dir)
    assert {"churn_probability", "segment", "estimated_clv"}.isdisjoint(features.columns)
    same = ["snapshot_id", *DERIVED_COLUMNS]
    assert features.select(same).exceptAll(scored.select(same)).isEmpty()
    assert features.count() == scored.count()


def test_the_split_is_the_same_however_the_cut_point_is_found(spark):
    labeled = spark.range(3000).selectExpr("id AS snapshot_id", "int(id % 5 = 0) AS churn")
    ranked, narrowed = (mdl.stratified_split(labeled, exact_below=n) for n in (10_000, 20))
    assert ranked.exceptAll(narrowed).isEmpty()
    assert narrowed.where("split = 'test'").count() == 660
