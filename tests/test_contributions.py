"""Shapley values of small boosted-tree models against all subsets of inputs.
The rows are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from retentia.operators.contributions import base_value, contributions, leaf_rows, read_leaves
from retentia.plans import training
from retentia.plans.explanations import explain_scores
from retentia.schema import MODEL_INPUTS

INPUTS = 5


@pytest.fixture(scope="module")
def fitted(spark):
    pick = random.Random(5)
    rows = [[pick.choice([0.0, 1.0, 2.0, 5.0]) if k % 2 else pick.random() for k in range(INPUTS)] for _ in range(300)]
    table = spark.createDataFrame([(*x, float(x[0] * 3 + x[1] - x[2] * x[3] + pick.random() > 2)) for x in rows],
                                  ", ".join(f"x{k} double" for k in range(INPUTS)) + ", y double")
    vectors = VectorAssembler(inputCols=table.columns[:-1], outputCol="features").transform(table)
    model = GBTClassifier(labelCol="y", maxIter=6, maxDepth=4, subsamplingRate=0.8, seed=1).fit(vectors)
    return model, model.transform(vectors).select(
        vector_to_array("features").alias("features"), vector_to_array("probability")[1].alias("p"))


def _expected(node, weight, x, present, rows):
    """Log-odds with only the ``present`` inputs known, straight down the tree."""
    if node.subtreeDepth() == 0:
        return 2 * weight * node.prediction()
    split = node.split()
    left = [r for r in rows if r[split.featureIndex()] <= split.threshold()]
    right = [r for r in rows if r[split.featureIndex()] > split.threshold()]
    sides = (node.leftChild(), left), (node.rightChild(), right)
    if split.featureIndex() in present:
        child, rest = sides[x[split.featureIndex()] > split.threshold()]
        return _expected(child, weight, x, present, rest)
    return sum(len(rest) / len(rows) * _expected(child, weight, x, present, rest) for child, rest in sides if rest)


def test_contributions_equal_all_subsets(fitted):
    model, scored = fitted
    leaves = read_leaves(model)
    reached = leaf_rows(leaves, scored)
    got = scored.withColumn("c", contributions(leaves, reached, list(range(INPUTS)))).collect()
    rows, trees = [r.features for r in got], list(zip(model._java_obj.trees(), model.treeWeights))
    base = base_value(leaves, reached, len(rows))
    for r in got:
        assert base + sum(r.c) == pytest.approx(math.log(r.p / (1 - r.p)), abs=1e-9)
    for r in got[:2]:
        value = {s: sum(_expected(t.rootNode(), w, r.features, s, rows) for t, w in trees)
                 for size in range(INPUTS + 1) for s in combinations(range(INPUTS), size)}
        assert base == pytest.approx(value[()])
        for i in range(INPUTS):
            others = [k for k in range(INPUTS) if k != i]
            want = sum((value[tuple(sorted((*s, i)))] - value[s]) * math.factorial(len(s))
                       * math.factorial(INPUTS - len(s) - 1) / math.factorial(INPUTS)
                       for size in range(INPUTS) for s in combinations(others, size))
            assert r.c[i] == pytest.approx(want, abs=1e-9)


def test_churn_scores_add_up(spark, small_dir):
    features = training.features_table(spark, small_dir).drop("churn_probability")
    train = training.labeled_split(features).where("split = 'train'")
    models = training.fit_models(train, training.TreeParams(max_iter=2))
    rows = features.select("snapshot_id", *MODEL_INPUTS)
    got = explain_scores(models.trees, models.preprocessing.slots(), train, rows).collect()
    assert len(got) == rows.count()
    for r in got:
        assert set(r.contributions) == set(MODEL_INPUTS) and None not in r.contributions.values()
        odds = r.base_value + sum(r.contributions.values())
        assert 1 / (1 + math.exp(-odds)) == pytest.approx(r.churn_probability, abs=0.000051)
    assert len({r.base_value for r in got}) == 1
