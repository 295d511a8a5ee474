"""How much each input raised or lowered the score of a boosted-tree model.

The figures are exact Shapley values of the log-odds. A split on an input that
is left out counts both branches, weighted by the training rows that took
them. In one leaf only the inputs on its path matter, and only whether a row
meets the path's conditions on each: the few possible answers are worked out
once per leaf, and rows look theirs up."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Leaf:
    """A leaf's share of the log-odds and the splits on the way to it: input,
    threshold, whether the way leads left (at most the threshold), and the
    numbers of the leaves on either side."""
    value: float
    splits: list[tuple[int, float, bool]]
    sides: list[tuple[range, range]] = field(default_factory=list)

    def conditions(self) -> dict[int, list[tuple[float, bool]]]:
        found: dict[int, list[tuple[float, bool]]] = {}
        for feature, threshold, left in self.splits:
            found.setdefault(feature, []).append((threshold, left))
        return found


def read_leaves(model: GBTClassificationModel) -> list[Leaf]:
    """All leaves of the model, tree by tree and from left to right."""
    leaves: list[Leaf] = []

    def walk(node, weight: float, splits: list[tuple[int, float, bool]]) -> list[Leaf]:
        if node.subtreeDepth() == 0:
            # The model's probability is 1 / (1 + exp(-2 * weighted sum)).
            leaves.append(Leaf(2 * weight * node.prediction(), splits))
            return leaves[-1:]
        split, start = node.split(), len(leaves)
        at = split.featureIndex(), split.threshold()
        left = walk(node.leftChild(), weight, [*splits, (*at, True)])
        middle = len(leaves)
        right = walk(node.rightChild(), weight, [*splits, (*at, False)])
        sides = range(start, middle), range(middle, len(leaves))
        for leaf in left + right:
            leaf.sides.insert(0, sides)
        return left + right

    for tree, weight in zip(model._java_obj.trees(), model.treeWeights):
        walk(tree.rootNode(), weight, [])
    return leaves


def _meets(x: np.ndarray, feature: int, conditions: list[tuple[float, bool]]) -> np.ndarray:
    met = np.ones(len(x), bool)
    for threshold, left in conditions:
        met &= (x[:, feature] <= threshold) == left
    return met


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(len(features), -1)


def leaf_rows(leaves: list[Leaf], rows: DataFrame, features: str = "features") -> np.ndarray:
    """How many rows reach each leaf; ``features`` is an array column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(leaves), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0))
            for i, leaf in enumerate(leaves):
                met = np.ones(len(x), bool)
                for feature, conditions in leaf.conditions().items():
                    met &= _meets(x, feature, conditions)
                found[i] += met.sum()
        yield pa.record_batch([pa.array(np.arange(len(leaves))), pa.array(found)], names=["leaf", "rows"])

    counts = rows.select(features).mapInArrow(count, "leaf long, rows long").groupBy("leaf").agg(F.sum("rows").alias("n"))
    found = {r.leaf: r.n for r in counts.collect()}
    return np.array([found.get(i, 0) for i in range(len(leaves))])


def leaf_answers(leaf: Leaf, rows: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The inputs on a leaf's path, and their Shapley values for every way to
    meet its conditions: bit i of the row number says whether input i meets its own."""
    share: dict[int, float] = {}
    for (feature, _, left), sides in zip(leaf.splits, leaf.sides):
        taken, other = (rows[side.start:side.stop].sum() for side in (sides if left else sides[::-1]))
        # A branch that no training row reaches has no weights; both sides count the same then.
        share[feature] = share.get(feature, 1.0) * (taken / (taken + other) if taken + other else 0.5)
    inputs, n = list(share), len(share)
    met = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
    absent = np.array(list(share.values()))
    values = np.zeros((1 << n, n))
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for size in range(n):
            weight = factorial(size) * factorial(n - size - 1) / factorial(n)
            for present in combinations(others, size):
                missing = [j for j in others if j not in present]
                values[:, i] += weight * met[:, present].prod(1) * absent[missing].prod()
    return inputs, leaf.value * values * (met - absent)


def contributions(leaves: list[Leaf], rows: np.ndarray, groups: list[int], features: str = "features") -> Column:
    """Array of Shapley values per row; ``groups[i]`` is the place in it that
    input i of ``features`` adds to."""
    answers = [(list(leaf.conditions().items()), *leaf_answers(leaf, rows)) for leaf in leaves if leaf.splits]

    def explain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = _matrix(batch)
            total = np.zeros((max(groups) + 1, len(x)))
            for conditions, inputs, values in answers:
                way = np.zeros(len(x), np.int64)
                for i, (feature, own) in enumerate(conditions):
                    way |= _meets(x, feature, own).astype(np.int64) << i
                for i, feature in enumerate(inputs):
                    total[groups[feature]] += values[way, i]
            ends = np.arange(len(x) + 1, dtype=np.int32) * len(total)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(total.T.ravel()))

    return F.arrow_udf(explain, T.ArrayType(T.DoubleType()))(features)


def base_value(leaves: list[Leaf], rows: np.ndarray, total: int) -> float:
    """The mean log-odds over the training rows."""
    return float(sum(leaf.value * n for leaf, n in zip(leaves, rows)) / max(total, 1))
