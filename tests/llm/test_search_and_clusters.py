"""Ranked search and exact clustering against brute-force versions. All texts
and vectors are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from retentia.llm import lexical_search
from retentia.llm.centroid_clusters import CentroidSearch, cluster_vectors
from retentia.llm.lexical_search import search_documents

DOCS = "doc_id long, text string, n long, score double, item_id long"
ITEMS = "item_id long, text string, doc_id int, rank int"
WORDS = [f"w{i}" for i in range(300)]
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def best_documents(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for item in {i for i, _ in items}:
        asked = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, c in counts:
            m = 100 - 50 + (50 * sum(c.values()) * n) // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in asked if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.mark.parametrize("block_bytes", [500_000, 2_000])
def test_search_equals_scoring_everything(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    pick = random.Random(7)
    docs = [(i, " ".join(pick.choices(WORDS, range(300, 0, -1), k=pick.choice([1, 20, 200])))) for i in range(400)]
    docs += [(400, docs[3][1]), (401, docs[3][1]), (402, None), (403, ""), (404, "?! ... \n"), (405, "W1 É É é ß"),
             (406, "w7 " * 50_000), docs[5], (None, "w1 w2 w250")]
    items = [(i, " ".join(pick.choices(WORDS, k=15))) for i in range(30)]
    items += [(3, "w250, W251"), (None, "w9 w10"), (50, None), (51, "-"), (52, "absent"), (53, "É"), items[4]]
    got = search_documents(spark.createDataFrame([(*d, 1, 1.0, 2) for d in docs], DOCS).repartition(3),
                           spark.createDataFrame([(*i, 1, 1) for i in items], ITEMS), best=7)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(best_documents(docs, items, 7), key=str)


def test_search_in_empty_tables(spark):
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    docs, items = spark.createDataFrame([(1, "a", 1, 1.0, 1)], DOCS), spark.createDataFrame([(1, "a", 1, 1)], ITEMS)
    assert [search_documents(*tables).count() for tables in ((no_docs, items), (docs, no_items), (docs, items))] == [
        0, 0, 1]


def test_nearest_centroid_equals_all_distances():
    numbers = np.random.default_rng(1)
    for size in (1, 3, 1000, 1 << 26):
        centroids = numbers.integers(-size, size + 1, (9, 5))
        centroids[4] = centroids[2]
        vectors = np.concatenate([numbers.integers(-size, size + 1, (500, 5)), centroids])
        distances = ((vectors[:, None] - centroids) ** 2).sum(2)
        label, distance = CentroidSearch(centroids).nearest(vectors)
        assert (label == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_clusters_equal_plain_rounds(spark):
    numbers = np.random.default_rng(2)
    rows = [(i, [float(x) for x in numbers.normal(i % 4, 0.6, 3)]) for i in range(300)]
    rows += [(300, rows[0][1]), rows[1]]
    odd = [(901, None), (902, [1.0]), (903, [1.0, None, 2.0]), (904, [math.nan, 1.0, 1.0]), (905, [math.inf, 0.0, 0.0]),
           (906, [1e30, 0.0, 0.0]), (907, [])]
    schema = "vec_id long, embedding array<double>, cluster string, components int"
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], schema).repartition(3)
    x = np.array([[math.floor(16 * v) for v in e] for _, e in rows])
    order = sorted(range(len(rows)), key=lambda k: (sha256(f"5:{rows[k][0]}".encode()).hexdigest(), x[k].tolist()))
    centroids = x[order[:6]]
    for _ in range(4):
        label = ((x[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in set(label.tolist()):
            centroids[c] = x[label == c].sum(0) // (label == c).sum()
    distances = ((x[:, None] - centroids) ** 2).sum(2)
    label, distance = distances.argmin(1), distances.min(1)
    want = [(rows[k][0], int(c), int(distance[k]), int(distance[label == c].sum()), int(distance.sum()),
             centroids[c].tolist()) for k, c in enumerate(label)]
    settings = {"clusters": 6, "rounds": 4, "seed": 5, "components": 3, "scale": 16}
    assert sorted(map(tuple, cluster_vectors(table, **settings).collect())) == sorted(want)
    assert cluster_vectors(table.where("vec_id > 900"), **settings).count() == 0
    assert {r.cluster for r in cluster_vectors(table.where("vec_id < 2"), **settings).collect()} <= {0, 1, 2}
