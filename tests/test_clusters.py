"""k-means per batch: no row is nearer to another cluster's mean, and the cost
is no worse than that of plain converged starts."""

from __future__ import annotations

import numpy as np
import pytest

from retentia.operators import clusters as cl
from retentia.plans import snapshots as snap


def _plain_start(z: np.ndarray, numbers: np.random.Generator) -> float:
    """Cost of one k-means run, seeded by squared distance and run to its end."""
    centers = z[[numbers.integers(len(z))]]
    for _ in range(cl.K - 1):
        far = ((z[:, None] - centers) ** 2).sum(2).min(1)
        chance = far / far.sum() if far.sum() else None
        centers = np.vstack([centers, z[numbers.choice(len(z), p=chance)]])
    labels = None
    while True:
        distances = ((z[:, None] - centers) ** 2).sum(2)
        if labels is not None and (distances.argmin(1) == labels).all():
            return distances.min(1).sum()
        labels = distances.argmin(1)
        for c in set(labels.tolist()):
            centers[c] = z[labels == c].mean(0)


def _check(pdf, batch_col):
    for _, g in pdf.groupby(batch_col):
        g = g.dropna(subset=cl.CLUSTER_INPUTS)
        if len(g) < cl.K:
            assert sorted(g["cluster_id"]) == list(range(len(g)))
            continue
        x = g[cl.CLUSTER_INPUTS].to_numpy(float)
        std = x.std(axis=0)
        z = np.where(std == 0, 0.0, (x - x.mean(axis=0)) / np.where(std == 0, 1, std))
        labels = g["cluster_id"].to_numpy(int)
        assert labels.min() >= 0 and labels.max() < cl.K
        used = sorted(set(labels))
        means = np.array([z[labels == c].mean(axis=0) for c in used])
        d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
        own = d[np.arange(len(z)), [used.index(c) for c in labels]]
        assert (own - d.min(axis=1)).max() <= 1e-9
        numbers = np.random.default_rng(7)
        assert own.sum() <= 1.01 * np.median([_plain_start(z, numbers) for _ in range(15)])


@pytest.mark.parametrize("at_once", [2000, 5], ids=["together", "in_turns"])
def test_month_clusters(spark, sf_dir, monkeypatch, at_once):
    monkeypatch.setattr(cl, "BATCHES_AT_ONCE", at_once)
    valued = snap.valued(spark, sf_dir)
    got = cl.assign_clusters(valued, "snapshot_date", "snapshot_id").toPandas()
    assert len(got) == valued.count()
    incomplete = got[cl.CLUSTER_INPUTS].isna().any(axis=1)
    assert got.loc[incomplete, "cluster_id"].isna().all()
    assert got.loc[~incomplete, "cluster_id"].notna().all()
    _check(got, "snapshot_date")


def test_small_months_keep_rows_nearest_their_cluster(spark, small_dir):
    _check(cl.assign_clusters(snap.valued(spark, small_dir), "snapshot_date").toPandas(), "snapshot_date")


def test_one_large_batch_of_many_partitions(spark):
    """Made-up customers of one upload, a third of them alike."""
    values = [f"if(id % 3 = 0, 5, pmod(xxhash64(id, {j}), 1000) * {j + 1}) * 1.0D AS {c}"
              for j, c in enumerate(cl.CLUSTER_INPUTS)]
    rows = spark.range(0, 30_000, 1, 9).selectExpr("id AS key", "'b1' AS batch", *values)
    _check(cl.assign_clusters(rows, "batch", "key").toPandas(), "batch")


def test_rounds_do_not_group_the_rows_again(spark, monkeypatch):
    """Only drawing the first centers reads the table; the rounds after it share rows that are grouped once."""
    values = [f"pmod(xxhash64(id, {j}), 100) * 1.0D AS {c}" for j, c in enumerate(cl.CLUSTER_INPUTS)]
    reads, plain = [], cl.Starts._each_task
    monkeypatch.setattr(cl.Starts, "_each_task", lambda *given: reads.append(1) or plain(*given))
    rows = spark.range(0, 300, 1, 3).selectExpr("id AS key", "'b1' AS batch", *values)
    assert cl.assign_clusters(rows, "batch", "key").select("cluster_id").distinct().count() == cl.K
    assert len(reads) == cl.K


def test_tiny_batch_gives_each_row_its_own_cluster(spark):
    # Made-up rows for the test: three customers in one batch, two of them alike.
    rows = [(i, "b1", 10.0 * i, float(i), 2.0, 50.0, 7.0, 0.1 * i, 100.0 * i, 20.0) for i in range(2)]
    rows.append((2, *rows[1][1:]))
    df = spark.createDataFrame(rows, "key long, batch string, " + ", ".join(
        f"{c} double" for c in cl.CLUSTER_INPUTS))
    got = cl.assign_clusters(df, "batch", "key").orderBy("key").toPandas()
    assert list(got["cluster_id"]) == [0, 1, 2]
    assert cl.assign_clusters(df.where("false"), "batch", "key").count() == 0


def test_nearest_centers_equal_plain_distances_and_ties_go_to_the_first():
    random = np.random.default_rng(3)
    x, centers = random.normal(size=(500, 8)), random.normal(size=(10, 7, 8))
    centers[:, 4] = centers[:, 2]
    far = ((x[None, None] - centers[:, :, None]) ** 2).sum(3)
    own, cost = cl._nearest(x, centers)
    own = own.reshape(10, 7, 500)
    assert (own.argmax(1) == far.argmin(1)).all() and (own.sum(1) == 1).all()
    assert not own[:, 4].any()
    assert np.allclose(cost.reshape(10, 7).sum(1), far.min(1).sum(1))
