"""k-means over integer vectors, exact to the last unit.

Every vector looks its nearest centroid up by the equal-average equal-variance
rule: centroids are sorted by their mean component, the search runs outward
from the vector's own mean, and the differences of means and of deviations
bound the distance from below. Only centroids that pass both bounds are
compared, in whole numbers. A round moves a few totals per task, never vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read_corpus, written

COMPONENTS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Components from this size on are unusable: squared distances would not fit into 64 bits.
TOO_LARGE = 1 << 17

NEAREST = T.StructType().add("cluster", T.IntegerType()).add("distance", T.LongType())


class CentroidSearch:
    """Finds the nearest centroid of many vectors; of equally near ones, the first."""

    def __init__(self, centroids: np.ndarray):
        self.order = np.argsort(centroids.sum(1), kind="stable")
        self.centroids = centroids[self.order]
        self.sums, self.spreads = self._measures(self.centroids)

    @staticmethod
    def _measures(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors.sum(1), np.linalg.norm(vectors - vectors.mean(1, keepdims=True), axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance, per vector."""
        last = len(self.order)
        sums, spreads = self._measures(vectors)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        label = np.full(len(vectors), last)
        high = np.searchsorted(self.sums, sums)
        low = high - 1
        left = np.arange(len(vectors))  # vectors that still search
        while len(left):
            below = np.where(low[left] >= 0, sums[left] - self.sums[low[left]], np.inf)
            above = np.where(high[left] < last, self.sums[np.minimum(high[left], last - 1)] - sums[left], np.inf)
            gap = np.minimum(below, above) ** 2 / vectors.shape[1]
            going = gap * (1 - 1e-9) <= best[left]
            going &= np.isfinite(gap)
            left, gap, down = left[going], gap[going], (below <= above)[going]
            at = np.where(down, low[left], high[left])
            low[left] -= down
            high[left] += ~down
            # Rounding of the deviations must never reject the nearest centroid.
            apart = np.abs(spreads[left] - self.spreads[at]) - 1e-9 * (spreads[left] + self.spreads[at])
            near = (gap + np.maximum(apart, 0) ** 2) * (1 - 1e-9) <= best[left]
            rows, at = left[near], at[near]
            difference = vectors[rows] - self.centroids[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            number = self.order[at]
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
            best[rows[closer]], label[rows[closer]] = distance[closer], number[closer]
        return label, best


def _matrix(values: pa.Array, components: int) -> np.ndarray:
    return values.flatten().to_numpy().astype(np.int64).reshape(-1, components)


def _nearest(centroids: np.ndarray) -> Column:
    def nearest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = CentroidSearch(centroids)
        for values in batches:
            label, distance = search.nearest(_matrix(values, centroids.shape[1]))
            yield pa.StructArray.from_arrays([pa.array(label, pa.int32()), pa.array(distance)],
                                             names=["cluster", "distance"])

    return F.arrow_udf(nearest, NEAREST)("components")


def _totals(vectors: DataFrame, centroids: np.ndarray) -> list[list[int]]:
    """Per centroid: number of its vectors, sum of their distances, and their componentwise sum."""
    clusters, components = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, total = CentroidSearch(centroids), np.zeros((clusters, components + 2), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), components)
            label, distance = search.nearest(x)
            for c in np.unique(label):
                own = label == c
                total[c] += np.concatenate([[own.sum(), distance[own].sum()], x[own].sum(0)])
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    summed = vectors.select("components").mapInArrow(totals, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total"))
    found = {r.place: r.total for r in summed.collect()}
    return [[found.get(c * (components + 2) + i, 0) for i in range(components + 2)] for c in range(clusters)]


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``components``, each component x as floor(scale * x), of the usable vectors.

    Vectors of another length, or with a component that is null, not finite or
    not below ``TOO_LARGE`` in size, are left out."""
    values = F.col("embedding").cast("array<double>")
    usable = (F.size(values) == components) & F.forall(
        values, lambda x: F.coalesce(F.abs(x) < TOO_LARGE, F.lit(False)))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale).cast("int")).alias("components"))


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Cluster ``embedding`` vectors; returns per usable vector ``vec_id``,
    ``cluster``, its squared ``distance`` from the centroid, the distances
    summed over the cluster (``cluster_inertia``) and over all (``inertia``),
    and the cluster's ``centroid``.

    The first centroids are the vectors whose ids hash lowest with the seed; a
    table with fewer vectors has fewer clusters. Of equally near centroids the
    one with the smaller number counts, and one without vectors stays where it
    is. Repeated rows count as often as they occur, and no usable vector at
    all gives no row. Vectors are stored once as whole numbers, and each round
    reads that table."""
    spark = vectors.sparkSession
    points = written(integer_vectors(vectors, components, scale), "integer-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(rank.asc_nulls_last(), "components").limit(clusters).collect()
    centroids = np.array([r.components for r in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        for c, (n, _, *sums) in enumerate(_totals(points, centroids)):
            if n:
                centroids[c] = [total // n for total in sums]
    inertias = [total[1] for total in _totals(points, centroids)] if first else []
    facts = spark.createDataFrame(
        [(c, inertia, sum(inertias), centroids[c].tolist()) for c, inertia in enumerate(inertias)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    labelled = points.select("vec_id", _nearest(centroids).alias("nearest")).select("vec_id", "nearest.*")
    return labelled.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, with a digest of each centroid."""
    found = cluster_vectors(read_corpus(spark, base_dir, "embeddings").select("vec_id", "embedding"))
    digest = F.sha2(F.array_join("centroid", ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
