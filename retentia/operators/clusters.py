"""k-means segmentation per batch (a month or an upload): seven clusters on
eight standardized value, usage, satisfaction and risk columns.

Ten seeded starts of every batch run side by side, one pass over the rows per
step, however large or small a batch is. A start ends when no row changes its
cluster; the start with the lowest cost counts. Tasks return sums per batch,
start and cluster, never rows. In the end every row is labelled by an
expression that compares it with its batch's seven centers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize as stored
from .joins import join_per_batch

CLUSTER_INPUTS = ["monthly_revenue", "tenure_months", "number_of_products_used", "engagement_score",
                  "satisfaction_score", "churn_probability", "estimated_clv", "support_pressure_score"]
K = 7
STARTS = 10
SEED = 42
#: Batches whose starts run side by side; more batches take turns.
BATCHES_AT_ONCE = 2000
#: Rows compared with all centers at a time, which bounds a task's memory.
ROWS_AT_ONCE = 2000

_WIDTH = len(CLUSTER_INPUTS)
#: A cluster's rows are told by the sums of three 20-bit pieces of their hashes, which are exact.
_MARKS = 3
_FIGURES = _WIDTH + 1 + _MARKS + 1
_Z = [f"_z{j}" for j in range(_WIDTH)]


def mixed(numbers: np.ndarray, salt: int) -> np.ndarray:
    """Well-mixed 64-bit numbers, the same for the same number and salt."""
    x = numbers.view(np.uint64) + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _groups(batches: Iterator[pa.RecordBatch], names: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The rows of a task by batch number: row hashes and inputs."""
    for rows in batches:
        number = pc.index_in(rows.column(0), names).to_numpy()
        order = np.argsort(number, kind="stable")
        hashes = rows.column(1).to_numpy()[order]
        x = np.column_stack([c.to_numpy() for c in rows.columns[2:]])[order]
        edges = np.flatnonzero(np.diff(number[order], prepend=-1, append=-1))
        for start, end in zip(edges[:-1], edges[1:]):
            for at in range(start, end, ROWS_AT_ONCE):
                part = slice(at, min(at + ROWS_AT_ONCE, end))
                yield int(number[order[start]]), hashes[part], x[part]


def _grouped(points: DataFrame, names: pa.Array) -> RDD:
    """The rows of ``points`` by batch number, as ``_groups`` gives them."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.record_batch({"groups": [pickle.dumps([*_groups(iter([rows]), names)])]})

    return points.mapInArrow(pack, "groups binary").rdd.flatMap(lambda row: pickle.loads(row.groups))


def _distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances, rows x starts x centers, summed input by input as the
    final expression does."""
    total = np.zeros((len(x), *centers.shape[:2]))
    for j in range(_WIDTH):
        total += (x[:, j, None, None] - centers[None, :, :, j]) ** 2
    return total


def _nearest(x: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are nearest to each start's centers (the first on ties), and
    the sum of their squared distances: (starts x centers) x rows and x 1.

    One matrix product compares all rows with all centers."""
    flat = centers.reshape(-1, _WIDTH)
    far = (-2 * flat) @ x.T + (flat ** 2).sum(1)[:, None] + (x ** 2).sum(1)
    far = far.reshape(*centers.shape[:2], len(x))
    least, own = far.min(1), np.zeros(far.shape)
    free = np.ones(least.shape, bool)
    for k in range(centers.shape[1]):
        chosen = (far[:, k] == least) & free
        free &= ~chosen
        own[:, k] = chosen
    return own.reshape(-1, len(x)), (own * far).sum(2).reshape(-1, 1)


class Starts:
    """The state of all starts of some batches: their centers and whether they still run."""

    def __init__(self, points: DataFrame, names: pa.Array):
        self.points, self.names = points, names
        self.centers = np.zeros((len(names), STARTS, 0, _WIDTH))

    def _each_task(self, work: Callable[[Iterator[tuple[int, np.ndarray, np.ndarray]]], Iterator[dict[str, Any]]],
                   schema: str) -> DataFrame:
        names = self.names
        return self.points.mapInArrow(
            lambda batches: (pa.RecordBatch.from_pydict(columns) for columns in work(_groups(batches, names))), schema)

    def add_center(self) -> None:
        """Draw the next center of every start, with a chance that grows with the
        squared distance from the centers it has: the row with the least
        exponential waiting time wins, whichever task holds it."""
        centers, drawn = self.centers, self.centers.shape[2]

        def draw(groups):
            best: dict[int, tuple[float, np.ndarray]] = {}
            for b, hashes, x in groups:
                far = _distances(x, centers[b]).min(2) if drawn else np.ones((len(x), STARTS))
                for s in range(STARTS):
                    chance = (mixed(hashes, (SEED * STARTS + s) * K + drawn) >> np.uint64(11)) + 0.5
                    with np.errstate(divide="ignore"):
                        wait = -np.log(chance / (1 << 53)) / far[:, s]
                    first = int(wait.argmin())
                    if (slot := b * STARTS + s) not in best or wait[first] < best[slot][0]:
                        best[slot] = float(wait[first]), x[first]
            yield {"slot": pa.array(list(best), pa.int64()), "wait": pa.array([w for w, _ in best.values()], pa.float64()),
                   "row": pa.array([x.tolist() for _, x in best.values()], pa.list_(pa.float64()))}

        found = self._each_task(draw, "slot long, wait double, row array<double>").groupBy("slot").agg(
            F.min(F.struct("wait", "row")).alias("best"))
        new = np.zeros((len(self.names) * STARTS, 1, _WIDTH))
        for r in found.collect():
            new[r.slot, 0] = r.best.row
        self.centers = np.concatenate([centers, new.reshape(-1, STARTS, 1, _WIDTH)], axis=2)

    def settle(self) -> np.ndarray:
        """Move centers to the means of their rows until no row changes cluster;
        returns the cost of every start.

        There may be hundreds of rounds, so the rows are grouped once for all."""
        rows = _grouped(self.points, self.names).persist(StorageLevel.MEMORY_AND_DISK)
        sums_in = min(len(self.names), rows.getNumPartitions()) or 1
        running = np.ones((len(self.names), STARTS), bool)
        cost, marks = np.zeros(running.shape), np.zeros((*running.shape, K, _MARKS))
        while running.any():
            centers, active = self.centers, [np.flatnonzero(r) for r in running]

            def assign(groups):
                # Per batch, start and cluster: the sums of its rows, their number, marks and cost.
                sums: dict[int, np.ndarray] = {}
                for b, hashes, x in groups:
                    if len(active[b]):
                        own, cost_of = _nearest(x, centers[b][active[b]])
                        mark = (hashes[:, None] >> (np.arange(_MARKS) * 20) & 0xFFFFF).astype(float)
                        found = own @ np.column_stack([x, np.ones(len(x)), mark]), cost_of
                        if b not in sums:
                            sums[b] = np.zeros((len(active[b]) * K, _FIGURES))
                        sums[b] += np.concatenate(found, axis=1)
                return sums.items()

            total = np.zeros((*running.shape, K, _FIGURES))
            for b, found in rows.mapPartitions(assign).reduceByKey(np.add, sums_in).collect():
                total[b, active[b]] = found.reshape(-1, K, _FIGURES)
            cost[running] = total[..., -1].sum(2)[running]
            latest = total[..., _WIDTH + 1:-1]
            running &= (latest != marks).any((2, 3))
            filled = running[..., None] & (total[..., _WIDTH] > 0)
            self.centers = centers.copy()
            self.centers[filled] = total[filled][:, :_WIDTH] / total[filled][:, _WIDTH, None]
            marks = latest
        rows.unpersist()
        return cost


def nearest_center(centers_col: str = "_centers") -> Column:
    """0-based index of the nearest center (first on ties)."""
    def distance(c: Column) -> Column:
        total = F.lit(0.0)
        for j, z in enumerate(_Z):
            total = total + (F.col(z) - c[j]) * (F.col(z) - c[j])
        return total
    distances = F.transform(F.col(centers_col), distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _complete() -> Column:
    complete = F.lit(True)
    for c in CLUSTER_INPUTS:
        complete = complete & F.col(c).isNotNull()
    return complete


def batch_stats(df: DataFrame, batch_col: str) -> DataFrame:
    """Row count, mean and population std of each input per batch, over the
    rows with every input present."""
    def present(c: str) -> Column:
        return F.when(_complete(), F.col(c).cast("double"))
    stats = df.groupBy(batch_col).agg(
        F.count(F.when(_complete(), F.lit(1))).alias("_n"),
        *[F.avg(present(c)).alias(f"_m{j}") for j, c in enumerate(CLUSTER_INPUTS)],
        *[F.stddev_pop(present(c)).alias(f"_s{j}") for j, c in enumerate(CLUSTER_INPUTS)])
    return stored(stats)


def with_z(df: DataFrame, stats: DataFrame, batch_col: str, n_batches: int) -> DataFrame:
    """Standardized inputs ``_z0.._z7`` (null unless every input is present);
    a constant input scales to 0."""
    joined = join_per_batch(df, stats, batch_col, n_batches)
    z = {}
    for j, c in enumerate(CLUSTER_INPUTS):
        s = F.col(f"_s{j}")
        value = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c).cast("double") - F.col(f"_m{j}")) / s)
        z[f"_z{j}"] = F.when(_complete(), value)
    return joined.withColumns(z)


def fit_centers(points: DataFrame, batch_col: str, names: pa.Array) -> list[tuple[Any, list[list[float]]]]:
    """The centers of each named batch's best start. ``points`` has the batch,
    a hash of each row's key and the standardized inputs."""
    starts = Starts(points, names)
    for _ in range(K):
        starts.add_center()
    best = starts.settle().argmin(1)
    return [(name, starts.centers[b, best[b]].tolist()) for b, name in enumerate(names.to_pylist())]


def assign_clusters(df: DataFrame, batch_col: str, key: str = "snapshot_id", materialize: bool = True) -> DataFrame:
    """Add ``cluster_id`` (0..6) per batch; rows with a missing input get null,
    and a batch with fewer than 7 rows gives each row its own id.

    The input is read once per step, so by default it is stored first."""
    spark = df.sparkSession
    if materialize:
        df = stored(df)
    stats = batch_stats(df, batch_col)
    n_batches = stats.count()
    zdf = with_z(df, stats, batch_col, n_batches)
    points = stored(zdf.where(F.col("_z0").isNotNull() & (F.col("_n") >= K)).select(
        batch_col, F.xxhash64(key).alias("_hash"), *_Z))
    turns = -(-n_batches // BATCHES_AT_ONCE)
    turn = F.pmod(F.xxhash64(batch_col), F.lit(max(1, turns)))
    schema = spark.createDataFrame([], df.select(batch_col).schema).withColumn(
        "_centers", F.lit(None).cast("array<array<double>>"))
    centers = schema
    for i in range(turns):
        names = stats.where((turn == i) & (F.col("_n") >= K)).select(batch_col).toArrow().column(0).combine_chunks()
        if len(names):
            fitted = fit_centers(points.where(turn == i) if turns > 1 else points, batch_col, names)
            centers = centers.union(stored(spark.createDataFrame(fitted, schema.schema)))
    tiny = zdf.where(F.col("_z0").isNotNull() & (F.col("_n") < K)).groupBy(batch_col).agg(
        F.sort_array(F.collect_list(key)).alias("_keys"))
    labelled = join_per_batch(join_per_batch(zdf, centers, batch_col, n_batches), tiny, batch_col, n_batches)
    own = (F.array_position("_keys", F.col(key)) - 1).cast("int")
    return labelled.withColumn("cluster_id", F.when(F.col("_z0").isNotNull(), F.coalesce(own, nearest_center()))).select(
        *[c for c in df.columns if c != "cluster_id"], "cluster_id")
