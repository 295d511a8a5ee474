"""Keep one current row per key: repeats collapse, corrections win.

Implemented as a grouped ``max`` over a struct whose leading fields are the
ordering columns. Unlike a ``row_number`` window, the aggregate combines on
the map side, so a key delivered millions of times is reduced inside each
input task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SNAPSHOT_KEYS = ("customer_id", "snapshot_date")
SNAPSHOT_ORDER = ("ingested_at", "snapshot_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple."""
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                         for c in df.columns])


def dedup_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current row per (customer_id, snapshot_date): latest ingested_at, then
    largest snapshot_id. Identical repeated deliveries count as one."""
    return latest_per_key(snapshots, SNAPSHOT_KEYS, SNAPSHOT_ORDER)


def dedup_snapshots_with_counts(snapshots: DataFrame) -> DataFrame:
    """``dedup_snapshots`` plus ``versions`` (distinct snapshot ids) and
    ``delivered_rows`` per group.

    Copies share a snapshot_id, so the first aggregate collapses them (map-side)
    and the second picks the winner among the distinct versions.
    """
    keys, order = list(SNAPSHOT_KEYS), list(SNAPSHOT_ORDER)
    rest = [c for c in snapshots.columns if c not in keys and c not in order]
    per_version = (snapshots
                   .groupBy(*keys, "snapshot_id")
                   .agg(F.count(F.lit(1)).alias("_copies"),
                        F.max(F.struct(*[F.col(c) for c in ["ingested_at"] + rest])).alias("_row")))
    packed = F.struct(F.col("_row.ingested_at").alias("ingested_at"), F.col("snapshot_id"),
                      *[F.col(f"_row.{c}").alias(c) for c in rest])
    best = (per_version.groupBy(*keys)
            .agg(F.max(packed).alias("_best"),
                 F.count(F.lit(1)).cast("int").alias("versions"),
                 F.sum("_copies").alias("delivered_rows")))
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c)
                         for c in snapshots.columns], "versions", "delivered_rows")
