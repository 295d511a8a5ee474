"""Joins against small per-batch tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-batch table (rows) shipped to every task as a broadcast.
BROADCAST_ROW_BOUND = 200_000


def count_at_most(df: DataFrame, bound: int) -> int | None:
    """Row count of ``df`` if it is at most ``bound``, else None.

    Reads at most bound + 1 rows' worth of work after the scan; callers pass a
    narrow projection (for example the distinct batch keys of the input).
    """
    n = df.limit(bound + 1).count()
    return n if n <= bound else None


def distinct_keys_at_most(df: DataFrame, key: str, bound: int = BROADCAST_ROW_BOUND) -> int | None:
    return count_at_most(df.select(key).distinct(), bound)


def join_per_batch(big: DataFrame, small: DataFrame, key: str, small_rows: int | None,
                   bound: int = BROADCAST_ROW_BOUND) -> DataFrame:
    """Left-join a per-batch table. Broadcast when its row count is known to be
    within the bound; otherwise a shuffle join, left to adaptive execution
    (which also splits skewed batches)."""
    if small_rows is not None and small_rows <= bound:
        return big.join(F.broadcast(small), key, "left")
    return big.join(small, key, "left")


def batch_sizes(df: DataFrame, key: str, bound: int = BROADCAST_ROW_BOUND) -> dict | None:
    """Rows per batch key (at most ``bound`` keys, else None), from one
    grouped count over the key column alone."""
    rows = df.groupBy(key).count().limit(bound + 1).collect()
    if len(rows) > bound:
        return None
    return {r[key]: r["count"] for r in rows}


def large_keys(sizes: dict | None, threshold: int) -> list:
    return [] if not sizes else [k for k, n in sizes.items() if n > threshold]
