"""Shared entry points over the snapshot table: deduplicated rows and the
scored table, for all months or one month.

A month is the set of current rows sharing a ``snapshot_date``; the month
filter is applied to the raw scan, before deduplication, so that Parquet
statistics (or a month-partitioned layout) skip the other months.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import dedup_snapshots
from ..operators.enrich import Scorer, add_features, score_and_enrich, score_rows
from ..operators.joins import batch_sizes, large_keys
from ..operators.thresholds import LARGE_BATCH_ROWS
from ..schema import SCORING_INPUTS, SNAPSHOT_KEY_COLUMNS
from ..sources.tables import read_snapshots

Month = dt.date | str | None
LATEST = "latest"


def latest_month(raw: DataFrame) -> dt.date | None:
    """The newest snapshot_date (a one-column aggregate)."""
    return raw.agg(F.max("snapshot_date")).first()[0]


def resolve_month(raw: DataFrame, month: Month) -> dt.date | None:
    if month is None:
        return None
    if month == LATEST:
        return latest_month(raw)
    if isinstance(month, str):
        return dt.date.fromisoformat(month)
    return month


def raw_snapshots(spark: SparkSession, base_dir: str, month: Month = None) -> DataFrame:
    raw = read_snapshots(spark, base_dir)
    m = resolve_month(raw, month)
    if month is not None:
        raw = raw.where(F.col("snapshot_date") == F.lit(m))
    return raw


def current_rows(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated rows with their keys and the given columns, or all.

    The columns are chosen before deduplication, which compares whole rows:
    what is left out is neither read from storage nor shuffled."""
    if columns is not None:
        raw = raw.select(*dict.fromkeys([*SNAPSHOT_KEY_COLUMNS, *columns]))
    return dedup_snapshots(raw)


def deduplicated(spark: SparkSession, base_dir: str, month: Month = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Current snapshot rows, optionally for one month ('latest' or a date)."""
    return current_rows(raw_snapshots(spark, base_dir, month), columns)


def scored(spark: SparkSession, base_dir: str, month: Month = None,
           scorer: Scorer | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """The enriched scored table of the current snapshot rows: their keys, the
    columns that scoring reads, the ``extra`` ones and all scored columns.

    Each month is a batch for the quantile rules. Rows per month are counted
    on the raw month column first: the count of months bounds the quantile
    table before it is broadcast, and months above the large-batch size use
    the bracketed quantile method.
    """
    raw = raw_snapshots(spark, base_dir, month)
    sizes = batch_sizes(raw, "snapshot_date")
    return score_and_enrich(current_rows(raw, [*SCORING_INPUTS, *extra]), scorer, "snapshot_date",
                            None if sizes is None else len(sizes), materialize=scorer is not None,
                            large_batches=large_keys(sizes, LARGE_BATCH_ROWS))


def with_features(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Current snapshot rows: their keys, the given columns and the derived features."""
    raw = raw_snapshots(spark, base_dir)
    sizes = batch_sizes(raw, "snapshot_date")
    return add_features(current_rows(raw, columns), "snapshot_date", None if sizes is None else len(sizes),
                        large_batches=large_keys(sizes, LARGE_BATCH_ROWS)).drop("revenue_p50", "revenue_p75")


def valued(spark: SparkSession, base_dir: str, month: Month = None,
           scorer: Scorer | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Current rows with row features, churn probability and value only."""
    return score_rows(deduplicated(spark, base_dir, month, [*SCORING_INPUTS, *extra]), scorer)
