"""Per-batch population quantiles that the value, segment and action rules
compare against (a batch is a snapshot month or an uploaded file).

Quantiles are exact and interpolated between the order statistics at floor
and ceil of q*(n-1). Batches of ordinary size use Spark's ``percentile``,
whose partial buffers hold value counts (map-side combined) and whose final
merge of a batch runs in one task. Batches above ``LARGE_BATCH_ROWS`` use a
bracketed two-pass method whose final task holds only the values near each
quantile. ``approx_batch_thresholds`` is the one-pass sketch variant with a
bounded rank error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD_COLUMNS = ["revenue_p50", "revenue_p75", "clv_p70", "clv_p90"]

# Batches above this many rows use the bracketed exact quantile, whose final
# task holds only the values near each quantile instead of every distinct
# value of the batch.
LARGE_BATCH_ROWS = 5_000_000
BRACKET_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, batch_col: str, column: str, probs: list[float],
                    large_batches=()) -> DataFrame:
    """(batch, array of exact interpolated quantiles of ``column``) with
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]), h = q*(n-1),
    over non-null values; null for a batch without values."""
    large = list(large_batches)
    small = df.where(~F.col(batch_col).isin(large)) if large else df
    parts = [small.groupBy(batch_col).agg(
        F.percentile(column, F.array(*[F.lit(q) for q in probs])).alias("_q"))]
    if large:
        parts.append(bracketed_quantiles(df.where(F.col(batch_col).isin(large)), batch_col, column, probs))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _at_rank(counted: str, rank: Column) -> Column:
    """The value at a 0-based rank of a sorted array of values with counts."""
    start = F.struct(F.lit(0).cast("long").alias("seen"), F.lit(None).cast("double").alias("value"))
    return F.aggregate(counted, start, lambda done, v: F.when(done["seen"] > rank, done).otherwise(
        F.struct((done["seen"] + v["_c"]).alias("seen"), v["_x"].alias("value"))))["value"]


def bracketed_quantiles(df: DataFrame, batch_col: str, column: str, probs: list[float],
                        accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Exact quantiles in two passes with bounded memory per batch.

    Pass 1 sketches each batch (Greenwald-Khanna, rank error n/accuracy) to
    get values that bracket every needed order statistic with a margin of
    two rank errors. Pass 2 counts equal values, adds up those below each
    bracket and collects the distinct values inside it with their counts (at
    most about 4n/accuracy per quantile, however many rows are tied); the
    order statistics are then read from the running counts."""
    eps = 2.0 / accuracy
    x = F.col(column)
    vals = df.where(x.isNotNull()).select(batch_col, x.cast("double").alias("_x"))
    lo_probs = [max(0.0, q - eps) for q in probs]
    hi_probs = [min(1.0, q + eps) for q in probs]
    sketch = vals.groupBy(batch_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_x", lo_probs + hi_probs, accuracy).alias("_b"))
    k = len(probs)
    bounds = sketch.select(batch_col, "_n", *[F.col("_b")[i].alias(f"_lo{i}") for i in range(k)],
                           *[F.col("_b")[k + i].alias(f"_hi{i}") for i in range(k)])
    counts = vals.groupBy(batch_col, "_x").agg(F.count(F.lit(1)).alias("_c"))
    joined = counts.join(F.broadcast(bounds), batch_col)
    aggs = [F.first("_n").alias("_n")]
    for i in range(k):
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        aggs.append(F.sum(F.when(F.col("_x") < lo, F.col("_c")).otherwise(0)).alias(f"_below{i}"))
        aggs.append(F.sort_array(F.collect_list(F.when((F.col("_x") >= lo) & (F.col("_x") <= hi),
                                                       F.struct("_x", "_c")))).alias(f"_in{i}"))
    counted = joined.groupBy(batch_col).agg(*aggs)
    values = []
    for i, q in enumerate(probs):
        h = F.lit(q) * (F.col("_n") - 1)
        lower = F.floor(h).cast("long") - F.col(f"_below{i}")
        upper = F.ceil(h).cast("long") - F.col(f"_below{i}")
        size = F.aggregate(f"_in{i}", F.lit(0).cast("long"), lambda total, v: total + v["_c"])
        inside = (lower >= 0) & (upper < size)
        v_lo, v_hi = _at_rank(f"_in{i}", lower), _at_rank(f"_in{i}", upper)
        exact = v_lo + (h - F.floor(h)) * (v_hi - v_lo)
        # The sketch's rank guarantee keeps both order statistics inside the
        # bracket; if it ever did not, fail rather than return a wrong value.
        values.append(F.when(F.col("_n") == 0, F.lit(None).cast("double"))
                      .when(inside, exact)
                      .otherwise(F.raise_error(F.lit("quantile bracket missed; raise the accuracy"))
                                 .cast("double")))
    return counted.select(batch_col, F.array(*values).alias("_q"))


def batch_thresholds(df: DataFrame, batch_col: str = "snapshot_date", large_batches=()) -> DataFrame:
    """rows, revenue p50/p75 and CLV p70/p90 per batch (nulls ignored)."""
    if not list(large_batches):
        out = (df.groupBy(batch_col)
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.percentile("monthly_revenue", F.array(F.lit(0.5), F.lit(0.75))).alias("_rev"),
                    F.percentile("estimated_clv", F.array(F.lit(0.7), F.lit(0.9))).alias("_clv")))
    else:
        rows = df.groupBy(batch_col).agg(F.count(F.lit(1)).alias("rows"))
        rev = exact_quantiles(df, batch_col, "monthly_revenue", [0.5, 0.75], large_batches)
        clv = exact_quantiles(df, batch_col, "estimated_clv", [0.7, 0.9], large_batches)
        out = (rows.join(rev.withColumnRenamed("_q", "_rev"), batch_col)
               .join(clv.withColumnRenamed("_q", "_clv"), batch_col))
    return out.select(batch_col, "rows",
                      F.col("_rev")[0].alias("revenue_p50"), F.col("_rev")[1].alias("revenue_p75"),
                      F.col("_clv")[0].alias("clv_p70"), F.col("_clv")[1].alias("clv_p90"))


def approx_batch_thresholds(df: DataFrame, batch_col: str = "snapshot_date",
                            accuracy: int = 10_000) -> DataFrame:
    """Same columns from Greenwald-Khanna sketches: each quantile is an
    observed value whose rank is within n/accuracy of the exact rank."""
    out = (df.groupBy(batch_col)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.percentile_approx("monthly_revenue", [0.5, 0.75], accuracy).alias("_rev"),
                F.percentile_approx("estimated_clv", [0.7, 0.9], accuracy).alias("_clv")))
    return out.select(batch_col, "rows",
                      F.col("_rev")[0].cast("double").alias("revenue_p50"),
                      F.col("_rev")[1].cast("double").alias("revenue_p75"),
                      F.col("_clv")[0].cast("double").alias("clv_p70"),
                      F.col("_clv")[1].cast("double").alias("clv_p90"))


def revenue_thresholds(df: DataFrame, batch_col: str = "snapshot_date", large_batches=()) -> DataFrame:
    """Revenue p50 and p75 per batch (no score needed)."""
    out = exact_quantiles(df, batch_col, "monthly_revenue", [0.5, 0.75], large_batches)
    return out.select(batch_col, F.col("_q")[0].alias("revenue_p50"), F.col("_q")[1].alias("revenue_p75"))


def clv_thresholds(df: DataFrame, batch_col: str = "snapshot_date", large_batches=()) -> DataFrame:
    """CLV p70 and p90 per batch (after scoring)."""
    out = exact_quantiles(df, batch_col, "estimated_clv", [0.7, 0.9], large_batches)
    return out.select(batch_col, F.col("_q")[0].alias("clv_p70"), F.col("_q")[1].alias("clv_p90"))
