"""Running figures and exact quantiles in a sorted group of any size.

A window function sorts a whole group in one task. Here rows are dealt into
ranges by group and order first; what a row needs from earlier ranges is one
small row per range, so even a single group is spread over the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def running_before(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                   sums: dict[str, Column] | None = None, maxima: dict[str, Column] | None = None) -> DataFrame:
    """``df`` with sums and maxima over the rows that come before each row in
    its group, 0 and null for the first.

    ``order`` must not leave ties whose order matters, and the ``group``
    columns hold no nulls."""
    made = [*((name, F.sum, value) for name, value in (sums or {}).items()),
            *((name, F.max, value) for name, value in (maxima or {}).items())]
    dealt = materialize(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*group, "_range").agg(*[f(value).alias(name) for name, f, value in made])
    offsets = ranges.select(*group, "_range", *[f(name).over(earlier).alias(f"_{name}") for name, f, _ in made])
    own = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    joined = dealt.withColumns({name: f(value).over(own) for name, f, value in made}).join(offsets, [*group, "_range"])
    zero = F.lit(0)
    whole = {name: F.coalesce(name, zero) + F.coalesce(f"_{name}", zero) for name in sums or {}}
    whole |= {name: F.greatest(name, f"_{name}") for name in maxima or {}}
    return joined.withColumns(whole).select(*df.columns, *[name for name, _, _ in made])


def group_quantiles(df: DataFrame, group: Sequence[str], column: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles of ``column`` per group, one column each, nulls left out.

    With n values, quantile q lies at rank q * (n - 1), linearly between the
    two values around it. Equal values are counted first, so ties cost nothing."""
    counts = df.where(F.col(column).isNotNull()).groupBy(*group, column).agg(F.count("*").alias("_n"))
    ranked = running_before(counts, group, [F.col(column)], sums={"_below": F.col("_n")})
    sizes = ranked.groupBy(*group).agg(F.sum("_n").alias("_size"))
    ranks = {name: F.lit(q) * (F.col("_size") - 1) for name, q in quantiles.items()}

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_n")), F.col(column)))

    found = ranked.join(sizes, list(group)).groupBy(*group, "_size").agg(
        *[at(F.floor(rank)).alias(f"_low_{name}") for name, rank in ranks.items()],
        *[at(F.ceil(rank)).alias(f"_high_{name}") for name, rank in ranks.items()])
    return found.select(*group, *[
        (F.col(f"_low_{name}") + (rank - F.floor(rank)) * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))).alias(name)
        for name, rank in ranks.items()])
