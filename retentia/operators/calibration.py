"""Scores turned into probabilities that match what was observed.

The calibration is the non-decreasing function of the score with the least
squared error. Equal scores are counted first. Neighbouring scores whose rates
fall instead of rising are pooled, within ranges of the score and then among
the blocks that remain; the order of pooling does not change the result."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_before

_BLOCKS = "low double, high double, rows long, hits long"


def pool(blocks: Iterator[tuple[float, float, int, int]]) -> list[tuple[float, float, int, int]]:
    """Merge sorted blocks (low, high, rows, hits) until their rates rise."""
    done: list[tuple[float, float, int, int]] = []
    for low, high, rows, hits in blocks:
        while done and done[-1][3] * rows >= hits * done[-1][2]:
            low, _, more_rows, more_hits = done.pop()
            rows, hits = rows + more_rows, hits + more_hits
        done.append((low, high, rows, hits))
    return done


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    columns = list(zip(*pool(rows))) or [()] * 4
    types = (pa.float64(), pa.float64(), pa.int64(), pa.int64())
    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["low", "high", "rows", "hits"])


def rising_rates(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Blocks of scores (``low`` to ``high``) with one ``rate`` each, rising from block to block.

    Rows without a score or with another label than 0 and 1 take no part. The
    last step runs in one task, over blocks whose rates all differ: n rows have
    at most about n^(2/3) of them."""
    fitted = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
    counts = fitted.groupBy(F.col(score).alias("low")).agg(F.count("*").alias("rows"), F.sum(label).alias("hits"))
    counts = counts.select("low", F.col("low").alias("high"), "rows", F.col("hits").cast("long"))
    within = counts.repartitionByRange("low").sortWithinPartitions("low").mapInArrow(_pool, _BLOCKS)
    blocks = within.repartition(1).sortWithinPartitions("low").mapInArrow(_pool, _BLOCKS)
    return blocks.select("low", "high", (F.col("hits") / F.col("rows")).alias("rate"))


def calibrate(scored: DataFrame, score: str, label: str, out: str) -> DataFrame:
    """``scored`` with the calibrated probability ``out``.

    Between blocks it runs linearly; below the lowest and above the highest
    fitted score it stays level. Null for rows without a score, and for all
    rows when none is fitted."""
    blocks = rising_rates(scored, score, label)
    edges = blocks.select(F.inline(F.array(
        F.struct(F.col("low").alias("x"), F.col("rate").alias("y")),
        F.struct(F.col("high").alias("x"), F.col("rate").alias("y"))))).distinct()
    asked = scored.where(F.col(score).isNotNull()).select(F.col(score).alias("x")).distinct()
    # Each score looks for the nearest edge on either side, itself included.
    points = asked.join(edges, "x", "left").select(F.lit(0).alias("one"), "x", "y").union(
        edges.join(asked, "x", "left_anti").select(F.lit(0), "x", "y"))
    edge = F.when(F.col("y").isNotNull(), F.struct(F.col("x"), F.col("y")))
    back = F.when(F.col("y").isNotNull(), F.struct((-F.col("x")).alias("x"), F.col("y")))
    below = running_before(points, ["one"], [F.col("x")], maxima={"below": edge})
    both = running_before(below, ["one"], [F.col("x").desc()], maxima={"above": back})
    x0, y0, x1, y1 = F.col("below.x"), F.col("below.y"), -F.col("above.x"), F.col("above.y")
    value = F.coalesce("y", y0 + (y1 - y0) * (F.col("x") - x0) / (x1 - x0), y0, y1)
    return scored.join(both.select(F.col("x").alias(score), value.alias(out)), score, "left").select(*scored.columns, out)
