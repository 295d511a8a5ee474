"""Readers for the retention source tables (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import nan_to_null


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def normalize_doubles(df: DataFrame) -> DataFrame:
    """Treat NaN as a missing value in every double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    if not doubles:
        return df
    return df.select(*[nan_to_null(F.col(c)).alias(c) if c in doubles else F.col(c)
                       for c in df.columns])


def read_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly customer snapshots as delivered, NaN read as null."""
    return normalize_doubles(read_table(spark, base_dir, "account_snapshots"))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy narrow work at least one partition per core.

    A scan of a few small files yields fewer partitions than cores; then a
    round-robin repartition is cheaper than leaving cores idle. A scan of
    many files is left as it is (no extra shuffle at scale)."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
