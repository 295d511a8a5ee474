"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


def read_corpus(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A path below the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from stored files: a lost executor costs a reread,
    and the planner knows the table's size."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
