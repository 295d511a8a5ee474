"""Erase customers from every source table, however their id was typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import BROADCAST_ROW_BOUND, count_at_most
from ..session import materialize
from ..sources.tables import read_table, table_path
from ..sources.uploads import split_csv, strip_cr

#: Tables that name a customer in a column of their own.
BY_COLUMN = ("account_snapshots", "crm_records", "experiment_assignments")
LINE_KEY = ["upload_id", "line_no"]
REPORT = "table_name string, rows_before long, rows_removed long, rows_left long, customers_found long"


def comparable_id(typed: Column) -> Column:
    """An id without surrounding white space, in upper case, with plain hyphens for dashes of any kind."""
    return F.upper(F.regexp_replace(F.regexp_replace(typed, r"(?U)^\s+|\s+$", ""), r"\p{Pd}", "-"))


def lines_naming(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The upload lines with a field that equals a listed id, one row per line and id."""
    fields = F.array_distinct(F.transform(split_csv(strip_cr(F.col("line"))), comparable_id))
    return lines.select(*LINE_KEY, F.explode(fields).alias("_id")).join(ids, "_id", "left_semi").distinct()


def erase_customers(spark: SparkSession, base_dir: str, customers: DataFrame, target_dir: str) -> DataFrame:
    """Write the source tables below ``target_dir`` without the rows of ``customers``.

    ``customers`` has a column customer_id and any number of rows; null and
    blank ids name nobody. The given tables stay as they are, and what is left
    of them keeps all values and repeats. Returns one row per table: its rows
    before, removed and left, and the listed customers found in it. A table that
    ``target_dir`` holds already is an error, not overwritten."""
    ids = materialize(customers.select(comparable_id(F.col("customer_id")).alias("_id")).where("_id <> ''").distinct())
    if count_at_most(ids, BROADCAST_ROW_BOUND) is not None:
        ids = F.broadcast(ids)
    report = []
    for name in (*BY_COLUMN, "upload_lines"):
        table = read_table(spark, base_dir, name)
        if name == "upload_lines":
            hits = materialize(lines_naming(table, ids))
            left = table.join(hits, LINE_KEY, "left_anti")
            removed, found = hits.agg(F.count_distinct(*LINE_KEY), F.count_distinct("_id")).first()
        else:
            typed = comparable_id(F.col("customer_id"))
            left = table.join(ids, typed == F.col("_id"), "left_anti")
            per_id = table.groupBy(typed.alias("_id")).count().join(ids, "_id", "left_semi")
            removed, found = per_id.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        left.write.parquet(table_path(target_dir, name))
        report.append((name, table.count(), removed, read_table(spark, target_dir, name).count(), found))
    return spark.createDataFrame(report, REPORT)
