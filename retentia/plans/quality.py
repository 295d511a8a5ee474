"""Data-quality reports on snapshots as delivered: null cells per column,
repeated customer months and out-of-domain values.

Each report is one pass over the table with conditional counts, turned into
one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import (DOUBLE_COLUMNS, FEATURE_COLUMNS, NON_NEGATIVE_COLUMNS, NUMERIC_DOMAINS,
                      TEXT_DOMAINS)
from ..sources.tables import read_table


def _unpivot(one_row: DataFrame, names: list[str], value_name: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, {value_name})")


def null_cells(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null cells per column (NaN counts as null) plus an 'all' total."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    counts = []
    for c in columns:
        missing = F.col(c).isNull()
        if c in doubles:
            missing = missing | F.isnan(F.col(c))
        counts.append(F.count_if(missing).alias(c))
    per_column = _unpivot(df.agg(*counts), columns, "null_cells")
    total = per_column.agg(F.lit("all").alias("column_name"), F.sum("null_cells").alias("null_cells"))
    return per_column.unionByName(total)


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_table(spark, base_dir, "account_snapshots")
    return null_cells(raw, [c for c in raw.columns if c != "notes"])


def repeated_keys(df: DataFrame) -> DataFrame:
    grouped = df.groupBy("customer_id", "snapshot_date").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.count_distinct("snapshot_id").alias("distinct_snapshots"))
    return (grouped.where(F.col("delivered_rows") > 1)
            .withColumn("exact_repeats", F.col("delivered_rows") - F.col("distinct_snapshots"))
            .withColumn("surplus_rows", F.col("delivered_rows") - 1))


def duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer months delivered more than once, with their surplus rows."""
    return repeated_keys(read_table(spark, base_dir, "account_snapshots"))


def _present(column: str):
    """Non-null cell; NaN counts as null in double columns."""
    x = F.col(column)
    return x.isNotNull() & ~F.isnan(x) if column in DOUBLE_COLUMNS else x.isNotNull()


def invalid_condition(column: str):
    """True for a present cell outside the column's domain."""
    x = F.col(column)
    if column in NUMERIC_DOMAINS:
        low, high = NUMERIC_DOMAINS[column]
        return _present(column) & ((x < low) | (x > high))
    if column == "unresolved_tickets":
        tickets = F.col("support_tickets_last_90_days")
        return x.isNotNull() & ((x < 0) | (tickets.isNotNull() & (x > tickets)))
    if column in NON_NEGATIVE_COLUMNS:
        return _present(column) & (x < 0)
    if column in TEXT_DOMAINS:
        return x.isNotNull() & ~x.isin(*TEXT_DOMAINS[column])
    return F.lit(False)


def invalid_cells(df: DataFrame, columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    counts = df.agg(*[F.count_if(invalid_condition(c)).alias(c) for c in columns])
    return _unpivot(counts, list(columns), "invalid_cells")


def invalid_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null cells outside their column's domain, per feature column."""
    return invalid_cells(read_table(spark, base_dir, "account_snapshots"))


# ------------------------------------------------------- reference SQL --

def _missing_sql() -> str:
    cols = ["snapshot_id", "customer_id", "snapshot_date", "ingested_at"] + FEATURE_COLUMNS + ["churn"]
    parts = []
    for c in cols:
        cond = f"{c} IS NULL" + (f" OR isnan({c})" if c in DOUBLE_COLUMNS else "")
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"
                     " AS null_cells FROM account_snapshots")
    body = "\nUNION ALL ".join(parts)
    return (f"WITH per_column AS ({body})\nSELECT * FROM per_column\n"
            "UNION ALL SELECT 'all', CAST(sum(null_cells) AS BIGINT) FROM per_column")


MISSING_VALUES_SQL = _missing_sql()

DUPLICATE_IDS_SQL = """
SELECT customer_id, snapshot_date, CAST(count(*) AS BIGINT) AS delivered_rows,
       CAST(count(DISTINCT snapshot_id) AS BIGINT) AS distinct_snapshots,
       CAST(count(*) - count(DISTINCT snapshot_id) AS BIGINT) AS exact_repeats,
       CAST(count(*) - 1 AS BIGINT) AS surplus_rows
FROM account_snapshots GROUP BY customer_id, snapshot_date HAVING count(*) > 1
"""


def _invalid_sql() -> str:
    parts = []
    for c in FEATURE_COLUMNS:
        if c in NUMERIC_DOMAINS:
            lo, hi = NUMERIC_DOMAINS[c]
            nan = f" AND NOT isnan({c})" if c in DOUBLE_COLUMNS else ""
            cond = f"{c} IS NOT NULL{nan} AND ({c} < {lo} OR {c} > {hi})"
        elif c == "unresolved_tickets":
            cond = (f"{c} IS NOT NULL AND ({c} < 0 OR (support_tickets_last_90_days IS NOT NULL"
                    f" AND {c} > support_tickets_last_90_days))")
        elif c in NON_NEGATIVE_COLUMNS:
            cond = f"{c} IS NOT NULL AND NOT isnan({c}) AND {c} < 0"
        elif c in TEXT_DOMAINS:
            allowed = ", ".join("'" + v + "'" for v in TEXT_DOMAINS[c])
            cond = f"{c} IS NOT NULL AND {c} NOT IN ({allowed})"
        else:
            cond = "false"
        parts.append(f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"
                     " AS invalid_cells FROM account_snapshots")
    return "\nUNION ALL ".join(parts)


INVALID_VALUES_SQL = _invalid_sql()
