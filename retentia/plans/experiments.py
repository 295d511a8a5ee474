"""Retention experiments: per-experiment A/B test with a pooled
two-proportion z-test, the experiment report, and assignment integrity.

Everything is two grouped aggregates (per experiment and customer, then per
experiment); an experiment holding a third of all assignments is
reduced map-side before its rows move.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import round_even
from ..session import scratch_path
from ..sources.tables import read_table

ARMS = ("control", "treatment")
#: From this z-score on, an uplift counts as proven.
Z_CUTOFF = 1.96


def _arm() -> Column:
    return F.lower(F.regexp_replace(F.col("arm"), r"^\s+|\s+$", ""))


def _customer() -> Column:
    return F.upper(F.regexp_replace(F.col("customer_id"), r"^\s+|\s+$", ""))


def counted_assignments(assignments: DataFrame) -> DataFrame:
    """One outcome per (experiment, customer, arm): identical rows collapse,
    only control/treatment rows with an observed outcome count, customers
    with counted rows in both arms are left out, and within an arm the latest
    assignment counts. One aggregate per (experiment, customer) keeps the
    latest row of each arm, so exclusion needs no second shuffle."""
    rows = (assignments.distinct()
            .withColumn("_arm", _arm()).withColumn("_cust", _customer())
            .where(F.col("_arm").isin(*ARMS) & F.col("retained").isNotNull()))
    packed = F.struct("assigned_at", "retained", "clv", "action_cost", "observed_at")
    per_customer = rows.groupBy("experiment_id", "_cust").agg(
        F.max(F.when(F.col("_arm") == "control", packed)).alias("_control"),
        F.max(F.when(F.col("_arm") == "treatment", packed)).alias("_treatment"))
    single = per_customer.where(F.col("_control").isNull() | F.col("_treatment").isNull())
    arm = F.when(F.col("_control").isNotNull(), F.lit("control")).otherwise(F.lit("treatment"))
    chosen = F.coalesce(F.col("_control"), F.col("_treatment"))
    return single.select("experiment_id", F.col("_cust").alias("customer"), arm.alias("arm"),
                         chosen["assigned_at"].alias("assigned_at"),
                         chosen["retained"].alias("retained"), chosen["clv"].alias("clv"),
                         chosen["action_cost"].alias("action_cost"))


def arm_figures(counted: DataFrame) -> DataFrame:
    """Per experiment, customers (nc, nt) and retention rates (rc, rt) of the
    control and treatment arms, mean lifetime value and treatment cost."""
    return counted.groupBy("experiment_id").agg(
        F.count_if(F.col("arm") == "control").alias("nc"),
        F.count_if(F.col("arm") == "treatment").alias("nt"),
        F.avg(F.when(F.col("arm") == "control", F.col("retained"))).alias("rc"),
        F.avg(F.when(F.col("arm") == "treatment", F.col("retained"))).alias("rt"),
        F.avg("clv").alias("clv_avg"),
        F.avg(F.when(F.col("arm") == "treatment", F.col("action_cost"))).alias("cost"))


def ab_results(counted: DataFrame) -> DataFrame:
    """Uplift, incremental revenue, z-score and decision per experiment."""
    per = arm_figures(counted)
    nc, nt, rc, rt = F.col("nc"), F.col("nt"), F.col("rc"), F.col("rt")
    uplift = rt - rc
    retained = uplift * nt
    revenue = retained * F.col("clv_avg") - nt * F.col("cost")
    pooled = (rc * nc + rt * nt) / F.greatest(nc + nt, F.lit(1))
    variance = pooled * (1 - pooled) * (F.lit(1.0) / nc + F.lit(1.0) / nt)
    z = F.when((nc > 0) & (nt > 0), uplift / F.sqrt(F.greatest(variance, F.lit(1e-9))))
    return per.select(
        "experiment_id",
        nc.cast("long").alias("control_customers"), nt.cast("long").alias("treatment_customers"),
        round_even(rc, 4).alias("control_retention_rate"),
        round_even(rt, 4).alias("treatment_retention_rate"),
        round_even(uplift, 4).alias("absolute_uplift"),
        round_even(uplift / F.greatest(rc, F.lit(1e-6)), 4).alias("relative_uplift"),
        round_even(retained, 1).alias("incremental_customers_retained"),
        round_even(revenue, 2).alias("incremental_revenue"),
        round_even(z, 3).alias("z_score"),
        F.when((uplift > 0) & (z >= Z_CUTOFF), F.lit("ship treatment"))
         .otherwise(F.lit("continue test")).alias("decision"))


def ab_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return ab_results(counted_assignments(read_table(spark, base_dir, "experiment_assignments")))


def customers_needed(experiments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per running experiment, how many more customers each arm needs until the
    uplift seen so far would count as proven (z at least 1.96).

    Null where an arm is empty or the treatment does no better."""
    figures = arm_figures(counted_assignments(assignments)).select("experiment_id", "nc", "nt", "rc", "rt")
    running = experiments.where(F.col("status") == "running").select("experiment_id")
    uplift, mean = F.col("rt") - F.col("rc"), (F.col("rc") + F.col("rt")) / 2

    def proven(n: Column) -> Column:
        return uplift / F.sqrt(mean * (1 - mean) * 2 / n) >= Z_CUTOFF

    # The formula solved for n may be one off through rounding, so its neighbours are tried too.
    near = F.ceil(2 * mean * (1 - mean) * (Z_CUTOFF / uplift) ** 2)
    tried = F.filter(F.transform(F.array(near - 1, near, near + 1), lambda n: F.greatest(n, F.lit(1))), proven)
    needed = F.when(uplift > 0, F.array_min(tried)).cast("long")
    known = running.join(figures, "experiment_id", "left").withColumn("needed", needed)
    return known.select(
        "experiment_id", F.coalesce("nc", F.lit(0)).alias("control_customers"),
        F.coalesce("nt", F.lit(0)).alias("treatment_customers"), round_even(uplift, 4).alias("absolute_uplift"),
        F.col("needed").alias("required_per_arm"),
        *[F.when(F.col("needed").isNotNull(), F.greatest(F.col("needed") - F.col(n), F.lit(0))).alias(name)
          for n, name in (("nc", "control_needed"), ("nt", "treatment_needed"))])


def experiment_power(spark: SparkSession, base_dir: str) -> DataFrame:
    return customers_needed(read_table(spark, base_dir, "experiments"),
                            read_table(spark, base_dir, "experiment_assignments"))


def experiment_report(experiments: DataFrame, results: DataFrame) -> DataFrame:
    return (experiments.join(results, "experiment_id", "left")
            .select("experiment_id", "name", "action", "status", "absolute_uplift",
                    "incremental_revenue", "z_score",
                    F.coalesce(F.col("decision"), F.lit("continue test")).alias("decision")))


def ab_test_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every defined experiment with its action, status and test result."""
    return experiment_report(read_table(spark, base_dir, "experiments"), ab_test(spark, base_dir))


def record_ab_tests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Append the report to the experiment history and return what was appended."""
    path = os.path.join(target_dir or scratch_path(spark, "experiments"), "experiment_history")
    now = dt.datetime.now(dt.timezone.utc)
    report = ab_test_report(spark, base_dir).withColumn("recorded_at", F.lit(now))
    report.write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("recorded_at") == F.lit(now)).drop("recorded_at")


def run_ab_test_report(spark: SparkSession, base_dir: str, target_dir: str) -> DataFrame:
    """Append the report to the experiment history; return the newest 25."""
    record_ab_tests(spark, base_dir, target_dir)
    history = spark.read.parquet(os.path.join(target_dir, "experiment_history"))
    order = [F.col("recorded_at").desc(), F.col("experiment_id")]
    return history.orderBy(*order).limit(25).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)))


def integrity(assignments: DataFrame, experiments: DataFrame) -> DataFrame:
    delivered = assignments.groupBy("experiment_id").agg(F.count(F.lit(1)).alias("rows"))
    distinct = assignments.distinct().withColumn("_arm", _arm()).withColumn("_cust", _customer())
    window = experiments.select("experiment_id", "started_on", "ended_on")
    assigned_day = F.to_date(F.col("assigned_at"))
    outside = F.when(F.col("started_on").isNull(), F.lit(None)).otherwise(
        (assigned_day < F.col("started_on"))
        | (F.col("ended_on").isNotNull() & (assigned_day > F.col("ended_on"))))
    per_customer = (distinct.where(F.col("_arm").isin(*ARMS))
                    .groupBy("experiment_id", "_cust").agg(F.count_distinct("_arm").alias("_n"))
                    .groupBy("experiment_id").agg(F.count_if(F.col("_n") == 2).alias("both_arm_customers")))
    stats = (distinct.join(F.broadcast(window), "experiment_id", "left")
             .groupBy("experiment_id").agg(
                 F.count(F.lit(1)).alias("_distinct"),
                 F.count_if(~F.coalesce(F.col("_arm").isin(*ARMS), F.lit(False))).alias("unknown_arm_rows"),
                 F.count_if(F.col("retained").isNull()).alias("pending_rows"),
                 F.when(F.max(F.col("started_on").isNotNull()), F.count_if(outside))
                  .alias("outside_window_rows")))
    return (delivered.join(stats, "experiment_id").join(per_customer, "experiment_id", "left")
            .select("experiment_id", "rows", (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                    "unknown_arm_rows",
                    F.coalesce(F.col("both_arm_customers"), F.lit(0)).cast("long").alias("both_arm_customers"),
                    "pending_rows", F.col("outside_window_rows").cast("long").alias("outside_window_rows")))


def experiment_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assignment problems per experiment that would bias its test. The
    experiment list is a small fixed catalogue, broadcast to the rows."""
    return integrity(read_table(spark, base_dir, "experiment_assignments"),
                     read_table(spark, base_dir, "experiments"))


# ------------------------------------------------------- reference SQL --

_ARM_SQL = "lower(regexp_replace(arm, '^\\s+|\\s+$', '', 'g'))"
_CUST_SQL = "upper(regexp_replace(customer_id, '^\\s+|\\s+$', '', 'g'))"


def _r(x: str, places: int) -> str:
    scale = f"1{'0' * places}e0"
    return f"(round_even(({x}) * {scale}, 0) / {scale})"


AB_TEST_CTE = f"""
WITH d AS (SELECT DISTINCT * FROM experiment_assignments),
c AS (
  SELECT experiment_id, {_CUST_SQL} AS customer, {_ARM_SQL} AS arm, assigned_at, retained, clv, action_cost,
         observed_at
  FROM d WHERE {_ARM_SQL} IN ('control', 'treatment') AND retained IS NOT NULL
),
latest AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY experiment_id, customer, arm
                             ORDER BY assigned_at DESC, retained DESC, clv DESC NULLS LAST,
                                      action_cost DESC, observed_at DESC NULLS LAST) = 1
),
single AS (
  SELECT * FROM latest
  WHERE (experiment_id, customer) NOT IN (
    SELECT experiment_id, customer FROM latest GROUP BY ALL HAVING count(DISTINCT arm) > 1)
),
per AS (
  SELECT experiment_id,
         count(*) FILTER (WHERE arm = 'control') AS nc,
         count(*) FILTER (WHERE arm = 'treatment') AS nt,
         avg(retained) FILTER (WHERE arm = 'control') AS rc,
         avg(retained) FILTER (WHERE arm = 'treatment') AS rt,
         avg(clv) AS clv_avg,
         avg(action_cost) FILTER (WHERE arm = 'treatment') AS cost
  FROM single GROUP BY experiment_id
),
calc AS (
  SELECT *, rt - rc AS uplift, (rt - rc) * nt AS retained_n,
         (rc * nc + rt * nt) / greatest(nc + nt, 1) AS pooled
  FROM per
),
z AS (
  SELECT *, CASE WHEN nc > 0 AND nt > 0 THEN
              uplift / sqrt(greatest(pooled * (1 - pooled) * (1e0 / nc + 1e0 / nt), 1e-9)) END AS z
  FROM calc
),
results AS (
  SELECT experiment_id, CAST(nc AS BIGINT) AS control_customers, CAST(nt AS BIGINT) AS treatment_customers,
         {_r('rc', 4)} AS control_retention_rate, {_r('rt', 4)} AS treatment_retention_rate,
         {_r('uplift', 4)} AS absolute_uplift, {_r('uplift / greatest(rc, 1e-6)', 4)} AS relative_uplift,
         {_r('retained_n', 1)} AS incremental_customers_retained,
         {_r('retained_n * clv_avg - nt * cost', 2)} AS incremental_revenue,
         {_r('z', 3)} AS z_score,
         CASE WHEN uplift > 0 AND z >= 1.96 THEN 'ship treatment' ELSE 'continue test' END AS decision
  FROM z
)
"""

AB_TEST_SQL = AB_TEST_CTE + "SELECT * FROM results"

AB_TEST_REPORT_SQL = AB_TEST_CTE + """
SELECT e.experiment_id, e.name, e.action, e.status, r.absolute_uplift, r.incremental_revenue, r.z_score,
       coalesce(r.decision, 'continue test') AS decision
FROM experiments e LEFT JOIN results r USING (experiment_id)"""

EXPERIMENT_POWER_SQL = AB_TEST_CTE + f""",
n AS (
  SELECT *, CASE WHEN rt > rc THEN (
    SELECT min(n) FROM range(1, 2000000) AS t(n)
    WHERE (rt - rc) / sqrt((rc + rt) / 2 * (1 - (rc + rt) / 2) * 2 / n) >= 1.96) END AS needed
  FROM per WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE status = 'running')
)
SELECT experiment_id, coalesce(nc, 0) AS control_customers, coalesce(nt, 0) AS treatment_customers,
       {_r('rt - rc', 4)} AS absolute_uplift, needed AS required_per_arm,
       CASE WHEN needed IS NOT NULL THEN greatest(needed - nc, 0) END AS control_needed,
       CASE WHEN needed IS NOT NULL THEN greatest(needed - nt, 0) END AS treatment_needed
FROM experiments LEFT JOIN n USING (experiment_id) WHERE status = 'running'"""

EXPERIMENT_INTEGRITY_SQL = f"""
WITH delivered AS (SELECT experiment_id, count(*) AS rows FROM experiment_assignments GROUP BY ALL),
d AS (SELECT DISTINCT * FROM experiment_assignments),
n AS (SELECT d.*, {_ARM_SQL} AS narm, {_CUST_SQL} AS ncust, e.started_on, e.ended_on
      FROM d LEFT JOIN experiments e USING (experiment_id)),
both_arms AS (
  SELECT experiment_id, count(*) AS both_arm_customers FROM (
    SELECT experiment_id, ncust FROM n WHERE narm IN ('control', 'treatment')
    GROUP BY ALL HAVING count(DISTINCT narm) = 2) GROUP BY ALL
),
stats AS (
  SELECT experiment_id, count(*) AS distinct_rows,
         count(*) FILTER (WHERE narm IS NULL OR narm NOT IN ('control', 'treatment')) AS unknown_arm_rows,
         count(*) FILTER (WHERE retained IS NULL) AS pending_rows,
         CASE WHEN max(started_on) IS NOT NULL THEN count(*) FILTER (WHERE
           CAST(timezone('UTC', assigned_at) AS DATE) < started_on
           OR (ended_on IS NOT NULL AND CAST(timezone('UTC', assigned_at) AS DATE) > ended_on)) END
           AS outside_window_rows
  FROM n GROUP BY ALL
)
SELECT experiment_id, CAST(rows AS BIGINT) AS rows, CAST(rows - distinct_rows AS BIGINT) AS repeated_rows,
       CAST(unknown_arm_rows AS BIGINT) AS unknown_arm_rows,
       CAST(coalesce(both_arm_customers, 0) AS BIGINT) AS both_arm_customers,
       CAST(pending_rows AS BIGINT) AS pending_rows, CAST(outside_window_rows AS BIGINT) AS outside_window_rows
FROM delivered JOIN stats USING (experiment_id) LEFT JOIN both_arms USING (experiment_id)"""
