"""Revenue movements, risk alerts, CRM signals, experiment arms, erasure and tuning."""

from __future__ import annotations

import csv
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from retentia.plans import alerts, assignment, crm_signals, movements
from retentia.plans import snapshots as snap
from retentia.plans.erasure import BY_COLUMN, erase_customers
from retentia.plans.training import TreeParams

from .compare import assert_same_rows
from .conftest import data_root, duck_for

CASES = [
    (movements.revenue_movements, movements.REVENUE_MOVEMENTS_SQL, ["snapshot_date"]),
    (alerts.risk_alerts, alerts.RISK_ALERTS_SQL, ["snapshot_id"]),
    (crm_signals.crm_features, crm_signals.CRM_FEATURES_SQL, ["snapshot_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, query, sql, key, folder):
    base = f"{data_root()}/{folder}"
    expected = duck_for(base).execute(sql).df()
    got = query(spark, base)
    assert len(expected) > 0
    assert_same_rows(got.select(*expected.columns).toPandas(), expected, key)


def test_movements_explain_the_closing_revenue(spark):
    months = ["2025-01-01", "2025-02-01", "2025-04-01"]
    rows = [("a", 0, 10.0), ("a", 1, 15.0), ("a", 2, 12.0), ("b", 0, 7.0), ("b", 2, 9.0), ("c", 1, None), ("d", 0, -2.0)]
    df = spark.createDataFrame([(c, months[m], v) for c, m, v in rows], "customer_id string, d string, monthly_revenue double")
    got = [tuple(r)[1:] for r in movements.movements(
        df.withColumn("snapshot_date", F.to_date("d"))).orderBy("snapshot_date").collect()]
    #        opening, new, returning, expansion, contraction, lost, closing, new and lost customers, retention
    assert got == [(0.0, 15.0, 0.0, 0.0, 0.0, 0.0, 15.0, 3, 0, None),
                   (15.0, 0.0, 0.0, 5.0, 0.0, 5.0, 15.0, 1, 2, 1.0),
                   (15.0, 0.0, 9.0, 0.0, 3.0, 0.0, 21.0, 0, 1, 0.8)]


def _eligible(spark, n: int):
    return spark.range(n).select(
        F.concat(F.lit("c"), "id").alias("customer_id"), F.when(F.col("id") % 10 < 7, "big").otherwise("small").alias("segment"),
        F.when(F.col("id") % 50 != 0, F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000).alias("churn_probability"))


def test_arms_are_comparable_and_repeatable(spark):
    eligible = _eligible(spark, 1001)
    first = assignment.assign_arms(eligible, "made-up-1").join(eligible.select("customer_id", "churn_probability"), "customer_id")
    arms = {r.customer_id: r for r in first.collect()}
    assert len(arms) == 1001
    sizes = Counter((r.segment, r.arm) for r in arms.values())
    assert all(abs(sizes[s, "control"] - sizes[s, "treatment"]) <= 1 for s in ("big", "small"))
    risks = defaultdict(list)
    for r in arms.values():
        if r.churn_probability is not None:
            risks[r.arm].append(r.churn_probability)
    control, treatment = (sum(v) / len(v) for v in (risks["control"], risks["treatment"]))
    assert abs(control - treatment) < 0.02
    again = assignment.assign_arms(eligible.repartition(7, "churn_probability"), "made-up-1").collect()
    assert {r.customer_id: r.arm for r in again} == {c: r.arm for c, r in arms.items()}
    other = assignment.assign_arms(eligible, "made-up-2").collect()
    assert 0.4 < sum(r.arm != arms[r.customer_id].arm for r in other) / 1001 < 0.6


def test_assignments_are_written_once(spark, sf_dir, tmp_path):
    first = assignment.assign_experiment(spark, sf_dir, target_dir=str(tmp_path))
    rows = sorted(map(tuple, first.collect()))
    busy = {r[0] for r in duck_for(sf_dir).execute(
        "SELECT upper(trim(customer_id)) FROM experiment_assignments JOIN experiments USING (experiment_id) "
        "WHERE status = 'running'").fetchall()}
    due = {r.customer_id for r in snap.scored(spark, sf_dir, snap.LATEST).where(
        "recommended_action = 'prioritize support follow-up'").collect()}
    assert {r[1] for r in rows} == due - busy and len(rows) == len(due - busy) > 0
    assignment.assign_experiment(spark, sf_dir, "another-test", target_dir=str(tmp_path))
    again = assignment.assign_experiment(spark, sf_dir, target_dir=str(tmp_path))
    assert sorted(map(tuple, again.collect())) == rows


def _plain(typed: str | None) -> str | None:
    if typed is None:
        return None
    return "".join("-" if unicodedata.category(c) == "Pd" else c for c in typed.strip()).upper()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_finds_every_spelling(spark, folder, tmp_path):
    base, target = f"{data_root()}/{folder}", str(tmp_path / "left")
    tables = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in (*BY_COLUMN, "upload_lines")}
    # The requests are made up: real ids in another spelling, beside blank and unknown ones.
    known = sorted({r[0] for r in tables["account_snapshots"].select("customer_id").collect() if r[0].endswith("7")})
    asked = [f" {c.lower().replace('-', chr(0x2013))}" for c in known] + [None, "  ", "nobody"]
    requests = spark.createDataFrame([(c,) for c in asked], "customer_id string")
    report = {r.table_name: tuple(r)[1:] for r in erase_customers(spark, base, requests, target).collect()}
    wanted = {_plain(c) for c in asked} - {None, ""}
    for name, table in tables.items():
        rows = [tuple(r) for r in table.collect()]
        at = table.columns.index("line" if name == "upload_lines" else "customer_id")

        def named(row):
            fields = [row[at]]
            if name == "upload_lines":
                fields = next(csv.reader([re.sub("\r$", "", row[at])]), [])
            return {_plain(f) for f in fields} & wanted

        left = [r for r in rows if not named(r)]
        found = set().union(*map(named, rows))
        assert report[name] == (len(rows), len(rows) - len(left), len(left), len(found)), name
        kept = [tuple(r) for r in spark.read.parquet(f"{target}/{name}.parquet").collect()]
        assert Counter(map(repr, kept)) == Counter(map(repr, left)), name
    again = erase_customers(spark, target, requests, str(tmp_path / "again"))
    assert again.agg(F.sum("rows_removed")).first()[0] == 0
