"""Quality, upload manifest, CRM, experiment, monitoring and run-log jobs
against their reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from retentia.plans import crm, quality


def test_approx_distinct_accounts_within_five_percent(spark, duck, sf_dir):
    got = {r["provider"]: r for r in crm.approx_crm_distinct_accounts(spark, sf_dir).collect()}
    exact = duck.execute(
        "SELECT provider, count(*), count(DISTINCT upper(regexp_replace(customer_id, "
        "'^\\s+|\\s+$', '', 'g'))) FROM crm_records GROUP BY provider").fetchall()
    assert set(got) == {p for p, _, _ in exact}
    for provider, rows, distinct in exact:
        assert got[provider]["rows"] == rows
        assert abs(got[provider]["approx_customers"] - distinct) <= 0.05 * distinct
