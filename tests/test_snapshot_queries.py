"""Every snapshot-based job against its reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from retentia.plans import features, uplift

from .compare import assert_same_rows


def test_bracketed_quantiles_equal_exact(spark, sf_dir):
    """The bounded-memory method gives the exact quantiles. Months here hold
    a few hundred rows, so the sketch accuracy is set to keep a margin of
    many ranks, as production accuracy does for batches of millions."""
    from retentia.operators.thresholds import bracketed_quantiles, exact_quantiles
    from retentia.plans import snapshots as snap
    valued = snap.valued(spark, sf_dir)
    for column, probs in (("monthly_revenue", [0.5, 0.75]), ("estimated_clv", [0.7, 0.9])):
        exact = exact_quantiles(valued, "snapshot_date", column, probs).toPandas()
        bracketed = bracketed_quantiles(valued, "snapshot_date", column, probs, accuracy=20).toPandas()
        assert_same_rows(bracketed, exact, ["snapshot_date"], rel=1e-12, abs_=1e-9)
