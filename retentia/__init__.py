"""retentia: customer-retention analytics as composable Spark DataFrame jobs.

The package turns monthly customer snapshots into a scored table (derived
features, churn probability, lifetime value, segments, reasons, next best
action, priority and action economics) and reports on it: portfolio figures,
serving views, drift monitoring, experiments, uplift and CRM matching.

Layout:

- ``functions``  column expressions (rounding, features, scorer, business rules)
- ``sources``    readers for snapshot tables, upload lines and workbooks
- ``operators``  DataFrame -> DataFrame building blocks (dedup, thresholds, ...)
- ``plans``      table-level jobs and queries taking ``(spark, base_dir)``
- ``streaming``  restartable Structured Streaming versions of the merges
"""

__version__ = "0.1.0"
