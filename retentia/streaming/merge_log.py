"""A keyed table kept up to date from a stream, without a table format that
supports MERGE.

Each micro-batch is written to its own ``batch=<id>`` folder of a log; a
replayed batch id overwrites its own folder, so redelivery after a restart
never duplicates. The current state is the newest version of every key over
the base and the log (merge on read); ``compact`` folds the log into a new
base version and switches a pointer file, so readers never see a
half-compacted table. Choosing the newest version by an order that does not
depend on arrival makes replays and reordering harmless.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from .. import storage
from ..operators.dedup import latest_per_key


class MergeLog:
    def __init__(self, spark: SparkSession, root: str, keys: list[str], order: list[str],
                 partition_by: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.order = keys, order
        self.partition_by = partition_by or []

    # -- writing --------------------------------------------------------
    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch (idempotent per batch id)."""
        writer = rows.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/log/batch={batch_id}")

    def compact(self) -> None:
        """Fold base + log into a new base version, then drop the log from
        the state by pointing at the new base and recording the batches it
        covers."""
        state = self.state()
        if state is None:
            return
        covered = self._log_batches()
        version = f"base-{uuid.uuid4().hex[:12]}"
        writer = state.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(f"{self.root}/{version}")
        storage.write_text(self.spark, f"{self.root}/_BASE", version + "\n" + ",".join(map(str, covered)))

    # -- reading --------------------------------------------------------
    def _base(self) -> tuple[str | None, set[int]]:
        text = storage.read_text(self.spark, f"{self.root}/_BASE")
        if not text:
            return None, set()
        lines = text.split("\n")
        covered = {int(x) for x in lines[1].split(",") if x} if len(lines) > 1 else set()
        return f"{self.root}/{lines[0].strip()}", covered

    def _log_batches(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.root}/log")
        batches = []
        for n in names:
            if n.startswith("batch=") and storage.is_complete(self.spark, f"{self.root}/log/{n}"):
                batches.append(int(n.split("=", 1)[1]))
        return sorted(batches)

    def log_rows(self) -> DataFrame | None:
        base, covered = self._base()
        paths = [f"{self.root}/log/batch={b}" for b in self._log_batches() if b not in covered]
        if not paths:
            return None
        return (self.spark.read.option("basePath", f"{self.root}/log").parquet(*paths)
                .drop("batch"))

    def rows(self) -> DataFrame | None:
        """Base rows plus every log row not yet folded into the base."""
        base, _ = self._base()
        parts = []
        if base:
            parts.append(self.spark.read.parquet(base))
        log = self.log_rows()
        if log is not None:
            parts.append(log)
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p, allowMissingColumns=True)
        return out

    def state(self) -> DataFrame | None:
        rows = self.rows()
        return None if rows is None else latest_per_key(rows, self.keys, self.order)
