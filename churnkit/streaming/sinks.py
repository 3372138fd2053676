"""An idempotent changelog sink for ``foreachBatch``.

Every micro-batch is written to its own folder ``batch=<id>``; a batch whose
folder already holds a committed attempt (a ``_SUCCESS`` marker) is skipped, so a
batch replayed after a restart is stored once.  A half-written attempt from a
crashed run is ignored by readers and a fresh attempt folder is taken, so
nothing is ever deleted.

``latest`` reads the current value per key (the row of the highest batch), the
view of an update-mode aggregation; ``rows`` reads every stored row, the view of
an append-only stream.  Periodic snapshots keep both reads from growing with the
number of batches.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.sources.store import FileSystemClient


class ChangelogSink:
    """Per-batch changelog with periodic compaction.

    ``keys`` names the key of an update-mode result (read with ``latest``); leave it
    out for an append-only result (read with ``rows``).  Every ``compact_every``
    batches the current view is also written as a snapshot ``snapshot=<id>``;
    readers take the newest committed snapshot and only the batches after it, so
    reading stays proportional to the data, not to the number of batches.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys=None, compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys) if keys else None
        self.compact_every = compact_every
        self.fs = FileSystemClient(spark)

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id:012d}"

    def _committed_attempt(self, folder: str) -> str | None:
        for child in sorted(self.fs.children(folder)):
            path = f"{folder}/{child}"
            if self.fs.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: store the batch's rows once, tagged with the batch id."""
        target = self._batch_dir(batch_id)
        if self._committed_attempt(target) is None:
            (
                batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
                .write.mode("errorifexists")
                .parquet(f"{target}/attempt={uuid.uuid4().hex}")
            )
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def _committed(self, kind: str) -> list[tuple[int, str]]:
        found = []
        for child in self.fs.children(self.root):
            m = re.match(rf"^{kind}=(\d+)$", child)
            if m:
                committed = self._committed_attempt(f"{self.root}/{child}")
                if committed:
                    found.append((int(m.group(1)), committed))
        return sorted(found)

    def _paths(self) -> list[str]:
        snapshots = self._committed("snapshot")
        since = snapshots[-1][0] if snapshots else -1
        paths = [snapshots[-1][1]] if snapshots else []
        return paths + [path for batch_id, path in self._committed("batch") if batch_id > since]

    def rows(self) -> DataFrame:
        """Every stored row (or, after a compaction, the compacted view and later rows) with its ``_batch`` id."""
        paths = self._paths()
        schema = f"{self.schema}, _batch bigint"
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _latest_with_batch(self, keys) -> DataFrame:
        rows = self.rows()
        values = [c for c in rows.columns if c not in keys]
        picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
        return picked.select(*keys, *[F.col("_v")[c].alias(c) for c in values])

    def latest(self, keys=None) -> DataFrame:
        """The row of the highest batch for each key, without the batch id (a partial aggregate)."""
        return self._latest_with_batch(tuple(keys or self.keys)).drop("_batch")

    def compact(self) -> None:
        """Write the current view up to the last committed batch as a snapshot."""
        batches = self._committed("batch")
        if not batches:
            return
        last = batches[-1][0]
        folder = f"{self.root}/snapshot={last:012d}"
        if self._committed_attempt(folder) is not None:
            return
        view = self._latest_with_batch(self.keys) if self.keys else self.rows()
        view.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")
