"""Streaming state with one row per key, whose update cost scales with batch size, not table size."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.sources import filesystem
from spokehouse.sources.merge import TableMerger


class KeyedState:
    """Merge-on-read state: the base table of ``merger`` plus the changes since its last merge.

    Each batch writes only its own changes, to a directory under ``folder`` that a retry overwrites.
    Every ``compact_every`` batches, pending changes are merged into the base table. Their
    directories are not read again after that and can be expired.
    """

    def __init__(self, merger: TableMerger, folder: str, compact_every: int) -> None:
        self.merger = merger
        self.table = merger.table
        self.folder = folder
        self.compact_every = compact_every

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch's ``changes`` idempotently."""
        self.merger.finish_stopped()
        last_merged_id = self._merged_up_to()
        if batch_id <= last_merged_id:
            return
        changes = self.merger.combine(changes).select(*self.table.schema.names)
        changes.write.mode("overwrite").parquet(f"{self.folder}/{batch_id}")
        if batch_id - last_merged_id >= self.compact_every:
            self.merger.merge(self._waiting(), str(batch_id))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.merger.combine(self.table.read().unionByName(self._waiting()))

    def _merged_up_to(self) -> int:
        return max(map(int, self.merger.applied()), default=-1)

    def _waiting(self) -> DataFrame:
        spark = self.table.spark
        first_pending_id = self._merged_up_to() + 1
        paths = []
        while filesystem.exists(
            spark, path := f"{self.folder}/{first_pending_id + len(paths)}"
        ):
            paths.append(path)
        return spark.read.schema(self.table.schema).parquet(*paths)
