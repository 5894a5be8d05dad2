"""Exactly-once upserts into a Parquet table.

Rewriting a partition from its own rows is unsafe on plain files: a failure during the overwrite
loses the old rows, and a retry double-counts the new ones. A merge therefore writes the new
partition contents to a staging directory, copies them into the table, and then writes a commit
marker. An interrupted merge is recovered from staging, and a committed one is never reapplied.

A table must have only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from posixpath import basename, dirname

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.overlap import merge_overlapping_parts
from spokehouse.session import small_groupings, small_scans
from spokehouse.sources import filesystem
from spokehouse.sources.tables import DerivedPartitionTable

CombineFn = Callable[[DataFrame], DataFrame]


def _parse_merge_id(staging_dir: str) -> str:
    return basename(staging_dir).rpartition(".")[0]


class TableMerger:
    """Upserts changes into ``table``; ``combine`` reduces existing rows and changes to new rows.

    ``log_dir`` holds staged data and commit markers. A stream keeps it next to its checkpoint, so
    the markers have the same lifetime as the batch IDs they refer to.

    Pass ``keys`` if they are unique within both the table and the changes, and ``combine`` leaves
    an unmatched row unchanged. Most rows whose key appears on only one side then skip the shuffle.
    """

    def __init__(
        self,
        table: DerivedPartitionTable,
        combine: CombineFn,
        log_dir: str | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = table.spark
        self.table = table
        self.combine = combine
        self.keys = keys
        self.log = log_dir or f"{table.path}/_merges"

    def merge(
        self,
        changes_df: DataFrame,
        merge_id: str | None = None,
        also: Collection[str] = (),
    ) -> set[str]:
        """Upsert ``changes_df`` into the table and return the affected partitions.

        A ``merge_id`` that has already been applied is skipped. ``also`` lists additional
        partitions whose rows must be passed to ``combine``; they may end up empty.
        """
        partitions = self.table.folders_of(changes_df) | set(also)
        merge_id = merge_id or uuid.uuid4().hex
        self.finish_stopped()
        if partitions and not self._is_applied(merge_id):
            staging_dir = f"{self.log}/pending/{merge_id}.{uuid.uuid4().hex}"
            existing_df = self.table.read_folders(partitions)
            with small_scans(existing_df), small_groupings(
                existing_df.unionByName(changes_df)
            ):
                self._combined(existing_df, changes_df).write.parquet(staging_dir)
            if also:
                for partition in partitions - self.table.folders_of(
                    self._read(staging_dir)
                ):
                    filesystem.mark(self.spark, f"{staging_dir}/_emptied/{partition}")
            filesystem.mark(self.spark, f"{staging_dir}/_ready")
            self._apply(staging_dir)
            filesystem.remove_working_directory(self.spark, staging_dir)
        return partitions

    def finish_stopped(self) -> None:
        """Complete any merge that was interrupted while modifying the table."""
        for ready_marker in filesystem.matching(
            self.spark, f"{self.log}/pending/*/_ready"
        ):
            staging_dir = dirname(ready_marker)
            if not self._is_applied(_parse_merge_id(staging_dir)):
                self._apply(staging_dir)

    def applied(self) -> list[str]:
        """Return the IDs of the committed merges."""
        return [
            basename(marker)
            for marker in filesystem.matching(self.spark, f"{self.log}/applied/*")
        ]

    def _combined(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        if not self.keys:
            return self.combine(existing_df.unionByName(changes_df))
        old_df = existing_df.withColumn("_new", F.lit(False))
        new_df = changes_df.withColumn("_new", F.lit(True))
        union_df = old_df.unionByName(new_df)
        partition = self.table.key_value
        return merge_overlapping_parts(
            union_df,
            partition,
            F.col("_new"),
            self.keys,
            lambda df: self.combine(df.drop("_new")),
        )

    def _apply(self, staging_dir: str) -> None:
        self.table.replace_partitions(self._read(staging_dir))
        emptied_markers = filesystem.matching(self.spark, f"{staging_dir}/_emptied/*")
        self.table.clear([basename(path) for path in emptied_markers])
        filesystem.mark(
            self.spark, f"{self.log}/applied/{_parse_merge_id(staging_dir)}"
        )

    def _is_applied(self, merge_id: str) -> bool:
        return filesystem.exists(self.spark, f"{self.log}/applied/{merge_id}")

    def _read(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.table.schema).parquet(staging_dir)
