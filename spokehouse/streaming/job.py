"""Shared support for streaming jobs: checkpoints, triggers and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse.sources.merge import CombineFn, TableMerger
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import DerivedPartitionTable, Table


class StreamJob:
    """Base class for a streaming job that stores its tables and checkpoints under ``root``.

    With an ``interval`` such as ``"1 minute"``, its queries run until they are stopped. Without
    one, they process all available data and then terminate, which suits scheduled runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.interval = interval

    def _writer(self, df: DataFrame, query_name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.root}/progress/{query_name}/checkpoint"
        return df.writeStream.option("checkpointLocation", checkpoint).trigger(
            **trigger
        )

    def _append_to(
        self, table: Table, df: DataFrame, query_name: str
    ) -> StreamingQuery:
        """Append using Spark's file sink, whose metadata log hides files from uncommitted batches.

        Readers rely on that log, so batch jobs must not write to the same table.
        """
        writer = self._writer(df, query_name).format("parquet")
        return writer.partitionBy(*table.partition_by).start(table.path)

    def _for_each_batch(
        self,
        df: DataFrame,
        query_name: str,
        process_batch: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``process_batch`` on each batch. It must be idempotent: the last may be retried."""
        return (
            self._writer(df, query_name)
            .outputMode(mode)
            .foreachBatch(process_batch)
            .start()
        )

    def _merge(
        self,
        table: DerivedPartitionTable,
        combine: CombineFn,
        changes: DataFrame,
        query_name: str,
        batch_id: int,
        keys: Sequence[str] = (),
    ) -> set[str]:
        """Merge one batch's ``changes`` into ``table`` exactly once."""
        with cached(changes):
            return self._merger(table, combine, query_name, keys).merge(
                changes, str(batch_id)
            )

    def _merger(
        self,
        table: DerivedPartitionTable,
        combine: CombineFn,
        query_name: str,
        keys: Sequence[str] = (),
    ) -> TableMerger:
        return TableMerger(
            table, combine, f"{self.root}/progress/{query_name}/merges", keys
        )


@contextmanager
def stopping(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all ``queries`` on exit, even if one of them has failed."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_queries(queries: list[StreamingQuery]) -> None:
    """Wait for ``queries`` to terminate. If one fails, stop the others and raise its error."""
    with stopping(queries):
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
