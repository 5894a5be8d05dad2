"""Fan one stream out to several tables with exactly-once writes, and compact closed partitions.

The watermark follows poll fetch times rather than the wall clock, so a replay closes the same
partitions as the live run did, and no partition closes while the poller is down.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import deque
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.clock import landing_hour
from spokehouse.plans.runs import side_by_side
from spokehouse.sources import filesystem
from spokehouse.sources.compaction import Compaction
from spokehouse.sources.metering import WriteMetrics
from spokehouse.sources.rewriting import Rewriter
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import Table, get_commit_marker_path
from spokehouse.streaming.job import StreamJob

# A partition closes once a poll arrives that was fetched this long after the end of its period.
GRACE_PERIOD = timedelta(minutes=10)
EPOCH = datetime.fromtimestamp(0, UTC)


@dataclass(frozen=True, eq=False)
class Sink:
    """A target table, the transform that builds its ``rows``, and the expected rows per document."""

    table: Table
    rows: Callable[[DataFrame], DataFrame]
    per_document: Column
    compacted: bool = True

    @classmethod
    def of_documents(cls, table: Table, condition: Column) -> Sink:
        """Create a sink that stores documents matching ``condition`` unchanged, for inspection."""

        def select_documents(batch_df: DataFrame) -> DataFrame:
            return batch_df.filter(condition).select(*table.schema.names)

        return cls(table, select_documents, condition.cast("int"), compacted=False)


@dataclass
class _SinkBatch:
    """A batch's expected row count for one sink, and the start times of the affected periods."""

    rows: int = 0
    periods: set[datetime] = field(default_factory=set)


class FanOutQuery(StreamJob, ABC):
    """A query that parses documents in one pass and writes to all sinks from one checkpoint.

    Each write is validated against the row count expected from the documents, and a failure between
    two table writes creates no duplicates. If ``target_bytes`` is set, a partition is compacted
    towards that file size when its ``period`` closes, and again whenever it receives late data. No
    other partition is listed or modified. A running job deletes the markers it created for batches
    that can no longer be retried.
    """

    name: str
    period: timedelta

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        target_bytes: int | None = None,
        grace_period: timedelta = GRACE_PERIOD,
    ) -> None:
        super().__init__(spark, root, interval)
        self.target_bytes = target_bytes
        self.grace = grace_period
        self._progress = f"{self.root}/progress/{self.name}"

    @abstractmethod
    def _parse(self, documents: DataFrame) -> DataFrame:
        """Return the columns the sinks need, the partition keys and a nullable ``fetched_at``."""

    @abstractmethod
    def _sinks(self) -> list[Sink]:
        """Return the sinks that the parsed documents are written to."""

    @abstractmethod
    def _folder(self, period_start: datetime) -> str:
        """Return the compacted tables' partition directory for the period at ``period_start``."""

    def start(self, documents: DataFrame) -> list[StreamingQuery]:
        """Start the query. A stream without a ``fetched_at`` column uses the landing hour."""
        sinks = self._sinks()
        for path in (sink.table.path for sink in sinks):
            if filesystem.exists(self.spark, f"{path}/_spark_metadata"):
                raise ValueError(f"A file sink's log would hide new files in {path}")
        defaults = {"poll_id": F.lit(None).cast("long"), "fetched_at": landing_hour()}
        missing = {
            name: defaults[name] for name in defaults if name not in documents.columns
        }
        parsed_df = self._parse(documents.withColumns(missing))
        return [
            self._for_each_batch(
                parsed_df, self.name, partial(self._handle, sinks, deque())
            )
        ]

    def open_since(self) -> datetime | None:
        """Return the start of the earliest open period, or None if no poll has arrived yet."""
        markers = filesystem.matching(self.spark, f"{self._progress}/newest/*")
        latest_fetch = self._newest_after(
            max((int(basename(marker)) for marker in markers), default=-1)
        )
        return latest_fetch and self._start_of(latest_fetch - self.grace)

    def compact(self, table: Table, periods: Collection[datetime]) -> None:
        """Compact the partitions of the closed ``periods`` that have more files than needed."""
        self.compaction(table, periods).run()

    def compaction(self, table: Table, periods: Collection[datetime]) -> Compaction:
        """Build the compaction job that ``compact`` runs."""
        partitions = list(map(self._folder, periods))
        return Compaction(table, target_bytes=self.target_bytes, only=partitions)

    def _handle(
        self, sinks: list[Sink], marker_queue: deque, batch_df: DataFrame, batch_id: int
    ) -> None:
        self._expire_marks(sinks, marker_queue, batch_id)
        with cached(batch_df):
            sink_batches, fetch_times = self._count(sinks, batch_df)
            newly_closed, first_open = self._advance(batch_id, fetch_times)

            def write_to_sink(sink: Sink, sink_batch: _SinkBatch) -> None:
                # Recover any interrupted compaction before appending to its partitions.
                Rewriter(sink.table).repair()
                if sink_batch.rows:
                    metrics = WriteMetrics(records=F.count("*"))
                    log_path = self._log_of(sink)
                    sink.table.append(
                        sink.rows(batch_df), str(batch_id), metrics, log_path
                    )
                    metrics.expect(
                        f"batch {batch_id} of {basename(log_path)}",
                        records=sink_batch.rows,
                    )
                if self.target_bytes and sink.compacted and first_open:
                    late_periods = {
                        start for start in sink_batch.periods if start < first_open
                    }
                    self.compact(sink.table, newly_closed | late_periods)

            side_by_side(
                self.spark,
                *(partial(write_to_sink, *args) for args in zip(sinks, sink_batches)),
            )

    def _expire_marks(
        self, sinks: list[Sink], marker_queue: deque, batch_id: int
    ) -> None:
        """Track the markers this run is about to create, and delete those from two batches ago.

        Spark only retries the last batch, which needs its own markers and the previous batch's.
        """
        paths = [
            get_commit_marker_path(self._log_of(sink), str(batch_id)) for sink in sinks
        ]
        paths.append(f"{self._progress}/newest/{batch_id}")
        marker_queue.append(
            [path for path in paths if not filesystem.exists(self.spark, path)]
        )
        if len(marker_queue) > 2:
            for path in marker_queue.popleft():
                filesystem.remove_working_directory(self.spark, path)

    def _count(
        self, sinks: list[Sink], batch_df: DataFrame
    ) -> tuple[list[_SinkBatch], list[datetime]]:
        """Return each sink's row count and periods, and the latest fetch time per landing hour."""
        hourly_stats = batch_df.groupBy(F.unix_seconds(landing_hour())).agg(
            F.max(F.unix_seconds("fetched_at")),
            *(F.sum(sink.per_document) for sink in sinks),
        )
        sink_batches = [_SinkBatch() for _ in sinks]
        fetch_times = []
        for hour, last_fetch, *row_counts in hourly_stats.collect():
            if last_fetch is not None:
                fetch_times.append(datetime.fromtimestamp(last_fetch, UTC))
            for sink_batch, row_count in zip(sink_batches, row_counts):
                sink_batch.rows += row_count or 0
                if row_count and hour is not None:
                    sink_batch.periods.add(
                        self._start_of(datetime.fromtimestamp(hour, UTC))
                    )
        return sink_batches, fetch_times

    def _advance(
        self, batch_id: int, fetch_times: list[datetime]
    ) -> tuple[set[datetime], datetime | None]:
        """Advance the watermark; return the earlier periods it closes and the first open period."""
        previous_fetch = self._newest_after(batch_id - 1)
        latest_fetch = max(filter(None, [previous_fetch, *fetch_times]), default=None)
        if latest_fetch is None:
            return set(), None
        epoch_seconds = int(latest_fetch.timestamp())
        filesystem.mark(
            self.spark, f"{self._progress}/newest/{batch_id}/at{epoch_seconds}"
        )
        first_open = self._start_of(latest_fetch - self.grace)
        newly_closed = set()
        period_start = self._start_of((previous_fetch or latest_fetch) - self.grace)
        while period_start < first_open and period_start <= previous_fetch:
            newly_closed.add(period_start)
            period_start += self.period
        return newly_closed, first_open

    def _newest_after(self, batch_id: int) -> datetime | None:
        markers = filesystem.matching(
            self.spark, f"{self._progress}/newest/{batch_id}/at*"
        )
        return (
            datetime.fromtimestamp(int(basename(markers[0])[2:]), UTC)
            if markers
            else None
        )

    def _start_of(self, timestamp: datetime) -> datetime:
        return timestamp - (timestamp - EPOCH) % self.period

    def _log_of(self, sink: Sink) -> str:
        return f"{self._progress}/appends/{basename(sink.table.path)}"
