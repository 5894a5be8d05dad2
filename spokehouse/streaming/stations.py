"""Station views maintained incrementally from a stream of bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.analytics.grains import filter_valid_readings
from spokehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_start,
    periods_since_epoch,
    add_seconds,
)
from spokehouse.operators import silver
from spokehouse.operators.overlap import merge_overlapping_parts
from spokehouse.operators.ranking import get_top_row_per_group
from spokehouse.operators.sequences import with_session_start
from spokehouse.schemas import BOOL, STRING, TIMESTAMP, LONG, build_struct
from spokehouse.sources import filesystem
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import (
    Table,
    open_bucketed_table,
    day_table,
    create_empty_df,
)
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.state import KeyedState

REPORT_SCHEMA = build_struct(
    station_id=STRING,
    reported_at=TIMESTAMP,
    bikes_available=LONG,
    ebikes_available=LONG,
    docks_available=LONG,
)


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, treating null counts as equal, and flag those already ``seen``."""
    return reports.groupBy(*REPORT_SCHEMA.names).agg(F.bool_or("seen").alias("seen"))


class ReportDeduplicator(StreamJob):
    """Store each distinct report once, no matter how late a duplicate arrives.

    The table itself is the deduplication state, so a batch is compared only with the day partitions
    its reports fall in, and a retried batch appends only the missing rows. A partition with more
    than ``max_small_files`` small files is compacted.
    """

    SMALL_FILE_BYTES = 4 << 20

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        max_small_files: int = 60,
    ) -> None:
        super().__init__(spark, root, interval)
        self.table = day_table(spark, f"{root}/reports", REPORT_SCHEMA, "reported_at")
        self.max_small_files = max_small_files

    def start(self, bronze_df: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of bronze station rows."""
        reports = filter_valid_readings(
            silver.build_station_readings(bronze_df)
        ).select(*REPORT_SCHEMA.names)
        return [self._for_each_batch(reports, "reports", self._append_new)]

    def read(self) -> DataFrame:
        """Return all reports stored so far."""
        return self.table.read()

    def _append_new(self, batch_df: DataFrame, batch_id: int) -> None:
        compactor = self._merger(self.table, lambda df: df, "reports")
        compactor.finish_stopped()
        with cached(batch_df.distinct()) as reports:
            days = self.table.folders_of(reports)
            existing_df = self.table.read_folders(days).withColumn("seen", F.lit(True))
            combined_df = existing_df.unionByName(
                reports.withColumn("seen", F.lit(False))
            )
            seen = F.col("seen")
            deduped_df = merge_overlapping_parts(
                combined_df,
                self.table.key_value,
                seen,
                REPORT_SCHEMA.names,
                _deduplicate_reports,
            )
            self.table.append(deduped_df.filter(~seen))
        if days_to_compact := [
            day for day in days if self._small_files(day) > self.max_small_files
        ]:
            compactor.merge(
                create_empty_df(self.spark, REPORT_SCHEMA), also=days_to_compact
            )

    def _small_files(self, partition: str) -> int:
        sizes = filesystem.sizes(self.spark, f"{self.table.path}/{partition}/part-*")
        return sum(size < self.SMALL_FILE_BYTES for size in sizes)


class LatestStatusTracker(StreamJob):
    """Track the latest report per station. A late-arriving older report never overwrites it."""

    STATUS = build_struct(REPORT_SCHEMA, is_renting=BOOL)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        buckets: int | None = None,
        compact_every: int = 30,
    ) -> None:
        super().__init__(spark, root, interval)
        schema = build_struct(self.STATUS, polls=LONG)
        table = open_bucketed_table(
            spark, f"{root}/latest_status", schema, "station_id", buckets
        )
        merger = self._merger(table, self._newest, "latest")
        self.state = KeyedState(
            merger, f"{root}/progress/latest/changes", compact_every
        )

    def start(self, bronze_df: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of bronze station rows."""
        readings = filter_valid_readings(silver.build_station_readings(bronze_df))
        statuses = readings.select(*self.STATUS.names, F.lit(1).alias("polls"))
        return [self._for_each_batch(statuses, "latest", self.state.add)]

    def read(self) -> DataFrame:
        """Return the latest status of each station seen so far."""
        return self.state.read().select(*self.state.table.schema.names)

    def _newest(self, statuses: DataFrame) -> DataFrame:
        return get_top_row_per_group(
            statuses, ["station_id"], self.STATUS.names[1:], polls=F.sum("polls")
        )


class OutageTracker(StreamJob):
    """Sessionize each station's not-renting reports into outages.

    Reports more than ``MAX_GAP`` seconds apart belong to different outages. A late report can
    extend an outage at either end or merge two outages.
    """

    MAX_GAP = 2 * SECONDS_PER_HOUR
    OUTAGE = build_struct(
        station_id=STRING, started_at=TIMESTAMP, last_seen_at=TIMESTAMP, polls=LONG
    )
    REACH = build_struct(started_at=TIMESTAMP, last_seen_at=TIMESTAMP)

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self.table = day_table(spark, f"{root}/outages", self.OUTAGE, "started_at")
        # Time bounds for partition pruning: the earliest start and latest end per start day.
        self.reach = Table(spark, f"{root}/progress/outages/reach", self.REACH)

    def start(self, bronze_df: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of bronze station rows."""
        not_renting_df = filter_valid_readings(
            silver.build_station_readings(bronze_df)
        ).filter(~F.col("is_renting"))
        return [self._for_each_batch(not_renting_df, "outages", self._handle)]

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Reports in the same hour are always within MAX_GAP, so pre-aggregate to one span per hour.
        spans = batch_df.groupBy("station_id", hour_start("reported_at")).agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("last_seen_at"),
            F.count("*").alias("polls"),
        )
        merger = self._merger(self.table, self._join_up, "outages")
        merger.finish_stopped()
        if not self.reach.is_built():
            self.reach.replace(self._per_day(self.table.read()))
        with cached(spans.select(*self.OUTAGE.names)) as spans:
            changed_partitions = merger.merge(
                spans, str(batch_id), also=self._days_in_reach(spans)
            )
        # A day's bounds only widen here. Overly wide bounds cost an extra read but lose no data.
        updated_spans = self.table.read_folders(changed_partitions).select(
            *self.REACH.names
        )
        self.reach.replace(self._per_day(self.reach.read().union(updated_spans)))

    def _per_day(self, spans: DataFrame) -> DataFrame:
        daily_bounds = spans.groupBy(
            periods_since_epoch("started_at", SECONDS_PER_DAY)
        ).agg(
            F.min("started_at").alias("started_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        return daily_bounds.select(*self.REACH.names)

    def _days_in_reach(self, spans: DataFrame) -> set[str]:
        """Return the start-day partitions of outages that ``spans`` may merge with, however old."""
        first_day = periods_since_epoch(
            add_seconds("started_at", -self.MAX_GAP), SECONDS_PER_DAY
        )
        last_day = periods_since_epoch(
            add_seconds("last_seen_at", self.MAX_GAP), SECONDS_PER_DAY
        )
        covered_days = self.reach.read().withColumn(
            "day", F.explode(F.sequence(first_day, last_day))
        )
        batch_days = spans.select(
            periods_since_epoch("started_at", SECONDS_PER_DAY).alias("day")
        ).distinct()
        return self.table.folders_of(covered_days.join(batch_days, "day", "left_semi"))

    def _join_up(self, spans: DataFrame) -> DataFrame:
        sessionized_df = with_session_start(
            spans, ["station_id"], "started_at", "last_seen_at", self.MAX_GAP
        )
        return sessionized_df.groupBy(
            "station_id", F.col("session_start").alias("started_at")
        ).agg(
            F.max("last_seen_at").alias("last_seen_at"), F.sum("polls").alias("polls")
        )
