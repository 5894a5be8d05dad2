"""Queries that replay a table through a streaming job in micro-batches, with one restart."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics import alerts, health
from spokehouse.feeds import STATION_STATUS, SYSTEM_ALERTS
from spokehouse.functions.clock import landing_hour, utc_date
from spokehouse.operators.weather_documents import with_flat_names
from spokehouse.queries import inputs
from spokehouse.sources.raw import add_partition_columns
from spokehouse.sources.rewriting import TARGET_BYTES
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.tables import Table
from spokehouse.streaming.alerts import AlertTracker
from spokehouse.streaming.hourly_gold import RawToGoldJob, BronzeToGoldJob
from spokehouse.streaming.ingest import SnapshotIngest, WeatherIngest
from spokehouse.streaming.monitor import QualityMonitor
from spokehouse.streaming.replay import (
    REPLAY_TRIGGER_INTERVAL,
    History,
    PlannedStop,
    replay,
)
from spokehouse.streaming.stations import (
    LatestStatusTracker,
    OutageTracker,
    ReportDeduplicator,
)


def _load_poll_history(spark: SparkSession, data_dir: str, name: str) -> History:
    return History(
        add_partition_columns(inputs.table(spark, data_dir, name)), F.col("poll_id")
    )


def _load_station_history(spark: SparkSession, data_dir: str) -> History:
    bronze_df = inputs.table(spark, data_dir, "station_status").drop(
        "vehicle_types_available"
    )
    return History(bronze_df, F.unix_seconds(landing_hour()))


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed snapshots into the bronze station table."""
    job = SnapshotIngest(
        spark, new_scratch_path(spark, "snapshot-ingest"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_poll_history(spark, data_dir, "feed_polls"))
    return job.stations.read()


class _InterruptedCompaction(SnapshotIngest):
    """Ingest job that fails once, after staging the first closed hours but before the swap."""

    has_stopped = False

    def compact(self, table: Table, hours: Collection[datetime]) -> None:
        compaction = self.compaction(table, hours)
        if not self.has_stopped and (due_partitions := compaction.due()):
            self.has_stopped = True
            compaction.copy_aside(due_partitions)
            raise PlannedStop
        super().compact(table, hours)


def stream_hour_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and files per hour after an ingest that compacts partitions as they close."""
    job = _InterruptedCompaction(
        spark, new_scratch_path(spark, "ingest"), REPLAY_TRIGGER_INTERVAL, TARGET_BYTES
    )
    replay(job.start, _load_poll_history(spark, data_dir, "feed_polls"))

    def summarize_hours(table: Table, feed: str, id_column: str) -> DataFrame:
        file_count = F.count_distinct("_metadata.file_name").alias("files")
        return health.summarize_feed_hours(table.scan(), feed, id_column, file_count)

    summary_df = summarize_hours(
        job.stations, STATION_STATUS, "station_id"
    ).unionByName(summarize_hours(job.alerts, SYSTEM_ALERTS, "alert_id"))
    is_closed = (F.col("landing_hour") < F.lit(job.open_since())).alias("closed")
    return summary_df.select(
        "feed", "landing_hour", is_closed, "records", "distinct_ids", "files"
    )


def stream_alert_new_members(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = datetime(2026, 2, 28, tzinfo=UTC),
) -> DataFrame:
    """Return the latest value of every field per alert, including fields first seen mid-stream."""
    job = SnapshotIngest(
        spark, new_scratch_path(spark, "ingest"), REPLAY_TRIGGER_INTERVAL
    )
    poll_source = _load_poll_history(spark, data_dir, "feed_polls")
    replay(
        job.start,
        replace(poll_source, after_restart=F.col("fetched_at") >= F.lit(restart_at)),
    )
    return alerts.get_latest_alert_fields(job.alerts.read())


def stream_weather_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather API responses into the bronze weather table."""
    job = WeatherIngest(
        spark, new_scratch_path(spark, "weather-ingest"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_poll_history(spark, data_dir, "weather_polls"))
    return with_flat_names(job.weather.read())


def stream_weather_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and files per day after an ingest that compacts partitions as they close."""
    job = WeatherIngest(
        spark,
        new_scratch_path(spark, "weather-ingest"),
        REPLAY_TRIGGER_INTERVAL,
        TARGET_BYTES,
    )
    replay(job.start, _load_poll_history(spark, data_dir, "weather_polls"))
    is_closed = F.col("ingest_date") < utc_date(
        F.lit(job.open_since()).cast("timestamp")
    )
    return (
        job.weather.scan()
        .groupBy("ingest_date", is_closed.alias("closed"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("dt").alias("distinct_times"),
            F.count_distinct("_metadata.file_name").alias("files"),
        )
    )


def stream_gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly gold from streamed readings, restating the hours that receive late data."""
    job = BronzeToGoldJob(
        spark,
        new_scratch_path(spark, "gold-stream"),
        REPLAY_TRIGGER_INTERVAL,
        by_day=True,
    )

    def start_query(bronze_df: DataFrame):
        return job.start(bronze_df, lambda: inputs.weather(spark, data_dir))

    replay(start_query, _load_station_history(spark, data_dir))
    return job.table.read()


def stream_raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly gold from streams of raw station and weather documents."""
    job = RawToGoldJob(
        spark, new_scratch_path(spark, "raw-to-gold-stream"), REPLAY_TRIGGER_INTERVAL
    )
    replay(
        job.start,
        _load_poll_history(spark, data_dir, "feed_polls"),
        _load_poll_history(spark, data_dir, "weather_polls"),
    )
    return job.table.read()


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of repeated polls to one row per station report."""
    job = ReportDeduplicator(
        spark, new_scratch_path(spark, "report-feed"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_station_history(spark, data_dir))
    return job.read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status of each station."""
    job = LatestStatusTracker(
        spark, new_scratch_path(spark, "latest-status"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_station_history(spark, data_dir))
    return job.read()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage sessions in which stations were not renting, including ongoing ones."""
    job = OutageTracker(
        spark, new_scratch_path(spark, "outages"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_station_history(spark, data_dir))
    return job.table.read()


def stream_alert_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each alert."""
    job = AlertTracker(
        spark, new_scratch_path(spark, "alert-tracker"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_poll_history(spark, data_dir, "feed_polls"))
    return job.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure rates of the station quality checks over three-hour sliding windows."""
    job = QualityMonitor(
        spark, new_scratch_path(spark, "quality-monitor"), REPLAY_TRIGGER_INTERVAL
    )
    replay(job.start, _load_station_history(spark, data_dir))
    return job.rates.read()
