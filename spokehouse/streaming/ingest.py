"""Streaming ingestion of raw documents into bronze.

A stream cannot know when an hour is complete, so it does not fail whole hours as the batch load
does. It quarantines each invalid document and continues. A document whose value types do not match
the schema is loaded as far as it can be coerced, and the original is also retained.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.functions.clock import DAY_PARTITION_KEYS, HOUR_PARTITION_KEYS
from spokehouse.operators import snapshots, weather_documents
from spokehouse.sources.hours import ONE_HOUR, format_hour_partition
from spokehouse.sources.tables import HourPartitionedTable, Table
from spokehouse.streaming.fan_out import FanOutQuery, Sink


class SnapshotIngest(FanOutQuery):
    """Ingest station and alert records from the dynamic feeds into hour-partitioned tables."""

    name, period = "snapshots", ONE_HOUR

    @cached_property
    def stations(self) -> HourPartitionedTable:
        """Station status table, with one row per station and poll."""
        return HourPartitionedTable(
            self.spark, f"{self.root}/station_status", schemas.BRONZE_STATION_STATUS
        )

    @cached_property
    def alerts(self) -> HourPartitionedTable:
        """Alerts table, with one row per alert and poll and all fields, known or not, in ``members``."""
        return HourPartitionedTable(
            self.spark, f"{self.root}/system_alerts", schemas.STREAMED_SYSTEM_ALERTS
        )

    @cached_property
    def invalid(self) -> Table:
        """Quarantine table for documents that are not JSON objects."""
        return Table(
            self.spark,
            f"{self.root}/invalid",
            schemas.FEED_DOCUMENT,
            DAY_PARTITION_KEYS,
        )

    @cached_property
    def mended(self) -> Table:
        """Table of status documents that required type coercion."""
        return Table(
            self.spark, f"{self.root}/mended", schemas.FEED_DOCUMENT, DAY_PARTITION_KEYS
        )

    def _parse(self, documents: DataFrame) -> DataFrame:
        # Polls of other feeds must not advance the watermark for these two feeds.
        fetched_at = F.when(F.col("feed").isin(*DYNAMIC_FEEDS), F.col("fetched_at"))
        return snapshots.parse_documents(documents.withColumn("fetched_at", fetched_at))

    def _sinks(self) -> list[Sink]:
        def explode_stations(batch_df: DataFrame) -> DataFrame:
            return batch_df.select(F.inline("stations"), *HOUR_PARTITION_KEYS)

        return [
            Sink(self.stations, explode_stations, F.array_size("stations")),
            Sink(self.alerts, snapshots.whole_alert_rows, F.array_size("alerts")),
            Sink.of_documents(self.invalid, ~F.col("valid")),
            Sink.of_documents(self.mended, F.col("mended")),
        ]

    def _folder(self, period_start: datetime) -> str:
        return format_hour_partition(period_start)


class WeatherIngest(FanOutQuery):
    """Ingest nested weather rows, partitioned by ingest date. Each line is parsed independently."""

    name, period = "weather", timedelta(days=1)

    @cached_property
    def weather(self) -> Table:
        """Weather table, with one row per valid line."""
        return Table(
            self.spark, f"{self.root}/weather", schemas.BRONZE_WEATHER, ("ingest_date",)
        )

    @cached_property
    def invalid(self) -> Table:
        """Quarantine table for lines that are not JSON objects."""
        return Table(
            self.spark, f"{self.root}/invalid", schemas.DOCUMENT, DAY_PARTITION_KEYS
        )

    @cached_property
    def mended(self) -> Table:
        """Table of lines that required type coercion, with any dropped fields listed in ``lost``."""
        return Table(
            self.spark,
            f"{self.root}/mended",
            schemas.REPAIRED_WEATHER,
            DAY_PARTITION_KEYS,
        )

    def _parse(self, documents: DataFrame) -> DataFrame:
        return weather_documents.parsed_lines(weather_documents.split_lines(documents))

    def _sinks(self) -> list[Sink]:
        def extract_weather_rows(batch_df: DataFrame) -> DataFrame:
            return weather_documents.rows_of_parsed(batch_df.filter("valid"))

        def extract_repaired_lines(batch_df: DataFrame) -> DataFrame:
            return weather_documents.losses_of_parsed(batch_df.filter("mended"))

        return [
            Sink(self.weather, extract_weather_rows, F.col("valid").cast("int")),
            Sink.of_documents(self.invalid, ~F.col("valid")),
            Sink(
                self.mended,
                extract_repaired_lines,
                F.col("mended").cast("int"),
                compacted=False,
            ),
        ]

    def _folder(self, period_start: datetime) -> str:
        return f"ingest_date={period_start.date()}"
