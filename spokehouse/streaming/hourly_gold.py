"""Streaming jobs that incrementally update the hourly gold table.

Each batch is aggregated to station-hour totals and added to the stored totals. Gold rows for the
affected hours are then recomputed from those totals and the weather, so a late report restates its
own hour and late weather backfills the rows that had none. No other hour is read or written.
A job whose batches span weeks, as in a replay, can partition its tables ``by_day`` instead.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.feeds import STATION_STATUS, WEATHER
from spokehouse.operators import gold, silver, snapshots, weather_documents
from spokehouse.schemas import LONG, build_struct
from spokehouse.sources import filesystem
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import STORED_DAY, Table, day_table, hour_table
from spokehouse.streaming.job import StreamJob


class _HourlyGoldJob(StreamJob):
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        by_day: bool = False,
    ) -> None:
        super().__init__(spark, root, interval)
        # Existing tables keep their partitioning.
        if existing_partitions := filesystem.matching(spark, f"{root}/*/stored_*=*"):
            by_day = basename(existing_partitions[0]).startswith(STORED_DAY)
        self._divided = partial(day_table if by_day else hour_table, spark)
        self.totals = self._divided(
            f"{root}/totals", schemas.HOURLY_TOTALS, "data_hour"
        )
        self.table = self._divided(
            f"{root}/hourly",
            schemas.GOLD_HOURLY,
            "data_hour",
            cluster_by=("station_id",),
        )

    def _add_readings(self, bronze_df: DataFrame, batch_id: int) -> set[str]:
        totals = gold.aggregate_hourly_totals(silver.build_station_readings(bronze_df))
        return self._merge(
            self.totals, gold.add_up, totals, "gold", batch_id, gold.HOURLY_KEYS
        )

    def _restate(self, partitions: set[str], weather: DataFrame) -> None:
        availability = gold.compute_hourly_availability(
            self.totals.read_folders(partitions)
        )
        self.table.replace_partitions(gold.join_weather(availability, weather))


class BronzeToGoldJob(_HourlyGoldJob):
    """Build hourly gold from a stream of bronze station rows and a stored weather table."""

    def start(
        self, bronze_df: DataFrame, weather: Callable[[], DataFrame]
    ) -> list[StreamingQuery]:
        """Start the query. ``weather`` is called once per batch to load the silver weather."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._restate(self._add_readings(batch_df, batch_id), weather())

        return [self._for_each_batch(bronze_df, "gold", process_batch)]


class RawToGoldJob(_HourlyGoldJob):
    """Build hourly gold from two streams of raw documents, regardless of which one is ahead.

    Both feed one query, so the table has a single writer. Weather and invalid documents are
    partitioned by batch ID, so a retried batch overwrites its own output. A batch without any
    creates no partition, so hourly weather adds 24 partitions a day at any trigger interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        by_day: bool = False,
    ) -> None:
        super().__init__(spark, root, interval, by_day)
        self.weather = self._divided(
            f"{root}/weather",
            build_struct(schemas.SILVER_WEATHER, batch_id=LONG),
            "data_date",
            subfolders=("batch_id",),
        )
        invalid_schema = build_struct(schemas.FEED_DOCUMENT, batch_id=LONG)
        self.invalid = Table(spark, f"{root}/invalid", invalid_schema, ("batch_id",))

    def start(
        self, feed_documents: DataFrame, weather_responses: DataFrame
    ) -> list[StreamingQuery]:
        """Start the query on streams of dynamic feed documents and weather API responses."""
        columns = schemas.FEED_DOCUMENT.names
        stations = snapshots.filter_by_feed(feed_documents, STATION_STATUS).select(
            *columns
        )
        weather_lines = weather_documents.split_lines(weather_responses).withColumn(
            "feed", F.lit(WEATHER)
        )
        combined_df = stations.unionByName(weather_lines.select(*columns))
        return [self._for_each_batch(combined_df, "gold", self._handle)]

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        self.invalid.replace_partitions(
            snapshots.filter_invalid(batch_df).withColumn("batch_id", batch_id_col)
        )
        bronze_weather = weather_documents.weather_rows(
            snapshots.filter_valid_by_feed(batch_df, WEATHER)
        )
        with cached(silver.build_weather_readings(bronze_weather)) as weather:
            affected_partitions = self.weather.folders_of(weather)
            self.weather.replace_partitions(
                weather.withColumn("batch_id", batch_id_col)
            )
        stations = snapshots.extract_station_rows(
            snapshots.filter_by_feed(batch_df, STATION_STATUS)
        )
        affected_partitions |= self._add_readings(stations, batch_id)
        self._restate(
            affected_partitions, self.weather.read_folders(affected_partitions)
        )
