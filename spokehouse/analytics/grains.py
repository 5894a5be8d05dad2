"""Shared filters and aggregations that define the base grains for the analytics queries.

Each grain uses partial aggregation to reduce the polls before any sort or join. A station has at
most 24 station-hours per day regardless of poll frequency, so windows over its hours or days are
bounded by the date range. Windows over its reports are not; use ``operators.sequences`` for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.expectations import TEMPERATURE_RANGE_CHECK
from spokehouse.functions.clock import hour_start
from spokehouse.operators.ranking import get_top_row_per_group


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep silver readings with a non-null ``station_id`` and ``reported_at``."""
    return readings.filter(
        F.col("station_id").isNotNull() & F.col("reported_at").isNotNull()
    )


def filter_valid_bike_counts(readings: DataFrame) -> DataFrame:
    """Keep valid readings with a non-null, non-negative bike count."""
    return filter_valid_readings(readings).filter(F.col("bikes_available") >= 0)


def deduplicate_reports(readings: DataFrame) -> DataFrame:
    """Deduplicate by station and report time, keeping the maximum count as ``bikes``."""
    valid_readings = filter_valid_bike_counts(readings)
    return valid_readings.groupBy("station_id", "reported_at").agg(
        F.max("bikes_available").alias("bikes")
    )


def aggregate_station_hours(readings: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum bike count per station and reported hour."""
    bikes = F.col("bikes_available")
    valid_readings = filter_valid_bike_counts(readings)
    return valid_readings.groupBy(
        "station_id", hour_start("reported_at").alias("data_hour")
    ).agg(
        F.avg(bikes).alias("avg_bikes"),
        F.min(bikes).alias("low"),
        F.max(bikes).alias("high"),
    )


def has_plausible_temperature() -> Column:
    """Return a predicate matching rows with a non-null temperature in the plausible range."""
    return F.col("temperature").between(
        TEMPERATURE_RANGE_CHECK.lowest, TEMPERATURE_RANGE_CHECK.highest
    )


def aggregate_weather_hours(weather: DataFrame) -> DataFrame:
    """Compute the maximum temperature, rain and snow per observed hour."""
    observations = weather.filter(F.col("dt").isNotNull())
    return observations.groupBy(hour_start("data_date").alias("data_hour")).agg(
        *(F.max(name).alias(name) for name in ("temperature", "rain_1h", "snow_1h"))
    )


def aggregate_plausible_weather_hours(weather: DataFrame) -> DataFrame:
    """Apply ``aggregate_weather_hours`` to rows with a plausible temperature and flag wet hours."""
    weather_hours = aggregate_weather_hours(weather.filter(has_plausible_temperature()))
    return weather_hours.withColumn(
        "wet", (F.col("rain_1h") > 0) | (F.col("snow_1h") > 0)
    )


def _listed(station_info: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    valid_listings = station_info.filter(F.col("station_id").isNotNull())
    return valid_listings.select("station_id", "snapshot_date", "info_id", *columns)


def get_current_listings(station_info: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the last loaded row of each station's latest snapshot."""
    return get_top_row_per_group(
        _listed(station_info, columns), ["station_id"], ["snapshot_date", "info_id"]
    )


def get_daily_listings(station_info: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the last loaded row per station and snapshot date."""
    return get_top_row_per_group(
        _listed(station_info, columns), ["station_id", "snapshot_date"], ["info_id"]
    )
