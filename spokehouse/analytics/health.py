"""Data quality metrics: completeness, freshness, duplicates and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics.grains import filter_valid_readings
from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    HOUR_PARTITION_KEYS,
    hour_start,
    landing_day,
    landing_hour,
    periods_since_epoch,
    seconds_between,
    add_seconds,
    utc_date,
)
from spokehouse.operators.gold import MEASURES
from spokehouse.operators.sequences import build_hourly_spine, with_adjacent_events
from spokehouse.sources.scratch import materialize


def compute_hourly_totals(bronze: DataFrame) -> DataFrame:
    """Count rows, stations, bikes and vehicle entries per bronze hour, for reconciling copies."""
    entry_count = F.coalesce(F.array_size("vehicle_types_available"), F.lit(0))
    return bronze.groupBy(*HOUR_PARTITION_KEYS).agg(
        F.count("*").alias("records"),
        F.count_distinct("station_id").alias("stations"),
        F.sum("num_bikes_available").alias("bikes"),
        F.sum(entry_count).alias("vehicle_entries"),
    )


def summarize_feed_hours(
    bronze: DataFrame, feed: str, id_column: str, *extra_aggs: Column
) -> DataFrame:
    """Compute row counts, distinct ids and ``extra_aggs`` per landing hour of a bronze feed."""
    return bronze.groupBy(
        F.lit(feed).alias("feed"), landing_hour().alias("landing_hour")
    ).agg(
        F.count("*").alias("records"),
        F.count_distinct(id_column).alias("distinct_ids"),
        *extra_aggs,
    )


def summarize_station_files(scan: DataFrame) -> DataFrame:
    """Count rows and data files per landing day and station in a file scan of the readings.

    This shows how well a table is clustered. ``largest_file_rows`` is the total row count of the
    largest file containing the station, and ``day_files`` is the total file count for the day.
    """
    day = utc_date("data_date").alias("landing_day")
    file_name = F.col("_metadata.file_name")
    station_file_stats = scan.groupBy(day, file_name.alias("file"), "station_id").agg(
        F.count("*").alias("records"), F.sum("bikes_available").alias("bikes")
    )
    # File size is bounded, so each window partition is too.
    file_row_count = F.sum("records").over(Window.partitionBy("landing_day", "file"))
    station_stats = (
        station_file_stats.withColumn("in_file", file_row_count)
        .groupBy("landing_day", "station_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("bikes").alias("bikes"),
            F.count("*").alias("files"),
            F.max("in_file").alias("largest_file_rows"),
        )
    )
    daily_file_counts = scan.groupBy(day).agg(
        F.count_distinct(file_name).alias("day_files")
    )
    return station_stats.join(daily_file_counts, "landing_day")


def summarize_weather_loads(bronze: DataFrame) -> DataFrame:
    """Count bronze weather rows and distinct observations per ingest date and landing hour."""
    return bronze.groupBy("ingest_date", landing_hour().alias("landing_hour")).agg(
        F.count("*").alias("records"),
        F.count_distinct("dt").alias("readings"),
        F.max("dt").alias("latest_dt"),
    )


def compute_completeness(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Return row counts and a completeness status for every hour of the loaded period."""
    landing_hour_col = landing_hour().alias("data_hour")
    station_counts = readings.groupBy(landing_hour_col).agg(
        F.count("*").alias("station_rows"),
        F.count_distinct("station_id").alias("stations"),
    )
    weather_landed_counts = weather.groupBy(landing_hour_col).agg(
        F.count("*").alias("weather_landed")
    )
    weather_observed_counts = weather.groupBy(
        hour_start("data_date").alias("data_hour")
    ).agg(F.count("*").alias("weather_observed"))
    landing_counts = materialize(
        station_counts.join(weather_landed_counts, "data_hour", "full"), "landings"
    )
    status = (
        F.when(F.col("station_rows") == 0, "no_stations")
        .when(F.col("weather_observed") == 0, "no_weather")
        .when(F.col("weather_observed") > 1, "several_readings")
        .otherwise("ok")
    )
    return (
        build_hourly_spine(landing_counts, "data_hour")
        .join(landing_counts, "data_hour", "left")
        .join(weather_observed_counts, "data_hour", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def find_poll_gaps(polls: DataFrame, interval: int = 60) -> DataFrame:
    """Find gaps in feeds that should be polled every ``interval`` seconds.

    Gaps are only detected between two polls, so an outage that is still ongoing is not reported.
    """
    slot = F.timestamp_seconds(periods_since_epoch("fetched_at", interval) * interval)
    polled_slots = polls.select("feed", slot.alias("due")).distinct()
    missed_polls = F.floor(seconds_between("due", "next_due") / interval) - 1
    return (
        with_adjacent_events(polled_slots, ["feed"], "due")
        .filter(missed_polls > 0)
        .select(
            "feed",
            add_seconds("due", interval).alias("first_missed"),
            F.col("next_due").alias("resumed_at"),
            missed_polls.alias("missed_polls"),
        )
    )


def compute_freshness(
    readings: DataFrame, tolerance: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Measure ingestion lag per station and landing day to detect stale stations and clock skew."""
    lag = F.col("lag")
    readings_with_lag = readings.filter(F.col("station_id").isNotNull()).withColumn(
        "lag", seconds_between("reported_at", landing_hour())
    )
    return readings_with_lag.groupBy(
        "station_id", landing_day().alias("landing_day")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(lag.isNull()).alias("undated_polls"),
        F.count_if(lag > tolerance).alias("stale_polls"),
        F.count_if(lag <= -tolerance).alias("future_polls"),
        F.max(lag).alias("max_lag_seconds"),
        F.max("reported_at").alias("latest_report"),
        (F.min(lag) > tolerance).eqNullSafe(True).alias("silent"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile every ``num_*`` column per landing day, using a single histogram of their values."""
    count_columns = [name for name in bronze.columns if name.startswith("num_")]
    value, frequency = F.col("value"), F.col("rows")
    histogram = (
        bronze.select(landing_day().alias("landing_day"), *count_columns)
        .unpivot("landing_day", count_columns, "column_name", "value")
        .groupBy("landing_day", "column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    non_null_count = F.sum(F.when(value.isNotNull(), frequency).otherwise(0))
    return histogram.groupBy("landing_day", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        (F.sum(frequency) - non_null_count).alias("null_count"),
        F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(F.sum(value.cast("double") * frequency), non_null_count).alias(
            "mean_value"
        ),
    )


def summarize_distinct_reports(readings: DataFrame) -> DataFrame:
    """Return one row per report, with its poll count and a flag for conflicting values."""
    count_columns = [f"{measure}_available" for measure in MEASURES]
    bikes_differ, ebikes_differ, docks_differ = (
        F.min(name) < F.max(name) for name in count_columns
    )
    return (
        filter_valid_readings(readings)
        .withColumn("landing_hour", landing_hour())
        .groupBy("station_id", "reported_at")
        .agg(
            F.count("*").alias("polls"),
            F.min("landing_hour").alias("first_landing_hour"),
            F.max("landing_hour").alias("last_landing_hour"),
            *(F.max(name).alias(name) for name in count_columns),
            (bikes_differ | ebikes_differ | docks_differ)
            .eqNullSafe(True)
            .alias("conflicting"),
        )
    )


def find_restatements(readings: DataFrame) -> DataFrame:
    """Find station-hours restated by late-arriving reports that landed after the day had ended."""
    is_late = F.col("landing_day") > utc_date("reported_at")
    bikes = F.col("bikes_available")
    return (
        filter_valid_readings(readings)
        .withColumn("landing_day", landing_day())
        .groupBy(hour_start("reported_at").alias("data_hour"), "station_id")
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            F.avg(F.when(~is_late, bikes)).alias("avg_bikes_before"),
            F.avg(bikes).alias("avg_bikes_after"),
            F.max("landing_day").alias("last_landing_day"),
        )
        .filter(F.col("late_rows") > 0)
        .withColumn("days_late", F.datediff("last_landing_day", utc_date("data_hour")))
    )
