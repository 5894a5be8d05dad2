"""Bike flows, lost rentals, rebalancing and stockouts, derived from consecutive station reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics.grains import filter_valid_readings, deduplicate_reports
from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    hour_of_day,
    hour_start,
    seconds_between,
    utc_date,
)
from spokehouse.operators.sequences import runs, with_adjacent_events


def _steps(readings: DataFrame, max_seconds: int) -> DataFrame:
    adjacent_reports = with_adjacent_events(
        deduplicate_reports(readings), ["station_id"], "reported_at"
    )
    within_max_gap = (
        seconds_between("previous_reported_at", "reported_at") <= max_seconds
    )
    return adjacent_reports.filter(within_max_gap).withColumn(
        "change", F.col("bikes") - F.col("previous_bikes")
    )


def hourly_flows(
    readings: DataFrame, max_step: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Estimate arrivals and departures per station and hour from changes in the bike count.

    Changes between reports more than ``max_step`` seconds apart are unreliable and are excluded.
    """
    change = F.col("change")
    return (
        _steps(readings, max_step)
        .groupBy("station_id", hour_start("reported_at").alias("data_hour"))
        .agg(
            F.count("*").alias("steps"),
            F.sum(F.greatest(change, F.lit(0))).alias("arrivals"),
            F.sum(F.greatest(-change, F.lit(0))).alias("departures"),
            F.sum(change).alias("net_change"),
        )
    )


def estimate_lost_rentals(
    readings: DataFrame, max_step: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Estimate the rentals lost to stockouts per station and day.

    Each interval between reports that starts with no bikes is multiplied by the departure rate for
    that station and hour of day, measured over all intervals that start with bikes. If no rate is
    available, its duration counts towards ``unrated_seconds``.
    """
    seconds = seconds_between("previous_reported_at", "reported_at")
    was_stocked = F.col("previous_bikes") > 0
    station_hours = (
        _steps(readings, max_step)
        .groupBy("station_id", hour_start("reported_at").alias("data_hour"))
        .agg(
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("departures"),
            F.sum(F.when(was_stocked, seconds)).alias("stocked"),
            F.sum(F.when(was_stocked, 0).otherwise(seconds)).alias("empty"),
        )
    )
    # A station has at most 24 rows per day here, and the window and groupBy share a single shuffle.
    hour_of_day_window = Window.partitionBy("station_id", hour_of_day("data_hour"))
    departure_rate = F.sum("departures").over(hour_of_day_window) / F.sum(
        "stocked"
    ).over(hour_of_day_window)
    hours_with_rate = station_hours.repartition("station_id").withColumn(
        "rate", departure_rate
    )
    empty_seconds = F.col("empty")
    return hours_with_rate.groupBy(
        "station_id", utc_date("data_hour").alias("data_date")
    ).agg(
        F.sum("departures").alias("departures"),
        F.sum(empty_seconds).alias("empty_seconds"),
        F.sum(F.when(F.isnull("rate"), empty_seconds).otherwise(0)).alias(
            "unrated_seconds"
        ),
        F.sum(empty_seconds * F.coalesce("rate", F.lit(0.0))).alias("lost_rentals"),
    )


def detect_rebalancing_events(
    readings: DataFrame, min_bikes: int = 10, max_step: int = 1800
) -> DataFrame:
    """Detect truck rebalancing as changes of at least ``min_bikes`` that persist at the next report."""
    change = F.col("change")
    sustained_change = F.col("next_bikes") - F.col("previous_bikes")
    direction = F.when(
        (change >= min_bikes) & (sustained_change >= min_bikes), "delivery"
    ).when((change <= -min_bikes) & (sustained_change <= -min_bikes), "pickup")
    return (
        _steps(readings, max_step)
        .select(
            "station_id",
            "reported_at",
            F.col("previous_reported_at").alias("previous_at"),
            F.col("previous_bikes").alias("bikes_before"),
            F.col("bikes").alias("bikes_after"),
            direction.alias("direction"),
        )
        .filter(F.col("direction").isNotNull())
    )


def stockout_episodes(readings: DataFrame) -> DataFrame:
    """Return every period in which a station was ``empty`` (no bikes) or ``full`` (no free docks)."""
    counts = (
        filter_valid_readings(readings)
        .groupBy("station_id", "reported_at")
        .agg(
            F.max("bikes_available").alias("empty"),
            F.max("docks_available").alias("full"),
        )
        .unpivot(["station_id", "reported_at"], ["empty", "full"], "kind", "left")
    )
    states = counts.filter(F.col("left") >= 0).select(
        "station_id", "kind", "reported_at", (F.col("left") == 0).alias("out")
    )
    episodes = runs(states, ["station_id", "kind"], "reported_at", "out").filter("out")
    return episodes.select(
        "station_id",
        "kind",
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.col("events").alias("reports"),
    )
