"""Bike availability analytics: hourly and daily metrics, weekly profiles and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics.grains import (
    filter_valid_readings,
    deduplicate_reports,
    aggregate_station_hours,
    aggregate_weather_hours,
)
from spokehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    hour_of_day,
    hour_start,
    periods_since_epoch,
    add_seconds,
    utc_date,
)
from spokehouse.operators import gold
from spokehouse.operators.sequences import with_adjacent_events

HOURS_PER_WEEK = 7 * 24


def fill_hourly_gaps(readings: DataFrame, max_hours: int = 6) -> DataFrame:
    """Forward-fill each station-hour into up to ``max_hours`` subsequent missing hours."""
    epoch_hour = periods_since_epoch("data_hour", SECONDS_PER_HOUR)
    gap_hours = (
        F.lead(epoch_hour).over(Window.partitionBy("station_id").orderBy("data_hour"))
        - epoch_hour
        - 1
    )
    station_hours = aggregate_station_hours(readings).withColumn(
        "carried", F.least(gap_hours, F.lit(max_hours))
    )
    hour_offsets = F.sequence(F.lit(0), F.col("carried").cast("int"))
    return station_hours.withColumn("hours_stale", F.explode(hour_offsets)).select(
        "station_id",
        add_seconds("data_hour", F.col("hours_stale") * SECONDS_PER_HOUR).alias(
            "data_hour"
        ),
        "avg_bikes",
        "hours_stale",
    )


def compute_time_weighted_availability(
    readings: DataFrame, max_hold: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Compute daily availability, weighting each count by duration rather than poll frequency.

    A count is valid until the next report, for at most ``max_hold`` seconds.
    """
    start = F.col("start")
    end = F.col("end")
    day = F.col("day")
    reported_seconds = F.unix_seconds("reported_at")
    intervals = with_adjacent_events(
        deduplicate_reports(readings), ["station_id"], "reported_at"
    ).select(
        "station_id",
        "bikes",
        reported_seconds.alias("start"),
        F.least(F.unix_seconds("next_reported_at"), reported_seconds + max_hold).alias(
            "end"
        ),
    )
    daily_intervals = intervals.withColumn(
        "day",
        F.explode(
            F.sequence(
                F.floor(start / SECONDS_PER_DAY), F.floor((end - 1) / SECONDS_PER_DAY)
            )
        ),
    )
    seconds = F.least(end, (day + 1) * SECONDS_PER_DAY) - F.greatest(
        start, day * SECONDS_PER_DAY
    )
    return daily_intervals.groupBy(
        "station_id", F.date_from_unix_date(day.cast("int")).alias("data_date")
    ).agg(
        F.sum(seconds).alias("covered_seconds"),
        F.sum(F.when(F.col("bikes") == 0, seconds).otherwise(0)).alias("empty_seconds"),
        (F.sum(F.col("bikes").cast("double") * seconds) / F.sum(seconds)).alias(
            "avg_bikes"
        ),
    )


def compute_weekly_profile(
    readings: DataFrame, utc_offset_hours: int = -5
) -> DataFrame:
    """Compute each station's typical availability per local weekday (1 is Monday) and hour."""
    local_time = add_seconds("data_hour", utc_offset_hours * SECONDS_PER_HOUR)
    return (
        aggregate_station_hours(readings)
        .groupBy(
            "station_id",
            (F.weekday(utc_date(local_time)) + 1).alias("weekday"),
            hour_of_day(local_time).alias("local_hour"),
        )
        .agg(
            F.count("*").alias("hours"),
            F.avg("avg_bikes").alias("avg_bikes"),
            F.median("avg_bikes").alias("median_bikes"),
            F.avg((F.col("low") == 0).cast("int")).alias("empty_share"),
        )
    )


def compute_rolling_availability(readings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour statistics and the value one week earlier for each station-hour."""
    station_window = Window.partitionBy("station_id").orderBy("hour_number")
    window_24h = station_window.rangeBetween(-23, 0)
    week_ago_window = station_window.rangeBetween(-HOURS_PER_WEEK, -HOURS_PER_WEEK)
    station_hours = aggregate_station_hours(readings).withColumn(
        "hour_number", periods_since_epoch("data_hour", SECONDS_PER_HOUR)
    )
    return station_hours.select(
        "station_id",
        "data_hour",
        "avg_bikes",
        F.count("*").over(window_24h).alias("hours_24h"),
        F.avg("avg_bikes").over(window_24h).alias("avg_24h"),
        F.min("avg_bikes").over(window_24h).alias("min_24h"),
        F.max("avg_bikes").over(window_24h).alias("max_24h"),
        F.max("avg_bikes").over(week_ago_window).alias("week_ago_bikes"),
    )


def rank_most_empty_stations(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` stations per day by number of hours in which they ran out of bikes.

    Spark applies the rank limit within each task before shuffling by day.
    """
    station_days = (
        aggregate_station_hours(readings)
        .groupBy(utc_date("data_hour").alias("data_date"), "station_id")
        .agg(
            F.count_if(F.col("low") == 0).alias("empty_hours"),
            F.count("*").alias("observed_hours"),
        )
    )
    rank_window = Window.partitionBy("data_date").orderBy(
        F.desc("empty_hours"), "observed_hours", "station_id"
    )
    return (
        station_days.filter(F.col("empty_hours") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("data_date", "place", "station_id", "empty_hours", "observed_hours")
    )


def detect_anomalies(
    readings: DataFrame, min_samples: int = 7, threshold: float = 5
) -> DataFrame:
    """Return station-hours whose peak bike count is an outlier for that station and hour of day.

    The score is the deviation from the median in units of median absolute deviation (MAD), which
    is robust to outliers. The MAD is floored at one bike when scoring.
    """
    baseline_window = Window.partitionBy("station_id", "hour_of_day")
    deviation = F.col("peak_bikes") - F.col("median_bikes")
    return (
        aggregate_station_hours(readings)
        .withColumns(
            {"peak_bikes": F.col("high"), "hour_of_day": hour_of_day("data_hour")}
        )
        .withColumns(
            {
                "peers": F.count("*").over(baseline_window),
                "median_bikes": F.percentile("peak_bikes", 0.5).over(baseline_window),
            }
        )
        .withColumn(
            "mad_bikes", F.percentile(F.abs(deviation), 0.5).over(baseline_window)
        )
        .withColumn("score", deviation / F.greatest("mad_bikes", F.lit(1.0)))
        .filter((F.col("peers") >= min_samples) & (F.abs("score") > threshold))
        .select(
            "station_id",
            "data_hour",
            "peak_bikes",
            "median_bikes",
            "mad_bikes",
            "score",
        )
    )


def compute_system_totals(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute hourly system-wide totals. Weather is aggregated first to avoid join fan-out."""
    availability = gold.compute_hourly_availability(
        gold.aggregate_hourly_totals(filter_valid_readings(readings))
    )
    totals = availability.groupBy("data_hour").agg(
        F.count("*").alias("stations"),
        F.count_if("is_renting").alias("renting_stations"),
        *(
            F.sum(f"avg_{name}_available").alias(f"total_{name}")
            for name in gold.MEASURES
        ),
    )
    return totals.join(
        aggregate_weather_hours(weather).drop("snow_1h"), "data_hour", "left"
    )


def compute_service_levels(readings: DataFrame) -> DataFrame:
    """Compute in-service hours and the share of disabled bikes per station and day."""
    services = ("installed", "renting", "returning")
    is_full_service = (
        F.col("is_installed") & F.col("is_renting") & F.col("is_returning")
    )
    disabled = F.col("bikes_disabled")
    available = F.col("bikes_available")
    has_valid_counts = (disabled >= 0) & (available >= 0)
    station_hours = (
        filter_valid_readings(readings)
        .groupBy("station_id", hour_start("reported_at").alias("data_hour"))
        .agg(
            *(F.bool_or(f"is_{service}").alias(service) for service in services),
            F.bool_and(is_full_service.eqNullSafe(True)).alias("full_service"),
            F.sum(F.when(has_valid_counts, disabled.cast("double"))).alias("disabled"),
            F.sum(F.when(has_valid_counts, disabled.cast("double") + available)).alias(
                "bikes"
            ),
        )
    )
    return station_hours.groupBy(
        "station_id", utc_date("data_hour").alias("data_date")
    ).agg(
        F.count("*").alias("observed_hours"),
        *(
            F.count_if(name).alias(f"{name}_hours")
            for name in (*services, "full_service")
        ),
        F.try_divide(F.sum("disabled"), F.sum("bikes")).alias("disabled_share"),
    )


def aggregate_by_vehicle_type(bronze: DataFrame) -> DataFrame:
    """Aggregate daily availability per vehicle type. The source array exists only in bronze."""
    count = F.col("count")
    entries = bronze.select(
        "station_id",
        utc_date(F.timestamp_seconds("last_reported")).alias("data_date"),
        F.inline("vehicle_types_available"),
    ).dropna()
    type_stats = entries.groupBy("station_id", "data_date", "vehicle_type_id").agg(
        F.count("*").alias("entries"),
        F.count_if(count == 0).alias("zero_entries"),
        F.avg(count).alias("avg_count"),
        F.max(count).alias("max_count"),
        F.sum(count.cast("double")).alias("vehicles"),
    )
    total_vehicles = F.sum("vehicles").over(
        Window.partitionBy("station_id", "data_date")
    )
    return type_stats.withColumn(
        "type_share", F.try_divide("vehicles", total_vehicles)
    ).drop("vehicles")
