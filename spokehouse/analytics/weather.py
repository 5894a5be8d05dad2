"""Analyses of the relationship between bike availability and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics import grains
from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    periods_since_epoch,
    seconds_between,
    add_seconds,
)
from spokehouse.operators.gold import MEASURES


def with_latest_weather(
    readings: DataFrame, weather: DataFrame, max_age_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """As-of join each report to the latest weather observation at most ``max_age_seconds`` old.

    Each observation is exploded into the hour buckets it can cover, with a validity interval that
    ends when it expires or is superseded. The hour bucket is the equi-join key, so a report is
    compared with only the few observations in its bucket and matches at most one.
    """
    observations = (
        weather.filter(F.col("dt").isNotNull())
        .groupBy(F.col("data_date").alias("weather_at"))
        .agg(
            F.max("temperature").alias("temperature"), F.max("rain_1h").alias("rain_1h")
        )
    )
    hour_buckets = F.sequence(
        periods_since_epoch("weather_at", SECONDS_PER_HOUR),
        periods_since_epoch(
            add_seconds("weather_at", max_age_seconds), SECONDS_PER_HOUR
        ),
    )
    next_weather_at = F.lead("weather_at").over(
        Window.partitionBy("served_hour").orderBy("weather_at")
    )
    validity_intervals = observations.withColumn(
        "served_hour", F.explode(hour_buckets)
    ).withColumn(
        "valid_until",
        F.least(next_weather_at, add_seconds("weather_at", max_age_seconds + 1)),
    )
    reported_at = F.col("reported_at")
    join_condition = (
        (periods_since_epoch(reported_at, SECONDS_PER_HOUR) == F.col("served_hour"))
        & (F.col("weather_at") <= reported_at)
        & (reported_at < F.col("valid_until"))
    )
    return (
        grains.deduplicate_reports(readings)
        .join(validity_intervals, join_condition, "left")
        .select(
            "station_id",
            "reported_at",
            "bikes",
            "weather_at",
            seconds_between("weather_at", reported_at).alias("weather_age_seconds"),
            "temperature",
            "rain_1h",
        )
    )


def compute_weather_impact(hourly_gold: DataFrame, band_degrees: int = 5) -> DataFrame:
    """Aggregate hourly gold availability by weather condition and temperature band."""
    avg_bikes = F.col("avg_bikes_available")
    temp_band = (F.floor(F.col("temperature") / band_degrees) * band_degrees).cast(
        "int"
    )
    return (
        hourly_gold.filter(F.col("station_id").isNotNull() & avg_bikes.isNotNull())
        .filter(grains.has_plausible_temperature())
        .groupBy("weather_main", temp_band.alias("temp_band"))
        .agg(
            F.count("*").alias("station_hours"),
            F.count_distinct("data_hour").alias("hours"),
            F.count_distinct("station_id").alias("stations"),
            *(F.avg(f"avg_{name}_available").alias(f"avg_{name}") for name in MEASURES),
            F.avg((avg_bikes < 1).cast("int")).alias("nearly_empty_share"),
        )
    )


def _correlation(x_col: str, y_col: str) -> Column:
    # Detect constant columns with min/max, since their computed variance may not be exactly zero.
    both_vary = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    stddev_product = F.stddev_pop(x_col) * F.stddev_pop(y_col)
    return F.when(both_vary, F.try_divide(F.covar_pop(x_col, y_col), stddev_product))


def compute_weather_correlations(
    readings: DataFrame, weather: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Correlate each station's hourly mean bike count with temperature and rain."""
    return (
        grains.aggregate_station_hours(readings)
        .join(grains.aggregate_plausible_weather_hours(weather), "data_hour")
        .groupBy("station_id")
        .agg(
            F.count("*").alias("hours"),
            _correlation("avg_bikes", "temperature").alias("temperature_corr"),
            _correlation("avg_bikes", "rain_1h").alias("rain_corr"),
        )
        .filter(F.col("hours") >= min_hours)
    )
