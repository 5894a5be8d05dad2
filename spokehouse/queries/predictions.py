"""Queries that fit machine learning models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.learning import next_hour, station_types, weather_response
from spokehouse.queries import inputs

HOLDOUT_START = datetime(2026, 2, 23, tzinfo=UTC)


def availability_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Forecast each station's average available bikes one hour ahead, from ``cutoff`` onward."""
    readings_df, weather_df = inputs.history(spark, data_dir)
    return next_hour.forecast_bikes(readings_df, weather_df, cutoff).rows


def stockout_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Predict the hourly probability that a station runs out of bikes, from ``cutoff`` onward."""
    readings_df, weather_df = inputs.history(spark, data_dir)
    return next_hour.stockout_risk(readings_df, weather_df, cutoff).rows


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their daily usage profile."""
    return station_types.cluster_stations(inputs.readings(spark, data_dir))


def weather_activity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-station regression of bike activity on temperature and precipitation."""
    readings_df, weather_df = inputs.history(spark, data_dir)
    return weather_response.fit_per_station(readings_df, weather_df)
