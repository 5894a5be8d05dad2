"""Analytical queries on bike-share system usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import (
    alerts,
    availability,
    listings,
    movements,
    neighbourhoods,
    weather,
)
from spokehouse.operators import gold
from spokehouse.queries import inputs


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station's hourly mean for up to six missing hours."""
    return availability.fill_hourly_gaps(inputs.readings(spark, data_dir))


def time_weighted_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily availability, weighting each count by its duration."""
    return availability.compute_time_weighted_availability(
        inputs.readings(spark, data_dir)
    )


def weekly_availability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's typical availability by local hour of the week."""
    return availability.compute_weekly_profile(inputs.readings(spark, data_dir))


def rolling_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour availability and a one-week lag for each station-hour."""
    return availability.compute_rolling_availability(inputs.readings(spark, data_dir))


def top_empty_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations per day by number of hours in which they were empty."""
    return availability.rank_most_empty_stations(inputs.readings(spark, data_dir))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect station-hours whose bike count is an outlier for that time of day."""
    return availability.detect_anomalies(inputs.readings(spark, data_dir))


def system_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute system-wide hourly totals of bikes, docks and renting stations, joined to weather."""
    return availability.compute_system_totals(*inputs.history(spark, data_dir))


def station_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours in service and the share of disabled bikes per station and day."""
    return availability.compute_service_levels(inputs.readings(spark, data_dir))


def vehicle_type_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily availability by station and vehicle type."""
    return availability.aggregate_by_vehicle_type(
        inputs.table(spark, data_dir, "station_status")
    )


def region_occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up station occupancy by region and day, with subtotals."""
    station_info_df = inputs.table(spark, data_dir, "station_info")
    return listings.compute_region_occupancy(
        inputs.readings(spark, data_dir), station_info_df
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a station had no available bikes or no available docks."""
    return movements.stockout_episodes(inputs.readings(spark, data_dir))


def lost_rentals_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rentals lost to stockouts per station and day."""
    return movements.estimate_lost_rentals(inputs.readings(spark, data_dir))


def station_flows_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate departures and arrivals per station and hour."""
    return movements.hourly_flows(inputs.readings(spark, data_dir))


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden, sustained changes in bike count that indicate rebalancing by truck."""
    return movements.detect_rebalancing_events(inputs.readings(spark, data_dir))


def reports_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station report to the latest weather observation as of the report time."""
    return weather.with_latest_weather(*inputs.history(spark, data_dir))


def weather_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare availability across weather conditions and temperature bands."""
    return weather.compute_weather_impact(
        gold.build_station_weather_hourly(*inputs.history(spark, data_dir))
    )


def station_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each station's hourly availability with temperature and rain."""
    return weather.compute_weather_correlations(*inputs.history(spark, data_dir))


def alert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the periods in which each alert was active."""
    return alerts.compute_alert_active_periods(
        inputs.table(spark, data_dir, "system_alerts")
    )


def alert_station_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the stations listed in an alert stopped renting while it was active."""
    alerts_df = inputs.table(spark, data_dir, "system_alerts")
    return alerts.compute_station_impact(alerts_df, inputs.readings(spark, data_dir))


def station_walk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations connected by short walks, so their docks can be planned as one pool."""
    return neighbourhoods.find_walkable_clusters(
        inputs.table(spark, data_dir, "station_info")
    )


def nearest_stocked_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest station with bikes within 1 km for each hour in which a station was empty."""
    station_info_df = inputs.table(spark, data_dir, "station_info")
    return neighbourhoods.find_nearest_stocked_stations(
        inputs.readings(spark, data_dir), station_info_df
    )


def rebalancing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match empty stations to nearby well-stocked stations for each hour, closest pairs first."""
    station_info_df = inputs.table(spark, data_dir, "station_info")
    return neighbourhoods.match_rebalancing_pairs(
        inputs.readings(spark, data_dir), station_info_df
    )
