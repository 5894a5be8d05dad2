"""Data quality and health queries over the loaded data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics import health, identifiers, listings, sketches
from spokehouse.expectations import (
    DECLARED_CHECKS,
    HOURLY_UNIQUE_KEY_CHECK,
    get_declared_checks,
)
from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.functions.clock import landing_hour
from spokehouse.operators import checks, gold, snapshots
from spokehouse.operators.checks import AcceptedRange, NotNull, Unique
from spokehouse.queries import inputs
from spokehouse.sources.scratch import materialize


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every declared check on the bronze, silver and gold tables and return the results."""
    readings_df, weather_df = inputs.history(spark, data_dir)
    hourly_df = materialize(
        gold.build_station_weather_hourly(readings_df, weather_df), "hourly"
    )
    tables = {
        "bronze_station_status": inputs.table(spark, data_dir, "station_status"),
        "bronze_weather": inputs.table(spark, data_dir, "weather_obs"),
        "silver_station_status": readings_df,
        "silver_weather": weather_df,
        "gold_station_weather_hourly": hourly_df,
        "gold_daily_station_summary": gold.build_daily_summary(hourly_df),
    }
    return checks.quality_report(tables, DECLARED_CHECKS)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station readings with a null in a required column, along with their landing hour."""
    not_null_checks = get_declared_checks("silver_station_status", NotNull)
    return checks.find_row_violations(
        inputs.readings(spark, data_dir), not_null_checks
    ).select(
        F.col("column_names").alias("column_name"),
        landing_hour().alias("landing_hour"),
        "station_id",
        "reported_at",
        "bikes_available",
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate observation times in silver weather, such as those from a repeated load."""
    return Unique("dt").violations(inputs.weather(spark, data_dir))


def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver value outside its declared range."""

    def find_range_violations(
        table_name: str, df: DataFrame, time_column: str
    ) -> DataFrame:
        return checks.find_out_of_range_values(
            df, get_declared_checks(table_name, AcceptedRange)
        ).select(
            F.lit(table_name).alias("table_name"),
            F.col("column_names").alias("column_name"),
            "station_id",
            F.col(time_column).alias("event_time"),
            "bad_value",
        )

    weather_df = inputs.weather(spark, data_dir).withColumn(
        "station_id", F.lit(None).cast("string")
    )
    violations_df = find_range_violations(
        "silver_station_status", inputs.readings(spark, data_dir), "reported_at"
    )
    return violations_df.unionByName(
        find_range_violations("silver_weather", weather_df, "data_date")
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hours duplicated in hourly gold by multiple weather readings in the hour."""
    readings_df, weather_df = inputs.history(spark, data_dir)
    return HOURLY_UNIQUE_KEY_CHECK.violations(
        gold.build_station_weather_hourly(readings_df, weather_df)
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours with missing stations or missing or duplicate weather, to guide backfills."""
    return health.compute_completeness(*inputs.history(spark, data_dir))


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which a dynamic feed was not polled; these gaps cannot be backfilled."""
    polls_df = inputs.table(spark, data_dir, "feed_polls")
    return health.find_poll_gaps(snapshots.filter_by_feed(polls_df, *DYNAMIC_FEEDS))


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the staleness of each station's reports per landing day."""
    return health.compute_freshness(inputs.readings(spark, data_dir))


def station_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each count column per landing day to detect broken loads."""
    return health.profile_columns(inputs.table(spark, data_dir, "station_status"))


def station_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one row per station report, flagging conflicting counts across its polls."""
    return health.summarize_distinct_reports(inputs.readings(spark, data_dir))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hours restated by late reports after their day closed, with the deltas."""
    return health.find_restatements(inputs.readings(spark, data_dir))


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported bikes and docks with the capacity listed at the time."""
    station_info_df = inputs.table(spark, data_dir, "station_info")
    return listings.compute_capacity_mismatch(
        inputs.readings(spark, data_dir), station_info_df
    )


def station_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every station ID in use as matched, never polled, malformed or unknown."""
    table_names = ("station_status", "system_alerts", "station_info")
    return identifiers.compute_id_coverage(
        *(inputs.table(spark, data_dir, name) for name in table_names)
    )


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the bike count and the reporting delay."""
    return sketches.estimate_quantiles(inputs.readings(spark, data_dir))


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct reports and stations polled per day and per trailing week."""
    return sketches.estimate_distinct_counts(inputs.readings(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter stations that dominate each day's feed volume."""
    return sketches.find_heavy_hitter_stations(inputs.readings(spark, data_dir))
