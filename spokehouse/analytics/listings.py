"""Analytics on daily station snapshots: change history, capacity checks and occupancy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.analytics.grains import (
    get_current_listings,
    get_daily_listings,
    aggregate_station_hours,
)
from spokehouse.functions.clock import landing_day, utc_date
from spokehouse.operators.sequences import as_of_join
from spokehouse.schemas import STATION_DETAILS


def history(station_info: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station details. Each version is valid until the next starts."""
    snapshot_window = Window.partitionBy("station_id").orderBy("snapshot_date")
    details = F.struct(*STATION_DETAILS.names)
    has_changed = ~details.eqNullSafe(F.lag(details).over(snapshot_window))
    versions = (
        get_daily_listings(station_info, *STATION_DETAILS.names)
        .withColumn("changed", has_changed.cast("int"))
        .withColumn("version", F.sum("changed").over(snapshot_window).cast("int"))
        .groupBy("station_id", "version", *STATION_DETAILS.names)
        .agg(
            F.min("snapshot_date").alias("valid_from"), F.count("*").alias("snapshots")
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("station_id").orderBy("version")
    )
    return versions.select(
        "station_id",
        "version",
        *STATION_DETAILS.names,
        "valid_from",
        valid_to.alias("valid_to"),
        "snapshots",
    )


def compute_capacity_mismatch(
    readings: DataFrame, station_info: DataFrame
) -> DataFrame:
    """Compare the total of reported bikes and docks with capacity, per station and landing day.

    Uses the capacity listed as of the landing day. Polls are pre-aggregated by their total, so
    the as-of join handles only a few rows per station and day.
    """
    total = F.col("total")
    capacity = F.col("capacity")
    row_count = F.col("rows")
    count_columns = (
        "bikes_available",
        "bikes_disabled",
        "docks_available",
        "docks_disabled",
    )
    totals = (
        readings.filter(F.col("station_id").isNotNull())
        .withColumns(
            {"landing_day": landing_day(), "total": sum(map(F.col, count_columns))}
        )
        .groupBy("station_id", "landing_day", "total")
        .agg(F.count("*").alias("rows"))
    )
    listings = get_daily_listings(station_info, "capacity")
    capacities = listings.select(
        "station_id", F.col("snapshot_date").alias("landing_day"), capacity
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        as_of_join(totals, capacities, ["station_id"], "landing_day")
        .groupBy("station_id", "landing_day", "capacity")
        .agg(
            count_rows_where(total.isNotNull()).alias("checked_rows"),
            F.when(capacity.isNotNull(), count_rows_where(total > capacity)).alias(
                "over_rows"
            ),
            F.when(capacity.isNotNull(), count_rows_where(total < capacity)).alias(
                "under_rows"
            ),
            F.max(F.abs(total - capacity)).alias("max_gap"),
        )
    )


def compute_region_occupancy(readings: DataFrame, station_info: DataFrame) -> DataFrame:
    """Compute station occupancy per region and day, with subtotals for each and a grand total."""
    capacities = get_current_listings(station_info, "region_id", "capacity").filter(
        F.col("capacity") > 0
    )
    station_days = (
        aggregate_station_hours(readings)
        .groupBy("station_id", utc_date("data_hour").alias("data_date"))
        .agg(F.count("*").alias("hours"), F.sum("avg_bikes").alias("bikes"))
    )
    grouping_levels = F.lit(["region_day", "region", "day", "all"])
    occupancy_cube = (
        station_days.join(capacities, "station_id")
        .withColumn("docks", F.col("capacity").cast("double") * F.col("hours"))
        .cube("region_id", "data_date")
        .agg(
            F.get(grouping_levels, F.grouping_id().cast("int")).alias("level"),
            F.count_distinct("station_id").alias("stations"),
            F.sum("hours").alias("station_hours"),
            (F.sum("bikes") / F.sum("hours")).alias("avg_bikes"),
            (F.sum("bikes") / F.sum("docks")).alias("occupancy"),
        )
    )
    return occupancy_cube.select(
        "level",
        "region_id",
        "data_date",
        "stations",
        "station_hours",
        "avg_bikes",
        "occupancy",
    )
