"""Gold layer: hourly and daily station availability, joined with weather.

Readings are bucketed by event time (the reported hour), however late they arrive. Every poll is
counted, so averages are weighted by poll count. Readings are aggregated before the weather join,
so map-side aggregation reduces a hot station to one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import day_start, hour_start
from spokehouse.operators.ranking import get_top_row_per_group
from spokehouse.schemas import GOLD_HOURLY, HOURLY_WEATHER, STATION_FLAGS
from spokehouse.session import is_large
from spokehouse.sources.packing import pre_aggregate

MEASURES = ("bikes", "ebikes", "docks")
HOURLY_KEYS = ("data_hour", "station_id")


def _flag_aggregates() -> list[Column]:
    return [F.bool_or(name).alias(name) for name in STATION_FLAGS.names]


def aggregate_hourly_totals(
    readings: DataFrame, *extra_keys: Column | str, by_station: bool = False
) -> DataFrame:
    """Aggregate sums, counts and flags per station and reported hour, including null keys.

    ``by_station`` partitions large batch inputs by station. By default Spark spreads a station's
    hours across partitions, so compression and later per-station aggregation become less effective
    as the partition count grows.
    """
    keys = hour_start("reported_at").alias("data_hour"), "station_id", *extra_keys
    if by_station and not readings.isStreaming and is_large(readings):
        return _aggregate_totals_by_station(readings, keys)
    agg_exprs = []
    for measure in MEASURES:
        value = F.col(f"{measure}_available")
        agg_exprs.append(F.sum(value.cast("double")).alias(f"{measure}_sum"))
        agg_exprs.append(F.count(value).alias(f"{measure}_count"))
    return readings.groupBy(*keys).agg(
        *agg_exprs, *_flag_aggregates(), F.count("*").alias("readings")
    )


def _aggregate_totals_by_station(
    readings: DataFrame, keys: tuple[Column | str, ...]
) -> DataFrame:
    measure_exprs = {"readings": F.lit(1).cast("long")}
    for measure in MEASURES:
        value = F.col(f"{measure}_available")
        measure_exprs[f"{measure}_sum"] = value.cast("double")
        measure_exprs[f"{measure}_count"] = value.isNotNull().cast("long")
    row_totals = readings.select(
        *keys,
        *STATION_FLAGS.names,
        *(expr.alias(name) for name, expr in measure_exprs.items()),
    )
    agg_functions = dict.fromkeys(measure_exprs, "sum") | dict.fromkeys(
        STATION_FLAGS.names, "max"
    )
    # Pre-aggregate so a hot station shuffles a few rows per hour instead of all its readings.
    partial_totals = pre_aggregate(row_totals, agg_functions).repartition("station_id")
    return add_up(partial_totals, *row_totals.columns[len(HOURLY_KEYS) : len(keys)])


def add_up(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial totals for the same station and hour, such as those from different loads."""
    sum_columns = [
        f"{measure}_{suffix}" for measure in MEASURES for suffix in ("sum", "count")
    ]
    return totals.groupBy(*HOURLY_KEYS, *extra_keys).agg(
        *(F.sum(name).alias(name) for name in sum_columns),
        *_flag_aggregates(),
        F.sum("readings").alias("readings"),
    )


def compute_hourly_availability(totals: DataFrame) -> DataFrame:
    """Compute averages from hourly totals. An average is null if the hour has no values for it."""
    avg_exprs = [
        F.try_divide(f"{measure}_sum", f"{measure}_count").alias(
            f"avg_{measure}_available"
        )
        for measure in MEASURES
    ]
    return totals.select(
        "data_hour", "station_id", *avg_exprs, *STATION_FLAGS.names, "readings"
    )


def join_weather(availability: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each station-hour to every weather reading in that hour.

    No join hint is set. Spark broadcasts the weather table while its measured size allows, and
    otherwise uses a shuffle join and splits skewed partitions.
    """
    hourly_weather = weather.select(
        hour_start("data_date").alias("data_hour"), *HOURLY_WEATHER.names
    )
    return availability.join(hourly_weather, "data_hour", "left").select(
        *GOLD_HOURLY.names
    )


def build_station_weather_hourly(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the hourly gold rows from the silver station and weather tables."""
    return join_weather(
        compute_hourly_availability(aggregate_hourly_totals(readings, by_station=True)),
        weather,
    )


def get_latest_weather_per_hour(weather: DataFrame) -> DataFrame:
    """Return the latest observation per hour from silver weather rows with an ``ingest_date``.

    Joining to this result instead of all readings keeps (station, hour) unique. Duplicate
    observations are resolved by latest ``ingest_date``, with the weather values as a tiebreaker.
    """
    order_by = ["data_date", "ingest_date", *HOURLY_WEATHER.names]
    observations = weather.filter(F.col("dt").isNotNull())
    candidates = observations.select(
        hour_start("data_date").alias("data_hour"), *order_by
    )
    return get_top_row_per_group(candidates, ["data_hour"], order_by)


def build_daily_summary(hourly_df: DataFrame) -> DataFrame:
    """Aggregate per station and day, weighting hourly rows equally. Snow does not count as rain."""
    avg_bikes = F.col("avg_bikes_available")
    daily_df = hourly_df.groupBy(
        day_start("data_hour").alias("data_date"), "station_id"
    ).agg(
        F.avg(avg_bikes).alias("daily_avg_bikes_available"),
        F.min(avg_bikes).alias("daily_min_bikes_available"),
        F.max(avg_bikes).alias("daily_max_bikes_available"),
        F.avg("avg_ebikes_available").alias("daily_avg_ebikes_available"),
        F.avg("temperature").alias("daily_avg_temperature"),
        F.max("rain_1h").alias("daily_max_rain_1h"),
    )
    return daily_df.withColumn(
        "was_raining", (F.col("daily_max_rain_1h") > 0).eqNullSafe(True)
    )
