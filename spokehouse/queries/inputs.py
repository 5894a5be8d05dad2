"""Input readers and helpers shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.functions.clock import hour_of_day, periods_since_epoch
from spokehouse.operators import silver
from spokehouse.operators.snapshots import filter_by_feed
from spokehouse.plans.warehouse import Warehouse
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.raw import add_partition_columns


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table by name."""
    return Dataset(spark, data_dir).table(name)


def read_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dynamic feed polls and add their partition columns."""
    return add_partition_columns(table(spark, data_dir, "feed_polls"))


def split_on_time_and_late_polls(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the dynamic feed polls into on-time and late batches.

    Polls from minute 10 onwards in each odd hour are treated as late.
    """
    polls_df = filter_by_feed(table(spark, data_dir, "feed_polls"), *DYNAMIC_FEEDS)
    minute = F.pmod(periods_since_epoch("fetched_at", 60), 60)
    is_late = (hour_of_day("fetched_at") % 2 == 1) & (minute >= 10)
    return polls_df.filter(~is_late), polls_df.filter(is_late)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station history as silver readings. Unused columns are pruned from the scan."""
    return silver.build_station_readings(table(spark, data_dir, "station_status"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather history as silver readings."""
    return silver.build_weather_readings(table(spark, data_dir, "weather_obs"))


def history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the station readings and the weather readings."""
    return readings(spark, data_dir), weather(spark, data_dir)


def create_warehouse_from_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse that uses the dataset's history as its bronze tables."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.in_scratch(
        spark,
        station_bronze=dataset.path("station_status"),
        weather_bronze=dataset.path("weather_obs"),
    )


def get_distinct_days_from(
    df: DataFrame, date_col: Column, start_date: date
) -> list[date]:
    """Return the sorted distinct values of ``date_col`` in ``df`` on or after ``start_date``."""
    days_df = df.filter(date_col >= start_date).select(date_col).distinct()
    return sorted(day for (day,) in days_df.collect())
