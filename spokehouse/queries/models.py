"""Queries that build the silver and gold tables, by full refresh or daily incremental load."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics import health, listings
from spokehouse.expectations import HOURLY_UNIQUE_KEY_CHECK
from spokehouse.functions.clock import landing_day
from spokehouse.operators import gold, silver
from spokehouse.plans import build, merges, models, quality
from spokehouse.plans.incremental_gold import IncrementalGold, catch_up
from spokehouse.plans.ledger import HOURLY_FEEDS
from spokehouse.plans.warehouse import GOLD_DAILY, GOLD_HOURLY, Warehouse
from spokehouse.queries import inputs
from spokehouse.schemas import SILVER_STATION_STATUS
from spokehouse.sources.catalog import quoted, scratch_database
from spokehouse.sources.clustering import fractional_row_limit
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.hours import HourRange
from spokehouse.sources.scratch import materialize, new_scratch_path
from spokehouse.sources.tables import STORED_DAY, Table, day_table


def silver_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed silver table of station readings with a full refresh from bronze."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver_station_status(warehouse)
    return warehouse.silver_station_status.read()


def silver_station_status_incremental(
    spark: SparkSession,
    data_dir: str,
    first_build_at: datetime = datetime(2026, 2, 25, 12, tzinfo=UTC),
    idle_day: date = date(2030, 1, 1),
) -> DataFrame:
    """Build silver station status incrementally, including one rerun and one day with no rows."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver_station_status(warehouse, landed_before=first_build_at)
    bronze_df = warehouse.bronze_station_status.read()
    days = inputs.get_distinct_days_from(
        bronze_df, landing_day(), first_build_at.date()
    )
    for day in [*days, *days[-1:], idle_day]:
        models.build_silver_station_status(warehouse, [day])
    return warehouse.silver_station_status.read()


def silver_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flattened silver table of weather readings with a full refresh from bronze."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver_weather(warehouse)
    return warehouse.silver_weather.read()


def silver_weather_incremental(
    spark: SparkSession, data_dir: str, daily_from: date = date(2026, 2, 20)
) -> DataFrame:
    """Build silver weather from an initial load and daily runs, rerunning the last ingest date."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver_weather(warehouse, loaded_by=daily_from - timedelta(days=1))
    days = inputs.get_distinct_days_from(
        warehouse.bronze_weather.read(), F.col("ingest_date"), daily_from
    )
    for day in [*days, *days[-1:]]:
        models.build_silver_weather(warehouse, [day], loaded_by=day)
    return warehouse.silver_weather.read()


def station_file_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily partitions clustered by station and summarize each station's file layout."""
    path = new_scratch_path(spark, "clustered")
    row_limit = fractional_row_limit(parts=16, at_least=100)
    table = day_table(
        spark, path, SILVER_STATION_STATUS, "data_date", ("station_id",), (), row_limit
    )
    table.overwrite(inputs.readings(spark, data_dir))
    return health.summarize_station_files(table.scan())


def _create_warehouse_with_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver(warehouse)
    return warehouse


def gold_station_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's main table: hourly station availability joined with weather."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    models.build_gold_hourly(warehouse)
    return warehouse.gold_station_weather_hourly.read()


def gold_daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary of availability, temperature and rain for each station."""
    warehouse = _create_warehouse_with_silver(spark, data_dir)
    models.publish_gold(warehouse)
    return warehouse.gold_daily_station_summary.read()


def _read_published_days(spark: SparkSession, database: str, stage: str) -> DataFrame:
    """Materialize per-day statistics of both gold tables as currently visible to SQL readers."""
    avg_column_by_table = {
        GOLD_HOURLY: "avg_bikes_available",
        GOLD_DAILY: "daily_avg_bikes_available",
    }
    hourly_df, daily_df = (
        spark.table(quoted(database, table_name))
        .groupBy(
            F.lit(stage).alias("stage"),
            F.lit(table_name).alias("table_name"),
            STORED_DAY,
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("station_id").alias("stations"),
            F.avg(avg_column).alias("avg_bikes"),
        )
        for table_name, avg_column in avg_column_by_table.items()
    )
    return materialize(hourly_df.unionByName(daily_df), "published-days")


def gold_atomic_publish(
    spark: SparkSession,
    data_dir: str,
    old: HourRange = HourRange(end=datetime(2026, 2, 24, tzinfo=UTC)),
    new: HourRange = HourRange(start=datetime(2026, 2, 12, tzinfo=UTC)),
) -> DataFrame:
    """Publish a new release of both gold tables, reading them when interrupted and once resumed."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)

    def build_hourly(landing_hours: HourRange) -> DataFrame:
        readings_df = silver.build_station_readings(
            warehouse.bronze_station_status.read_hours([landing_hours])
        )
        return gold.build_station_weather_hourly(
            readings_df, inputs.weather(spark, data_dir)
        )

    with scratch_database(spark) as database:
        models.publish_gold(warehouse, "old", partial(build_hourly, old))
        warehouse.gold.declare(database)
        models.publish_gold(
            warehouse, "new", partial(build_hourly, new), stop_after_hourly=True
        )
        interrupted_df = _read_published_days(spark, database, "stopped")
        models.publish_gold(warehouse, "new", partial(build_hourly, new))
        return interrupted_df.unionByName(
            _read_published_days(spark, database, "published")
        )


def gold_hourly_single_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold from the latest weather reading per hour, so that its key is unique."""
    table = Warehouse.in_scratch(spark).gold_station_weather_hourly
    bronze_df = inputs.table(spark, data_dir, "weather_obs")
    weather_df = gold.get_latest_weather_per_hour(
        silver.build_weather_readings(bronze_df, keep=("ingest_date",))
    )
    table.replace(
        gold.build_station_weather_hourly(inputs.readings(spark, data_dir), weather_df)
    )
    quality.require(table.read(), HOURLY_UNIQUE_KEY_CHECK)
    return table.read()


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, interrupt the run, resume it to build gold, and count the stored rows."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    build.build_warehouse(warehouse, run_id="first-build", stop_after_silver=True)
    build.build_warehouse(warehouse, run_id="first-build")
    return build.stored_days(warehouse)


def _refresh_from_dataset(warehouse: Warehouse, data_dir: str) -> None:
    feed_polls_df = inputs.table(warehouse.spark, data_dir, "feed_polls")
    weather_polls_df = inputs.table(warehouse.spark, data_dir, "weather_polls")
    build.refresh_warehouse(warehouse, feed_polls_df, weather_polls_df)


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw documents through every layer of an empty warehouse and return hourly gold."""
    warehouse = Warehouse.in_scratch(spark)
    _refresh_from_dataset(warehouse, data_dir)
    return warehouse.gold_station_weather_hourly.read()


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from history, refresh it with the raw documents and return daily gold."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.bronze_station_status.replace(
        inputs.table(spark, data_dir, "station_status")
    )
    warehouse.bronze_weather.replace(inputs.table(spark, data_dir, "weather_obs"))
    models.build_silver(warehouse)
    models.publish_gold(warehouse)
    _refresh_from_dataset(warehouse, data_dir)
    return warehouse.gold_daily_station_summary.read()


def gold_hourly_merge(
    spark: SparkSession, data_dir: str, daily_from: date = date(2026, 2, 24)
) -> DataFrame:
    """Build station-hour averages from an initial load and daily merges, rerunning the last one."""
    bronze_table = inputs.create_warehouse_from_history(
        spark, data_dir
    ).bronze_station_status
    hourly = merges.HourlyAvailability(spark, new_scratch_path(spark, "hourly"))
    initial_range = HourRange(end=HourRange.of_day(daily_from).start)
    hourly.build(
        silver.build_station_readings(bronze_table.read_hours([initial_range]))
    )
    days = inputs.get_distinct_days_from(bronze_table.read(), landing_day(), daily_from)
    for day in [*days, *days[-1:]]:
        hourly.merge_day(
            silver.build_station_readings(
                bronze_table.read_hours([HourRange.of_day(day)])
            ),
            day,
        )
    return hourly.table.read()


def gold_daily_incremental(
    spark: SparkSession, data_dir: str, daily_from: date = date(2026, 2, 26)
) -> DataFrame:
    """Build daily gold from an initial load and daily runs that restate only the affected data."""
    warehouse = inputs.create_warehouse_from_history(spark, data_dir)
    models.build_silver_station_status(
        warehouse, landed_before=HourRange.of_day(daily_from).start
    )
    models.build_silver_weather(warehouse, loaded_by=daily_from - timedelta(days=1))
    incremental = IncrementalGold(warehouse)
    incremental.rebuild()
    stations_df = warehouse.bronze_station_status.read()
    weather_df = warehouse.bronze_weather.read()
    landing_days = inputs.get_distinct_days_from(stations_df, landing_day(), daily_from)
    ingest_dates = inputs.get_distinct_days_from(
        weather_df, F.col("ingest_date"), daily_from
    )
    for day in sorted({*landing_days, *ingest_dates}):
        models.build_silver_station_status(warehouse, [day])
        models.build_silver_weather(warehouse, [day], loaded_by=day)
        incremental.take_in(day)
    return warehouse.gold_daily_station_summary.read()


def late_polls_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold with runs that detect the hours and days changed by late-arriving polls."""
    weather_path = Dataset(spark, data_dir).path("weather_obs")
    warehouse = Warehouse.in_scratch(spark, weather_bronze=weather_path)
    for batch_df in inputs.split_on_time_and_late_polls(spark, data_dir):
        warehouse.raw_dynamic.land(batch_df)
        catch_up(warehouse)
    return warehouse.gold_station_weather_hourly.read()


def late_weather_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold before any weather has landed, then restate it once the weather arrives."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.raw_dynamic.land(inputs.table(spark, data_dir, "feed_polls"))
    catch_up(warehouse, HOURLY_FEEDS)
    warehouse.raw_weather.land(inputs.table(spark, data_dir, "weather_polls"))
    catch_up(warehouse, HOURLY_FEEDS)
    return warehouse.gold_station_weather_hourly.read()


def silver_weather_upsert(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2026, 2, 20)
) -> DataFrame:
    """Upsert two weather loads into one row per observation time, merging the second load twice."""
    bronze_df = inputs.table(spark, data_dir, "weather_obs")
    is_second_load = F.col("ingest_date") >= second_load_from
    weather_table = merges.UniqueWeather(
        spark, new_scratch_path(spark, "unique-weather")
    )
    for load_filter in (~is_second_load, is_second_load, is_second_load):
        weather_table.merge(bronze_df.filter(load_filter))
    return weather_table.read()


def station_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed station lists into the directory and return each station's latest row."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.raw_static.land(inputs.table(spark, data_dir, "static_polls"))
    directory = merges.StationDirectory(spark, f"{warehouse.root}/silver/directory")
    directory.build(inputs.table(spark, data_dir, "station_info"))
    directory.merge(warehouse.raw_static.read())
    return directory.read()


def station_info_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history table of each station's name, position, capacity and region."""
    versions_df = listings.history(inputs.table(spark, data_dir, "station_info"))
    table = Table(spark, new_scratch_path(spark, "station-history"), versions_df.schema)
    table.replace(versions_df)
    return table.read()
