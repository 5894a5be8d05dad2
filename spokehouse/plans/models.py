"""Build the silver and gold tables from their stored upstream tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import SECONDS_PER_DAY
from spokehouse.operators import gold, silver
from spokehouse.plans.runs import side_by_side
from spokehouse.plans.warehouse import GOLD_DAILY, GOLD_HOURLY, Warehouse
from spokehouse.sources.hours import HourRange


def build_silver_station_status(
    warehouse: Warehouse,
    landing_days: Collection[date] | None = None,
    landed_before: datetime | None = None,
) -> None:
    """Overwrite the given landing days in the silver station status table.

    Runs a full refresh if ``landing_days`` is None or the table has not been built. Otherwise only
    the bronze partitions for those days are read, and a day with no rows is left unchanged.
    ``landed_before`` excludes later hours, as if they had not landed yet.
    """
    bronze = warehouse.bronze_station_status
    table = warehouse.silver_station_status
    cutoff_filter = HourRange(end=landed_before).holds_folder()
    if landing_days is None or not table.is_built():
        table.replace(
            silver.build_station_readings(bronze.read().filter(cutoff_filter))
        )
    elif landing_days:
        landed_df = bronze.read_hours([HourRange.of_day(day) for day in landing_days])
        table.replace_partitions(
            silver.build_station_readings(landed_df.filter(cutoff_filter))
        )


def build_silver_weather(
    warehouse: Warehouse,
    load_days: Collection[date] | None = None,
    loaded_by: date = date.max,
) -> None:
    """Process the given load days, or run a full refresh if None or the table has not been built.

    Bronze is partitioned by ingest date and silver by observation date. If only the newly loaded
    rows were written, a 23:58 reading loaded after midnight would overwrite the rest of its day.
    Each affected observation date is therefore rebuilt from all loads. Those dates are pushed down
    to the scan as ``dt`` ranges so that it can skip files from other dates.
    ``loaded_by`` excludes later loads, as if they had not happened yet.
    """
    table = warehouse.silver_weather
    bronze_df = warehouse.bronze_weather.read().filter(
        F.col("ingest_date") <= loaded_by
    )
    if load_days is None or not table.is_built():
        table.replace(silver.build_weather_readings(bronze_df))
    elif load_days:
        loaded_df = bronze_df.filter(F.col("ingest_date").isin(*load_days))
        table.replace_partitions(
            silver.build_weather_readings(
                bronze_df.filter(weather_date_filter(loaded_df))
            )
        )


def weather_date_filter(weather: DataFrame) -> Column:
    """Build a pushdown predicate on ``dt`` that matches the observation dates in ``weather``."""
    dt = F.col("dt")
    day_starts = {
        start
        for (start,) in weather.select(dt - F.pmod(dt, SECONDS_PER_DAY))
        .distinct()
        .collect()
    }
    predicates = [dt.isNull()] if None in day_starts else []
    day_starts.discard(None)
    first_days = sorted(
        start for start in day_starts if start - SECONDS_PER_DAY not in day_starts
    )
    last_days = sorted(
        start for start in day_starts if start + SECONDS_PER_DAY not in day_starts
    )
    predicates += [
        (dt >= first) & (dt < last + SECONDS_PER_DAY)
        for first, last in zip(first_days, last_days)
    ]
    return reduce(or_, predicates, F.lit(False))


def build_silver(warehouse: Warehouse, days: Collection[date] | None = None) -> None:
    """Update both silver tables for ``days``, or run a full refresh if ``days`` is None."""
    steps = (build_silver_station_status, build_silver_weather)
    side_by_side(warehouse.spark, *(partial(step, warehouse, days) for step in steps))


def _build_hourly_from_silver(warehouse: Warehouse) -> DataFrame:
    return gold.build_station_weather_hourly(
        warehouse.silver_station_status.read(), warehouse.silver_weather.read()
    )


def publish_gold(
    warehouse: Warehouse,
    label: str | None = None,
    build_hourly: Callable[[], DataFrame] | None = None,
    stop_after_hourly: bool = False,
) -> None:
    """Rebuild both gold tables and publish them atomically as one release.

    ``build_hourly`` defaults to reading all of silver, so late-arriving reports restate the hour
    they belong to. Rerunning with the same ``label`` reuses the tables already completed.
    """
    draft = warehouse.gold.draft(label)
    hourly_table = draft.write(
        GOLD_HOURLY, build_hourly or partial(_build_hourly_from_silver, warehouse)
    )
    if not stop_after_hourly:
        draft.write(GOLD_DAILY, lambda: gold.build_daily_summary(hourly_table.read()))
        draft.publish()


def build_gold_hourly(warehouse: Warehouse) -> None:
    """Rebuild only the hourly gold table, from all of silver."""
    warehouse.gold_station_weather_hourly.replace(_build_hourly_from_silver(warehouse))


def build_gold_daily(warehouse: Warehouse) -> None:
    """Rebuild only the daily gold table, from the hourly table."""
    warehouse.gold_daily_station_summary.replace(
        gold.build_daily_summary(warehouse.gold_station_weather_hourly.read())
    )
