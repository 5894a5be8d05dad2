"""Tests for silver and gold models and their incremental runs on a small, hand-checked dataset."""

import json
from datetime import date, datetime

import pytest
from spokehouse.operators import gold
from spokehouse.plans import models
from tests import building
from tests.building import list_data_files, make_weather_row, polls, second, status
from tests.comparing import to_sorted_tuples, assert_same_rows

STALE_DAY = datetime(1970, 1, 2)
STATION_ROWS = [
    status("A", "02-08 09:00", 10),
    status("A", "02-08 09:00", 10),
    status("A", "02-08 09:30", 4, is_renting="0"),
    status("B", 86400, 0, landed="02-08 09:00", is_renting="0"),
    status("A", "02-08 10:05", 2, is_renting="0"),
    status("A", "02-08 23:59:50", 5, landed="02-09 00:00"),
    status("A", "02-09 01:00", 7),
]
WEATHER_ROWS = [
    make_weather_row("02-08 09:00:05", 2.0),
    make_weather_row("02-08 10:00:05", 4.0, rain={"1h": 0.5}),
    make_weather_row("02-09 01:00:05", -1.0, snow={"1h": 1.25}),
]


def get_days_with_new_files(table, files_before: set[str]) -> set[str]:
    return {
        path.split("/")[0].split("=")[1]
        for path in list_data_files(table.path) - files_before
    }


@pytest.fixture
def loaded(spark, warehouse):
    warehouse.bronze_station_status.replace(
        building.make_bronze_station_df(spark, STATION_ROWS)
    )
    warehouse.bronze_weather.replace(
        building.make_bronze_weather_df(spark, WEATHER_ROWS)
    )
    return warehouse


def test_second_weather_reading_in_hour_fans_out_join(spark):
    weather_df = building.weather(
        spark, [*WEATHER_ROWS, make_weather_row("02-08 10:58", 6.0)]
    )
    hourly_df = gold.build_station_weather_hourly(
        building.readings(spark, STATION_ROWS), weather_df
    )
    daily_df = gold.build_daily_summary(hourly_df).select(
        "daily_avg_bikes_available", "daily_avg_temperature"
    )
    assert hourly_df.count() == 6 and (4.25, 4.0) in to_sorted_tuples(daily_df)


def test_daily_run_overwrites_only_target_partition(spark, loaded):
    table = loaded.silver_station_status
    models.build_silver_station_status(loaded, [date(2026, 2, 9)])
    assert table.read().count() == len(STATION_ROWS), "a first build reads everything"

    files_before = list_data_files(table.path)
    late_rows = [status("C", "02-08 11:00"), status("C", "02-09 11:00")]
    loaded.bronze_station_status.append(
        building.make_bronze_station_df(spark, late_rows)
    )
    for day in (date(2026, 2, 9), date(2026, 2, 9), date(2030, 1, 1)):
        models.build_silver_station_status(loaded, [day])
    assert get_days_with_new_files(table, files_before) == {"2026-02-09"}
    assert table.read().count() == len(STATION_ROWS) + 1


def test_late_arriving_weather_preserves_existing_partition_rows(spark, loaded):
    table = loaded.silver_weather
    models.build_silver_weather(loaded)
    files_before = list_data_files(table.path)
    late_rows = [
        make_weather_row("02-08 23:58", loaded=date(2026, 2, 10)),
        make_weather_row(None, landed="02-10 01:00"),
    ]
    loaded.bronze_weather.append(building.make_bronze_weather_df(spark, late_rows))

    models.build_silver_weather(loaded, [date(2026, 2, 10)])
    assert_same_rows(table.read(), building.weather(spark, WEATHER_ROWS + late_rows))
    assert get_days_with_new_files(table, files_before) == {
        "2026-02-08",
        "__HIVE_DEFAULT_PARTITION__",
    }
