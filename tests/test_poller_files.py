"""Tests for loading bronze from poller files. Documents are synthetic, some deliberately malformed."""

from pathlib import Path

import pytest

from spokehouse.feeds import DYNAMIC_FEEDS, STATION_STATUS, SYSTEM_ALERTS
from spokehouse.plans.poller_files import load_feed_files, load_weather_files
from spokehouse.sources.hours import HourRange
from tests.building import utc_time, list_data_files, naive_time, make_feed_document
from tests.comparing import to_sorted_tuples

TWO_STATIONS_PAYLOAD = make_feed_document(
    "stations", {"station_id": "a"}, {"station_id": "b"}
)


def write_poller_file(root: Path, hour: str, file_name: str, text: str) -> None:
    path = root / f"year=2026/month=02/day=08/hour={hour}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_zero_byte_file_fails_its_partition_and_is_reported(spark, warehouse, tmp_path):
    feed_dirs = {feed: str(tmp_path / feed) for feed in DYNAMIC_FEEDS}
    status_dir = tmp_path / STATION_STATUS
    alerts_dir = tmp_path / SYSTEM_ALERTS
    write_poller_file(status_dir, "09", "1.json", TWO_STATIONS_PAYLOAD)
    write_poller_file(status_dir, "10", "2.json", TWO_STATIONS_PAYLOAD)
    write_poller_file(alerts_dir, "09", "3.json", "{\n}")
    load_feed_files(warehouse, feed_dirs)
    files_before = list_data_files(warehouse.bronze_station_status.path)

    write_poller_file(status_dir, "09", "4.json", "")
    write_poller_file(status_dir, "10", "5.json", TWO_STATIONS_PAYLOAD)
    payload_size = len(TWO_STATIONS_PAYLOAD)
    assert to_sorted_tuples(load_feed_files(warehouse, feed_dirs)) == [
        (
            STATION_STATUS,
            naive_time("02-08 10:00"),
            2,
            0,
            2 * payload_size,
            0,
            4,
            "written",
        ),
        (STATION_STATUS, naive_time("02-08 09:00"), 2, 1, payload_size, 1, 0, "failed"),
        (SYSTEM_ALERTS, naive_time("02-08 09:00"), 1, 0, 3, 0, 0, "skipped"),
    ]
    (unchanged_file,) = files_before & list_data_files(
        warehouse.bronze_station_status.path
    )
    assert (
        "hour=09" in unchanged_file
        and warehouse.bronze_station_status.read().count() == 6
    )
    (failed_file,) = spark.read.parquet(warehouse.failed_files).collect()
    assert failed_file.path.endswith("hour=09/4.json")


def test_missing_poller_files_produce_empty_reports(warehouse, tmp_path):
    assert load_feed_files(
        warehouse, {STATION_STATUS: str(tmp_path / "none")}
    ).isEmpty()
    assert load_weather_files(warehouse, str(tmp_path / "none")).isEmpty()


@pytest.mark.usefixtures("either_listing")
def test_weather_files_are_read_only_if_name_matches_partition(
    spark, warehouse, tmp_path
):
    root = tmp_path / "weather files"
    oversized_text = "x" * 1000
    write_poller_file(
        root, "09", "my city+_20260208_090500_1.json", '{"dt":5}\n{"dt":7}'
    )
    write_poller_file(root, "09", "my city+_20260208_090500_1.json.tmp", oversized_text)
    write_poller_file(root, "09", "MY CITY+_20260208_090500_2.json", oversized_text)
    write_poller_file(root, "10", "my city+_20260208_090500_1.json", oversized_text)
    write_poller_file(root, "10", "my city+_20260208_10.json", "")
    write_poller_file(root, "11", "my city+_20260208_110000_3.json", '{"dt":9}\n{')
    write_poller_file(root, "12", "my city+_20260208_120000_4.json", '{"dt":11}')
    hour_ranges = [HourRange(utc_time("02-08 09:00"), utc_time("02-08 12:00"))]
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", len(oversized_text) - 1)
    try:
        report_df = load_weather_files(
            warehouse, str(root), hour_ranges, prefix="my city+"
        )
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert sorted(to_sorted_tuples(report_df)) == [
        (naive_time("02-08 09:00"), 1, 2, "loaded", 2, 7),
        (naive_time("02-08 10:00"), 1, 1, "skipped", 0, None),
        (naive_time("02-08 11:00"), 1, 0, "failed", 0, None),
    ]
