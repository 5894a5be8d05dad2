"""Tests for streaming weather ingest: multi-table writes, failure recovery and daily compaction."""

import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse import cli
from spokehouse.queries.streams import stream_weather_compaction
from spokehouse.sources.tables import Table
from spokehouse.streaming.ingest import WeatherIngest
from spokehouse.streaming.replay import REPLAY_TRIGGER_INTERVAL, History, replay
from tests.building import utc_time, list_data_files, documents, polls
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql

# Synthetic data: one valid line, one with type mismatches and one that is truncated.
MISTYPED_PAYLOAD = '{"dt":2,"cod":"404","main":{"humidity":55.0,"temp":"warm"}}'
MIXED_PAYLOAD = f'{{"dt":1}}\n{MISTYPED_PAYLOAD}\n{{"dt":'


def count_files_per_day(table: Table) -> dict[str, int]:
    return Counter(path.split("/")[0][-5:] for path in list_data_files(table.path))


def test_running_job_retains_markers_for_last_two_batches_only(spark, tmp_path):
    job = WeatherIngest(spark, str(tmp_path), REPLAY_TRIGGER_INTERVAL)
    responses = [
        ("weather", f"02-08 0{hour}:00", f'{{"dt":{hour}}}') for hour in range(5)
    ]
    replay(
        job.start, History(documents(spark, *responses), F.col("poll_id")), deliveries=5
    )

    assert to_sorted_tuples(job.weather.read().select("dt")) == [
        (hour,) for hour in range(5)
    ]
    # The first run processed batches 0 to 3; the second run does not clean up its markers.
    progress_dir = tmp_path / "progress" / "weather"
    assert {marker.name for marker in (progress_dir / "newest").iterdir()} == {
        "2",
        "3",
        "4",
    }
    assert len(list((progress_dir / "appends" / "weather").iterdir())) == 3


def test_cli_ingests_raw_weather(spark, warehouse):
    warehouse.raw_weather.land(polls(spark, ("weather", "02-08 09:00", MIXED_PAYLOAD)))
    assert cli.main(["ingest-weather", warehouse.root], spark) == 0
    assert (
        WeatherIngest(spark, f"{warehouse.root}/live/bronze_weather")
        .weather.read()
        .count()
        == 2
    )


def test_compaction_preserves_records_and_leaves_one_file_per_closed_day(
    spark, data_dir
):
    daily_stats = to_arrow_table(stream_weather_compaction(spark, data_dir))
    expected_sql = (
        "SELECT ingest_date, count(*) AS records, count(DISTINCT dt) AS distinct_times "
        "FROM {{stream_weather_append}} GROUP BY ALL"
    )
    assert_same_rows(
        daily_stats.drop(["closed", "files"]), run_sql(data_dir, expected_sql)
    )
    assert {day["files"] for day in daily_stats.to_pylist() if day["closed"]} == {1}
