"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

import pandas as pd
import pytest

from spokehouse import cli
from spokehouse.feeds import STATION_STATUS
from tests.building import second, make_feed_document
from tests.comparing import to_sorted_tuples


@pytest.fixture
def run(spark, warehouse):
    return lambda command, *args: cli.main([command, warehouse.root, *args], spark)


def test_commands_run_pipeline_from_raw_to_gold(spark, run, warehouse, awkward_dir):
    assert run("land", "dynamic", f"{awkward_dir}/feed_polls.parquet") == 0
    assert run("land", "weather", f"{awkward_dir}/weather_polls.parquet") == 0
    assert (
        run("compact", "--start", "2026-02-27T21:00", "--end", "2026-02-27T22:00") == 0
    )

    corrupt_hour_args = ("--start", "2026-02-27T23:00", "--feeds", STATION_STATUS)
    assert run("compact", *corrupt_hour_args) == 1
    assert warehouse.bronze_station_status.read().where("hour = '23'").isEmpty()
    assert run("compact", *corrupt_hour_args, "--repair") == 0
    assert not warehouse.bronze_station_status.read().where("hour = '23'").isEmpty()
    assert spark.read.parquet(warehouse.quarantine).count() == 10

    assert run("load-weather", "--run-time", "2026-02-27T21:05") == 0
    assert run("build") == 0
    assert run("check", "--strict") == 1
    assert warehouse.gold_daily_station_summary.read().count() > 0


def test_poller_files_can_be_loaded_in_place(spark, run, tmp_path):
    epoch_seconds = second("02-08 09:10")
    record = {
        "station_id": "a",
        "last_reported": epoch_seconds,
        "num_bikes_available": 3,
    }
    raw_files = {
        "status/{}/station_status_1.json": make_feed_document("stations", record),
        "weather/{}/city_1.json": f'{{"dt":{epoch_seconds},"main":{{"temp":4}}}}',
        "weather/{}/upload.log": "not a document",
    }
    for path_template, content in raw_files.items():
        path = tmp_path / path_template.format("year=2026/month=02/day=08/hour=09")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)

    assert run("compact-files", STATION_STATUS, str(tmp_path / "status")) == 0
    assert (
        run("load-weather", "--files", str(tmp_path / "weather"), "--names", "*.json")
        == 0
    )
    assert run("build-day", "2026-02-08") == 0
    query = """
        SELECT avg_bikes_available, temperature FROM gold_station_weather_hourly
        WHERE stored_day = '2026-02-08'
    """
    assert run("sql", query, "--output", str(tmp_path / "answer")) == 0
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        (3.0, 4.0)
    ]


def test_imports_partitions_with_inconsistent_inferred_schemas(
    run, warehouse, tmp_path
):
    vehicles = [{"count": 2, "vehicle_type_id": "ebike"}]
    records_by_partition = {
        "day=08/hour=09": [
            {"station_id": "a", "is_renting": 1, "vehicle_types_available": vehicles},
            {"station_id": "b", "num_scooters_available": 3},
        ],
        "day=08/hour=10": [
            {"station_id": "c", "is_renting": True, "vehicle_types_available": []}
        ],
        "day=09/hour=00": [
            {"station_id": 7, "is_renting": 0, "vehicle_types_available": None}
        ],
    }
    for partition, records in records_by_partition.items():
        partition_dir = tmp_path / "old/year=2026/month=02" / partition
        partition_dir.mkdir(parents=True)
        pd.DataFrame(records).to_parquet(partition_dir / "hour.parquet")

    assert run("import-parquet", str(tmp_path / "old")) == 0
    columns = ["station_id", "hour", "is_renting", "num_scooters_available"]
    bronze_df = warehouse.bronze_station_status.read().select(
        *columns, "vehicle_types_available"
    )
    assert to_sorted_tuples(bronze_df) == [
        ("7", "00", "0", None, None),
        ("a", "09", "1", None, vehicles),
        ("b", "09", None, 3, None),
        ("c", "10", "true", None, []),
    ]


def test_rejects_time_range_not_aligned_to_hour(run):
    with pytest.raises(SystemExit):
        run("compact", "--start", "2026-02-08T09:30")


def test_query_writes_result_to_output_path(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(["query", "check_unique", awkward_dir, "--output", output_path], spark)
        == 0
    )
    assert spark.read.parquet(output_path).columns == ["dt", "n_records"]
