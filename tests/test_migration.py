"""Tests for auditing stored schemas, reading mixed schemas and migrating partitions with schema drift."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse import cli
from spokehouse.schemas import HOUR_PARTITIONS, STRING, LONG, build_struct
from spokehouse.sources.hours import format_hour_partition
from spokehouse.sources.tables import HourPartitionedTable
from tests.building import utc_time, list_data_files
from tests.comparing import to_sorted_tuples

DECLARED_SCHEMA = build_struct(build_struct(name=STRING, count=LONG), HOUR_PARTITIONS)


def folder(hour: int) -> str:
    return format_hour_partition(utc_time("02-08 00:00") + timedelta(hours=hour))


def write_parquet_file(
    root: str, hour: int, file_name: str = "part-0", **columns
) -> None:
    Path(root, folder(hour)).mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), Path(root, folder(hour), file_name))


@pytest.fixture
def table(spark, tmp_path) -> HourPartitionedTable:
    root = str(tmp_path / "hours")
    write_parquet_file(root, 0, name=["a"], count=[1])
    write_parquet_file(root, 1, count=[2], name=["b"], note=["reordered"])
    write_parquet_file(root, 2, name=["c", "c"], count=[3.0, None], note=["kept", None])
    write_parquet_file(root, 3, name=["d"])
    write_parquet_file(root, 4, name=["e"], count=[5])
    write_parquet_file(root, 4, "part-1", name=["f"], count=[6.0])
    return HourPartitionedTable(spark, root, DECLARED_SCHEMA)


EXPECTED_MIGRATED_ROWS = [
    ("00", "a", 1),
    ("01", "b", 2),
    ("02", "c", 3),
    ("02", "c", None),
    ("03", "d", None),
    ("04", "e", 5),
    ("04", "f", 6),
]


def test_migrate_with_census_only_flag_does_not_rewrite_files(spark, warehouse):
    table = warehouse.bronze_station_status
    write_parquet_file(table.path, 0, station_id=["a"], num_bikes_available=[2.0])
    assert cli.main(["migrate", warehouse.root, "--census-only"], spark) == 0
    assert list_data_files(table.path) == {f"{folder(0)}/part-0"}
    assert cli.main(["migrate", warehouse.root], spark) == 0
    assert to_sorted_tuples(
        table.read().select("station_id", "num_bikes_available")
    ) == [("a", 2)]
