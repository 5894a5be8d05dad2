"""Tests for external catalog tables and atomic multi-table releases."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse import cli
from spokehouse.plans import models
from spokehouse.schemas import TIMESTAMP, LONG, build_struct
from spokehouse.sources import filesystem
from spokehouse.sources.catalog import CatalogTable, PartitionChanges, scratch_database
from spokehouse.sources.releases import ReleaseCatalog
from spokehouse.sources.tables import day_table
from tests.building import list_data_files, make_bronze_station_df, status
from tests.comparing import to_sorted_tuples
from tests.test_migration import folder, write_parquet_file


@pytest.fixture
def database(spark):
    with scratch_database(spark) as name:
        yield name


def test_external_table_syncs_partitions_and_schema(spark, database, tmp_path):
    root = str(tmp_path / "it's hours")
    log_path = str(tmp_path / "log")
    for hour in range(3):
        write_parquet_file(root, hour, name=[f"first {hour}"])
    table = CatalogTable(spark, f"{database}.hours", root)
    table.declare()
    assert table.sync(log_path).added == [folder(0), folder(1), folder(2)]
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"

    write_parquet_file(root, 25, name=["added"], bikes=[4])
    assert (
        spark.table(table.name).count() == 3
    ), "the catalog decides which folders count"
    shutil.rmtree(Path(root, folder(0)))
    write_parquet_file(root, 1, name=["second", "second"])
    mtimes = {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}
    assert table.sync(log_path) == PartitionChanges(
        [folder(25)], [folder(1)], [folder(0)], ["bikes"]
    )
    assert table.sync(log_path) == PartitionChanges([], [], [], [])
    new_session_df = spark.newSession().sql(
        f"SELECT day, hour, name, bikes FROM {table.name}"
    )
    assert to_sorted_tuples(new_session_df) == [
        ("08", "01", "second", None),
        ("08", "01", "second", None),
        ("08", "02", "first 2", None),
        ("09", "01", "added", 4),
    ]
    assert (
        len(spark.sql(f"SELECT * FROM {table.name} WHERE day = '09'").inputFiles()) == 1
    )
    assert mtimes == {path: path.stat().st_mtime_ns for path in Path(root).rglob("*")}


def days(spark, release: int):
    timestamp_col = F.timestamp_seconds(F.col("id") * 86400).alias("moment")
    release_col = F.lit(release).cast("long").alias("release")
    return spark.range(release, release + 2).select(timestamp_col, release_col)


@pytest.fixture
def releases(spark, tmp_path) -> ReleaseCatalog:
    schema = build_struct(moment=TIMESTAMP, release=LONG)
    tables = {
        name: day_table(spark, f"{tmp_path}/{name}", schema, "moment") for name in "xy"
    }
    return ReleaseCatalog(spark, f"{tmp_path}/pair", **tables)


def publish(releases: ReleaseCatalog, release: int, rows=days) -> None:
    draft = releases.draft(str(release))
    for name in "xy":
        draft.write(name, lambda: rows(releases.spark, release))
    draft.publish()


def read_visible_rows(dfs) -> list[tuple]:
    x_df, y_df = (df.select(F.unix_seconds("moment") / 86400, "release") for df in dfs)
    return to_sorted_tuples(x_df.union(y_df))


def expected_release_rows(release: int) -> list[tuple]:
    return [(release + day, release) for day in (0, 0, 1, 1)]


def test_interrupted_publish_is_atomic_and_resumable(releases, monkeypatch):
    def fail_once_per_marker(spark, path: str) -> None:
        if path not in interrupted_paths:
            interrupted_paths.add(path)
            raise InterruptedError
        original_mark(spark, path)

    publish(releases, 1)
    original_mark = filesystem.mark
    interrupted_paths = set()
    monkeypatch.setattr(filesystem, "mark", fail_once_per_marker)
    for _ in range(6):
        with pytest.raises(InterruptedError):
            publish(releases, 2)
        assert read_visible_rows(
            releases.table(name).read() for name in "xy"
        ) == expected_release_rows(1)
    for _ in range(2):
        publish(
            releases, 2, rows=lambda *_: pytest.fail("a finished table was built again")
        )
        assert read_visible_rows(
            table.read() for table in releases.current().values()
        ) == expected_release_rows(2)
    assert releases.latest()[0] == 2


def test_views_switch_atomically_and_open_readers_keep_their_release(
    spark, database, releases
):
    releases.declare(database)
    assert read_visible_rows(spark.table(f"{database}.{name}") for name in "xy") == []
    publish(releases, 1)
    first_release_dfs = [table.read() for table in releases.current().values()]
    publish(releases, 2)
    assert read_visible_rows(first_release_dfs) == expected_release_rows(1)
    publish(releases, 3)
    assert read_visible_rows(
        spark.table(f"{database}.{name}") for name in "xy"
    ) == expected_release_rows(3)
    assert (
        len(
            spark.table(f"{database}.x")
            .filter("stored_day = '1970-01-04'")
            .inputFiles()
        )
        == 1
    )
    assert (
        len(list_data_files(releases.folder)) == 8
    ), "no more than two versions are stored"


def test_rollback_works_until_previous_release_is_overwritten(spark, releases):
    for release in (1, 2):
        publish(releases, release)
    releases.roll_back()
    releases.draft().write("x", lambda: days(spark, 3))
    with pytest.raises(ValueError, match="no whole earlier release"):
        releases.roll_back()
    assert read_visible_rows(
        releases.table(name).read() for name in "xy"
    ) == expected_release_rows(1)


def test_warehouse_can_be_registered_before_it_is_built(
    spark, database, warehouse, tmp_path
):
    assert cli.main(["declare", warehouse.root, database], spark) == 0
    warehouse.bronze_station_status.replace(
        make_bronze_station_df(spark, [status("a", "02-08 09:00")])
    )
    models.build_silver(warehouse)
    models.publish_gold(warehouse)
    assert spark.table(f"{database}.gold_daily_station_summary").count() == 1

    bronze_args = (
        f"{database}.bronze_station_status",
        warehouse.bronze_station_status.path,
    )
    assert cli.main(["sync-table", warehouse.root, *bronze_args], spark) == 0
    assert to_sorted_tuples(
        spark.table(bronze_args[0]).select("station_id", "hour")
    ) == [("a", "09")]
    lookup_args = ["silver_station_status", "a", "--output", str(tmp_path / "a")]
    assert cli.main(["station", warehouse.root, *lookup_args], spark) == 0
    assert spark.read.parquet(str(tmp_path / "a")).count() == 1
