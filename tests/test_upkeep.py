"""Tests for table maintenance: file compaction and validation of rows and IDs."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.analytics.identifiers import compute_id_coverage
from spokehouse.sources.dataset import SYSTEM_ALERTS_SCHEMA
from spokehouse.sources.tables import Table
from tests.building import (
    make_df,
    make_station_info_row,
    make_bronze_station_df,
    status,
    make_bronze_weather_df,
)
from tests.comparing import to_sorted_tuples

OPEN_DAY = date(2026, 2, 10)


@pytest.fixture
def appended(spark, tmp_path) -> Table:
    """Return a table with three daily partitions of three files each and an undeclared column."""
    table = Table(
        spark, str(tmp_path / "t"), schemas.build_struct(id=schemas.LONG), ("landed",)
    )
    partition_date = F.date_add(F.lit(date(2026, 2, 8)), (F.col("id") % 3).cast("int"))
    df = spark.range(90, numPartitions=3).withColumns(
        {"extra": -F.col("id"), "landed": partition_date}
    )
    df.write.partitionBy("landed").parquet(table.path)
    return table


def test_id_matching_normalizes_only_spaces_and_ascii_case(spark):
    status_rows = [
        status(station_id, "02-08 09:10")
        for station_id in ("ab", "ab", " AB ", "ab\t", "É", None)
    ]
    alert_rows = [
        {"alert_id": alert_id, "station_ids": ["x", "x", None]}
        for alert_id in ("1", "1", None)
    ]
    info_rows = [
        make_station_info_row(i, station_id)
        for i, station_id in enumerate(("ab", "ab", "Ab", "é"))
    ]
    coverage_df = compute_id_coverage(
        make_bronze_station_df(spark, status_rows),
        make_df(spark, alert_rows, SYSTEM_ALERTS_SCHEMA),
        make_df(spark, info_rows, schemas.STATION_INFO),
    )
    assert set(to_sorted_tuples(coverage_df)) == {
        ("ab", 2, 0, 1, "matched", "ab"),
        ("Ab", 0, 0, 1, "never_polled", "Ab"),
        ("é", 0, 0, 1, "never_polled", "é"),
        (" AB ", 1, 0, 0, "miswritten", "Ab"),
        ("ab\t", 1, 0, 0, "unknown", None),
        ("É", 1, 0, 0, "unknown", None),
        ("x", 0, 1, 0, "unknown", None),
    }
