"""Tests for streaming ingestion into bronze and compaction of closed hourly partitions."""

import shutil
from collections import Counter

import pytest

from spokehouse import cli
from spokehouse.analytics.alerts import get_latest_alert_fields
from spokehouse.feeds import STATION_STATUS
from spokehouse.queries.streams import stream_hour_compaction
from spokehouse.sources.tables import Table
from spokehouse.streaming.ingest import SnapshotIngest
from tests.building import utc_time, list_data_files, polls, make_feed_document
from tests.comparing import to_arrow_table, assert_same_rows, run_sql

ONE_STATION_PAYLOAD = make_feed_document("stations", {"station_id": "a"})


def make_station_polls(*times: str) -> list[tuple[str, str, str]]:
    return [(STATION_STATUS, f"02-08 {time}", ONE_STATION_PAYLOAD) for time in times]


def count_files_per_hour(table) -> dict[str, int]:
    return Counter(
        path.split("/")[3].removeprefix("hour=") for path in list_data_files(table.path)
    )


def test_ingest_command_loads_raw_documents_into_bronze(spark, warehouse):
    warehouse.raw_dynamic.land(polls(spark, *make_station_polls("09:00")))
    assert cli.main(["ingest", warehouse.root], spark) == 0
    assert (
        SnapshotIngest(spark, f"{warehouse.root}/live/bronze").stations.read().count()
        == 1
    )


def test_compaction_preserves_records_and_leaves_one_file_per_closed_hour(
    spark, data_dir
):
    hourly_stats = to_arrow_table(stream_hour_compaction(spark, data_dir))
    assert_same_rows(
        hourly_stats.drop("files"), run_sql(data_dir, "FROM {{streamed_feed_hours}}")
    )
    assert {row["files"] for row in hourly_stats.to_pylist() if row["closed"]} == {1}
