"""Tests for incremental reloads of changed hours and for write metrics."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from spokehouse import cli
from spokehouse.feeds import STATION_STATUS, SYSTEM_ALERTS
from spokehouse.plans import ledger
from spokehouse.plans.ledger import HourLedger
from spokehouse.sources.metering import WriteMetrics, WriteMismatchError
from spokehouse.sources.tables import Table
from tests.building import (
    list_data_files,
    polls,
    make_feed_document,
    make_bronze_station_df,
    status,
)
from tests.comparing import to_sorted_tuples

ONE_STATION_PAYLOAD = make_feed_document("stations", {"station_id": "a"})


def land(
    warehouse,
    *hours: int,
    payload: str = ONE_STATION_PAYLOAD,
    feed: str = STATION_STATUS,
) -> None:
    poll_rows = ((feed, f"02-08 0{hour}:30", payload) for hour in hours)
    warehouse.raw_dynamic.land(polls(warehouse.spark, *poll_rows))


def history(warehouse, run_number: int) -> list[tuple]:
    run_df = HourLedger(warehouse).history().filter(F.col("run_number") == run_number)
    return [row[3:] for row in sorted(to_sorted_tuples(run_df))]


def test_reload_skips_unchanged_hours(spark, warehouse):
    warehouse.bronze_station_status.replace(
        make_bronze_station_df(spark, [status("old", "02-08 03:00")])
    )
    land(warehouse, 0, 1, 2)
    land(warehouse, 3, payload=make_feed_document("stations"))
    assert cli.main(["reload", warehouse.root], spark) == 0
    files_before = list_data_files(warehouse.bronze_station_status.path)

    land(warehouse, 1)
    land(warehouse, 2, payload="made up and broken")
    land(warehouse, 0, payload=make_feed_document("alerts", {}), feed=SYSTEM_ALERTS)
    loads = HourLedger(warehouse).reload()
    assert [(load.feed, load.hour.hour) for load in loads] == [
        (STATION_STATUS, 1),
        (STATION_STATUS, 2),
        (SYSTEM_ALERTS, 0),
    ]
    assert history(warehouse, 2) == [
        (1, "unchanged", 1),
        (2, "written", 2),
        (2, "failed", 1),
        (1, "unchanged", 1),
        (1, "written", 1),
    ]
    (replaced_file,) = files_before - list_data_files(
        warehouse.bronze_station_status.path
    )
    assert "hour=01" in replaced_file
    assert HourLedger(warehouse).reload() == []
    assert cli.main(["ledger", warehouse.root], spark) == 0


@pytest.mark.parametrize(
    "fault",
    [
        lambda df: df.filter("hour = '00'"),
        lambda df: df.withColumn("hour", F.lit("00")),
    ],
    ids=["rows lost", "rows in the wrong hour"],
)
def test_write_mismatch_raises_and_is_not_recorded(warehouse, monkeypatch, fault):
    def write_with_fault(table, df, metrics):
        original_write(table, fault(df), metrics)

    original_write = Table.replace_partitions
    land(warehouse, 0, 1)
    monkeypatch.setattr(Table, "replace_partitions", write_with_fault)
    with pytest.raises(WriteMismatchError):
        HourLedger(warehouse).reload()
    assert (
        warehouse.load_audit.read().isEmpty()
        and HourLedger(warehouse).entries.read().isEmpty()
    )


def test_write_metrics_are_collected_in_single_pass(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    metrics = WriteMetrics(total=F.sum("number"))
    counted_id = F.udf(lambda x: udf_calls.add(1) or x, "long")("id")
    df = spark.range(10).select(
        counted_id.alias("number"), (F.col("id") % 2).alias("half")
    )
    Table(spark, str(tmp_path), df.schema, ("half",)).replace_partitions(df, metrics)
    assert metrics.readings() == {"total": 45} and udf_calls.value == 10
