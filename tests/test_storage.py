"""Tests for read and write behavior of raw stores, tables, merges and external files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.functions.clock import DAY_PARTITION_KEYS
from spokehouse.plans.inspection import build_file_inventory
from spokehouse.schemas import (
    BRONZE_STATION_STATUS,
    STRING,
    TIMESTAMP,
    LONG,
    build_struct,
)
from spokehouse.sources import scratch
from spokehouse.sources.hours import HourRange, merge_hour_ranges
from spokehouse.sources.merge import TableMerger
from spokehouse.sources.raw import FileDocumentStore, ParquetDocumentStore
from spokehouse.sources.tables import Table, day_table
from tests.building import (
    utc_time,
    list_data_files,
    make_df,
    polls,
    make_bronze_station_df,
    status,
)
from tests.comparing import to_sorted_tuples

COUNTS_SCHEMA = build_struct(moment=TIMESTAMP, name=STRING, count=LONG)
PAYLOADS = ["", "\n", "{}\n\n", "﻿a\r\nb", " ünï \U0001d49c ", "same", "same"]


def make_counts_df(spark, *rows):
    records = [
        {"moment": time and utc_time(time), "name": name, "count": n}
        for time, name, n in rows
    ]
    return make_df(spark, records, COUNTS_SCHEMA)


def add_counts(rows):
    return rows.groupBy("moment", "name").agg(F.sum("count").alias("count"))


@pytest.fixture
def table(spark, tmp_path):
    return day_table(
        spark, str(tmp_path / "counts"), COUNTS_SCHEMA, "moment", cluster_by=("name",)
    )


def test_hour_range_resolves_to_fewest_partition_paths():
    partition_paths = list(
        HourRange(utc_time("02-07 23:00"), utc_time("02-09 01:00")).folders()
    )
    assert partition_paths == [
        "year=2026/month=02/day=07/hour=23",
        "year=2026/month=02/day=08",
        "year=2026/month=02/day=09/hour=00",
    ]


def test_run_hour_lags_run_time_by_five_minutes():
    assert HourRange.of_run(utc_time("03-01 00:04:59")).start == utc_time("02-28 23:00")
    assert HourRange.of_run(utc_time("03-01 00:05")).start == utc_time("03-01 00:00")


def test_ranges_must_be_whole_hours():
    with pytest.raises(ValueError, match="start of an hour"):
        HourRange(utc_time("02-08 09:30"))


def test_adjacent_and_overlapping_ranges_are_merged():
    hours = [
        HourRange.of_hour(utc_time(text))
        for text in ("02-09 00:10", "02-09 05:00", "02-08 03:00")
    ]
    assert merge_hour_ranges([*hours, HourRange.of_day(date(2026, 2, 8))]) == [
        HourRange(utc_time("02-08 00:00"), utc_time("02-09 01:00")),
        HourRange(utc_time("02-09 05:00"), utc_time("02-09 06:00")),
    ]


@pytest.mark.parametrize("layout", [ParquetDocumentStore, FileDocumentStore])
def test_landing_preserves_payloads_and_is_append_only(spark, tmp_path, layout):
    store = layout(spark, str(tmp_path / "raw"))
    assert store.read().count() == build_file_inventory(store).count() == 0

    polls_df = polls(spark, *(("a/ü=b ", "02-08 09:59:59", text) for text in PAYLOADS))
    store.land(polls_df)
    initial_files = list_data_files(store.path)
    store.land(polls_df)

    assert initial_files < list_data_files(store.path)
    expected = [("a/ü=b ", "2026", "02", "08", "09", text) for text in PAYLOADS * 2]
    assert sorted(
        to_sorted_tuples(store.read().select(*store.keys, "payload"))
    ) == sorted(expected)


def test_parquet_store_writes_small_row_groups_without_dictionary_encoding(
    spark, tmp_path
):
    store = ParquetDocumentStore(spark, str(tmp_path / "raw"))
    store.land(polls(spark, *[("feed", "02-08 09:00", "the same document")] * 600))
    (path,) = list_data_files(store.path)
    parquet_file = pq.ParquetFile(Path(store.path, path))
    payload_chunk = parquet_file.metadata.row_group(0).column(
        parquet_file.schema.names.index("payload")
    )
    assert parquet_file.num_row_groups == 3 and not payload_chunk.has_dictionary_page


def test_range_read_prunes_partitions(spark, tmp_path):
    store = ParquetDocumentStore(spark, str(tmp_path / "raw"))
    times = ["01-31 23:00", "02-01 00:00", "02-01 23:30", "02-02 00:00", "02-02 01:00"]
    store.land(polls(spark, *(("feed", time, time) for time in times)))

    pruned_df = store.read(
        [HourRange(utc_time("02-01 00:00"), utc_time("02-02 01:00"))]
    )
    assert len(pruned_df.inputFiles()) == 3
    assert to_sorted_tuples(pruned_df.select("payload")) == [
        (time,) for time in times[1:4]
    ]
    assert store.read([HourRange(start=utc_time("02-01 23:00"))]).count() == 3
    assert (
        store.read([HourRange.of_day(date(2030, 1, 1))]).count()
        == store.read([]).count()
        == 0
    )


def test_daily_store_has_no_hour_partition(spark, tmp_path):
    store = ParquetDocumentStore(
        spark, str(tmp_path / "raw"), time_keys=DAY_PARTITION_KEYS
    )
    store.land(
        polls(spark, ("prices", "02-08 09:00", "a"), ("prices", "02-09 00:00", "b"))
    )
    assert "hour=" not in "".join(list_data_files(store.path))
    assert to_sorted_tuples(
        store.read([HourRange.of_day(date(2026, 2, 8))]).select("payload")
    ) == [("a",)]


def test_external_poller_files_are_read_verbatim(spark, tmp_path):
    hour_dir = tmp_path / "year=2026/month=02/day=08/hour=09"
    hour_dir.mkdir(parents=True)
    (hour_dir / "city_20260208_090000_1.json").write_text('{\n"dt": 1}\n')
    (hour_dir / "notes.txt").write_text("not a document")

    raw_df = FileDocumentStore(
        spark, str(tmp_path), by_feed=False, name_glob="city_*.json"
    ).read()
    assert to_sorted_tuples(raw_df) == [('{\n"dt": 1}\n', "2026", "02", "08", "09")]


def test_overwrite_partition_overwrite_and_append(spark, table):
    assert not table.is_built() and table.read().count() == 0
    table.replace(
        make_counts_df(
            spark, ("02-08 23:59", "a", 1), ("02-09 00:00", "a", 2), (None, "a", 3)
        )
    )
    table.replace_partitions(make_counts_df(spark, ("02-09 12:00", "b", 4)))
    table.replace_partitions(make_counts_df(spark))
    table.append(make_counts_df(spark, (None, "c", 5)))
    assert table.is_built()
    assert to_sorted_tuples(table.read().select("count")) == [(1,), (3,), (4,), (5,)]

    table.replace(make_counts_df(spark, ("03-01 00:00", "d", 6)))
    assert {path.split("/")[0] for path in list_data_files(table.path)} == {
        "stored_day=2026-03-01"
    }


def test_files_are_sorted_by_clustering_key(spark, table):
    unsorted_rows = [
        (f"02-0{8 + n % 2} 00:00", f"s{n * 7 % 50}", n) for n in range(200)
    ]
    table.replace(make_counts_df(spark, *unsorted_rows))
    for path in list_data_files(table.path):
        names = pq.read_table(Path(table.path, path), columns=["name"])[
            "name"
        ].to_pylist()
        assert names == sorted(names)


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    merger = TableMerger(table, add_counts)
    initial_df = make_counts_df(
        spark, ("02-08 01:00", "a", 1), ("02-09 01:00", "a", 1), (None, "a", 1)
    )
    merger.merge(initial_df, "1")
    files_before = list_data_files(table.path)
    for _ in range(2):
        merger.merge(
            make_counts_df(spark, ("02-09 01:00", "a", 10), (None, "a", 20)), "2"
        )

    assert to_sorted_tuples(table.read().select("count")) == [(1,), (11,), (21,)]
    unchanged_files = files_before & list_data_files(table.path)
    assert {path.split("/")[0] for path in unchanged_files} == {"stored_day=2026-02-08"}


def test_merge_recovers_from_interrupted_partition_overwrite(spark, table, monkeypatch):
    merger = TableMerger(table, add_counts)
    merger.merge(make_counts_df(spark, ("02-08 01:00", "old", 1)), "1")

    def delete_partition_and_fail(self, rows):
        table.clear(["stored_day=2026-02-08"])
        raise InterruptedError

    updates_df = make_counts_df(spark, ("02-08 01:00", "new", 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", delete_partition_and_fail)
        merger.merge(updates_df, "2")
    merger.merge(updates_df, "2")

    assert to_sorted_tuples(table.read().select("name", "count")) == [
        ("new", 2),
        ("old", 1),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)
    session.conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch.new_scratch_path(session, "rows").startswith(
        "hdfs:///shared/spokehouse/rows-"
    )
