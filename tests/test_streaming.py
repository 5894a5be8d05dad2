"""Tests for streaming jobs under late data, mid-batch failures and batch retries."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from spokehouse import cli, schemas
from spokehouse.feeds import STATION_STATUS, SYSTEM_ALERTS
from spokehouse.sources.raw import FileDocumentStore, ParquetDocumentStore
from spokehouse.sources.tables import Table
from spokehouse.streaming.alerts import AlertTracker
from spokehouse.streaming.hourly_gold import RawToGoldJob, BronzeToGoldJob
from spokehouse.streaming.ingest import SnapshotIngest, WeatherIngest
from spokehouse.streaming.job import StreamJob, await_queries
from spokehouse.streaming.monitor import QualityMonitor
from spokehouse.streaming.replay import REPLAY_TRIGGER_INTERVAL, History, replay
from spokehouse.streaming.stations import (
    LatestStatusTracker,
    OutageTracker,
    ReportDeduplicator,
)
from tests import building
from tests.building import (
    list_data_files,
    naive_time,
    polls,
    second,
    make_feed_document,
    status,
)
from tests.comparing import to_sorted_tuples


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends bronze rows to the source and runs a job, like a scheduled run."""
    source_dir = str(tmp_path / "inbox")

    def run(start_job, *rows: dict) -> None:
        if rows:
            building.make_bronze_station_df(spark, list(rows)).write.mode(
                "append"
            ).parquet(source_dir)
        await_queries(
            start_job(
                spark.readStream.schema(schemas.BRONZE_STATION_STATUS).parquet(
                    source_dir
                )
            )
        )

    return run


def remove_last_commit(root: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(root).glob("progress/*/checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_closed_status(station_id: str, reported_at: str) -> dict:
    return status(station_id, reported_at, is_renting="0")


def test_replay_runs_one_batch_per_input_chunk_and_restarts_once(spark, root):
    job = StreamJob(spark, root, REPLAY_TRIGGER_INTERVAL)
    start_calls = []
    batch_rows = []

    def record_batch(batch_df, batch_id: int) -> None:
        batch_rows.extend(
            (row.num_bikes_available, batch_id) for row in batch_df.collect()
        )

    def start_job(bronze_df):
        start_calls.append(bronze_df)
        return [job._for_each_batch(bronze_df, "recorder", record_batch)]

    history_df = building.make_bronze_station_df(
        spark, [status("a", f"02-08 0{n}:00", n) for n in range(6)]
    )
    replay(start_job, History(history_df, F.col("last_reported")))
    assert len(start_calls) == 2 and not spark.streams.active
    assert sorted(batch_rows) == [(bikes, bikes // 2) for bikes in range(6)]


def test_late_report_merges_outages_across_days(spark, root, deliver):
    job = OutageTracker(spark, root)
    separate_outages = [
        make_closed_status("a", "02-08 22:30"),
        make_closed_status("a", "02-09 02:30"),
    ]
    deliver(job.start, *separate_outages, make_closed_status("b", "02-20 00:00"))
    unaffected_files = {
        path for path in list_data_files(job.table.path) if "02-20" in path
    }
    deliver(
        job.start, make_closed_status("a", "02-09 00:30"), status("a", "02-09 01:00")
    )
    remove_last_commit(root)
    deliver(job.start)

    assert to_sorted_tuples(job.table.read()) == [
        ("a", naive_time("02-08 22:30"), naive_time("02-09 02:30"), 3),
        ("b", naive_time("02-20 00:00"), naive_time("02-20 00:00"), 1),
    ]
    assert unaffected_files <= list_data_files(job.table.path)


def test_older_report_does_not_overwrite_latest_status(spark, root, deliver):
    job = LatestStatusTracker(spark, root)
    deliver(job.start, status("a", "02-09 10:00", None))
    deliver(job.start, status("a", "02-08 10:00", 9))
    remove_last_commit(root)
    deliver(job.start)
    assert to_sorted_tuples(
        job.read().select("reported_at", "bikes_available", "polls")
    ) == [(naive_time("02-09 10:00"), None, 2)]


def test_batch_retry_does_not_drop_or_duplicate_reports(spark, root, deliver):
    job = ReportDeduplicator(spark, root)
    deliver(job.start, status("a", "02-08 10:00", None))
    duplicate_report = status("a", "02-08 10:00", None, landed="03-08 00:00")
    deliver(job.start, duplicate_report, status("a", "02-08 10:00", 1))
    remove_last_commit(root)
    deliver(job.start)
    assert to_sorted_tuples(job.read().select("bikes_available")) == [(1,), (None,)]


def test_gold_recovers_from_failure_between_table_writes(
    spark, root, deliver, monkeypatch
):
    job = BronzeToGoldJob(spark, root)
    original_replace_partitions = Table.replace_partitions

    def start_job(bronze_df):
        return job.start(bronze_df, lambda: building.weather(spark, []))

    def fail_on_gold_write(table, rows):
        if table is job.table:
            raise InterruptedError
        original_replace_partitions(table, rows)

    deliver(start_job, status("a", "02-08 10:00", 2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_partitions", fail_on_gold_write)
        deliver(start_job, status("a", "02-08 10:30", 6, landed="02-20 00:00"))
    deliver(start_job)
    assert to_sorted_tuples(job.table.read().select("avg_bikes_available")) == [(4.0,)]


def test_gold_batch_rewrites_only_affected_hour_partitions(spark, root, deliver):
    job = BronzeToGoldJob(spark, root)
    start_job = partial(job.start, weather=lambda: building.weather(spark, []))
    deliver(start_job, status("a", "02-08 09:00", 1), status("a", "02-08 10:00", 2))
    files_before = list_data_files(root)
    deliver(
        start_job,
        status("a", "02-08 10:30", 6),
        status("a", None, 7, landed="02-08 11:00"),
    )

    rewritten_partitions = {
        path.split("/")[1] for path in files_before - list_data_files(root)
    }
    assert rewritten_partitions == {"stored_hour=2026-02-08T10"}
    gold_df = BronzeToGoldJob(spark, root, by_day=True).table.read()
    assert to_sorted_tuples(gold_df.select("avg_bikes_available")) == [
        (1.0,),
        (4.0,),
        (7.0,),
    ]


def test_invalid_rows_are_quarantined_once_with_failed_checks(spark, root, deliver):
    job = QualityMonitor(spark, root)
    deliver(job.start, status("fine", "02-08 10:00", None))
    deliver(job.start, status(None, "02-08 10:00", -1))
    remove_last_commit(root)
    deliver(job.start)

    assert to_sorted_tuples(
        job.quarantine.read().select("failed_checks.column_names")
    ) == [(["station_id", "bikes_available"],)]
    assert (
        to_sorted_tuples(job.rates.read().select("row_count", "failed_rows"))
        == [(2, 1)] * 3
    )


@pytest.mark.parametrize("layout", [ParquetDocumentStore, FileDocumentStore])
def test_snapshots_are_routed_to_station_alert_and_invalid_tables(
    spark, root, tmp_path, layout
):
    store = layout(spark, str(tmp_path / "raw"))
    job = SnapshotIngest(spark, root)
    await_queries(job.start(store.stream()))
    stations_payload = make_feed_document("stations", {"station_id": 7})
    store.land(polls(spark, (STATION_STATUS, "02-08 09:00", stations_payload)))
    await_queries(job.start(store.stream()))
    alert = {"alert_id": "x", "scope": {"level": 2}}
    store.land(
        polls(
            spark,
            (SYSTEM_ALERTS, "02-08 09:01", make_feed_document("alerts", alert)),
            (STATION_STATUS, "02-08 09:01", "<html>\n"),
        )
    )
    await_queries(job.start(store.stream()))

    assert to_sorted_tuples(job.stations.read().select("station_id", "hour")) == [
        ("7", "09")
    ]
    assert to_sorted_tuples(job.alerts.read().select("alert_id", "`scope.level`")) == [
        ("x", 2)
    ]
    assert to_sorted_tuples(job.invalid.read().select("feed", "payload")) == [
        (STATION_STATUS, "<html>\n")
    ]


def test_only_malformed_weather_line_is_quarantined(spark, root, warehouse):
    job = WeatherIngest(spark, root)
    payload = '{"dt":1}\n{"dt":\n\n{"dt":2}'
    warehouse.raw_weather.land(polls(spark, ("weather", "02-08 09:00", payload)))
    await_queries(job.start(warehouse.raw_weather.stream()))
    assert to_sorted_tuples(job.weather.read().select("dt")) == [(1,), (2,)]
    assert to_sorted_tuples(job.invalid.read().select("payload")) == [('{"dt":',)]


@pytest.mark.parametrize("order", [("dynamic", "weather"), ("weather", "dynamic")])
def test_gold_is_independent_of_stream_arrival_order(spark, warehouse, order):
    event_time = second("02-08 09:10")
    payloads = {
        "dynamic": make_feed_document(
            "stations", {"station_id": "a", "last_reported": event_time}
        ),
        "weather": json.dumps({"dt": event_time, "main": {"temp": 3}}) + "\nnot json",
    }
    for source in order:
        polls_df = polls(spark, (STATION_STATUS, "02-09 00:00", payloads[source]))
        getattr(warehouse, f"raw_{source}").land(polls_df)
        assert cli.main(["stream", warehouse.root], spark) == 0

    job = RawToGoldJob(spark, f"{warehouse.root}/live")
    assert to_sorted_tuples(job.table.read().select("station_id", "temperature")) == [
        ("a", 3.0)
    ]
    assert to_sorted_tuples(job.invalid.read().select("payload")) == [("not json",)]


def test_late_snapshot_does_not_overwrite_alert_summary(spark, root, warehouse):
    job = AlertTracker(spark, root)
    for poll_id, (fetched_at, summary) in enumerate(
        [("02-08 10:00", "new"), ("02-08 09:00", "old")]
    ):
        payload = make_feed_document("alerts", {"alert_id": "x", "summary": summary})
        warehouse.raw_dynamic.land(
            polls(spark, (SYSTEM_ALERTS, fetched_at, payload), first_id=poll_id)
        )
        await_queries(job.start(warehouse.raw_dynamic.stream()))
    assert to_sorted_tuples(job.read()) == [
        ("x", naive_time("02-08 09:00"), naive_time("02-08 10:00"), 2, None, "new", 0)
    ]
