"""Tests that interrupted jobs leave tables consistent and that run cost does not grow with history."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse import schemas
from spokehouse.learning import next_hour
from spokehouse.plans import models
from spokehouse.sources import filesystem
from spokehouse.sources.scratch import ScratchWorkspace
from spokehouse.sources.tables import Table, open_bucketed_table, day_table
from spokehouse.streaming.job import await_queries
from spokehouse.streaming.stations import (
    LatestStatusTracker,
    OutageTracker,
    ReportDeduplicator,
)
from tests import building
from tests.building import (
    list_data_files,
    make_weather_row,
    naive_time,
    polls,
    second,
    status,
)
from tests.comparing import to_sorted_tuples

TIMESTAMPED_SCHEMA = schemas.build_struct(moment=schemas.TIMESTAMP, number=schemas.LONG)


def make_daily_df(spark, num_days: int):
    return spark.range(num_days).select(
        F.timestamp_seconds(F.col("id") * 86400).alias("moment"),
        F.col("id").alias("number"),
    )


def deliver(spark, source_dir: Path, start_job, *rows: dict) -> None:
    building.make_bronze_station_df(spark, list(rows)).write.mode("append").parquet(
        str(source_dir)
    )
    await_queries(
        start_job(
            spark.readStream.schema(schemas.BRONZE_STATION_STATUS).parquet(
                str(source_dir)
            )
        )
    )


def test_interrupted_append_completes_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    def move_then_interrupt(*args):
        original_move(*args)
        raise InterruptedError

    original_move = filesystem.move
    table = Table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, ("number",))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", move_then_interrupt)
        table.append(make_daily_df(spark, 3), once_as="load")
    for _ in range(2):
        table.append(make_daily_df(spark, 3), once_as="load")
    assert to_sorted_tuples(table.read().select("number")) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("divided", [True, False])
def test_failed_rebuild_leaves_existing_table_readable(spark, tmp_path, divided):
    table = (
        day_table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, "moment")
        if divided
        else Table(spark, str(tmp_path), TIMESTAMPED_SCHEMA)
    )
    table.replace(make_daily_df(spark, 3))
    failing_col = F.when(F.col("number") < 4, F.col("number")).otherwise(
        F.raise_error("stopped")
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(make_daily_df(spark, 5).withColumn("number", failing_col))
    assert table.is_built() and table.read().count() == 3
    table.replace(make_daily_df(spark, 1))
    assert table.is_built() and to_sorted_tuples(table.read().select("number")) == [
        (0,)
    ]


def test_weather_date_filter_is_pushed_down_as_range_predicates(spark, warehouse):
    weather_rows = [
        make_weather_row("02-08 23:58", loaded=date(2026, 2, 9)),
        make_weather_row("02-09 01:00"),
        make_weather_row("02-01 01:00"),
    ]
    warehouse.bronze_weather.append(
        building.make_bronze_weather_df(spark, weather_rows)
    )
    bronze_df = warehouse.bronze_weather.read()
    affected_df = bronze_df.filter(
        models.weather_date_filter(bronze_df.filter("ingest_date = '2026-02-09'"))
    )
    assert affected_df.count() == 2
    plan = affected_df._jdf.queryExecution().toString()
    assert f"GreaterThanOrEqual(dt,{second('02-08 00:00')})" in plan


def test_outage_batch_prunes_unaffected_day_partitions(spark, tmp_path):
    job = OutageTracker(spark, str(tmp_path / "job"))
    source_dir = tmp_path / "inbox"
    outage_rows = [
        status("a", time, is_renting="0")
        for time in ("02-01 10:00", "02-08 23:00", "02-09 00:30")
    ]
    deliver(spark, source_dir, job.start, *outage_rows[:2])
    (old_file,) = Path(job.table.path).glob("stored_day=2026-02-01/part-*")
    original_bytes = old_file.read_bytes()
    # Deliberately corrupt the file so that any read of this partition fails.
    old_file.write_bytes(b"?" * len(original_bytes))
    deliver(spark, source_dir, job.start, outage_rows[2])
    old_file.write_bytes(original_bytes)
    assert to_sorted_tuples(job.table.read().select("last_seen_at", "polls")) == [
        (naive_time("02-01 10:00"), 1),
        (naive_time("02-09 00:30"), 2),
    ]


def test_latest_status_is_rewritten_only_at_compaction_interval(spark, tmp_path):
    job = LatestStatusTracker(spark, str(tmp_path / "job"), buckets=2, compact_every=2)
    files_by_batch = []
    for hour in range(3):
        deliver(
            spark, tmp_path / "inbox", job.start, status("a", f"02-08 0{hour}:00", hour)
        )
        assert to_sorted_tuples(job.read().select("bikes_available", "polls")) == [
            (hour, hour + 1)
        ]
        files_by_batch.append(list_data_files(job.state.table.path))
    assert (
        not files_by_batch[0]
        and files_by_batch[1]
        and files_by_batch[1] == files_by_batch[2]
    )


def test_report_deduplicator_compacts_small_files_in_day_partition(spark, tmp_path):
    job = ReportDeduplicator(spark, str(tmp_path / "job"), max_small_files=2)
    file_counts = []
    for hour in range(3):
        deliver(
            spark, tmp_path / "inbox", job.start, status("a", f"02-08 0{hour}:00", hour)
        )
        file_counts.append(len(list_data_files(job.table.path)))
    assert file_counts == [1, 2, 1]
    assert to_sorted_tuples(job.read().select("bikes_available")) == [(0,), (1,), (2,)]


def test_bucket_count_is_persisted_with_table(spark, tmp_path):
    open_bucketed_table(spark, str(tmp_path), TIMESTAMPED_SCHEMA, "number", buckets=3)
    assert (
        len(
            open_bucketed_table(
                spark, str(tmp_path), TIMESTAMPED_SCHEMA, "number"
            ).folders_of(make_daily_df(spark, 99))
        )
        == 3
    )
    with pytest.raises(ValueError, match="3 buckets"):
        open_bucketed_table(
            spark, str(tmp_path), TIMESTAMPED_SCHEMA, "number", buckets=4
        )


def test_scratch_workspace_cleans_up_its_tables(spark):
    with ScratchWorkspace(spark, "test") as workspace:
        materialized_dfs = [workspace.keep(spark.range(size)) for size in (1, 2)]
        first_file, second_file = (
            Path(df.inputFiles()[0].removeprefix("file://")) for df in materialized_dfs
        )
        workspace.free(materialized_dfs[0])
        assert not first_file.exists() and second_file.exists()
    assert not second_file.exists()


@pytest.mark.parametrize("rows", [3, 49, 50])
def test_model_fits_small_training_sets(spark, rows):
    train_df = spark.range(rows).select(
        F.col("id").cast("double").alias("x"), (2.0 * F.col("id")).alias("label")
    )
    scored_df, _ = next_hour._fit_and_predict(
        train_df, spark.range(1).select(F.lit(100.0).alias("x")), ("x",), "gaussian"
    )
    assert scored_df.first().prediction == pytest.approx(200, rel=0.01)
