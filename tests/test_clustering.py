"""Tests for clustering daily partitions by station and for file skipping on key lookups."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.queries.models import station_file_clustering
from spokehouse.schemas import STRING, TIMESTAMP, LONG, build_struct
from spokehouse.sources import clustering
from spokehouse.sources.scratch import ScratchWorkspace
from spokehouse.sources.tables import rebalance_for_write, day_table
from tests.building import list_data_files
from tests.comparing import assert_same_rows, run_sql

READING_SCHEMA = build_struct(moment=TIMESTAMP, station=STRING, number=LONG)


def readings(spark, num_rows: int, days: int = 1):
    """Generate skewed rows: a third are duplicates on a hot key, the rest span 500 stations and null."""
    row_id = F.col("id")
    is_hot_key = row_id % 3 == 0
    station_index = F.pmod(F.xxhash64(row_id), 501)
    return spark.range(num_rows, numPartitions=8).select(
        F.timestamp_seconds(row_id % days * 86400).alias("moment"),
        F.when(is_hot_key, "250 hub")
        .when(station_index < 500, station_index.cast("string"))
        .alias("station"),
        F.when(~is_hot_key, row_id).alias("number"),
    )


def read_stations_by_file(table) -> dict[str, list]:
    return {
        path: pq.read_table(Path(table.path, path), columns=["station"])[
            "station"
        ].to_pylist()
        for path in list_data_files(table.path)
    }


def assert_only_hot_key_is_split(table) -> None:
    file_counts_by_partition = defaultdict(Counter)
    for path, stations in read_stations_by_file(table).items():
        file_counts_by_partition[path.split("/")[0]].update(set(stations))
    for file_counts in file_counts_by_partition.values():
        assert file_counts.pop("250 hub") > 1 and set(file_counts.values()) == {1}


@pytest.fixture
def table(spark, tmp_path):
    return day_table(
        spark, str(tmp_path / "readings"), READING_SCHEMA, "moment", ("station",)
    )


@pytest.fixture
def small_tasks(spark):
    """Lower the advisory partition size from 64 MB to 1 MB so small inputs span several tasks."""
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(config_key, "1m")
    yield
    spark.conf.unset(config_key)


def test_partition_above_advisory_size_is_split_by_station(spark, table, small_tasks):
    table.replace(readings(spark, 600_000))
    assert len(list_data_files(table.path)) >= 8 and table.read().count() == 600_000
    assert_only_hot_key_is_split(table)


def test_key_lookup_skips_files_by_key_range(spark, table):
    df = readings(spark, 20_000, days=2)
    replace(
        table, file_limit=clustering.fractional_row_limit(16, at_least=100)
    ).replace(df)
    assert max(map(len, read_stations_by_file(table).values())) <= 10_000 / 16
    assert_same_rows(table.read(), df)
    for station in ("37", None):
        lookup_df = table.read_key(station)
        assert len(lookup_df.inputFiles()) == 2
        assert_same_rows(lookup_df, df.filter(F.col("station").eqNullSafe(station)))
    assert table.read_key("unknown").inputFiles() == []

    table.append(readings(spark, 1))
    assert (
        table.read_key("250 hub").count() == 6667 + 1
    ), "a file without a range is read"


def test_batched_overwrite_replaces_entire_table(spark, table, monkeypatch):
    monkeypatch.setattr(clustering, "FILES_PER_STEP", 1)
    table.replace(readings(spark, 30, days=3))
    df = readings(spark, 2000, days=2)
    row_limited_table = replace(table, file_limit=clustering.target_row_limit(100))
    row_limited_table.overwrite(df)
    assert_same_rows(table.read(), df)
    assert_only_hot_key_is_split(table)
    row_limited_table.overwrite(df.limit(0))
    assert table.is_built() and table.read().isEmpty()


@pytest.mark.parametrize("limit", [None, clustering.target_row_limit(5)])
def test_clustered_write_evaluates_input_once(spark, table, limit):
    udf_calls = spark.sparkContext.accumulator(0)
    counted_station = F.udf(lambda station: udf_calls.add(1) or station, "string")(
        "station"
    )
    replace(table, file_limit=limit).replace(
        readings(spark, 50).withColumn("station", counted_station)
    )
    assert udf_calls.value == 50


def test_large_unclustered_partition_is_written_by_multiple_tasks(spark, small_tasks):
    df = spark.range(400_000, numPartitions=8).select(
        F.lit(1).alias("day"), F.md5(F.hex("id"))
    )
    rebalanced_df = rebalance_for_write(df, ["day"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len(set(rebalanced_df.toArrow()["task"].to_pylist())) > 1


@pytest.mark.parametrize("by_key", [True, False])
def test_recomputing_lost_shuffle_output_yields_each_row_once(
    spark, tmp_path, small_tasks, by_key
):
    spark.range(100_000, numPartitions=8).select(
        F.lit(1).alias("day"), (F.col("id") % 3).alias("name"), "id", F.md5(F.hex("id"))
    ).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    if by_key:
        with ScratchWorkspace(spark, "test") as workspace:
            (batch,) = clustering.iter_clustered_batches(
                df, ["day"], "name", clustering.target_row_limit(10_000), workspace
            )
        shuffled_rows = batch.rows
    else:
        shuffled_rows = rebalance_for_write(df, ["day"])
    shuffled_rows = shuffled_rows.toLocalIterator()
    row_ids = [next(shuffled_rows).id]
    # Simulate executor loss by dropping its map outputs; the remaining partitions are recomputed.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    row_ids += [row.id for row in shuffled_rows]
    assert sorted(row_ids) == list(range(100_000))


def test_clustered_history_preserves_rows_and_respects_file_limits(spark, data_dir):
    file_stats = station_file_clustering(spark, data_dir).toArrow()
    totals_sql = """
        SELECT data_date::DATE AS landing_day, station_id, count(*) AS records,
               sum(bikes_available)::BIGINT AS bikes
        FROM {{silver_station_status}} GROUP BY ALL
    """
    assert_same_rows(file_stats.select(range(4)), run_sql(data_dir, totals_sql))
    rows_per_day = Counter()
    for row in file_stats.to_pylist():
        rows_per_day[row["landing_day"]] += row["records"]
    for row in file_stats.to_pylist():
        row_limit = max(-(-rows_per_day[row["landing_day"]] // 16), 100)
        assert row["largest_file_rows"] <= row_limit and row["day_files"] <= 64
        assert row["files"] == 1 or 2 * row["records"] > row_limit
