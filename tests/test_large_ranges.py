"""Tests that computing per-file key ranges does not buffer the file path for every row."""

from pathlib import Path

from pyspark.sql import functions as F

from spokehouse.schemas import STRING, build_struct
from spokehouse.sources.clustering import KeyRanges
from tests.costs import costs

NUM_ROWS = 300_000


def test_task_memory_does_not_scale_with_path_length(spark, tmp_path):
    path = str(tmp_path.joinpath(*["folder" * 40] * 3))
    station = F.format_string("%03d", F.col("id") % 500).alias("station")
    spark.range(NUM_ROWS, numPartitions=1).select(station).write.parquet(
        f"{path}/day=1"
    )
    key_ranges = KeyRanges(
        spark, path, ("day",), build_struct(station=STRING)["station"]
    )
    with costs(spark, tmp_path) as metrics:
        key_ranges.store(["day=1"])
    assert metrics["task_memory"] < NUM_ROWS * len(path) * 0.75
    (data_file,) = Path(path).glob("day=1/part-*")
    assert [Path(file_path).name for file_path in key_ranges.files_for("499")] == [
        data_file.name
    ]
    assert key_ranges.files_for("500") == []


def test_key_ranges_of_small_files_are_computed_without_sorting(spark, tmp_path):
    path = str(tmp_path / "table")
    station_index = F.col("id") % 500
    station = F.when(F.col("id") > 0, F.format_string("%03d", station_index)).alias(
        "station"
    )
    spark.range(NUM_ROWS, numPartitions=3).select(station).write.parquet(
        f"{path}/day=1"
    )
    key_ranges = KeyRanges(
        spark, path, ("day",), build_struct(station=STRING)["station"]
    )
    with costs(spark, tmp_path) as metrics:
        key_ranges.store(["day=1"])
    assert metrics["reader_memory"] == 0
    assert [len(key_ranges.files_for(key)) for key in ("000", "499", None, "500")] == [
        3,
        3,
        1,
        0,
    ]
