"""Tests that gold aggregation keeps each station in one partition, regardless of task count."""

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import gold
from spokehouse.schemas import SILVER_WEATHER, STATION_FLAGS
from spokehouse.session import is_large
from spokehouse.sources.tables import create_empty_df
from tests.comparing import assert_same_rows
from tests.costs import costs, with_small_tasks

ROWS, STATIONS, HOURS = 60_000, 400, 24


@pytest.fixture
def readings(spark, tmp_path):
    """Return skewed readings where one hot key has half the rows and any value may be null."""

    def random_int_or_null(seed: str, max_value: int):
        return F.nullif(F.pmod(F.xxhash64("id", F.lit(seed)), max_value + 1), F.lit(0))

    session = with_small_tasks(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    station = random_int_or_null("station", STATIONS).cast("string")
    session.range(ROWS, numPartitions=2).select(
        F.timestamp_seconds(
            random_int_or_null("hour", HOURS) * 3600 + F.col("id") % 3600
        ).alias("reported_at"),
        F.when(F.col("id") % 2 == 0, "hub").otherwise(station).alias("station_id"),
        *(
            (random_int_or_null(name, 4) - 2).alias(f"{name}_available")
            for name in gold.MEASURES
        ),
        *(
            (random_int_or_null(name, 2) == 1).alias(name)
            for name in STATION_FLAGS.names
        ),
    ).write.parquet(str(tmp_path / "silver"))
    silver_df = session.read.parquet(str(tmp_path / "silver"))
    assert is_large(silver_df)
    return silver_df


def test_hourly_rows_of_a_station_share_one_partition(readings, tmp_path):
    session = readings.sparkSession
    hourly_df = gold.build_station_weather_hourly(
        readings, create_empty_df(session, SILVER_WEATHER)
    )
    with costs(session, tmp_path) as metrics:
        station_partitions = hourly_df.select(
            "station_id", F.spark_partition_id()
        ).collect()
    assert (
        len(set(station_partitions)) == STATIONS + 2
        and len({partition_id for _, partition_id in station_partitions}) > 1
    )
    assert metrics["shuffled_rows"] < ROWS / 2, "the hub is combined before the shuffle"


@pytest.mark.parametrize("extra_keys", [(), ("bikes_available",)])
def test_totals_by_station_match_plain_group_by(readings, extra_keys):
    actual_df = gold.aggregate_hourly_totals(readings, *extra_keys, by_station=True)
    expected_df = gold.aggregate_hourly_totals(readings, *extra_keys)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
