"""Tests for physical plan properties that affect performance at scale."""

import pytest
from pyspark.sql import DataFrame

from spokehouse.analytics import movements
from spokehouse.operators import gold
from spokehouse.queries import analyses, documents, inputs
from spokehouse.session import set_initial_shuffle_partitions
from tests.comparing import assert_same_rows


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "analysis", [movements.hourly_flows, movements.stockout_episodes]
)
def test_time_series_analyses_scan_once_with_column_pruning(
    spark, sample_dir, analysis
):
    plan = get_executed_plan(analysis(inputs.readings(spark, sample_dir)))
    assert plan.count("FileScan") == 1
    assert "vehicle_types_available" not in plan and "is_renting" not in plan


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(analyses.top_empty_stations(spark, sample_dir))
    assert "10, Partial" in plan


def test_documents_are_validated_once(spark, sample_dir):
    plan = get_executed_plan(documents.payload_field_census(spark, sample_dir))
    assert plan.count("from_json") == 1


def test_initial_shuffle_partitions_are_set_only_when_unconfigured(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configured = spark.newSession()
    unconfigured = spark.newSession()
    unconfigured.conf.unset("spark.sql.shuffle.partitions")
    for session in (configured, unconfigured):
        set_initial_shuffle_partitions(session)
    assert (
        configured.conf.get(conf_key, None),
        unconfigured.conf.get(conf_key, None),
    ) == (None, "4000")


def test_gold_output_is_identical_without_weather_broadcast_join(spark, sample_dir):
    broadcast_df = gold.build_station_weather_hourly(*inputs.history(spark, sample_dir))
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_df)

    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_df = gold.build_station_weather_hourly(
        *inputs.history(no_broadcast_session, sample_dir)
    )
    assert "Broadcast" not in get_executed_plan(shuffled_df)
    assert_same_rows(shuffled_df, broadcast_df)
