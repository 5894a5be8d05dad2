"""Tests that sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from spokehouse.analytics import sketches
from spokehouse.queries import quality
from tests.comparing import to_sorted_tuples, run_sql


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate two days of 100,000 readings each, with station cardinality far above sketch capacity."""
    row_id = F.col("id")
    frequent_station = F.when(row_id % 100 < 5, "five").when(
        row_id % 1000 >= 961, "nearly four"
    )
    return spark.range(200_000, numPartitions=7).select(
        F.lit(2026).alias("year"),
        F.lit(2).alias("month"),
        (8 + F.floor(row_id / 100_000)).alias("day"),
        F.coalesce(frequent_station, (row_id % 150_000).cast("string")).alias(
            "station_id"
        ),
        F.timestamp_seconds(row_id % 150_000).alias("reported_at"),
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    values_sql = """
        SELECT landing_day, measure, list(value ORDER BY value) FROM (
            UNPIVOT (SELECT landing_day, bikes_available AS bikes,
                            date_diff('second', reported_at, landing_hour) + 3600 AS lag_seconds
                     FROM {{typed_station_readings}})
            ON bikes, lag_seconds INTO NAME measure VALUE value
        ) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in to_sorted_tuples(run_sql(data_dir, values_sql))}
    actual = to_sorted_tuples(quality.approx_availability_quantiles(spark, data_dir))

    assert [row[:3] for row in actual] == sorted(
        ((*key, percentile) for key in exact for percentile in (10, 50, 90, 99)),
        key=repr,
    )
    for day, measure, percentile, count, estimate in actual:
        sorted_values = exact[day, measure]
        assert count == len(sorted_values) and estimate in sorted_values
        assert (
            bisect_left(sorted_values, estimate) <= count * (percentile + 1) / 100 + 1
        )
        assert (
            bisect_right(sorted_values, estimate) >= count * (percentile - 1) / 100 - 1
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    counts_sql = """
        SELECT days.landing_day, count(*) FILTER (own),
               count(DISTINCT (station_id, reported_at)) FILTER (own),
               count(DISTINCT station_id) FILTER (own),
               count(DISTINCT (station_id, reported_at)), count(DISTINCT station_id)
        FROM (SELECT DISTINCT landing_day FROM {{dated_readings}}) days
        JOIN {{dated_readings}} polls ON days.landing_day - polls.landing_day BETWEEN 0 AND 6,
        LATERAL (SELECT days.landing_day = polls.landing_day AS own)
        GROUP BY ALL
    """
    actual = to_sorted_tuples(quality.approx_distinct_reports(spark, data_dir))
    for row, exact in zip(
        actual, to_sorted_tuples(run_sql(data_dir, counts_sql)), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_approx_distinct_counts_beyond_sketch_capacity(crowd):
    actual = to_sorted_tuples(sketches.estimate_distinct_counts(crowd))
    window_dfs = [crowd.filter("day = 9"), crowd]
    expected = [
        df.select(*columns).distinct().count()
        for df in window_dfs
        for columns in (["station_id", "reported_at"], ["station_id"])
    ]
    assert actual[1][2:] == pytest.approx(expected, rel=0.05)

    with_duplicates = to_sorted_tuples(
        sketches.estimate_distinct_counts(crowd.unionByName(crowd).repartition(3))
    )
    assert [row[2:] for row in with_duplicates] == [row[2:] for row in actual]


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    counts_sql = """
        SELECT landing_day, station_id, count(*),
               (sum(count(*)) OVER (PARTITION BY landing_day))::BIGINT
        FROM {{typed_station_readings}}
        WHERE station_id IS NOT NULL
        GROUP BY landing_day, station_id
    """
    exact = {
        row[:2]: row[2:] for row in to_sorted_tuples(run_sql(data_dir, counts_sql))
    }
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_tuples(quality.approx_heavy_stations(spark, data_dir))
    }

    assert {
        key for key, (count, total) in exact.items() if count >= 0.05 * total
    } <= set(actual)
    for key, (estimate, daily_total) in actual.items():
        count, total = exact[key]
        assert (
            daily_total == total
            and count >= 0.04 * total
            and abs(estimate - count) <= 0.01 * total
        )


def test_heavy_hitters_beyond_sketch_capacity(crowd):
    actual = to_sorted_tuples(sketches.find_heavy_hitter_stations(crowd))
    assert [row[1] for row in actual] == ["five", "five"]
    assert [row[2] for row in actual] == pytest.approx([5000, 5000], abs=1000)
