"""Approximate daily statistics computed with mergeable sketches.

Each task aggregates its own rows and only the sketches are shuffled, so the cost does not depend
on station or report cardinality, or on data skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.grains import filter_valid_readings
from spokehouse.functions.clock import (
    SECONDS_PER_HOUR,
    landing_day,
    landing_hour,
    seconds_between,
)

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Sketches keep the 2 ** 14 lowest hashes: exact up to that cardinality, then 0.8% standard error.
DISTINCT_SKETCH_BITS = 14
# With this many counters, the error in a station's count is below 0.2% of the day's rows.
FREQUENCY_COUNTERS = 1000


def estimate_quantiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate daily percentiles of bike count and of report age at the end of the landing hour."""
    measures = readings.select(
        landing_day().alias("landing_day"),
        F.col("bikes_available").alias("bikes"),
        (seconds_between("reported_at", landing_hour()) + SECONDS_PER_HOUR).alias(
            "lag_seconds"
        ),
    ).unpivot("landing_day", ["bikes", "lag_seconds"], "measure", "value")
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        measures.filter(F.col("value").isNotNull())
        .groupBy("landing_day", "measure")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent", F.get(F.lit(list(percentiles)), "place"))
        .select("landing_day", "measure", "percent", "value_count", "estimate")
    )


def estimate_distinct_counts(readings: DataFrame) -> DataFrame:
    """Estimate distinct reports and stations per landing day and per trailing 7-day window.

    The 7-day counts are unions of the daily sketches, so the polls are scanned only once. A theta
    sketch depends only on the set of values, so row order and duplicates do not affect it.
    """
    key_hashes = {
        "reports": F.xxhash64("station_id", "reported_at"),
        "stations": F.xxhash64("station_id"),
    }
    daily_sketches = (
        filter_valid_readings(readings)
        .groupBy(landing_day().alias("day"))
        .agg(
            F.count("*").alias("polls"),
            *(
                F.theta_sketch_agg(key_hash, DISTINCT_SKETCH_BITS).alias(name)
                for name, key_hash in key_hashes.items()
            ),
        )
    )
    is_same_day = F.col("days_on") == 0

    def estimate_union(sketch):
        return F.theta_sketch_estimate(F.theta_union_agg(sketch, DISTINCT_SKETCH_BITS))

    return (
        daily_sketches.withColumn("days_on", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "days_on").alias("landing_day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("polls"))).alias("polls"),
            *(
                estimate_union(F.when(is_same_day, F.col(name))).alias(name)
                for name in key_hashes
            ),
            *(estimate_union(name).alias(f"{name}_7d") for name in key_hashes),
        )
        .filter(F.col("polls").isNotNull())
    )


def find_heavy_hitter_stations(
    readings: DataFrame, min_share: float = 0.045
) -> DataFrame:
    """Return stations whose estimated share of a landing day's rows is at least ``min_share``.

    The default is halfway between 4% and 5%, with a margin to each well above the sketch error.
    """
    top_k = int(1 / min_share) + 2
    return (
        readings.filter(F.col("station_id").isNotNull())
        .groupBy(landing_day().alias("landing_day"))
        .agg(
            F.count("*").alias("day_rows"),
            F.expr(f"approx_top_k(station_id, {top_k}, {FREQUENCY_COUNTERS})").alias(
                "top"
            ),
        )
        .select(
            "landing_day",
            F.inline("top").alias("station_id", "estimated_rows"),
            "day_rows",
        )
        .filter(F.col("estimated_rows") >= min_share * F.col("day_rows"))
    )
