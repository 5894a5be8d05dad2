"""Skew-resistant time series operators.

A window partitioned only by station would sort all of a hot station's reports in one task. These
operators partition each series by day instead, then use only the first and last row of each day
to resolve day boundaries. Results are exact for gaps of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    periods_since_epoch,
    seconds_between,
)


def with_adjacent_events(
    events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add ``previous_<name>`` (lag) and ``next_<name>`` (lead) for each non-key column.

    The values are null at the start and end of a series. Each daily partition is padded with the
    last event before it and the first event after it. ``time_col`` must be unique within a series.
    """
    value_columns = [name for name in events.columns if name not in keys]
    events_with_day = events.withColumn(
        "_day", periods_since_epoch(time_col, SECONDS_PER_DAY)
    )
    day_boundaries = events_with_day.groupBy(*keys, "_day").agg(
        F.struct(
            *(F.min_by(name, time_col).alias(name) for name in value_columns)
        ).alias("first"),
        F.struct(
            *(F.max_by(name, time_col).alias(name) for name in value_columns)
        ).alias("last"),
    )
    series_window = Window.partitionBy(*keys).orderBy("_day")
    adjacent_events = F.array(
        F.lag("last").over(series_window), F.lead("first").over(series_window)
    )
    padding_rows = day_boundaries.withColumn("outside", adjacent_events).select(
        *keys, "_day", F.inline(F.array_compact("outside"))
    )

    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    padded = events_with_day.withColumn("_own", F.lit(True)).unionByName(
        padding_rows, allowMissingColumns=True
    )
    with_lag_lead = padded.withColumns(
        {
            **{
                f"previous_{name}": F.lag(name).over(day_window)
                for name in value_columns
            },
            **{f"next_{name}": F.lead(name).over(day_window) for name in value_columns},
        }
    )
    return with_lag_lead.filter("_own").drop("_day", "_own")


def runs(
    events: DataFrame, keys: Sequence[str], time_col: str, state_col: str
) -> DataFrame:
    """Return one row per maximal run of consecutive events with the same non-null ``state_col``.

    ``started_at`` is the time of the run's first event, ``ended_at`` is the time of the first
    event after the run (null if there is none), and ``events`` is the run length. ``time_col``
    must be unique within a series.
    """
    day_window = Window.partitionBy(*keys, "_day").orderBy(time_col)
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = events.withColumn(
        "_day", periods_since_epoch(time_col, SECONDS_PER_DAY)
    ).withColumns(
        {
            "place": F.row_number().over(day_window),
            "past_last": F.count("*").over(full_day_window) + 1,
            "turns": ~F.col(state_col).eqNullSafe(F.lag(state_col).over(day_window)),
        }
    )
    segments = numbered.filter("turns").select(
        *keys,
        state_col,
        "place",
        F.col(time_col).alias("started_at"),
        F.lead(time_col).over(day_window).alias("ended_at"),
        (
            F.coalesce(F.lead("place").over(day_window), "past_last") - F.col("place")
        ).alias("events"),
    )

    # A segment in the middle of a day is a complete run and gets its own window partition (lane).
    # The first and last segments of all days share one partition, where a day's last segment ends
    # at the next day's first event, or merges with that segment if their states match.
    is_complete_run = (F.col("place") > 1) & F.col("ended_at").isNotNull()
    merge_window = Window.partitionBy(*keys, "lane").orderBy("started_at")
    is_same_state = F.lag(state_col).over(merge_window).eqNullSafe(F.col(state_col))
    is_continuation = is_same_state & F.lag("ended_at").over(merge_window).isNull()
    return (
        segments.withColumn("lane", F.when(is_complete_run, F.col("started_at")))
        .withColumns(
            {
                "run_start": F.when(~is_continuation, F.col("started_at")),
                "ended_at": F.coalesce(
                    "ended_at", F.lead("started_at").over(merge_window)
                ),
            }
        )
        .withColumn("run_start", F.max("run_start").over(merge_window))
        .groupBy(*keys, "lane", state_col, "run_start")
        .agg(
            F.max_by("ended_at", "started_at").alias("ended_at"),
            F.sum("events").alias("events"),
        )
        .select(
            *keys,
            state_col,
            F.col("run_start").alias("started_at"),
            "ended_at",
            "events",
        )
    )


def with_session_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Add ``session_start``, grouping intervals at most ``max_gap`` seconds apart into sessions.

    Intervals may overlap. Pre-aggregate each series to a few intervals per hour at most, so that
    the window partition size depends on the time range rather than the event volume.
    """
    series_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_previous_end = F.max(end_col).over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = max_previous_end.isNull() | (
        seconds_between(max_previous_end, start_col) > max_gap
    )
    return intervals.withColumn(
        "session_start", F.when(is_new_session, F.col(start_col))
    ).withColumn("session_start", F.max("session_start").over(series_window))


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its ``time_col``.

    ``time_col`` must be unique per key on the right. Uses a union and forward fill, so no row
    pairs are generated. Both sides should already be aggregated to a time grain such as daily.
    """
    value_columns = [name for name in right.columns if name not in (*keys, time_col)]
    versions = right.select(*keys, time_col, F.struct(*value_columns).alias("_version"))
    unioned = left.withColumn("_is_left", F.lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    latest_version = F.last("_version", ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(time_col, F.asc_nulls_first("_is_left"))
    )
    matched = unioned.withColumn("_version", latest_version).filter("_is_left")
    return matched.select(*left.columns, "_version.*")


def build_hourly_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one row per hour from the earliest to the latest hour in ``column``, inclusive."""
    epoch_seconds = F.unix_seconds(column)
    bounds = df.agg(
        F.min(epoch_seconds).alias("first"), F.max(epoch_seconds).alias("last")
    )
    hour_starts = bounds.select(
        F.explode(F.sequence("first", "last", F.lit(SECONDS_PER_HOUR))).alias("start")
    )
    return hour_starts.select(F.timestamp_seconds("start").alias(column))
