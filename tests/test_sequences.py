"""Tests for the day-partitioned time series operators against sequential reference implementations."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from spokehouse.operators import sequences
from spokehouse.schemas import BOOL, STRING, TIMESTAMP, build_struct
from tests.building import make_df
from tests.comparing import to_sorted_tuples

EVENT_SCHEMA = build_struct(series=STRING, moment=TIMESTAMP, state=BOOL)


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[datetime, bool]]]:
    """Generate series of 1 to 60 events, with runs within a day, over many days and across empty days."""
    rng = random.Random(3)
    events_by_series = {}
    for i in range(60):
        timestamp = datetime(2026, 2, 8)
        state = rng.random() < 0.5
        events = []
        for _ in range(1 + i):
            events.append((timestamp, state))
            timestamp += timedelta(hours=rng.choice([1, 1, 2, 7, 12, 24, 100]))
            state ^= rng.random() < (0.05, 0.3, 0.9)[i % 3]
        events_by_series[f"s{i}"] = events
    return events_by_series


@pytest.fixture(scope="module")
def events(spark, series):
    rows = [
        dict(zip(EVENT_SCHEMA.names, (name, *event)))
        for name in series
        for event in series[name]
    ]
    random.Random(4).shuffle(rows)
    return make_df(spark, rows, EVENT_SCHEMA)


def test_adjacent_events_match_reference(events, series):
    expected = set()
    for name, series_events in series.items():
        times = [None, *(timestamp for timestamp, _ in series_events), None]
        expected.update((name, *triple) for triple in zip(times, times[1:], times[2:]))

    adjacent_df = sequences.with_adjacent_events(events, ["series"], "moment")
    actual = to_sorted_tuples(
        adjacent_df.select("series", "previous_moment", "moment", "next_moment")
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_runs_match_reference(events, series):
    expected = set()
    for name, series_events in series.items():
        runs = [
            list(run) for _, run in groupby(series_events, key=lambda event: event[1])
        ]
        end_times = [*(run[0][0] for run in runs[1:]), None]
        expected.update(
            (name, run[0][1], run[0][0], end, len(run))
            for run, end in zip(runs, end_times)
        )

    actual = to_sorted_tuples(sequences.runs(events, ["series"], "moment", "state"))
    assert len(actual) == len(expected) and set(actual) == expected


def test_nested_interval_does_not_end_session(spark):
    start = datetime(2026, 2, 8)
    hour_offsets = [(0, 10), (1, 2), (12, 12), (15, 16)]
    rows = [
        {
            "series": "s",
            "start": start + timedelta(hours=a),
            "end": start + timedelta(hours=b),
        }
        for a, b in hour_offsets
    ]
    intervals_df = make_df(
        spark, rows, build_struct(series=STRING, start=TIMESTAMP, end=TIMESTAMP)
    )
    sessions_df = sequences.with_session_start(
        intervals_df, ["series"], "start", "end", max_gap=7200
    )
    session_starts = to_sorted_tuples(sessions_df.select("session_start"))
    assert sorted(timestamp.hour for (timestamp,) in session_starts) == [0, 0, 0, 15]
