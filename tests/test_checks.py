"""Tests that each data quality check reports exactly the expected violations."""

import pytest

from spokehouse.expectations import DECLARED_CHECKS
from spokehouse.operators import checks
from spokehouse.operators.checks import (
    AcceptedRange,
    NotNull,
    Unique,
    UniqueCombination,
)
from spokehouse.schemas import DOUBLE, STRING, build_struct
from spokehouse.streaming.monitor import QUALITY_CHECKS
from tests.building import make_df
from tests.comparing import to_sorted_tuples

ROWS = [("a", -50.0), ("a", 60.0), ("", 60.5), (None, None), (None, None), ("b", -50.5)]


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        [{"id": key, "value": value} for key, value in ROWS],
        build_struct(id=STRING, value=DOUBLE),
    )


@pytest.mark.parametrize(
    ("check", "violations"),
    [
        (NotNull("id"), [(None, None), (None, None)]),
        (AcceptedRange("value", -50, 60), [("", 60.5), ("b", -50.5)]),
        (AcceptedRange("value", lowest=-50), [("b", -50.5)]),
        (AcceptedRange("value", highest=60), [("", 60.5)]),
        (Unique("id"), [("a", 2)]),
        (UniqueCombination(("id", "value")), [(None, None, 2)]),
    ],
)
def test_check_finds_and_counts_violations(rows, check, violations):
    assert to_sorted_tuples(check.violations(rows)) == violations
    report_df = checks.quality_report({"table": rows}, {"table": [check]})
    columns = ",".join(check.columns)
    assert to_sorted_tuples(report_df) == [
        ("table", check.name, columns, len(violations), False)
    ]


def test_row_is_reported_once_per_failed_check(rows):
    violations_df = checks.find_row_violations(
        rows, [NotNull("id"), NotNull("value")]
    ).select("column_names")
    assert to_sorted_tuples(violations_df) == [("id",), ("id",), ("value",), ("value",)]


def test_stream_monitor_applies_declared_station_checks():
    assert set(QUALITY_CHECKS.values()) == set(DECLARED_CHECKS["silver_station_status"])
