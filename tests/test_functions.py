"""Tests for column expressions, on inputs where Spark's built-in casts and parsers differ."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from spokehouse.functions import clock, geo, json_text, values
from spokehouse.schemas import DOUBLE, STRING, LONG, build_struct
from tests.awkward_dataset import NON_OBJECT_PAYLOADS, PAYLOADS_WITHOUT_RECORDS
from tests.building import make_df
from tests.comparing import to_arrow_table


def apply(spark, column_fn, inputs, data_type=STRING) -> list:
    df = make_df(
        spark, [{"value": value} for value in inputs], build_struct(value=data_type)
    )
    return to_arrow_table(df.select(column_fn(F.col("value")))).column(0).to_pylist()


def test_flag_parses_only_boolean_literals_and_integers(spark):
    expected = {
        **dict.fromkeys(["1", "true", "TRUE", "2", "-1", "007", "9" * 30], True),
        **dict.fromkeys(["0", "false", "False", "00", "-0"], False),
        **dict.fromkeys(
            ["", " 1", "1\n", "true ", "yes", "t", "1.0", "falſe", None], None
        ),
    }
    assert apply(spark, values.flag, expected) == list(expected.values())


def test_rounds_half_away_from_zero(spark):
    numbers = [2.5, -0.5, -2.5, 0.49, 3.0, math.nan, None]
    assert apply(spark, values.whole_number, numbers, DOUBLE) == [
        3,
        -1,
        -3,
        0,
        3,
        None,
        None,
    ]


def test_url_path_is_not_percent_decoded(spark):
    expected = {
        "https://feeds.example:8443/a%20b/c.json?next=/d#e": "/a%20b/c.json",
        "https://feeds.example": "",
        "https://feeds.example?x=/y": "",
        "/only/path with space": "/only/path with space",
        "relative.json#/x": "relative.json",
        None: None,
    }
    assert apply(spark, values.url_path, expected) == list(expected.values())


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    # Synthetic payloads that lenient parsers accept.
    lenient_payloads = [
        '{"a":1},{"b":2}',
        '{"a":1}]',
        '{"a":NaN}',
        '{"a":[1,]}',
        '{"a":"x\ny"}',
        "5",
        None,
    ]
    valid = [*PAYLOADS_WITHOUT_RECORDS, ' {\n "a": "}]"\n}\r\n']
    invalid = [*NON_OBJECT_PAYLOADS, *lenient_payloads]
    results = apply(spark, json_text.is_json_object, valid + invalid)
    assert results == [True] * len(valid) + [False] * len(invalid)


def test_is_json_object_rejects_truncated_documents(spark):
    payload = json.dumps(
        {"data": {"stations": [{"id": 'a"}', "n": [1, {}]}, {"x": None}]}, "ttl": 6}
    )
    truncated = [payload[:end] for end in range(len(payload))] + [
        payload[start:] for start in range(1, len(payload))
    ]
    assert not any(apply(spark, json_text.is_json_object, truncated))


def test_get_json_type_classifies_values(spark):
    json_strings = ['"1"', "1", "1.5", "1e300", "true", "[]", "{}", "null"]
    json_types = apply(
        spark, lambda col: json_text.get_json_type(F.parse_json(col)), json_strings
    )
    assert json_types == [
        "string",
        "number",
        "number",
        "number",
        "boolean",
        "list",
        "object",
        "null",
    ]


@pytest.mark.parametrize(
    ("second", "day", "stamp"),
    [
        (0, date(1970, 1, 1), "19700101_000000"),
        (-1, date(1969, 12, 31), "19691231_235959"),
        (1770595199, date(2026, 2, 8), "20260208_235959"),
    ],
)
def test_time_functions_use_utc_regardless_of_session_time_zone(
    spark, second, day, stamp
):
    def build_time_parts(epoch_seconds):
        timestamp = F.timestamp_seconds(epoch_seconds)
        hour_start_seconds = F.unix_seconds(clock.hour_start(timestamp))
        return F.struct(
            clock.utc_date(timestamp),
            clock.format_compact_timestamp(timestamp),
            hour_start_seconds,
        )

    (actual,) = apply(spark, build_time_parts, [second], LONG)
    assert list(actual.values()) == [day, stamp, second // 3600 * 3600]


def test_haversine_distance_handles_antimeridian(spark):
    def distance_to_mirrored_point(lon):
        east, west = (
            F.struct(F.lit(0.0).alias("lat"), x.alias("lon")) for x in (lon, -lon)
        )
        return geo.haversine_distance_m(east, west)

    metres_per_degree = geo.EARTH_RADIUS_M * math.pi / 180
    expected = [metres_per_degree, 180 * metres_per_degree, 0]
    assert apply(
        spark, distance_to_mirrored_point, [179.5, 90.0, 0.0], DOUBLE
    ) == pytest.approx(expected)
