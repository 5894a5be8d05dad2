"""Tests that valid but irregular JSON documents lose no records. Expected rows are hand-computed."""

import json

from spokehouse.feeds import STATION_STATUS, SYSTEM_ALERTS
from spokehouse.operators import discovery, flatten, snapshots
from spokehouse.plans import static_feeds
from spokehouse.streaming.ingest import SnapshotIngest
from spokehouse.streaming.job import await_queries
from tests.building import utc_time, documents, polls, make_feed_document
from tests.comparing import to_sorted_tuples

MIXED_STATIONS_PAYLOAD = """{"data": {"stations": [
    {"station_id": "a", "num_bikes_available": 3.0, "is_renting": 1}, 5, [1], "text", null,
    {"station_id": 7, "num_bikes_available": "4", "last_reported": 9007199254740993,
     "vehicle_types_available": [{"vehicle_type_id": "1", "count": 2.5}]},
    {"station_id": "c", "num_bikes_available": "many", "last_reported": 1e30}
]}}"""
STATION_COLUMNS = ("station_id", "num_bikes_available", "last_reported", "is_renting")
EXPECTED_STATIONS = [
    ("7", 4, 9007199254740993, None),
    ("a", 3, None, "1"),
    ("b", 1, None, None),
    ("c", None, None, None),
    *[(None, None, None, None)] * 4,
]
DUPLICATE_KEY_PAYLOAD = (
    '{"ttl":1,"ttl":2,"data":{"alerts":[{"alert_id":"old","alert_id":"a"}]}}'
)


def land_mixed_documents(spark, warehouse) -> None:
    regular_payload = make_feed_document(
        "stations", {"station_id": "b", "num_bikes_available": 1}
    )
    alerts = make_feed_document(
        "alerts", {"alert_id": "x", "last_updated": 8.0}, 5, {"alert_id": "y"}
    )
    entries = [
        (STATION_STATUS, MIXED_STATIONS_PAYLOAD),
        (STATION_STATUS, regular_payload),
        (SYSTEM_ALERTS, alerts),
    ]
    warehouse.raw_dynamic.land(
        polls(spark, *((feed, "02-08 09:00", payload) for feed, payload in entries))
    )


def assert_no_records_lost(stations_df, alerts_df) -> None:
    assert to_sorted_tuples(stations_df.select(*STATION_COLUMNS)) == EXPECTED_STATIONS
    assert (
        stations_df.filter("station_id = '7'")
        .first()
        .vehicle_types_available[0]["count"]
        == 3
    )
    assert to_sorted_tuples(alerts_df.select("alert_id", "last_updated")) == [
        ("x", 8),
        ("y", None),
        (None, None),
    ]


def test_streaming_ingest_preserves_all_records(spark, warehouse, tmp_path):
    land_mixed_documents(spark, warehouse)
    job = SnapshotIngest(spark, str(tmp_path / "job"))
    await_queries(job.start(warehouse.raw_dynamic.stream()))
    assert_no_records_lost(job.stations.read(), job.alerts.read())


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    raw_df = documents(spark, (SYSTEM_ALERTS, "02-08 09:00", DUPLICATE_KEY_PAYLOAD))
    leaf_df = flatten.explode_leaf_fields(
        snapshots.explode_variant_records(raw_df).select("record"), "record"
    )
    assert to_sorted_tuples(leaf_df.select("field", "text_value")) == [
        ("alert_id", "a")
    ]
    assert to_sorted_tuples(
        snapshots.profile_record_fields(raw_df).select("member", "records")
    ) == [("alert_id", 1)]
    table = static_feeds.build_feed_tables(raw_df.drop("hour"), str(tmp_path))[
        SYSTEM_ALERTS
    ]
    assert to_sorted_tuples(table.read().select("alert_id")) == [("a",)]
    discovery_payload = (
        '{"ttl":1,"ttl":1,"data":{"en":{"feeds":[{"name":"n","url":"/n"}]}}}'
    )
    assert (
        discovery.build_feed_catalog(
            polls(spark, (None, "02-08 09:00", discovery_payload))
        ).count()
        == 1
    )


def test_daily_tables_evolve_schema_and_preserve_grain_across_runs(spark, tmp_path):
    initial_payload = '{"data":{"plans":[{"id":1,"price":3,"old":true,"tiers":[{"from":1}]},{"id":2}]}}'
    evolved_payload = """{"data":{"note":"new","extras":[{"n":1}],
        "plans":[{"id":"x","price":3.5,"tiers":[{"to":2.5}]}]}}"""
    for day, payload in [
        ("02-08", initial_payload),
        ("02-09", evolved_payload),
        ("02-09", evolved_payload),
    ]:
        raw_df = documents(spark, ("prices", f"{day} 00:00", payload)).drop("hour")
        table = static_feeds.build_feed_tables(raw_df, str(tmp_path))["prices"]
    for df in (table.read(), spark.read.parquet(table.path)):
        assert to_sorted_tuples(
            df.select("id", "price", "old", "`data.note`", "tiers")
        ) == [
            ("1", 3.0, True, None, [{"from": 1, "to": None}]),
            ("2", None, None, None, None),
            ("x", 3.5, None, "new", [{"from": None, "to": 2.5}]),
        ]


def test_extra_field_in_one_document_does_not_change_grain(spark, tmp_path):
    base_payload = make_feed_document(
        "stations", *({"station_id": station_id} for station_id in "abc")
    )
    payload_with_note = base_payload.replace('{"stations"', '{"note":"hi","stations"')
    raw_df = documents(
        spark,
        *(
            ("station_information", "02-08 00:00", payload)
            for payload in (base_payload, payload_with_note)
        ),
    )
    stations_df = static_feeds.build_feed_tables(raw_df.drop("hour"), str(tmp_path))[
        "station_information"
    ].read()
    assert to_sorted_tuples(stations_df.select("station_id", "`data.note`")) == [
        (station_id, note) for station_id in "abc" for note in ("hi", None)
    ]


def test_mixed_type_feed_list_preserves_element_positions(spark):
    feeds = [
        {"name": "station_status", "url": "/a"},
        "stray",
        None,
        {"name": "gbfs", "url": "/b"},
    ]
    document = json.dumps({"data": {"en": {"feeds": feeds}}})
    polls_df = polls(spark, ("discovery", "02-08 09:00", document))
    assert to_sorted_tuples(
        discovery.explode_feed_list(polls_df).select("list_index", "feed", "url")
    ) == [
        (0, "station_status", "/a"),
        (1, None, None),
        (2, None, None),
        (3, "gbfs", "/b"),
    ]
    assert discovery.find_unparseable_documents(polls_df).isEmpty()
