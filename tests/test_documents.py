"""Tests for raw document handling: manifests, inventory, quarantine and schema inference."""

import re

import pytest

from spokehouse.functions.clock import DAY_PARTITION_KEYS
from spokehouse.operators import discovery, flatten, snapshots
from spokehouse.plans import inspection, static_feeds
from spokehouse.queries import documents as document_queries
from spokehouse.queries.statements import statement
from tests.building import documents, polls, make_feed_document
from tests.comparing import to_arrow_table, to_sorted_tuples, assert_same_rows, run_sql

UUID_SUFFIX_PATTERN = r"_[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\.json"


@pytest.mark.parametrize("cadence", ["dynamic", "static"])
def test_manifest_assigns_unique_object_name_per_request(spark, data_dir, cadence):
    manifest_df = getattr(document_queries, f"{cadence}_feed_manifest")(spark, data_dir)
    expected = run_sql(data_dir, statement(f"{cadence}_requests"))
    assert_same_rows(manifest_df.drop("object_name"), expected)

    pairs = to_sorted_tuples(manifest_df.select("object_stem", "object_name"))
    assert all(name is None for stem, name in pairs if stem is None)
    non_null_pairs = [(stem, name) for stem, name in pairs if stem is not None]
    assert all(
        re.fullmatch(re.escape(stem) + UUID_SUFFIX_PATTERN, name)
        for stem, name in non_null_pairs
    )
    assert len({name for _, name in non_null_pairs}) == len(non_null_pairs)


def test_unreadable_discovery_documents_are_quarantined(spark, tmp_path):
    payloads = [
        '{"data":{"en":{"feeds":[]}}}',
        '{"data":{"fr":{"feeds":[]}}}',
        '{"data":{"en"',
    ]
    polls_df = polls(
        spark, *(("discovery", "02-08 09:00", payload) for payload in payloads)
    )
    inspection.write_request_manifest(
        polls_df, discovery.dynamic_manifest, str(tmp_path)
    )
    rejected_df = spark.read.parquet(str(tmp_path / "unreadable"))
    assert to_sorted_tuples(rejected_df.select("poll_id", "reason")) == [
        (2, "no_feed_list"),
        (3, "invalid"),
    ]


def test_inventory_counts_one_file_per_poll(spark, data_dir):
    inventory_df = document_queries.landing_file_inventory(spark, data_dir)
    expected = run_sql(data_dir, statement("landed_file_counts"))
    assert_same_rows(inventory_df.drop("stored_bytes"), expected)
    assert inventory_df.filter("stored_bytes < files").isEmpty()


def test_triage_quarantines_invalid_payloads_unchanged(spark, tmp_path):
    malformed_payload = '{"data":{"stations":[\n {"station_id":"é'
    polls_df = polls(
        spark,
        ("station_status", "02-08 09:00", make_feed_document("stations", {})),
        ("station_status", "02-08 09:00", malformed_payload),
    )
    inspection.triage_snapshots(polls_df, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert to_sorted_tuples(quarantined_df.select("poll_id", "payload")) == [
        (2, malformed_payload)
    ]


def test_every_alert_field_is_flattened_to_a_column(spark):
    flat_alert = {
        "alert_id": 7,
        "Type": "upper",
        "type": "lower",
        "hour": 3,
        "mixed": 1,
        "none": None,
    }
    nested_alert = {
        "scope": {"zone": {"share": 0.5}},
        "mixed": "one",
        "times": [{"end": 2}],
        "empty": {},
    }
    raw_df = documents(
        spark,
        (
            "system_alerts",
            "02-08 09:00",
            make_feed_document("alerts", flat_alert, nested_alert),
        ),
    )

    rows = to_arrow_table(
        snapshots.extract_alert_rows(raw_df, snapshots.infer_alert_schema(raw_df))
    ).to_pylist()
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    partition_values = {"year": "2026", "month": "02", "day": "08", "hour": "09"}
    assert non_null_fields == [
        {
            "alert_id": "7",
            "type": "lower",
            "Type_2": "upper",
            "hour_2": 3,
            "mixed": "1",
            **partition_values,
        },
        {
            "scope.zone.share": 0.5,
            "mixed": "one",
            "times": [{"end": 2}],
            **partition_values,
        },
    ]
    assert "none" in rows[0]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    records = [
        {"station_id": "a", "num_bikes_available": "many", "last_reported": 1},
        {
            "station_id": "b",
            "vehicle_types_available": {"not": ["a list"]},
            "last_reported": 2,
        },
        {"station_id": "c", "num_bikes_available": 3, "last_reported": 3},
    ]
    raw_df = documents(
        spark,
        ("station_status", "02-08 09:00", make_feed_document("stations", *records)),
    )
    columns = ("station_id", "num_bikes_available", "last_reported")
    stations_df = snapshots.extract_station_rows(raw_df).select(*columns)
    assert to_sorted_tuples(stations_df) == [
        ("a", None, 1),
        ("b", None, 2),
        ("c", 3, 3),
    ]


def test_inferred_numeric_types_are_not_narrowed_to_observed_values(spark):
    payload = make_feed_document("plans", {"price": 3.0, "days": 30, "code": 10**22})
    schemas = static_feeds.infer_feed_schemas(
        documents(spark, ("prices", "02-08 00:00", payload))
    )
    plan_schema = schemas["prices"]["plans"].dataType.elementType
    assert (
        plan_schema.simpleString()
        == "struct<code:decimal(38,0),days:bigint,price:double>"
    )


def test_leaf_fields_are_extracted_at_any_depth(spark):
    alert = {"leaf": [1, [2]]}
    for _ in range(7):
        alert = {"in": alert, "hollow": {}}
    raw_df = documents(
        spark, ("system_alerts", "02-08 09:00", make_feed_document("alerts", alert))
    )
    leaf_fields_df = flatten.explode_leaf_fields(
        snapshots.explode_variant_records(raw_df).select("record"), "record"
    )
    assert to_sorted_tuples(leaf_fields_df) == [("in." * 7 + "leaf", "list", None, 2.0)]


def test_builds_one_table_per_static_feed(spark, tmp_path):
    raw_df = documents(
        spark,
        (
            "prices",
            "02-08 00:00",
            make_feed_document("plans", {"id": "a", "fee": {"base": 1}}, {"id": "b"}),
        ),
        (
            "prices",
            "02-09 00:00",
            make_feed_document("plans", {"id": "c", "fee": {"base": 1.5}}),
        ),
        ("prices", "02-09 00:00", '{"data":{"plans":[{"id":"cut'),
        ("system", "02-08 00:00", '{"data":{"name":"Wheels","languages":["en"]}}'),
        ("system", "02-08 00:00", '{"error":1}'),
        ("silent", "02-08 00:00", '{"data":null}'),
        ("versions", "02-08 00:00", make_feed_document("versions", "2.3", "3.0")),
        ("zones", "02-08 00:00", make_feed_document("zones")),
    ).drop("hour")
    for _ in range(2):
        tables = static_feeds.build_feed_tables(raw_df, str(tmp_path))

    assert set(tables) == {"prices", "system", "versions", "zones"}
    assert to_sorted_tuples(tables["versions"].read().select("versions")) == [
        ("2.3",),
        ("3.0",),
    ]
    assert tables["zones"].read().isEmpty()
    prices_df = (
        tables["prices"]
        .read()
        .select("id", "`fee.base`", "list_index", *DAY_PARTITION_KEYS[2:])
    )
    assert to_sorted_tuples(prices_df) == [
        ("a", 1.0, 0, "08"),
        ("b", None, 1, "08"),
        ("c", 1.5, 0, "09"),
    ]
    assert to_sorted_tuples(tables["system"].read().select("name", "languages")) == [
        ("Wheels", ["en"])
    ]
    catalog_df = static_feeds.build_column_catalog(spark, tables)
    assert ("prices", "fee.base", "double", 3, 2) in to_sorted_tuples(catalog_df)


def test_station_table_contains_every_listed_station(spark, data_dir):
    catalog_df = document_queries.static_feeds_to_tables(spark, data_dir)
    station_id_stats_df = catalog_df.filter(
        "feed = 'station_information' AND column_name = 'station_id'"
    )
    expected_sql = """
        SELECT count(*) AS row_count, count(entry ->> 'station_id') AS filled_rows
        FROM (SELECT unnest(json_extract(payload, '$.data.stations[*]')) AS entry FROM static_polls
              WHERE feed = 'station_information' AND json_valid(payload))
    """
    assert_same_rows(
        station_id_stats_df.select("row_count", "filled_rows"),
        run_sql(data_dir, expected_sql),
    )
