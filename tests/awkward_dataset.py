"""A small dataset of edge cases that still conforms to the declared schemas.

All data is synthetic, and the malformed documents are intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from spokehouse.schemas import STATION_FLAGS
from spokehouse.sources.dataset import TABLE_SCHEMAS
from tests.building import (
    make_arrow_table,
    utc_time,
    keys,
    make_station_info_row,
    make_poll_rows,
    second,
    make_feed_document,
)

# The last two sort differently by code point than by UTF-16 code unit.
STATION_IDS = ["hub", "a", "A", "a ", "", "7", "é", "twin", "far", "ｚ", "\U0001d49c"]
FLAG_VALUES = ["1", "1", "1", "0", "0", "true", "FALSE", "True", "2", "-1", "00"]
FLAG_VALUES += [" 1", "1\n", "yes", "", None]
REPORT_GAPS_SECONDS = [1, 600, 1800, 1801, 3600, 3600, 7200, 7201]
FIRST = second("02-17 00:00")
LAST = second("02-27 23:00")
LOAD_DAYS = [date(2026, 2, day) for day in (19, 20, 26, 28)]

NON_OBJECT_PAYLOADS = [
    "",
    " \n",
    "null",
    "[]",
    '[{"data":{"stations":[{"station_id":"x"}]}}]',
    "<html>\n502\n</html>\n",
    '{"data":{"stations":[{"station_id":"cut"},{"stat',
    '{"data":{"stations":[{"station_id":"tail"}]}} and more',
    '{"data":{"stations":[{"station_id":"one"}]}}{"data":null}',
    "{'data':{'stations':[{'station_id':'quoted'}]}}",
]
PAYLOADS_WITHOUT_RECORDS = [
    "{}",
    '{"error":{"code":500}}',
    '{"data":null}',
    '{"data":5}',
    '{"data":{}}',
    '{"data":{"stations":null,"alerts":null}}',
    '{"data":{"stations":"none","alerts":{}}}',
    '{"data":{"stations":[],"alerts":[]}}',
]


def _maybe_corrupt(rng: random.Random, value, *edge_values):
    return rng.choice(edge_values) if rng.random() < 0.08 else value


def _make_station_record(rng: random.Random, station_id, reported_at) -> dict:
    vehicles = [
        {"vehicle_type_id": type_id, "count": rng.choice([0, 0, 2, -2])}
        for type_id in "112"
    ]
    return {
        "station_id": _maybe_corrupt(rng, station_id, None, station_id),
        "last_reported": _maybe_corrupt(
            rng, reported_at, None, 86400, -1, 0, reported_at + 40 * 86400
        ),
        "num_bikes_available": _maybe_corrupt(
            rng, rng.choice([0, 0, 1, 2, 3, 15, 16]), None, -1, 255
        ),
        "num_bikes_disabled": _maybe_corrupt(rng, rng.randrange(2), None, -3),
        "num_ebikes_available": _maybe_corrupt(rng, rng.randrange(3), None),
        "num_docks_available": _maybe_corrupt(rng, rng.choice([0, 4, 19]), None, -1),
        "num_docks_disabled": _maybe_corrupt(rng, 0, None, 1),
        "num_scooters_available": _maybe_corrupt(rng, None, 3),
        "vehicle_types_available": _maybe_corrupt(
            rng, vehicles, None, [], [None], [{"count": 1}]
        ),
    }


def _make_station_status_rows(rng: random.Random) -> list[dict]:
    rows = []
    for station_id in STATION_IDS:
        reported_at = FIRST
        while reported_at < LAST:
            # Polls land only twice a day, so most reports are hours old.
            scheduled_at = utc_time("02-17 11:00") + timedelta(
                hours=12 * ((reported_at - FIRST) // 43200)
            )
            for _ in range(5 if station_id == "hub" else rng.choice([1, 1, 1, 2])):
                flags = {name: rng.choice(FLAG_VALUES) for name in STATION_FLAGS.names}
                landed_at = min(
                    scheduled_at + timedelta(days=_maybe_corrupt(rng, 0, 1, 3)),
                    utc_time("02-27 23:00"),
                )
                row = {
                    **_make_station_record(rng, station_id, reported_at),
                    **flags,
                    **keys(landed_at),
                }
                rows += [row] * _maybe_corrupt(rng, 1, 2)
            reported_at += _maybe_corrupt(
                rng,
                rng.choice(REPORT_GAPS_SECONDS),
                3600 - reported_at % 3600,
                3600,
                30000,
            )
    constant_status = {
        "station_id": "steady",
        "num_bikes_available": 4,
        "is_renting": "0",
    }
    rows += [
        {**constant_status, "last_reported": timestamp, **keys(utc_time("02-27 21:00"))}
        for timestamp in range(FIRST, LAST, 3600)
    ]
    rng.shuffle(rows)
    return rows


def _make_weather_document(rng: random.Random, observed_at: int) -> dict:
    condition = {
        "main": rng.choice(["Clear", "Rain", "clear", None]),
        "description": "sky",
        "id": 8,
    }
    return {
        "cod": 200,
        "name": "Großstadt",
        "dt": _maybe_corrupt(rng, observed_at, None, 86400, observed_at - 90000),
        "main": {
            "temp": _maybe_corrupt(
                rng, rng.randrange(-40, 60) / 4, None, -50, 60, 60.5, -0.1
            )
        },
        "wind": _maybe_corrupt(rng, {"speed": rng.randrange(3) / 2, "deg": 90}, None),
        "rain": rng.choice([None, None, None, {"1h": 0.5}, {"3h": 2.0}, {"1h": -1.0}]),
        "snow": _maybe_corrupt(rng, None, {"1h": 1.25}, {"3h": -0.5}),
        "sys": {"sunrise": observed_at - 9000},
        "weather": _maybe_corrupt(rng, [condition, {"main": "Mist"}], None, [], [None]),
    }


def _make_weather_obs_rows(rng: random.Random) -> list[dict]:
    rows = []
    for hour_start in range(FIRST - 7200, LAST + 7200, 3600):
        landed_at = utc_time("02-16 22:00") + timedelta(
            seconds=hour_start - FIRST + 7200
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            document = _make_weather_document(
                rng, hour_start + rng.choice([0, 0, 5, 3599, -120])
            )
            ingest_date = min(day for day in LOAD_DAYS if day >= landed_at.date())
            rows += [
                {**document, **keys(landed_at), "ingest_date": ingest_date}
            ] * _maybe_corrupt(rng, 1, 2)
    return rows


def _make_alert_record(rng: random.Random) -> dict:
    return {
        "alert_id": rng.choice(["x", "x", "X", "y", "", None]),
        "type": rng.choice(["closure", "CLOSURE", None]),
        "summary": rng.choice(['Línea "1"\nclosed', "ｚ", "\U0001d49c", "", None]),
        "station_ids": rng.choice(
            [["hub", "hub", None], ["a", "nowhere"], [""], [], None]
        ),
        "last_updated": rng.choice([1, 2, 2, None]),
    }


def _make_system_alert_rows(rng: random.Random) -> list[dict]:
    hours = [
        utc_time("02-26 11:00") + timedelta(hours=n)
        for n in (0, 1, 5, 10, 12, 24, 28, 33, 34, 36)
    ]
    return [
        {
            **_make_alert_record(rng),
            "scope_region": rng.choice(["r", None]),
            **keys(hour),
        }
        for hour in hours
        for _ in range(7)
    ]


def _make_station_info_rows(rng: random.Random) -> list[dict]:
    lat_offsets = {
        "hub": 0,
        "twin": 0,
        "a": 0.002,
        "A": 0.0045,
        "a ": 0.0071,
        "7": -0.0031,
        "far": 0.5,
    }
    rows = []
    for day in (18, 19, 21, 22, 26):
        for station_id in [
            *lat_offsets,
            *lat_offsets,
            "ｚ",
            "\U0001d49c",
            "é",
            "",
            "unseen",
            None,
        ]:
            lat = 40 + lat_offsets.get(station_id, -0.0083)
            position = {"é": (0.0, 0.0), "": (None, -74.0)}.get(
                station_id, (lat, -74.0)
            )
            attributes = {
                "name": _maybe_corrupt(rng, "Dock", "Dock ", None),
                "capacity": _maybe_corrupt(rng, 20, 0, None, 21),
                "region_id": {"hub": None, "a": None}.get(
                    station_id, _maybe_corrupt(rng, "r", "R")
                ),
            }
            rows.append(
                make_station_info_row(
                    len(rows), station_id, *position, date(2026, 2, day), **attributes
                )
            )
    rows.append(
        make_station_info_row(
            len(rows), "far", 40.5, -74.0, date(2026, 3, 1), capacity=9
        )
    )
    return rows


def _make_feed_polls(rng: random.Random) -> list[dict]:
    def make_stations_payload(fetched_at: str) -> str:
        records = [
            {
                **_make_station_record(
                    rng, station_id, second(fetched_at) - rng.randrange(4000)
                ),
                "is_renting": rng.choice([1, 0, True, False, None]),
                "kiosk": {"modem": {}},
            }
            for station_id in ("hub", "hub", "a", 7, 1815592914100000003)
        ]
        text = make_feed_document("stations", *records, {}, None)
        return rng.choice([text, json.dumps(json.loads(text), indent=1) + "\r\n"])

    def make_alerts_payload() -> str:
        extras = [
            {"scope": {"region": "r", "level": 2, "zone": {"a": {"b": {"c": 1.5e-3}}}}},
            {
                "scope": None,
                "Type": "upper",
                "hour": 3,
                "odd `name`.x": True,
                "nothing": None,
            },
            {"scope": {}, "mixed": 1, "times": [{"start": 1}, {}], "empty": {}},
            {
                "mixed": {"now": "an object"},
                "": "unnamed",
                "big": 123456789012345678901234,
            },
        ]
        return make_feed_document(
            "alerts", *({**_make_alert_record(rng), **extra} for extra in extras), None
        )

    entries = []
    for fetched_at in (
        "02-27 21:00",
        "02-27 21:59:59",
        "02-27 23:10",
        "02-28 00:29",
        "02-28 00:30",
    ):
        entries += [
            ("station_status", fetched_at, make_stations_payload(fetched_at))
        ] * rng.choice([1, 3])
        entries += [
            ("system_alerts", fetched_at, make_alerts_payload()) for _ in range(2)
        ]
    for feed in ("station_status", "system_alerts"):
        entries += [
            (feed, "02-27 11:30", payload) for payload in PAYLOADS_WITHOUT_RECORDS
        ]
        entries += [
            (feed, "02-27 21:30", payload) for payload in PAYLOADS_WITHOUT_RECORDS
        ]
    entries += [
        ("station_status", "02-27 23:20", payload) for payload in NON_OBJECT_PAYLOADS
    ]
    entries += [
        ("system_alerts", "02-28 00:40", payload) for payload in NON_OBJECT_PAYLOADS
    ]
    entries += [
        (feed, "02-28 04:00", make_alerts_payload())
        for feed in ("Station_Status", "", "a/b=ü %41+")
    ]
    rng.shuffle(entries)
    return make_poll_rows(*entries)


def _make_static_polls() -> list[dict]:
    def make_station(station_id, name: str) -> dict:
        return {
            "station_id": station_id,
            "name": name,
            "lat": 41,
            "rental_uris": {"web": "w"},
        }

    feed = "station_information"
    return make_poll_rows(
        (
            feed,
            "02-28 00:00",
            make_feed_document(
                "stations", make_station("a", "first"), make_station("a", "last")
            ),
        ),
        (
            feed,
            "02-27 23:59",
            make_feed_document(
                "stations", make_station("a", "older"), make_station(7, "number")
            ),
        ),
        (
            feed,
            "02-26 05:00",
            make_feed_document(
                "stations", make_station("A", "same day"), make_station(None, "x")
            ),
        ),
        (
            feed,
            "02-28 00:00",
            make_feed_document(
                "stations", make_station("far", "too old"), make_station("new", "n")
            ),
        ),
        (feed, "02-28 00:00", make_feed_document("stations", {"station_id": "new"})),
        (
            feed,
            "02-28 09:00",
            make_feed_document("stations", make_station("hub", "broken"))[:-1],
        ),
        (
            feed + " ",
            "02-28 09:00",
            make_feed_document("stations", make_station("hub", "other feed")),
        ),
        (
            "system_information",
            "02-28 00:00",
            '{"data":{"name":"Wheels","apps":{"ios":"i"}}}',
        ),
        ("system_information", "02-28 00:00", '{"error":1}'),
        ("no data", "02-27 00:00", '{"data":{}}'),
        ("", "02-27 00:00", "﻿\n\n"),
    )


def _make_weather_polls(rng: random.Random) -> list[dict]:
    def make_json_line(observed_at: str) -> str:
        return json.dumps(
            {**_make_weather_document(rng, second(observed_at)), "unknown": [1]}
        )

    responses = [
        ("02-27 21:00", make_json_line("02-27 21:00")),
        (
            "02-27 22:00",
            f"{make_json_line('02-27 21:59')}\r\n \n{make_json_line('02-27 22:01')}\n",
        ),
        ("02-27 23:00", make_json_line("02-27 23:00")),
        ("02-27 23:59", '{"cod":401,"message":"no"}'),
        ("02-28 00:00", f"{make_json_line('02-28 00:00')}\n[1]"),
        ("02-28 00:30", make_json_line("02-28 00:20")),
        ("02-28 01:00", ""),
        ("03-01 00:00", make_json_line("02-27 20:00")),
    ]
    return make_poll_rows(
        *(("weather", fetched_at, payload) for fetched_at, payload in responses)
    )


def _make_discovery_polls() -> list[dict]:
    urls = [
        "https://user@feeds.example:8443/a b/%41.json;v=1?next=/x#top",
        "https://feeds.example",
        "https://feeds.example?x=/y",
        "//feeds.example/p",
        "/relative?x",
        "bare.json#/f",
        "",
        None,
    ]
    names = [
        "station_status",
        "system_alerts",
        "Station_Status",
        "system_alerts ",
        "%s",
        "",
        None,
    ]
    links = [{"name": name, "url": url} for name in names for url in urls] + [{}, None]
    discovery_json = json.dumps(
        {"data": {"en": {"feeds": links}, "EN": {"feeds": links[:3]}, "v": 2}}
    )
    payloads = [
        discovery_json,
        discovery_json,
        discovery_json + "]",
        '{"data":{"fr":{"feeds":[{"name":"a"}]}}}',
    ]
    return make_poll_rows(
        *(("discovery", "02-28 09:05:07", text) for text in payloads),
        *(
            ("discovery", "03-01 00:00", text)
            for text in [discovery_json, *PAYLOADS_WITHOUT_RECORDS]
        ),
        *(("discovery", "03-01 00:00", text) for text in NON_OBJECT_PAYLOADS),
    )


def write(output_dir: Path, seed: int = 1) -> str:
    """Write the dataset to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    tables = {
        "station_status": _make_station_status_rows(rng),
        "system_alerts": _make_system_alert_rows(rng),
        "station_info": _make_station_info_rows(rng),
        "weather_obs": _make_weather_obs_rows(rng),
        "feed_polls": _make_feed_polls(rng),
        "static_polls": _make_static_polls(),
        "weather_polls": _make_weather_polls(rng),
        "discovery_polls": _make_discovery_polls(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
