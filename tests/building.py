"""Helpers for building input rows and DataFrames. All test data is synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.operators import silver
from spokehouse.sources.raw import add_partition_columns


def utc_time(text: str) -> datetime:
    """Parse a string such as ``"02-08 09:30"`` as a UTC datetime in 2026."""
    return datetime.fromisoformat(f"2026-{text}").replace(tzinfo=UTC)


def second(text: str) -> int:
    """Return ``utc_time(text)`` as Unix seconds."""
    return int(utc_time(text).timestamp())


def naive_time(text: str) -> datetime:
    """Return ``utc_time(text)`` as a naive datetime, matching timestamps in compared results."""
    return utc_time(text).replace(tzinfo=None)


def keys(landed: datetime) -> dict[str, str]:
    """Return the partition values for a landing time."""
    return dict(zip(("year", "month", "day", "hour"), f"{landed:%Y %m %d %H}".split()))


def status(station_id, reported, bikes=5, landed=None, **overrides) -> dict:
    """Build a bronze station status row. ``landed`` defaults to the report time."""
    return {
        "station_id": station_id,
        "last_reported": second(reported) if isinstance(reported, str) else reported,
        "num_bikes_available": bikes,
        "is_installed": "1",
        "is_renting": "1",
        "is_returning": "1",
        **keys(utc_time(landed or reported)),
        **overrides,
    }


def make_weather_row(
    observed, temperature=3.0, landed=None, loaded: date | None = None, **overrides
) -> dict:
    """Build a bronze weather row, by default landed and ingested at its observation time."""
    landed_at = utc_time(landed or observed)
    return {
        "dt": second(observed) if observed else None,
        "main": {"temp": temperature},
        **keys(landed_at),
        "ingest_date": loaded or landed_at.date(),
        **overrides,
    }


def make_station_info_row(
    info_id: int, station_id, lat=40.0, lon=-74.0, day=date(2026, 2, 8), **overrides
) -> dict:
    """Build a row of a daily station information snapshot."""
    position = {"lat": lat, "lon": lon}
    return {
        "info_id": info_id,
        "snapshot_date": day,
        "station_id": station_id,
        **position,
        **overrides,
    }


def make_feed_document(records_key: str, *records) -> str:
    """Build a JSON feed document with ``records`` under ``data.<records_key>``."""
    return json.dumps({"data": {records_key: list(records)}}, ensure_ascii=False)


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from ``rows`` and ``schema``. Missing values become null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    """Build a DataFrame from ``rows`` and ``schema``. Missing values become null."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_bronze_station_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.BRONZE_STATION_STATUS)


def make_bronze_weather_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.BRONZE_WEATHER)


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return silver.build_station_readings(make_bronze_station_df(spark, rows))


def weather(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return silver.build_weather_readings(make_bronze_weather_df(spark, rows))


def make_poll_rows(*entries: tuple[str, str, str], first_id: int = 1) -> list[dict]:
    """Build poll rows with sequential IDs from ``(feed, fetched_at, payload)`` tuples."""
    return [
        {
            "poll_id": poll_id,
            "feed": feed,
            "fetched_at": utc_time(fetched_at),
            "payload": payload,
        }
        for poll_id, (feed, fetched_at, payload) in enumerate(entries, first_id)
    ]


def polls(
    spark: SparkSession, *entries: tuple[str, str, str], first_id: int = 1
) -> DataFrame:
    return make_df(
        spark, make_poll_rows(*entries, first_id=first_id), schemas.FEED_POLL
    )


def documents(spark: SparkSession, *entries: tuple[str, str, str]) -> DataFrame:
    return add_partition_columns(polls(spark, *entries))


def list_data_files(base_dir: str) -> set[str]:
    """Return the relative paths of data files under ``base_dir``. Names change with every write."""
    relative_paths = (
        path.relative_to(base_dir) for path in Path(base_dir).rglob("part-*")
    )
    return {
        str(path)
        for path in relative_paths
        if not any(part.startswith("_") for part in path.parts)
    }
