"""Silver layer: rename and cast bronze columns. No rows are added, dropped or corrected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import (
    HOUR_PARTITION_KEYS,
    landing_day,
    date_to_utc_timestamp,
)
from spokehouse.functions.values import flag
from spokehouse.schemas import SILVER_STATION_STATUS, SILVER_WEATHER, STATION_FLAGS

STATION_COUNT_COLUMNS = (
    "docks_available",
    "docks_disabled",
    "bikes_available",
    "bikes_disabled",
    "ebikes_available",
)
# Most stations have no scooters and omit these counts, so missing values default to 0.
SCOOTER_COUNT_COLUMNS = ("scooters_available", "scooters_unavailable")

# Maps silver weather columns to their bronze source fields.
WEATHER_FIELDS = {
    "city_id": "id",
    "city_name": "name",
    "temperature": "main.temp",
    "feels_like_temperature": "main.feels_like",
    "pressure": "main.pressure",
    "humidity_pct": "main.humidity",
    "wind_speed": "wind.speed",
    "wind_direction_deg": "wind.deg",
    "wind_gust": "wind.gust",
    "cloudiness_pct": "clouds.all",
}
# Maps silver weather timestamp columns to their bronze source fields, which are in Unix seconds.
WEATHER_TIMESTAMP_FIELDS = {
    "data_date": "dt",
    "sunrise_ts": "sys.sunrise",
    "sunset_ts": "sys.sunset",
}


def _cast_partition_columns() -> dict[str, Column]:
    return {key: F.col(key).cast("long") for key in HOUR_PARTITION_KEYS}


def build_station_readings(bronze_df: DataFrame) -> DataFrame:
    """Convert each bronze row to a typed station reading.

    ``data_date`` and the four partition columns reflect ingestion time (when the poll landed).
    ``reported_at`` is the event time (when the station last reported), which can be days earlier.
    """
    columns = {
        "data_date": date_to_utc_timestamp(landing_day()),
        "reported_at": F.timestamp_seconds("last_reported"),
        **_cast_partition_columns(),
        **{name: F.col(f"num_{name}") for name in STATION_COUNT_COLUMNS},
        **{name: F.coalesce(f"num_{name}", F.lit(0)) for name in SCOOTER_COUNT_COLUMNS},
        **{name: flag(F.col(name)) for name in STATION_FLAGS.names},
    }
    return bronze_df.withColumns(columns).select(*SILVER_STATION_STATUS.names)


def build_weather_readings(
    bronze_df: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Flatten each bronze row into a weather reading, appending the bronze columns in ``keep``.

    ``data_date`` is the observation timestamp, to the second. Only the primary weather condition
    is retained, and rain or snow values missing from the API response default to 0.
    """
    primary_condition = F.get("weather", 0)
    columns = {
        **{name: F.col(field) for name, field in WEATHER_FIELDS.items()},
        **{
            name: F.timestamp_seconds(field)
            for name, field in WEATHER_TIMESTAMP_FIELDS.items()
        },
        **_cast_partition_columns(),
        **{
            f"weather_{field}": primary_condition[field]
            for field in ("main", "description")
        },
        **{
            f"{precipitation_type}_{period}": F.coalesce(
                F.col(precipitation_type)[period], F.lit(0.0)
            )
            for precipitation_type in ("rain", "snow")
            for period in ("1h", "3h")
        },
    }
    return bronze_df.withColumns(columns).select(*SILVER_WEATHER.names, *keep)
