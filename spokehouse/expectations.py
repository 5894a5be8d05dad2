"""Data quality expectations for the warehouse tables."""

from __future__ import annotations

from spokehouse.operators.checks import (
    AcceptedRange,
    Check,
    NotNull,
    Unique,
    UniqueCombination,
)

# Plausible air temperatures in degrees Celsius; values in Kelvin fall well outside this range.
TEMPERATURE_RANGE_CHECK = AcceptedRange("temperature", -50, 60)
PRECIPITATION_COLUMNS = ("rain_1h", "rain_3h", "snow_1h", "snow_3h")
HOURLY_UNIQUE_KEY_CHECK = UniqueCombination(("data_hour", "station_id"))

DECLARED_CHECKS: dict[str, list[Check]] = {
    "bronze_weather": [NotNull("dt")],
    "bronze_station_status": [NotNull("station_id")],
    "silver_weather": [
        NotNull("dt"),
        Unique("dt"),
        TEMPERATURE_RANGE_CHECK,
        *(NotNull(column) for column in PRECIPITATION_COLUMNS),
        *(AcceptedRange(column, 0) for column in PRECIPITATION_COLUMNS),
    ],
    "silver_station_status": [
        NotNull("reported_at"),
        NotNull("station_id"),
        AcceptedRange("bikes_available", 0),
    ],
    "gold_station_weather_hourly": [
        NotNull("data_hour"),
        NotNull("station_id"),
        AcceptedRange("avg_bikes_available", 0),
        HOURLY_UNIQUE_KEY_CHECK,
    ],
    "gold_daily_station_summary": [
        NotNull("data_date"),
        NotNull("station_id"),
        UniqueCombination(("data_date", "station_id")),
    ],
}


def get_declared_checks(table_name: str, check_type: type) -> list:
    """Return the checks of the given type that are declared for a table."""
    return [
        check for check in DECLARED_CHECKS[table_name] if isinstance(check, check_type)
    ]
