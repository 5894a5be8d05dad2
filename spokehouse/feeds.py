"""Bike-share feed names, following the General Bikeshare Feed Specification (GBFS)."""

STATION_STATUS = "station_status"
SYSTEM_ALERTS = "system_alerts"
STATION_INFORMATION = "station_information"
WEATHER = "weather"

# Maps each feed polled every minute to the field under ``data`` that holds its record array.
RECORD_LIST_FIELDS = {STATION_STATUS: "stations", SYSTEM_ALERTS: "alerts"}
DYNAMIC_FEEDS = tuple(RECORD_LIST_FIELDS)

# Maps each daily feed to the field under ``data`` that holds its record array, as defined by GBFS.
DAILY_RECORD_LIST_FIELDS = {
    "station_information": "stations",
    "system_regions": "regions",
    "system_pricing_plans": "plans",
    "system_hours": "rental_hours",
    "system_calendar": "calendars",
    "vehicle_types": "vehicle_types",
    "gbfs_versions": "versions",
    "system_information": None,
}
