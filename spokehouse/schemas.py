"""Schemas for every document and table. All columns are nullable."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOL = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()


def build_struct(*parts: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``parts`` followed by the named ``fields``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Partition values are zero-padded strings; an explicit schema stops Spark inferring "02" as 2.
DAY_PARTITIONS = build_struct(year=STRING, month=STRING, day=STRING)
HOUR_PARTITIONS = build_struct(DAY_PARTITIONS, hour=STRING)

# Raw documents as stored by a poller.
POLL = build_struct(poll_id=LONG, fetched_at=TIMESTAMP, payload=STRING)
FEED_POLL = build_struct(
    poll_id=LONG, feed=STRING, fetched_at=TIMESTAMP, payload=STRING
)

# Minimal schema of a landed document in each of the two raw layer layouts.
DOCUMENT = build_struct(build_struct(payload=STRING), HOUR_PARTITIONS)
FEED_DOCUMENT = build_struct(build_struct(feed=STRING), DOCUMENT)

# Records nested in the feed documents. Flags are strings so that both 1 and true can be parsed.
FEED_LINK = build_struct(name=STRING, url=STRING)
STATION_RECORD = build_struct(
    station_id=STRING,
    last_reported=LONG,
    num_bikes_available=LONG,
    num_bikes_disabled=LONG,
    num_ebikes_available=LONG,
    num_docks_available=LONG,
    num_docks_disabled=LONG,
    num_scooters_available=LONG,
    num_scooters_unavailable=LONG,
    is_installed=STRING,
    is_renting=STRING,
    is_returning=STRING,
    vehicle_types_available=ArrayType(build_struct(vehicle_type_id=STRING, count=LONG)),
)
ALERT_RECORD = build_struct(
    alert_id=STRING,
    type=STRING,
    summary=STRING,
    station_ids=ArrayType(STRING),
    scope=build_struct(region=STRING, level=LONG),
    last_updated=LONG,
)
STATION_DETAILS = build_struct(
    name=STRING, lat=DOUBLE, lon=DOUBLE, capacity=LONG, region_id=STRING
)
STATION_LISTING = build_struct(build_struct(station_id=STRING), STATION_DETAILS)

# Fields retained from a weather API response, in bronze table column order.
PRECIPITATION = build_struct(**{"1h": DOUBLE, "3h": DOUBLE})
WEATHER_DOCUMENT = build_struct(
    cod=LONG,
    name=STRING,
    id=LONG,
    dt=LONG,
    base=STRING,
    timezone=LONG,
    visibility=LONG,
    clouds=build_struct(all=LONG),
    wind=build_struct(gust=DOUBLE, deg=LONG, speed=DOUBLE),
    sys=build_struct(sunset=LONG, id=LONG, sunrise=LONG, country=STRING, type=LONG),
    main=build_struct(
        grnd_level=LONG,
        pressure=LONG,
        sea_level=LONG,
        temp=DOUBLE,
        temp_max=DOUBLE,
        temp_min=DOUBLE,
        humidity=LONG,
        feels_like=DOUBLE,
    ),
    coord=build_struct(lat=DOUBLE, lon=DOUBLE),
    rain=PRECIPITATION,
    snow=PRECIPITATION,
    weather=ArrayType(
        build_struct(description=STRING, icon=STRING, main=STRING, id=LONG)
    ),
)

# Bronze. The alert table always has the columns declared here and may have additional ones.
BRONZE_STATION_STATUS = build_struct(STATION_RECORD, HOUR_PARTITIONS)
BRONZE_SYSTEM_ALERTS = build_struct(
    build_struct(
        alert_id=STRING, type=STRING, summary=STRING, station_ids=ArrayType(STRING)
    ),
    build_struct(**{"scope.region": STRING, "scope.level": LONG}),
    build_struct(last_updated=LONG),
    HOUR_PARTITIONS,
)
# A stream cannot know all fields in advance, so it also stores each full alert as a variant.
STREAMED_SYSTEM_ALERTS = build_struct(
    BRONZE_SYSTEM_ALERTS,
    poll_id=LONG,
    fetched_at=TIMESTAMP,
    list_index=IntegerType(),
    members=VariantType(),
)
BRONZE_WEATHER = build_struct(WEATHER_DOCUMENT, HOUR_PARTITIONS, ingest_date=DATE)
REPAIRED_WEATHER = build_struct(DOCUMENT, lost=ArrayType(STRING))
STATION_INFO = build_struct(
    build_struct(info_id=LONG, snapshot_date=DATE), STATION_LISTING
)
LOAD_AUDIT = build_struct(
    feed=STRING,
    landing_hour=TIMESTAMP,
    documents=LONG,
    invalid_documents=LONG,
    empty_documents=LONG,
    records_found=LONG,
    records_written=LONG,
    status=STRING,
)

# Silver.
NUMERIC_HOUR_PARTITIONS = build_struct(year=LONG, month=LONG, day=LONG, hour=LONG)
STATION_FLAGS = build_struct(is_installed=BOOL, is_renting=BOOL, is_returning=BOOL)
SILVER_STATION_STATUS = build_struct(
    build_struct(data_date=TIMESTAMP),
    NUMERIC_HOUR_PARTITIONS,
    build_struct(
        reported_at=TIMESTAMP,
        station_id=STRING,
        docks_available=LONG,
        docks_disabled=LONG,
        bikes_available=LONG,
        bikes_disabled=LONG,
        scooters_available=LONG,
        scooters_unavailable=LONG,
        ebikes_available=LONG,
    ),
    STATION_FLAGS,
)
WEATHER_VALUES = build_struct(
    city_id=LONG,
    city_name=STRING,
    timezone=LONG,
    visibility=LONG,
    temperature=DOUBLE,
    feels_like_temperature=DOUBLE,
    pressure=LONG,
    humidity_pct=LONG,
    wind_speed=DOUBLE,
    wind_direction_deg=LONG,
    wind_gust=DOUBLE,
    cloudiness_pct=LONG,
    sunrise_ts=TIMESTAMP,
    sunset_ts=TIMESTAMP,
    weather_main=STRING,
    weather_description=STRING,
    rain_1h=DOUBLE,
    rain_3h=DOUBLE,
    snow_1h=DOUBLE,
    snow_3h=DOUBLE,
)
SILVER_WEATHER = build_struct(
    build_struct(data_date=TIMESTAMP, dt=LONG), NUMERIC_HOUR_PARTITIONS, WEATHER_VALUES
)

# Gold.
STATION_HOUR = build_struct(data_hour=TIMESTAMP, station_id=STRING)
HOURLY_AVAILABILITY = build_struct(
    STATION_HOUR,
    build_struct(
        avg_bikes_available=DOUBLE,
        avg_ebikes_available=DOUBLE,
        avg_docks_available=DOUBLE,
    ),
    STATION_FLAGS,
)
HOURLY_WEATHER = build_struct(
    temperature=DOUBLE,
    feels_like_temperature=DOUBLE,
    humidity_pct=LONG,
    wind_speed=DOUBLE,
    weather_main=STRING,
    weather_description=STRING,
    rain_1h=DOUBLE,
    snow_1h=DOUBLE,
)
GOLD_HOURLY = build_struct(HOURLY_AVAILABILITY, HOURLY_WEATHER)
GOLD_DAILY = build_struct(
    data_date=TIMESTAMP,
    station_id=STRING,
    daily_avg_bikes_available=DOUBLE,
    daily_min_bikes_available=DOUBLE,
    daily_max_bikes_available=DOUBLE,
    daily_avg_ebikes_available=DOUBLE,
    daily_avg_temperature=DOUBLE,
    daily_max_rain_1h=DOUBLE,
    was_raining=BOOL,
)

# Partial aggregates for the hourly averages. Unlike averages, they are additive across loads.
HOURLY_TOTALS = build_struct(
    STATION_HOUR,
    build_struct(
        bikes_sum=DOUBLE,
        bikes_count=LONG,
        ebikes_sum=DOUBLE,
        ebikes_count=LONG,
        docks_sum=DOUBLE,
        docks_count=LONG,
    ),
    STATION_FLAGS,
    readings=LONG,
)

QUALITY_REPORT = build_struct(
    table_name=STRING,
    check_name=STRING,
    column_names=STRING,
    failures=LONG,
    passed=BOOL,
)
