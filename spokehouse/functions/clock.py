"""Column expressions for UTC hours, days and partition keys.

All functions use arithmetic on Unix seconds, which is cheaper than calendar truncation and
independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

DAY_PARTITION_KEYS = ("year", "month", "day")
HOUR_PARTITION_KEYS = (*DAY_PARTITION_KEYS, "hour")


def periods_since_epoch(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def day_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to UTC midnight."""
    return F.timestamp_seconds(
        periods_since_epoch(timestamp, SECONDS_PER_DAY) * SECONDS_PER_DAY
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(
        periods_since_epoch(timestamp, SECONDS_PER_DAY).cast("int")
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return F.pmod(periods_since_epoch(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def date_to_utc_timestamp(date: Column | str) -> Column:
    """Convert ``date`` to a timestamp at UTC midnight."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add whole ``seconds``, which may be negative, to ``timestamp``."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def derive_partition_columns(timestamp: Column | str) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month``, ``day`` and ``hour`` of ``timestamp``."""
    date = utc_date(timestamp)
    return {
        "year": F.format_string("%04d", F.year(date)),
        "month": F.format_string("%02d", F.month(date)),
        "day": F.format_string("%02d", F.dayofmonth(date)),
        "hour": F.format_string("%02d", hour_of_day(timestamp)),
    }


def format_compact_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYYMMDD_HHMMSS``."""
    second_of_hour = F.pmod(F.unix_seconds(timestamp), SECONDS_PER_HOUR)
    parts = [
        *derive_partition_columns(timestamp).values(),
        F.floor(second_of_hour / 60),
        second_of_hour % 60,
    ]
    return F.format_string("%s%s%s_%s%02d%02d", *parts)


def landing_day() -> Column:
    """Build the landing date from a row's partition columns, which may be strings or numbers."""
    return F.make_date(*(F.col(key).cast("int") for key in DAY_PARTITION_KEYS))


def landing_hour() -> Column:
    """Build the start timestamp of the landing hour from a row's partition columns."""
    return add_seconds(
        date_to_utc_timestamp(landing_day()),
        F.col("hour").cast("long") * SECONDS_PER_HOUR,
    )
