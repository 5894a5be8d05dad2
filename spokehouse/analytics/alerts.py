"""Service alert analytics: active periods and impact on station availability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.clock import SECONDS_PER_HOUR, landing_hour
from spokehouse.operators.flatten import explode_leaf_fields
from spokehouse.operators.ranking import get_top_row_per_group
from spokehouse.operators.sequences import with_session_start


def _filter_valid_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("alert_id").isNotNull()).withColumn(
        "landing_hour", landing_hour()
    )


def compute_alert_active_periods(
    alerts: DataFrame, max_gap: int = 4 * SECONDS_PER_HOUR
) -> DataFrame:
    """Sessionize each alert into active periods, tolerating polling gaps up to ``max_gap`` seconds."""
    valid_alerts = _filter_valid_alerts(alerts)
    alert_hours = valid_alerts.groupBy("alert_id", "landing_hour").agg(
        F.count("*").alias("polls"),
        F.max(F.struct("last_updated", "summary")).alias("wording"),
    )
    alert_hours = with_session_start(
        alert_hours, ["alert_id"], "landing_hour", "landing_hour", max_gap
    )
    session_keys = ["alert_id", "session_start"]
    sessions = alert_hours.groupBy(*session_keys).agg(
        F.max("landing_hour").alias("last_hour"),
        F.count("*").alias("hours_seen"),
        F.sum("polls").alias("polls"),
        F.max("wording")["summary"].alias("summary"),
    )
    station_id = F.explode_outer("station_ids").alias("station_id")
    alert_stations = valid_alerts.select(
        "alert_id", "landing_hour", "last_updated", station_id
    ).distinct()
    distinct_counts = (
        alert_stations.join(
            alert_hours.select(*session_keys, "landing_hour"),
            ["alert_id", "landing_hour"],
        )
        .groupBy(*session_keys)
        .agg(
            F.count_distinct("last_updated").alias("revisions"),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    return sessions.join(distinct_counts, session_keys).select(
        "alert_id",
        F.col("session_start").alias("first_hour"),
        "last_hour",
        "hours_seen",
        "polls",
        "revisions",
        "stations",
        "summary",
    )


def compute_station_impact(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Summarize readings per alert and affected station over the hours the alert was active.

    Both sides are reduced to station and landing hour granularity before the join.
    """
    alert_station_hours = (
        _filter_valid_alerts(alerts)
        .select(
            "alert_id", "landing_hour", F.explode("station_ids").alias("station_id")
        )
        .filter(F.col("station_id").isNotNull())
        .distinct()
    )
    hourly_readings = readings.groupBy(
        "station_id", landing_hour().alias("landing_hour")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if(~F.col("is_renting")).alias("closed_polls"),
        F.sum(F.col("bikes_available").cast("double")).alias("bikes_sum"),
        F.count("bikes_available").alias("bikes_count"),
    )
    total_polls, closed_polls = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("polls", "closed_polls")
    )
    return (
        alert_station_hours.join(
            hourly_readings, ["station_id", "landing_hour"], "left"
        )
        .groupBy("alert_id", "station_id")
        .agg(
            F.count("*").alias("alert_hours"),
            total_polls.alias("polls"),
            closed_polls.alias("closed_polls"),
            F.try_divide(closed_polls, total_polls).alias("closed_share"),
            F.try_divide(F.sum("bikes_sum"), F.sum("bikes_count")).alias("avg_bikes"),
        )
    )


def get_latest_alert_fields(streamed_alerts: DataFrame) -> DataFrame:
    """Return each alert field's latest value, occurrence count, and first and last seen times.

    Polls repeat an alert until it is revised, so only distinct versions are flattened. Null
    fields are treated as missing.
    """
    version_hash = F.sha2(F.to_json("members"), 256).alias("version")
    versions = (
        streamed_alerts.filter(F.col("alert_id").isNotNull())
        .groupBy("alert_id", version_hash)
        .agg(
            F.count("*").alias("sightings"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.max(F.struct("fetched_at", "poll_id", "list_index")).alias("latest"),
            F.first("members").alias("members"),
        )
    )
    leaf_fields = explode_leaf_fields(versions, "members").filter(
        "kind <> 'null' AND field <> 'alert_id'"
    )
    # Deduplicate: a key containing a dot can produce the same field path twice in one version.
    unique_fields = get_top_row_per_group(
        leaf_fields,
        ["alert_id", "field", "version"],
        ["kind", "text_value", "number_value"],
    )
    aggregations = {"sightings": F.sum("sightings"), "first_seen": F.min("first_seen")}
    latest_fields = get_top_row_per_group(
        unique_fields, ["alert_id", "field"], ["latest"], **aggregations
    )
    return latest_fields.select(
        "alert_id",
        "field",
        *aggregations,
        "last_seen",
        "kind",
        "text_value",
        "number_value",
    )
