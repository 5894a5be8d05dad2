"""Station id reconciliation across feeds. Joins match ids exactly, so they drop malformed ones."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNT_COLUMNS = ("status_rows", "alerts", "listed_days")


def compute_id_coverage(
    status: DataFrame, alerts: DataFrame, station_info: DataFrame
) -> DataFrame:
    """Classify every station id found in any of the three tables in a ``verdict`` column.

    A listed id is ``matched`` if it has status rows and ``never_polled`` otherwise. An unlisted id
    is ``miswritten`` if it equals a listed id after trimming spaces and ASCII case folding, with
    the smallest match as its ``listed_id``, and ``unknown`` otherwise. Each table is aggregated to
    one row per id before the join, so skewed keys are reduced map-side.
    """
    status_counts = status.groupBy("station_id").agg(F.count("*").alias("status_rows"))
    alert_counts = (
        alerts.select("alert_id", F.explode("station_ids").alias("station_id"))
        .groupBy("station_id")
        .agg(F.count_distinct("alert_id").alias("alerts"))
    )
    listing_counts = station_info.groupBy("station_id").agg(
        F.count_distinct("snapshot_date").alias("listed_days")
    )
    all_ids = (
        status_counts.join(alert_counts, "station_id", "full")
        .join(listing_counts, "station_id", "full")
        .filter(F.col("station_id").isNotNull())
    )

    station_id = F.col("station_id")
    is_listed = F.col("listed_days").isNotNull()
    normalized_id = F.translate(F.trim(station_id), ascii_uppercase, ascii_lowercase)
    id_window = Window.partitionBy(normalized_id)
    canonical_id = F.when(is_listed, station_id).otherwise(
        F.min(F.when(is_listed, station_id)).over(id_window)
    )
    verdict = (
        F.when(is_listed & F.col("status_rows").isNotNull(), "matched")
        .when(is_listed, "never_polled")
        .when(F.col("listed_id").isNotNull(), "miswritten")
        .otherwise("unknown")
    )
    counts = (F.coalesce(name, F.lit(0)).alias(name) for name in COUNT_COLUMNS)
    return all_ids.withColumn("listed_id", canonical_id).select(
        station_id, *counts, verdict.alias("verdict"), "listed_id"
    )
