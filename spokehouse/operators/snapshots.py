"""Validate snapshots of the per-minute feeds and extract their records.

The functions take *documents*: polls with their partition columns, as read from the raw zone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from spokehouse.feeds import (
    DYNAMIC_FEEDS,
    RECORD_LIST_FIELDS,
    STATION_STATUS,
    SYSTEM_ALERTS,
)
from spokehouse.functions import json_text
from spokehouse.functions.clock import HOUR_PARTITION_KEYS, landing_hour
from spokehouse.operators import flatten
from spokehouse.schemas import ALERT_RECORD, STATION_RECORD


def filter_by_feed(documents: DataFrame, *feeds: str) -> DataFrame:
    """Return the documents that belong to the given feeds."""
    return documents.filter(F.col("feed").isin(*feeds))


def filter_valid(documents: DataFrame) -> DataFrame:
    """Return the documents whose payload is a valid JSON object."""
    return documents.filter(json_text.is_json_object(F.col("payload")))


def filter_valid_by_feed(documents: DataFrame, feed: str) -> DataFrame:
    """Return the valid documents of one feed, filtering by feed first to avoid parsing the rest."""
    return filter_valid(filter_by_feed(documents, feed))


def filter_invalid(documents: DataFrame) -> DataFrame:
    """Return the documents that are not valid JSON objects, e.g. truncated, HTML or empty."""
    return documents.filter(~json_text.is_json_object(F.col("payload")))


def explode_records(
    documents: DataFrame, member: str, record_schema: DataType
) -> DataFrame:
    """Explode ``data.<member>`` into one ``record`` per row, with its ``list_index``.

    Documents that are invalid, or whose array is missing, null or empty, produce no rows.
    """
    records = json_text.parse_json_array(F.col("payload"), member, record_schema)[
        "elements"
    ]
    return _explode_with_index(documents, records)


def _explode_with_index(documents: DataFrame, records: Column) -> DataFrame:
    passthrough_columns = [name for name in documents.columns if name != "payload"]
    return documents.select(
        *passthrough_columns, F.posexplode(records).alias("list_index", "record")
    )


def extract_station_rows(documents: DataFrame) -> DataFrame:
    """Extract bronze station rows from status documents, dropping unknown fields."""
    records = explode_records(
        documents, RECORD_LIST_FIELDS[STATION_STATUS], STATION_RECORD
    )
    return records.select("record.*", *HOUR_PARTITION_KEYS)


def extract_alert_rows(
    documents: DataFrame, record_schema: StructType = ALERT_RECORD
) -> DataFrame:
    """Extract bronze alert rows from alert documents, flattening nested fields to dotted names."""
    records = explode_records(
        documents, RECORD_LIST_FIELDS[SYSTEM_ALERTS], record_schema
    )
    return flatten.flatten(records, "record", keep=HOUR_PARTITION_KEYS)


def infer_alert_schema(documents: DataFrame) -> StructType:
    """Return the declared alert schema, extended with any other fields in valid ``documents``."""
    alerts = F.explode(_parse_variant_list(RECORD_LIST_FIELDS[SYSTEM_ALERTS]))
    alert_objects = documents.select(alerts.alias("alert")).filter(
        json_text.get_json_type(F.col("alert")) == "object"
    )
    (inferred_schema,) = alert_objects.agg(F.schema_of_variant_agg("alert")).first()
    return flatten.extend(ALERT_RECORD, flatten.parse_variant_schema(inferred_schema))


def _select_by_feed(build_expr: Callable[[str], Column]) -> Column:
    """Apply ``build_expr`` to the feed's record list field: stations for status, else alerts."""
    stations, alerts = (
        build_expr(RECORD_LIST_FIELDS[feed]) for feed in (STATION_STATUS, SYSTEM_ALERTS)
    )
    return F.when(F.col("feed") == STATION_STATUS, stations).otherwise(alerts)


def _parse_variant_list(member: str) -> Column:
    return json_text.get_variant_array(
        json_text.parse_variant(F.col("payload")), f"$.data.{member}"
    )


def explode_variant_records(documents: DataFrame) -> DataFrame:
    """Explode valid documents into one variant ``record`` per row, with its ``list_index``."""
    records = F.when(
        json_text.is_json_object(F.col("payload")), _select_by_feed(_parse_variant_list)
    )
    return _explode_with_index(documents, records)


def with_validation_status(documents: DataFrame) -> DataFrame:
    """Add the ``records`` count and a ``verdict``: invalid, no_data, no_list, empty or ok."""
    # An empty struct schema lets the parser skip the contents of each record.
    parse_result = _select_by_feed(
        lambda member: json_text.parse_json_array(
            F.col("payload"), member, StructType()
        )
    )
    return _classify_documents(documents.withColumn("listed", parse_result)).drop(
        "listed"
    )


def with_parsed_stations(documents: DataFrame) -> DataFrame:
    """Add the validation status and typed ``stations`` to status documents in a single parse.

    The payload is retained only if it did not match the declared types and had to be repaired,
    as flagged by ``mended``.
    """
    parse_result = json_text.parse_json_array(
        F.col("payload"), RECORD_LIST_FIELDS[STATION_STATUS], STATION_RECORD
    )
    is_repaired = F.col("listed.mended") & (F.col("records") > 0)
    columns = {
        "stations": F.col("listed.elements"),
        "payload": F.when(is_repaired, F.col("payload")),
    }
    classified = _classify_documents(documents.withColumn("listed", parse_result))
    return classified.withColumns({**columns, "mended": is_repaired}).drop("listed")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document once, for any feed, and add the columns needed for ingestion.

    Adds a ``valid`` flag, typed ``stations`` and ``alerts`` as variants. The payload is retained
    only if it is invalid or its stations had to be repaired, as flagged by ``mended``.
    """
    payload = F.col("payload")
    is_status = F.col("feed").eqNullSafe(STATION_STATUS)
    stations = json_text.parse_json_array(
        payload, RECORD_LIST_FIELDS[STATION_STATUS], STATION_RECORD
    )
    alerts = json_text.parse_json_array(
        payload, RECORD_LIST_FIELDS[SYSTEM_ALERTS], VariantType()
    )
    is_valid = F.coalesce("stations.valid", "alerts.valid")
    is_repaired = (
        F.col("stations.mended") & (F.array_size("stations.elements") > 0)
    ).eqNullSafe(True)
    return documents.withColumns(
        {"stations": F.when(is_status, stations), "alerts": F.when(~is_status, alerts)}
    ).withColumns(
        {
            "valid": is_valid,
            "mended": is_repaired,
            "payload": F.when(~is_valid | is_repaired, payload),
            "stations": F.col("stations.elements"),
            "alerts": F.when(F.col("feed") == SYSTEM_ALERTS, F.col("alerts.elements")),
        }
    )


def whole_alert_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per alert from the output of ``parse_documents``.

    Each row has the declared alert columns, plus the full alert as a variant in ``members``.
    """
    metadata_columns = (*HOUR_PARTITION_KEYS, "poll_id", "fetched_at")
    alerts = parsed.select(
        *metadata_columns, F.posexplode("alerts").alias("list_index", "members")
    )
    records = alerts.withColumn(
        "record", json_text.cast_variant(F.col("members"), ALERT_RECORD)
    )
    return flatten.flatten(
        records, "record", keep=(*metadata_columns, "list_index", "members")
    )


def _classify_documents(documents: DataFrame) -> DataFrame:
    record_count = F.array_size("listed.elements").cast("long")
    data = json_text.get_variant_map(
        json_text.parse_variant(F.col("payload")), "$.data"
    )
    validation_status = (
        F.when(~F.col("listed.valid"), "invalid")
        .when(record_count > 0, "ok")
        .when(record_count == 0, "empty")
        .when(data.isNull(), "no_data")
        .otherwise("no_list")
    )
    return documents.withColumns(
        {"verdict": validation_status, "records": F.coalesce(record_count, F.lit(0))}
    )


def with_retry_of(polls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``retry_of``: the ID of the first poll with the same ``keys``, or null for that poll.

    Only duplicated keys are joined back, and using an aggregation rather than a window avoids
    collecting a heavily duplicated poll into one task.
    """
    duplicates = (
        polls.groupBy(*keys)
        .agg(F.min("poll_id").alias("retry_of"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    return polls.join(duplicates, list(keys), "left").withColumn(
        "retry_of", F.nullif("retry_of", "poll_id")
    )


def count_by_hour(classified: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate document counts, record counts and ``extra_aggs`` per feed and landing hour.

    The input must have the ``verdict`` and ``records`` columns.
    """
    validation_status = F.col("verdict")
    return classified.groupBy("feed", landing_hour().alias("landing_hour")).agg(
        F.count("*").alias("documents"),
        F.count_if(validation_status == "invalid").alias("invalid_documents"),
        F.count_if(~validation_status.isin("invalid", "ok")).alias("empty_documents"),
        F.sum("records").alias("records_found"),
        *extra_aggs,
    )


def with_load_status(counts: DataFrame) -> DataFrame:
    """Add each hour's load ``status`` and ``records_written``. Any invalid document fails the hour."""
    status = (
        F.when(F.col("invalid_documents") > 0, "failed")
        .when(F.col("records_found") == 0, "skipped")
        .otherwise("written")
    )
    records_written = F.when(status == "written", F.col("records_found")).otherwise(0)
    return counts.withColumns({"records_written": records_written, "status": status})


def profile_record_fields(documents: DataFrame) -> DataFrame:
    """Count the records containing each field by feed, hour and JSON type, to detect schema drift."""
    payloads = filter_by_feed(documents, *DYNAMIC_FEEDS).select(
        "feed", landing_hour().alias("landing_hour"), "payload"
    )
    field_maps = explode_variant_records(payloads).select(
        "feed",
        "landing_hour",
        json_text.get_variant_map(F.col("record")).alias("members"),
    )
    # Each object yields exactly one row at position 0, or one null row if it is empty. Counting
    # those rows gives the total record count in the same pass.
    exploded_fields = field_maps.select(
        "feed",
        "landing_hour",
        F.col("members").isNotNull().alias("is_object"),
        F.posexplode_outer("members").alias("place", "member", "value"),
    )
    counts = exploded_fields.groupBy(
        "feed",
        "landing_hour",
        "member",
        json_text.get_json_type(F.col("value")).alias("kind"),
    ).agg(
        F.count("*").alias("records"),
        F.count_if(F.col("is_object") & (F.coalesce("place", F.lit(0)) == 0)).alias(
            "firsts"
        ),
    )
    total_records = F.sum("firsts").over(Window.partitionBy("feed", "landing_hour"))
    return (
        counts.withColumn("share", F.try_divide("records", total_records))
        .filter(F.col("member").isNotNull())
        .drop("firsts")
    )
