"""Queries for feed discovery, raw document ingestion and payload inspection."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import SYSTEM_ALERTS
from spokehouse.operators import discovery, flatten, snapshots
from spokehouse.plans import inspection, static_feeds
from spokehouse.plans.warehouse import Warehouse
from spokehouse.queries import inputs
from spokehouse.sources.raw import FileDocumentStore
from spokehouse.sources.scratch import new_scratch_path


def dynamic_feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request path and landing name of each dynamic feed (polled every minute)."""
    polls_df = inputs.table(spark, data_dir, "discovery_polls")
    output_path = new_scratch_path(spark, "requests")
    return inspection.write_request_manifest(
        polls_df, discovery.dynamic_manifest, output_path
    )


def static_feed_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the request path and landing name of each non-dynamic feed (polled daily)."""
    polls_df = inputs.table(spark, data_dir, "discovery_polls")
    output_path = new_scratch_path(spark, "requests")
    return inspection.write_request_manifest(
        polls_df, discovery.static_manifest, output_path
    )


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every discovered feed in each language, and when it was seen."""
    return discovery.build_feed_catalog(
        inputs.table(spark, data_dir, "discovery_polls")
    )


def land_dynamic_feeds(
    spark: SparkSession,
    data_dir: str,
    second_delivery_from: datetime = datetime(2026, 2, 28, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Land the dynamic feeds in two batches that share an hour, and checksum the stored data."""
    polls_df = inputs.table(spark, data_dir, "feed_polls")
    store = Warehouse.in_scratch(spark).raw_dynamic
    is_first_batch = F.col("fetched_at") < F.lit(second_delivery_from)
    store.land(polls_df.filter(is_first_batch))
    store.land(polls_df.filter(~is_first_batch))
    return inspection.compute_file_checksums(store)


def land_static_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the static feeds partitioned by feed and day, and checksum the stored data."""
    store = Warehouse.in_scratch(spark).raw_static
    store.land(inputs.table(spark, data_dir, "static_polls"))
    return inspection.compute_file_checksums(store)


def land_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each weather response as a file in its hourly partition, and checksum the stored data."""
    store = FileDocumentStore(
        spark, new_scratch_path(spark, "raw-weather"), by_feed=False
    )
    store.land(inputs.table(spark, data_dir, "weather_polls"))
    return inspection.compute_file_checksums(store)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each dynamic feed poll as a file, then count files per feed and hour from the listing."""
    store = FileDocumentStore(spark, new_scratch_path(spark, "raw-dynamic"))
    store.land(inputs.table(spark, data_dir, "feed_polls"))
    return inspection.build_file_inventory(store)


def snapshot_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each snapshot and quarantine the invalid ones so that their hours can be repaired."""
    polls_df = inputs.table(spark, data_dir, "feed_polls")
    return inspection.triage_snapshots(polls_df, new_scratch_path(spark, "quarantine"))


def compaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether compaction writes, skips or fails each dynamic feed and hour, with counts."""
    documents_df = inputs.read_feed_documents(spark, data_dir)
    return inspection.audit_compaction(documents_df, new_scratch_path(spark, "audit"))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the record fields and their JSON types per hour."""
    return snapshots.profile_record_fields(inputs.read_feed_documents(spark, data_dir))


def flatten_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each alert's leaf fields into dotted paths and values, without assuming a schema."""
    alerts_df = snapshots.filter_by_feed(
        inputs.table(spark, data_dir, "feed_polls"), SYSTEM_ALERTS
    )
    records_df = snapshots.explode_variant_records(alerts_df).select(
        "poll_id", "list_index", "record"
    )
    return flatten.explode_leaf_fields(records_df, "record")


def static_feeds_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the static feeds, flatten each into a table, and list the inferred columns."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.raw_static.land(inputs.table(spark, data_dir, "static_polls"))
    tables = static_feeds.build_feed_tables(
        warehouse.raw_static.read(), warehouse.bronze_static
    )
    return static_feeds.build_column_catalog(spark, tables)
