"""Jobs that validate and audit fetched documents before loading, and persist the results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.operators import discovery, snapshots
from spokehouse.operators.sequences import build_hourly_spine
from spokehouse.schemas import FEED_POLL, LOAD_AUDIT
from spokehouse.sources.quarantine import quarantine_rows
from spokehouse.sources.raw import FileDocumentStore, ParquetDocumentStore
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import Table


def write_request_manifest(
    polls: DataFrame,
    build_manifest: Callable[[DataFrame], DataFrame],
    output_dir: str,
    language: str = "en",
) -> DataFrame:
    """Write a manifest of the listed feeds, and any unparseable documents, to ``output_dir``.

    The generated names are non-deterministic, so they are written by the task that generates them
    and then read back. A shuffle in between could give inconsistent results on a task retry.
    """
    unparseable = discovery.find_unparseable_documents(polls, language)
    quarantine_rows(
        unparseable, f"{output_dir}/unreadable", "discovery documents give no feed list"
    )
    requests = build_manifest(discovery.explode_feed_list(polls, language))
    requests.write.mode("overwrite").parquet(f"{output_dir}/manifest")
    return polls.sparkSession.read.schema(requests.schema).parquet(
        f"{output_dir}/manifest"
    )


def build_file_inventory(store: ParquetDocumentStore | FileDocumentStore) -> DataFrame:
    """Return the file count and total bytes per raw partition, using only the file listing."""
    return (
        store.files()
        .groupBy(*store.keys)
        .agg(F.count("*").alias("files"), F.sum("length").alias("stored_bytes"))
    )


def compute_file_checksums(
    store: ParquetDocumentStore | FileDocumentStore,
) -> DataFrame:
    """Return the size and SHA-256 of each stored document, to verify that it landed unmodified."""
    return store.read().select(
        *store.keys,
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_sha256"),
    )


def audit_compaction(documents: DataFrame, path: str) -> DataFrame:
    """Write the compaction status of each feed and hour, including hours with no polls."""
    classified = snapshots.with_validation_status(
        snapshots.filter_by_feed(documents, *DYNAMIC_FEEDS)
    )
    counts = materialize(snapshots.count_by_hour(classified), "hour-counts")
    feed_hour_spine = build_hourly_spine(counts, "landing_hour").withColumn(
        "feed", F.explode(F.lit(list(DYNAMIC_FEEDS)))
    )
    table = Table(documents.sparkSession, path, LOAD_AUDIT)
    filled_counts = feed_hour_spine.join(
        counts, ["feed", "landing_hour"], "left"
    ).fillna(0)
    table.replace(snapshots.with_load_status(filled_counts))
    return table.read()


def triage_snapshots(polls: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate each poll, flag retries, and copy invalid payloads unchanged to ``quarantine_path``.

    Payloads are read only once; subsequent aggregations and joins use their SHA-256 digests.
    """
    is_invalid = F.col("verdict") == "invalid"
    classified = snapshots.with_validation_status(polls).withColumns(
        {
            "digest": F.sha2("payload", 256),
            "payload": F.when(is_invalid, F.col("payload")),
        }
    )
    classified = materialize(classified, "verdicts")
    quarantine_rows(
        classified.filter(is_invalid).select(*FEED_POLL.names),
        quarantine_path,
        "snapshots are invalid",
    )
    with_retries = snapshots.with_retry_of(classified, ["feed", "fetched_at", "digest"])
    return with_retries.select(
        "poll_id", "feed", "fetched_at", "verdict", "records", "retry_of"
    )
