"""Load bronze tables from poller output, stored as one file per document in hourly partitions.

Source files are never modified. Each job returns a report with one row per hour that has files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import STATION_STATUS
from spokehouse.functions.clock import landing_hour
from spokehouse.operators import snapshots
from spokehouse.plans import bronze
from spokehouse.plans.warehouse import Warehouse
from spokehouse.schemas import STRING, TIMESTAMP, LONG, build_struct
from spokehouse.sources.hours import (
    ALL_HOURS,
    HourRange,
    in_hour_ranges,
    merge_hour_ranges,
)
from spokehouse.sources.quarantine import quarantine_rows
from spokehouse.sources.raw import FileDocumentStore
from spokehouse.sources.scratch import ScratchWorkspace, cached, materialize
from spokehouse.sources.tables import create_small_df

HOUR_LOAD_SCHEMA = build_struct(
    feed=STRING, landing_hour=TIMESTAMP, status=STRING, records=LONG, documents=LONG
)
FEED_HOUR_KEYS = ["feed", "landing_hour"]


def load_feed_files(
    warehouse: Warehouse,
    feed_paths: Mapping[str, str],
    ranges: Sequence[HourRange] = ALL_HOURS,
    name_glob: str = "*.json",
) -> DataFrame:
    """Overwrite each feed's bronze hours from the ``year=`` partitions under ``feed_paths[feed]``.

    A file that is not a valid JSON object, such as a zero-byte file from an interrupted upload,
    fails its hour and is recorded in the warehouse's ``failed_files``. Failed and empty hours leave
    bronze unchanged.
    """
    spark = warehouse.spark
    stores = {
        feed: FileDocumentStore(spark, path, by_feed=False, name_glob=name_glob)
        for feed, path in feed_paths.items()
    }

    def union_feeds(
        read_feed: Callable[[str, FileDocumentStore], DataFrame],
    ) -> DataFrame:
        feed_dfs = (
            read_feed(feed, store).withColumn("feed", F.lit(feed))
            for feed, store in stores.items()
        )
        return reduce(DataFrame.unionByName, feed_dfs)

    def get_failed_ranges(feed: str) -> list[HourRange]:
        failed_hours = (
            load.hour for load in loads if (load.feed, load.status) == (feed, "failed")
        )
        return merge_hour_ranges(map(HourRange.of_hour, failed_hours))

    def read_documents(feed: str, store: FileDocumentStore) -> DataFrame:
        # Avoid rereading files: compaction materializes status documents itself, but scans alerts
        # several times.
        documents_df = store.read_with_files(ranges)
        return documents_df if feed == STATION_STATUS else scratch.keep(documents_df)

    with ScratchWorkspace(spark, "feed-files") as scratch:
        loads = bronze.compact_documents(
            warehouse, union_feeds(read_documents), list(feed_paths)
        )

    # Only files from failed hours are read a second time.
    failed_hours_df = union_feeds(
        lambda feed, store: store.read_with_files(get_failed_ranges(feed))
    )
    files_df = union_feeds(lambda _, store: store.files(ranges))
    hour = landing_hour().alias("landing_hour")
    failed_hours_df = failed_hours_df.select("*", hour)
    files_df = files_df.select("*", hour)
    with cached(
        snapshots.filter_invalid(failed_hours_df).select(
            *FEED_HOUR_KEYS, "path", "length"
        )
    ) as invalid_df:
        quarantine_rows(invalid_df, warehouse.failed_files, "files failed their hours")
        file_stats_df = files_df.groupBy(*FEED_HOUR_KEYS).agg(
            F.count("*").alias("files"),
            F.count_if(F.col("length") == 0).alias("zero_byte_files"),
            F.sum("length").alias("stored_bytes"),
        )
        invalid_counts_df = invalid_df.groupBy(*FEED_HOUR_KEYS).agg(
            F.count("*").alias("invalid_files")
        )
        results_df = _load_results_to_df(spark, loads).select(
            *FEED_HOUR_KEYS, "records", "status"
        )
        report_df = (
            file_stats_df.join(invalid_counts_df, FEED_HOUR_KEYS, "left")
            .fillna(0)
            .join(results_df, FEED_HOUR_KEYS)
        )
        return materialize(report_df, "feed-files")


def load_weather_files(
    warehouse: Warehouse,
    source_path: str,
    ranges: Sequence[HourRange] = ALL_HOURS,
    prefix: str = "weather",
    ingest_date: date | None = None,
) -> DataFrame:
    """Append the ``<prefix>_YYYYMMDD_HH*.json`` files whose names match their partition's hour.

    Incomplete uploads and files in the wrong partition are counted but not read. ``records`` and
    ``latest_dt`` describe the table's contents for each hour after the load.
    """
    spark = warehouse.spark
    path_pattern = _hourly_file_pattern(prefix)
    store = FileDocumentStore(
        spark, source_path, by_feed=False, path_pattern=path_pattern
    )
    loads = bronze.append_weather(warehouse, store.read(ranges), ingest_date)

    hour = landing_hour().alias("landing_hour")
    is_match = F.col("path").rlike(path_pattern)
    files_df = FileDocumentStore(spark, source_path, by_feed=False).files(ranges)
    file_stats_df = files_df.groupBy(hour).agg(
        F.count_if(is_match).alias("matched_files"),
        F.count_if(~is_match).alias("ignored_files"),
    )
    bronze_df = warehouse.bronze_weather.read().filter(in_hour_ranges(ranges))
    bronze_stats_df = bronze_df.groupBy(hour).agg(
        F.count("*").alias("records"), F.max("dt").alias("latest_dt")
    )
    results_df = (
        _load_results_to_df(spark, loads)
        .select("landing_hour", "status")
        .replace("written", "loaded")
    )
    report_df = file_stats_df.join(results_df, "landing_hour", "left").join(
        bronze_stats_df, "landing_hour", "left"
    )
    return materialize(
        report_df.fillna({"status": "skipped", "records": 0}), "weather-files"
    )


def _hourly_file_pattern(prefix: str) -> str:
    partition_pattern = r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/"
    return partition_pattern + re.escape(prefix) + r"_\1\2\3_\4[^/]*\.json\z"


def _load_results_to_df(
    spark: SparkSession, loads: Sequence[bronze.HourLoad]
) -> DataFrame:
    return create_small_df(spark, list(map(astuple, loads)), HOUR_LOAD_SCHEMA)
