"""The raw landing zone: fetched documents, stored unchanged and partitioned by fetch time.

Two layouts share the same partitioning. ``ParquetDocumentStore`` writes the documents of a delivery
to a few compressed files, which keeps listing and reading cheap at millions of documents.
``FileDocumentStore`` stores one file per document, like a poller that writes directly to storage.
Both are read back as *documents*: a ``payload`` with its partition columns.
"""

from __future__ import annotations

import fnmatch
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from spokehouse.functions.clock import HOUR_PARTITION_KEYS, derive_partition_columns
from spokehouse.schemas import POLL, STRING, TIMESTAMP, LONG, build_struct
from spokehouse.session import unsorted_writes
from spokehouse.sources import filesystem, landing, listing
from spokehouse.sources.clustering import NULL_PARTITION_VALUE
from spokehouse.sources.hours import (
    ALL_HOURS,
    HourRange,
    list_scan_paths,
    in_hour_ranges,
    list_leaf_partitions,
)
from spokehouse.sources.tables import rebalance_for_write, create_empty_df

BINARY_FILE_SCHEMA = build_struct(
    path=STRING, modificationTime=TIMESTAMP, length=LONG, content=BinaryType()
)

# Matches files written by ``FileDocumentStore.land``, as opposed to other files in the partitions.
LANDED_FILE_GLOB = "part-*.txt"

# Default limit on the stored bytes per micro-batch when a stream processes a backlog.
BATCH_BYTES = 4 * 2**30

RAW_PARQUET_OPTIONS = {
    # Readers load up to a row group at once, and thousands of large documents would not fit in memory.
    "parquet.block.row.count.limit": 256,
    # Input splits are based on file size. Dictionary encoding would hide the cost of parsing duplicates.
    "parquet.enable.dictionary#payload": False,
}


def add_partition_columns(polls_df: DataFrame) -> DataFrame:
    """Add partition columns derived from ``fetched_at``, as returned by landing zone reads."""
    return polls_df.withColumns(derive_partition_columns("fetched_at"))


@dataclass(frozen=True)
class _PartitionedLandingZone:
    spark: SparkSession
    path: str
    time_keys: tuple[str, ...] = HOUR_PARTITION_KEYS
    by_feed: bool = True

    @property
    def keys(self) -> tuple[str, ...]:
        """The partition columns, outermost first."""
        return ("feed", *self.time_keys) if self.by_feed else self.time_keys

    def folders(self, ranges: Sequence[HourRange] = ALL_HOURS) -> list[str]:
        """List the leaf partitions in ``ranges``; their count is bounded by the time span and feeds."""
        return list_leaf_partitions(
            self.spark, self.path, ranges, self._above, self.time_keys
        )

    def files(self, ranges: Sequence[HourRange] = ALL_HOURS) -> DataFrame:
        """List each file's path, size and partition columns on the executors, without opening it."""
        return self._listed(ranges).select(
            *listing.FILE_LISTING_SCHEMA.names, *self.keys
        )

    @property
    def _above(self) -> str:
        return "feed=*/" if self.by_feed else ""

    def _listed(self, ranges: Sequence[HourRange]) -> DataFrame:
        def extract_partition_value(key: str) -> Column:
            # Spark only percent-encodes partition values, so a plus sign must be decoded literally.
            encoded = F.nullif(
                F.regexp_extract("path", f".*/{key}=([^/]*)/", 1),
                F.lit(NULL_PARTITION_VALUE),
            )
            return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

        files_df = listing.list_files(self.spark, self.folders(ranges))
        return self._unescape(
            files_df.withColumns(
                {key: extract_partition_value(key) for key in self.keys}
            )
        )

    def _with_folders(self, polls_df: DataFrame) -> DataFrame:
        # Feed names are external input, so URL-encode them to be safe on any file system.
        documents_df = add_partition_columns(polls_df)
        return (
            documents_df.withColumn("feed", F.url_encode("feed"))
            if self.by_feed
            else documents_df
        )

    def _schema(self, content: StructType) -> StructType:
        return build_struct(content, **dict.fromkeys(self.keys, STRING))

    def _scan(
        self,
        file_format: str,
        content: StructType,
        ranges: Sequence[HourRange],
        **options,
    ) -> DataFrame:
        schema = self._schema(content)
        paths = list_scan_paths(self.spark, self.path, ranges, self._above)
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.load(
            paths, file_format, schema, basePath=self.path, **options
        )
        return self._unescape(df.filter(in_hour_ranges(ranges, self.time_keys)))

    def _stream(self, file_format: str, content: StructType, **options) -> DataFrame:
        # A stream can start before the first document lands, but its source directory must exist.
        filesystem.ensure_directory(self.spark, self.path)
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
        reader = self.spark.readStream.format(file_format).schema(self._schema(content))
        return self._unescape(reader.options(**options).load(self.path))

    def _unescape(self, df: DataFrame) -> DataFrame:
        if not self.by_feed:
            return df
        return df.withColumn("feed", F.url_decode(F.coalesce("feed", F.lit(""))))


class ParquetDocumentStore(_PartitionedLandingZone):
    """Stores documents in Parquet files, each with its poll id, fetch time and delivery id."""

    CONTENT = build_struct(POLL, delivery=STRING)

    def land(self, polls_df: DataFrame, delivery_id: str | None = None) -> None:
        """Append ``polls_df`` as new, uniquely named files without modifying existing ones."""
        documents_df = self._with_folders(polls_df).withColumn(
            "delivery", F.lit(delivery_id or uuid.uuid4().hex)
        )
        rebalanced_df = rebalance_for_write(
            documents_df.select(*self.CONTENT.names, *self.keys), self.keys
        )
        writer = rebalanced_df.write.options(**RAW_PARQUET_OPTIONS)
        with unsorted_writes(polls_df):
            writer.mode("append").partitionBy(*self.keys).parquet(self.path)

    def read(self, ranges: Sequence[HourRange] = ALL_HOURS) -> DataFrame:
        """Read the documents that landed in ``ranges``."""
        return self._scan("parquet", self.CONTENT, ranges)

    def stream(self, **options) -> DataFrame:
        """Read the documents as a rate-limited stream that processes each new file once."""
        return self._stream("parquet", self.CONTENT, **options)


@dataclass(frozen=True)
class FileDocumentStore(_PartitionedLandingZone):
    """Stores one file per document, written by this class or by a poller.

    A file is a document only if its name matches ``name_glob`` and its path contains a match for
    the regex ``path_pattern``; other files are never opened. ``files`` and ``read`` list and open
    files on the executors and treat a zero-byte file as an empty document; streams skip it.
    """

    name_glob: str = "*"
    path_pattern: str | None = None

    def land(self, polls_df: DataFrame) -> None:
        """Write each poll to a new, uniquely named file without modifying existing ones."""
        landing.write_files(self._with_folders(polls_df), self.path, self.keys)

    def read(self, ranges: Sequence[HourRange] = ALL_HOURS) -> DataFrame:
        """Read the documents that landed in ``ranges``."""
        return self._payloads(listing.with_content(self._listed(ranges)))

    def read_with_files(self, ranges: Sequence[HourRange] = ALL_HOURS) -> DataFrame:
        """Like ``read``, but include the ``path`` and ``length`` of each document's file."""
        return self._payloads(
            listing.with_content(self._listed(ranges)), "path", "length"
        )

    def stream(self, **options) -> DataFrame:
        """Read the documents as a rate-limited stream that processes each new file once."""
        files_df = self._stream(
            "binaryFile", BINARY_FILE_SCHEMA, pathGlobFilter=self.name_glob, **options
        )
        if self.path_pattern:
            # Unlike a filter on ``path``, a filter on file metadata is pushed down to the listing.
            files_df = files_df.filter(
                listing.normalize_file_uri("_metadata.file_path").rlike(
                    self.path_pattern
                )
            )
        return self._payloads(files_df)

    def _listed(self, ranges: Sequence[HourRange]) -> DataFrame:
        matches_glob = F.substring_index("path", "/", -1).rlike(
            r"\A" + fnmatch.translate(self.name_glob)
        )
        return (
            super()
            ._listed(ranges)
            .filter(matches_glob & F.col("path").rlike(self.path_pattern or ""))
        )

    def _payloads(self, files_df: DataFrame, *extra_columns: str) -> DataFrame:
        # Files written by ``land`` end with a newline that is not part of the document.
        newline_bytes = F.col("path").rlike(r"/part-[^/]*\.txt\z").cast("int")
        content = F.substring(
            "content", 1, (F.col("length") - newline_bytes).cast("int")
        )
        return files_df.select(
            content.cast("string").alias("payload"), *self.keys, *extra_columns
        )
