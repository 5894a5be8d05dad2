"""Parquet tables: partitioning, file layout and write modes."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from hashlib import sha256
from posixpath import basename, dirname

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from spokehouse.functions.clock import HOUR_PARTITION_KEYS, hour_of_day, utc_date
from spokehouse.functions.values import named
from spokehouse.schemas import DATE, STRING, build_struct
from spokehouse.session import (
    estimate_input_bytes,
    is_large,
    is_scan,
    is_full_scan,
    small_groupings,
    small_scans,
    get_target_task_bytes,
    unsorted_writes,
)
from spokehouse.sources import clustering, filesystem, packing
from spokehouse.sources.clustering import NULL_PARTITION_VALUE, FileRowLimit, KeyRanges
from spokehouse.sources.hours import HourRange, list_scan_paths, in_hour_ranges
from spokehouse.sources.metering import WriteMetrics
from spokehouse.sources.scratch import ScratchWorkspace

STORED_DAY = "stored_day"
STORED_HOUR = "stored_hour"
BUILT_MARK, OUTDATED_MARK = "_built", "_outdated"
DEFAULT_BUCKETS = 16
# Lower bound on the estimated size of a value: tasks must sort rows however well they compress.
MIN_VALUE_BYTES = 4


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few ``rows`` that has size statistics and needs no Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` so that each table partition gets few files and large ones span several tasks.

    Adaptive query execution coalesces small partitions and splits large ones. The input is read once.
    """
    return packing.rebalance(df, partition_by)


def get_commit_marker_path(log_dir: str, once_as: str) -> str:
    """Return the path under ``log_dir`` that records the write with idempotency key ``once_as``."""
    return f"{log_dir}/{sha256(once_as.encode()).hexdigest()}"


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table with a declared schema. A table that was never written reads as empty.

    With ``cluster_by``, each write splits a partition into files by ranges of the first clustering
    column and sorts them by all clustering columns. ``file_limit`` caps the rows per file; by
    default, the cap is what a task of the advisory size can sort in memory. A write evaluates its
    input once; only a plain scan of other files is re-read instead of being materialized.
    """

    spark: SparkSession
    location: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    file_limit: FileRowLimit | None = None

    @property
    def path(self) -> str:
        """The directory containing the table's files."""
        return self.location

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus any partition columns it does not include."""
        return self.schema

    @property
    def key_ranges(self) -> KeyRanges:
        """The index of per-file value ranges for the first clustering column."""
        return KeyRanges(
            self.spark, self.path, self.partition_by, self.schema[self.cluster_by[0]]
        )

    def scan(self) -> DataFrame:
        """Read all rows including partition columns, so that filters can prune partitions."""
        path = self.path
        return self._reader().load(
            [path] if filesystem.exists(self.spark, path) else []
        )

    def read_key(self, value: object) -> DataFrame:
        """Read rows whose first clustering column equals ``value``, skipping files that cannot match."""
        df = self._read_paths(self.key_ranges.files_for(value))
        return df.where(named(self.cluster_by[0]).eqNullSafe(value))

    def read(self) -> DataFrame:
        """Read all rows with the declared columns."""
        return self._declared(self.scan())

    @property
    def notes(self) -> str:
        """The directory for metadata markers about the table's contents, cleared by ``replace``."""
        return f"{self.path}/_notes"

    def is_built(self) -> bool:
        """Return whether a full write of the table has completed."""
        return filesystem.exists(self.spark, f"{self.path}/{BUILT_MARK}")

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``.

        The data is staged first, so a failed job leaves the old contents readable. Partitions are
        then swapped one at a time; use the ``releases`` module for atomic replacement.
        """
        if self.partition_by:
            self._empty(filesystem.matching(self.spark, self.notes))
            # Overwriting a partition removes its marker, so those still marked received no new rows.
            partition_glob = filesystem.partition_glob(self.path, self.partition_by)
            for partition_dir in filesystem.matching(self.spark, partition_glob):
                filesystem.mark(self.spark, f"{partition_dir}/{OUTDATED_MARK}")
            self.replace_partitions(df)
            outdated_markers = filesystem.matching(
                self.spark, f"{partition_glob}/{OUTDATED_MARK}"
            )
            self._empty([dirname(marker) for marker in outdated_markers])
        else:
            with ScratchWorkspace(self.spark, "replacement") as workspace, small_scans(
                df, self.spark
            ):
                with small_groupings(df):
                    staged_df = workspace.keep(df)
                self._write(staged_df, self.path, "static")
        filesystem.mark(self.spark, f"{self.path}/{BUILT_MARK}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``. The table must have no concurrent readers."""
        self._write(df, self.path, "static")
        filesystem.mark(self.spark, f"{self.path}/{BUILT_MARK}")

    def replace_partitions(
        self, df: DataFrame, metrics: WriteMetrics | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df``; an empty ``df`` is a no-op."""
        self._write(df, self.path, "dynamic", metrics)

    def append(
        self,
        df: DataFrame,
        once_as: str | None = None,
        metrics: WriteMetrics | None = None,
        log_dir: str | None = None,
    ) -> None:
        """Append ``df`` as new files, at most once per idempotency key ``once_as`` if one is given.

        Idempotent appends are staged under ``log_dir`` (inside the table by default) and then moved
        into place. A retry moves any remaining files.
        """
        if once_as is None:
            self._write(df, self.path, None, metrics)
            return
        attempts_dir = get_commit_marker_path(
            log_dir or f"{self.path}/_appends", once_as
        )
        success_markers = filesystem.matching(
            self.spark, f"{attempts_dir}/*/{BUILT_MARK}"
        )
        if not success_markers:
            attempt_dir = f"{attempts_dir}/{uuid.uuid4().hex}"
            self._write(df, attempt_dir, None, metrics)
            filesystem.mark(self.spark, f"{attempt_dir}/{BUILT_MARK}")
            success_markers = filesystem.matching(
                self.spark, f"{attempt_dir}/{BUILT_MARK}"
            )
        staging_dir = dirname(success_markers[0])
        file_glob = (
            f"{filesystem.partition_glob(staging_dir, self.partition_by)}/part-*"
        )
        for staged_path in filesystem.matching(self.spark, file_glob):
            target_path = self.path + staged_path.removeprefix(staging_dir)
            filesystem.ensure_directory(self.spark, dirname(target_path))
            filesystem.move(self.spark, staged_path, target_path)

    def _empty(self, paths: Collection[str]) -> None:
        # A partitioned write of an empty DataFrame produces no data files.
        empty_writer = create_empty_df(
            self.spark, build_struct(key=STRING, value=STRING)
        ).write.partitionBy("key")
        for path in sorted(paths):
            empty_writer.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            ).parquet(path)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").schema(self.stored_schema)

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._declared(self._reader().option("basePath", self.path).load(paths))

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*map(named, self.schema.names))

    def _with_folder_keys(self, df: DataFrame) -> DataFrame:
        return df

    def _scans_other_files(self, df: DataFrame) -> bool:
        """Return whether ``df`` is a full scan that stays readable after this table is truncated."""
        if not is_full_scan(df):
            return False
        table_files = set(map(basename, self.scan().inputFiles()))
        return table_files.isdisjoint(map(basename, df.inputFiles()))

    def _write(
        self,
        df: DataFrame,
        path: str,
        overwrite_mode: str | None,
        metrics: WriteMetrics | None = None,
    ) -> None:
        """Append to ``path``, or overwrite it entirely ("static") or by partition ("dynamic")."""
        df = self._with_folder_keys(df)
        partition_keys = self.partition_by

        def save(
            output_df: DataFrame, overwrite_mode: str | None = overwrite_mode
        ) -> None:
            if self.cluster_by:
                output_df = output_df.sortWithinPartitions(
                    *partition_keys, *self.cluster_by
                )
            writer = (metrics.attach(output_df) if metrics else output_df).write.mode(
                "append"
            )
            if overwrite_mode:
                writer.mode("overwrite").option(
                    "partitionOverwriteMode", overwrite_mode
                )
            writer.partitionBy(*partition_keys).parquet(path)

        if not (self.cluster_by and partition_keys):
            with small_scans(df, self.spark), small_groupings(df), unsorted_writes(df):
                save(rebalance_for_write(df, partition_keys))
        elif self.file_limit is None and _fits_in_one_task(df):
            # Every partition fits in one file, so there are no key ranges to compute.
            save(df.repartition(*partition_keys))
        else:
            workspace = ScratchWorkspace(self.spark, "clustering")
            with workspace, small_scans(df, self.spark), small_groupings(df):
                can_rescan = overwrite_mode == "static" and self._scans_other_files(df)
                source_df = df if can_rescan else workspace.keep(df)
                row_limit = self.file_limit or _get_task_file_limit(source_df)
                if overwrite_mode == "static":
                    self._empty([path])
                for batch in clustering.iter_clustered_batches(
                    source_df, partition_keys, self.cluster_by[0], row_limit, workspace
                ):
                    save(
                        batch.rows,
                        None if overwrite_mode == "static" else overwrite_mode,
                    )
                    if path == self.path:
                        self.key_ranges.store(batch.folders)


def _fits_in_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for a single task.

    Repeated polls compress to almost nothing, so scans of small files are also checked by row count.
    """
    if is_large(df):
        return False
    max_rows = get_target_task_bytes(df.sparkSession) // (
        MIN_VALUE_BYTES * len(df.columns)
    )
    return not is_scan(df) or df.count() <= max_rows


def _get_task_file_limit(df: DataFrame) -> FileRowLimit:
    stored_row_bytes = estimate_input_bytes(df) // max(df.count(), 1)
    row_bytes = max(stored_row_bytes, MIN_VALUE_BYTES * len(df.columns))
    return clustering.target_row_limit(
        get_target_task_bytes(df.sparkSession) // row_bytes
    )


@dataclass(frozen=True, eq=False)
class HourPartitionedTable(Table):
    """A table partitioned by ``year=/month=/day=/hour=``."""

    partition_by: tuple[str, ...] = HOUR_PARTITION_KEYS

    def read_hours(self, ranges: Sequence[HourRange]) -> DataFrame:
        """Read the rows that landed in ``ranges`` without listing other partitions.

        Falls back to filtering a full read if the partition keys are stored as data columns or the
        files are tracked in a streaming sink's metadata log.
        """
        year_partitions = filesystem.matching(self.spark, f"{self.path}/year=*")
        if year_partitions and not filesystem.exists(
            self.spark, f"{self.path}/_spark_metadata"
        ):
            df = self._read_paths(list_scan_paths(self.spark, self.path, ranges))
        else:
            df = self.read()
        return df.where(in_hour_ranges(ranges))


@dataclass(frozen=True, eq=False, kw_only=True)
class DerivedPartitionTable(Table):
    """A table whose top-level partition key is derived from each row and is not in its schema.

    Partitions are identified by directory name, such as ``stored_day=2026-02-08``. There is one per
    day, hour or bucket, so a set of partition names stays small regardless of the row count.
    """

    key: StructField
    key_value: Column

    @property
    def stored_schema(self) -> StructType:
        """The declared schema plus the derived partition key."""
        return StructType([*self.schema, self.key])

    def folders_of(self, df: DataFrame) -> set[str]:
        """Return the top-level partitions that the rows of ``df`` belong to."""
        values_df = df.select(self.key_value.alias("value")).distinct()
        string_values_df = values_df.select(
            F.coalesce(F.col("value").cast("string"), F.lit(NULL_PARTITION_VALUE))
        )
        return {f"{self.key.name}={value}" for (value,) in string_values_df.collect()}

    def stored_folders(self) -> set[str]:
        """Return the existing top-level partitions."""
        return set(
            map(
                basename,
                filesystem.matching(self.spark, f"{self.path}/{self.key.name}=*"),
            )
        )

    def read_folders(self, partitions: Collection[str]) -> DataFrame:
        """Read the given ``partitions`` without listing any others."""
        root = self.path
        paths = [f"{root}/{partition}" for partition in sorted(partitions)]
        return self._read_paths(
            [path for path in paths if filesystem.exists(self.spark, path)]
        )

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate the given leaf ``partitions`` by overwriting them with an empty DataFrame."""
        empty_df = create_empty_df(self.spark, self.schema).drop(*self.partition_by)
        for partition in sorted(partitions):
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition}")

    def _with_folder_keys(self, df: DataFrame) -> DataFrame:
        return self._declared(df).withColumn(self.key.name, self.key_value)


def day_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_column: str,
    cluster_by: tuple[str, ...] = (),
    subfolders: tuple[str, ...] = (),
    file_limit: FileRowLimit | None = None,
) -> DerivedPartitionTable:
    """Return a table partitioned by the UTC date of ``time_column``. Nulls get their own partition."""
    return DerivedPartitionTable(
        spark,
        path,
        schema,
        (STORED_DAY, *subfolders),
        cluster_by,
        file_limit,
        key=StructField(STORED_DAY, DATE),
        key_value=utc_date(time_column),
    )


def hour_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    time_column: str,
    cluster_by: tuple[str, ...] = (),
    subfolders: tuple[str, ...] = (),
) -> DerivedPartitionTable:
    """Like ``day_table``, but with hourly partitions such as ``stored_hour=2026-02-08T09``."""
    hour = F.lpad(hour_of_day(time_column).cast("string"), 2, "0")
    return DerivedPartitionTable(
        spark,
        path,
        schema,
        (STORED_HOUR, *subfolders),
        cluster_by,
        key=StructField(STORED_HOUR, STRING),
        key_value=F.concat(utc_date(time_column).cast("string"), F.lit("T"), hour),
    )


def open_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    id_column: str,
    buckets: int | None = None,
) -> DerivedPartitionTable:
    """Open a table with one row per id, hash-partitioned on ``id_column``.

    The number of ``buckets`` is stored with the table when it is first opened and cannot change.
    """
    bucket_counts = [
        int(basename(marker))
        for marker in filesystem.matching(spark, f"{path}/_buckets/*")
    ]
    if not bucket_counts:
        bucket_counts = [buckets or DEFAULT_BUCKETS]
        filesystem.mark(spark, f"{path}/_buckets/{bucket_counts[0]}")
    if buckets and bucket_counts != [buckets]:
        raise ValueError(f"{path} has {bucket_counts[0]} buckets, not {buckets}")
    return DerivedPartitionTable(
        spark,
        path,
        schema,
        ("bucket",),
        key=StructField("bucket", IntegerType()),
        key_value=F.pmod(F.xxhash64(id_column), bucket_counts[0]).cast("int"),
    )
