"""Range-cluster the files of each table partition by a single key.

Rows are first counted per partition and key. In key order, a new file starts after every half of
the row limit, so a key with at most half the limit always fits in the file where it starts. A
larger key gets dedicated files, and its rows are spread across them by source position. Each row
is assigned to a file by binary search over the range start keys, which takes one shuffle of the
rows and no join. Partitions are processed in batches to bound the number of keys per batch.

The min and max key of each written file are stored, so a key lookup skips all other files. SQL
readers skip the same files using Parquet statistics.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructField

from spokehouse.functions.values import named
from spokehouse.schemas import BOOL, STRING, build_struct
from spokehouse.sources import filesystem, listing, packing
from spokehouse.sources.scratch import ScratchWorkspace

NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Files with fewer rows than this share a task with files from other partitions.
TASK_ROWS = 500_000
FILES_PER_STEP = 50_000

# Maps a partition's row count to the maximum number of rows per file.
FileRowLimit = Callable[[Column], Column]


def fractional_row_limit(parts: int, at_least: int) -> FileRowLimit:
    """Limit files to ``1 / parts`` of a partition's rows, rounded up, or ``at_least`` if larger."""
    return lambda row_count: F.greatest(F.ceil(row_count / parts), F.lit(at_least))


def target_row_limit(rows_per_file: int) -> FileRowLimit:
    """Return a limit that yields about ``rows_per_file`` rows per file in every partition."""
    return lambda row_count: F.lit(2 * max(rows_per_file, 1))


def partition_path_column(keys: Sequence[str]) -> Column:
    """The name of the folder that a row's ``keys`` put it in, such as ``day=08/hour=09``."""
    values = (
        F.coalesce(F.col(key).cast("string"), F.lit(NULL_PARTITION_VALUE))
        for key in keys
    )
    segments = (F.concat(F.lit(f"{key}="), value) for key, value in zip(keys, values))
    return F.concat_ws("/", *segments)


@dataclass(frozen=True)
class ClusteredBatch:
    """The ``rows`` of the partitions in ``folders``; each task writes one file per partition."""

    rows: DataFrame
    folders: list[str]


def iter_clustered_batches(
    source_df: DataFrame,
    partition_by: Sequence[str],
    key: str,
    row_limit: FileRowLimit,
    workspace: ScratchWorkspace,
) -> Iterator[ClusteredBatch]:
    """Repartition a Parquet scan by target file, yielding one batch of table partitions at a time.

    Null is treated as a regular key. A partition gets at most four files per ``row_limit`` rows,
    and a batch ends with the partition that brings it to ``FILES_PER_STEP`` files.
    """
    partition = partition_path_column(partition_by)
    sort_key = F.struct(partition.alias("folder"), named(key).alias("key"))
    plan_df = workspace.keep(
        _plan_file_ranges(
            source_df.select(sort_key.alias("place")).select("place.*"),
            row_limit,
            workspace,
        )
    )
    batches, planned_files = defaultdict(dict), 0
    for partition_path, file_count in sorted(
        plan_df.groupBy("folder").sum("files").collect()
    ):
        batches[planned_files // FILES_PER_STEP][partition_path] = file_count
        planned_files += file_count
    for file_counts in batches.values():
        ranges = sorted(plan_df.filter(F.col("folder").isin(*file_counts)).collect())
        # File IDs within a partition are consecutive, so no two of them map to the same task.
        tasks_by_size = min(
            sum(file_counts.values()),
            sum(key_range.rows for key_range in ranges) // TASK_ROWS,
        )
        num_tasks = max(*file_counts.values(), tasks_by_size)
        yield ClusteredBatch(
            _repartition_by_file(
                source_df.filter(partition.isin(*file_counts)),
                sort_key,
                ranges,
                num_tasks,
            ),
            list(file_counts),
        )


def _repartition_by_file(
    source_df: DataFrame, place: Column, ranges: list[Row], num_tasks: int
) -> DataFrame:
    range_starts = _array_literal(
        [key_range.start for key_range in ranges],
        source_df.select(place).schema[0].dataType,
    )
    file_offsets = accumulate((key_range.files for key_range in ranges), initial=0)
    first_file_ids = _array_literal(list(map(json.dumps, file_offsets)), IntegerType())
    # Hash the row's position rather than its values, so duplicate rows are spread out too.
    position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    df = source_df.withColumns(
        {"_place": place, "_position": position_hash, "_range": F.lit(0)}
    )
    range_idx = F.col("_range")
    for bit in reversed(range((len(ranges) - 1).bit_length())):
        in_upper_half = F.get(range_starts, range_idx + 2**bit) <= F.col("_place")
        df = df.withColumn(
            "_range", F.when(in_upper_half, range_idx + 2**bit).otherwise(range_idx)
        )
    file_id = first_file_ids[range_idx] + F.pmod(
        "_position", first_file_ids[range_idx + 1] - first_file_ids[range_idx]
    )
    assigned_df = df.withColumn("_file", file_id.cast("int")).drop(
        "_place", "_position", "_range"
    )
    return packing.repartition_by_id(assigned_df, num_tasks, "_file")


def _array_literal(json_values: list[str], kind: DataType) -> Column:
    """Build an array that is constant-folded into a single literal, regardless of its length."""
    return F.from_json(F.lit(f"[{','.join(json_values)}]"), ArrayType(kind))


def _plan_file_ranges(
    keys_df: DataFrame, row_limit: FileRowLimit, workspace: ScratchWorkspace
) -> DataFrame:
    """Plan sortable key ranges per partition, with a JSON ``start`` key and row and file counts."""
    counts_df = keys_df.groupBy("folder", "key").agg(F.count("*").alias("rows"))
    # Compute running totals within blocks of keys, so no task receives all keys of a partition.
    range_partitioned_df = counts_df.repartitionByRange("folder", "key")
    key_counts_df = workspace.keep(
        range_partitioned_df.withColumn("block", F.spark_partition_id())
    )
    row_count = F.col("rows")
    partition_window = Window.partitionBy("folder")
    block_offsets_df = (
        key_counts_df.groupBy("folder", "block")
        .agg(F.sum(row_count).alias("rows"))
        .select(
            "folder",
            "block",
            (
                F.sum(row_count).over(partition_window.orderBy("block")) - row_count
            ).alias("earlier"),
            row_limit(F.sum(row_count).over(partition_window)).alias("limit"),
        )
    )
    block_window = Window.partitionBy("folder", "block").orderBy("key")
    row_offset = F.col("earlier") + F.sum(row_count).over(block_window) - row_count
    half_limit = F.ceil(F.col("limit") / 2)
    bucketed_df = key_counts_df.join(block_offsets_df, ["folder", "block"]).withColumns(
        {
            "slot": F.floor(row_offset / half_limit),
            "alone": 2 * row_count > F.col("limit"),
            "files": F.when(
                row_count > F.col("limit"), F.ceil(row_count / half_limit)
            ).otherwise(1),
        }
    )
    return bucketed_df.groupBy("folder", "slot", "alone").agg(
        F.to_json(F.min(F.struct("folder", "key"))).alias("start"),
        F.sum(row_count).alias("rows"),
        F.max("files").alias("files"),
    )


@dataclass(frozen=True)
class KeyRanges:
    """A data-skipping index of the min and max ``key`` in each file of the table at ``path``.

    Entries are keyed by file name, which later writes never reuse. A file without an entry is
    always read, and stale entries for deleted files are harmless.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str]
    key: StructField

    def store(self, partitions: Sequence[str]) -> None:
        """Compute and store the key ranges of the files currently in ``partitions``."""
        reader = self.spark.read.schema(
            build_struct(**{self.key.name: self.key.dataType})
        )
        paths = [f"{self.path}/{partition}" for partition in partitions]
        keys_df = reader.parquet(*paths, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("path"),
            named(self.key.name).alias("key"),
        )
        # With only min/max over strings, Spark sorts all rows. Adding collect_set switches it to
        # hash aggregation, with one entry per file.
        ranges_df = keys_df.groupBy("path").agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.array_contains(F.collect_set(F.isnull("key")), True).alias("has_null"),
        )
        writer = self._by_name(ranges_df).drop("path").repartition("folder").write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.path}/_ranges/files", "overwrite", partitionBy="folder"
        )

    def files_for(self, value: object) -> list[str]:
        """Return the files that may contain rows whose key is ``value``."""
        partition_pattern = filesystem.partition_glob(self.path, self.partition_by)
        files = listing.list_files(
            self.spark, filesystem.matching(self.spark, partition_pattern)
        )
        key_type = self.key.dataType
        schema = build_struct(
            low=key_type, high=key_type, has_null=BOOL, name=STRING, folder=STRING
        )
        index_paths = filesystem.matching(self.spark, f"{self.path}/_ranges/files")
        in_range = F.lit(value).between(F.col("low"), F.col("high")).eqNullSafe(True)
        skipped_df = (
            self.spark.read.schema(schema)
            .parquet(*index_paths)
            .filter(~(F.col("has_null") if value is None else in_range))
        )
        candidates_df = self._by_name(files).join(
            skipped_df, ["folder", "name"], "left_anti"
        )
        return [path for (path,) in candidates_df.select("path").collect()]

    def _by_name(self, files: DataFrame) -> DataFrame:
        partition = F.translate(
            listing.extract_partition_path(len(self.partition_by)), "=/", "--"
        )
        return files.withColumns(
            {"name": F.substring_index("path", "/", -1), "folder": partition}
        )
