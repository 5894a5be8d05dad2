"""Write one file per document from the executors, at a constant cost per file.

Spark's built-in writer commits files sequentially on the driver. Here, each task attempt writes
to its own hidden staging directory. Once all tasks have succeeded, a second job moves the files
of the successful attempts into place, so readers never see partial or duplicate files.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator, Sequence
from functools import cache
from posixpath import basename, dirname

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.sources import filesystem, listing
from spokehouse.sources.clustering import NULL_PARTITION_VALUE

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(documents_df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Write each ``payload`` plus a newline to a new file, partitioned by URL-encoded ``keys``.

    Storage that requires a Hadoop connector falls back to Spark's writer, with the same content.
    """
    spark = documents_df.sparkSession
    staging_dir = f"{path}/_landing-{uuid.uuid4().hex}"
    filesystem.ensure_directory(spark, staging_dir)
    try:
        (staging_uri,) = filesystem.matching(
            spark, filesystem.partition_glob(staging_dir, ())
        )
        if listing.opens_in_tasks(staging_uri):
            content = F.concat(F.coalesce("payload", F.lit("")), F.lit("\n")).cast(
                "binary"
            )
            files_df = documents_df.select(
                _folder(keys).alias("folder"), content.alias("content")
            )
            if attempt_dirs := _stage_files(files_df, staging_uri):
                _commit_staged_files(
                    spark.createDataFrame(pa.table({"attempt": attempt_dirs})),
                    dirname(staging_uri),
                )
        else:
            writer = (
                documents_df.select("payload", *keys)
                .write.mode("append")
                .partitionBy(*keys)
            )
            writer.option("maxRecordsPerFile", 1).text(path)
    finally:
        filesystem.remove_working_directory(spark, staging_dir)


def _folder(keys: Sequence[str]) -> Column:
    """Build the partition path as Spark would. In URL-encoded values it escapes only % and *."""

    def build_segment(key: str) -> Column:
        value = F.coalesce(F.nullif(key, F.lit("")), F.lit(NULL_PARTITION_VALUE))
        for char in "%*":
            value = F.replace(value, F.lit(char), F.lit(f"%{ord(char):02X}"))
        return F.concat(F.lit(f"{key}="), value)

    return F.concat_ws("/", *map(build_segment, keys))


def _stage_files(files_df: DataFrame, staging_uri: str) -> list[str]:
    """Write files under ``staging_uri`` and return each successful task attempt's directory."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, file_count = uuid.uuid4().hex, 0
        fs, attempt_root = listing.FileSystemCache().locate(
            f"{staging_uri}/{attempt_id}"
        )
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            for partition, content in zip(
                batch["folder"].to_pylist(), batch["content"]
            ):
                ensure_dir(f"{attempt_root}/{partition}")
                file_path = (
                    f"{attempt_root}/{partition}/part-{attempt_id}-{file_count}.txt"
                )
                with fs.open_output_stream(file_path, compression=None) as file:
                    file.write(content.as_buffer())
                file_count += 1
        if file_count:
            yield pa.record_batch({"attempt": [f"{staging_uri}/{attempt_id}"]})

    return [
        attempt_dir
        for (attempt_dir,) in files_df.mapInArrow(
            write_batches, "attempt string"
        ).collect()
    ]


def _commit_staged_files(attempts_df: DataFrame, path: str) -> None:
    """Move staged files into ``path``. A retried task moves only the remaining files."""

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = listing.FileSystemCache()
        fs, target_root = fs_cache.locate(path)
        ensure_dir = cache(fs.create_dir)
        for batch in batches:
            for attempt_dir in batch["attempt"].to_pylist():
                attempt_root = f"{target_root}/{basename(dirname(attempt_dir))}/{basename(attempt_dir)}"
                for file_path, _, _ in fs_cache.walk(attempt_dir):
                    relative_path = file_path.removeprefix(attempt_dir)
                    ensure_dir(dirname(target_root + relative_path))
                    fs.move(attempt_root + relative_path, target_root + relative_path)
            yield batch

    attempts_df.mapInArrow(move_files, attempts_df.schema).collect()
