"""List and read files on the executors, so the driver tracks only directories.

A poller writes one file per document, far more than the driver can list or hold in memory. Here
the directories form a DataFrame, each task lists its share of them, and the selected files are
repartitioned before being opened. Unlike Spark's scans, the listing includes zero-byte files.

Tasks access storage through PyArrow. Storage that requires a Hadoop connector is listed and read
by Spark instead, producing the same rows; in that case the file paths stay in the driver's JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import STRING, LONG, build_struct
from spokehouse.session import get_shuffle_partitions

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ``modified`` is in Unix milliseconds.
FILE_LISTING_SCHEMA = build_struct(path=STRING, length=LONG, modified=LONG)
# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
BATCH_BYTES = 16 * 2**20


class FileSystemCache:
    """Opens Hadoop-style paths with PyArrow, caching one connection per file system."""

    def __init__(self) -> None:
        self.connect = cache(fs.FileSystem.from_uri)

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, relative_path = rest.removeprefix("//").partition("/")
        file_system, root = self.connect(
            f"{SCHEME_ALIASES.get(scheme, scheme)}://{authority}/"
        )
        return file_system, f"{root.rstrip('/')}/{relative_path}"

    def walk(self, path: str) -> Iterator[tuple[str, int, int]]:
        file_system, fs_path = self.locate(path)
        stack = [(path, file_system.get_file_info(fs_path))]
        while stack:
            path, entry = stack.pop()
            if entry.is_file:
                yield path, entry.size, entry.mtime_ns // 10**6
            else:
                children = file_system.get_file_info(
                    fs.FileSelector(entry.path, allow_not_found=True)
                )
                visible = (
                    child
                    for child in children
                    if not child.base_name.startswith(("_", "."))
                )
                stack += [(f"{path}/{child.base_name}", child) for child in visible]

    def open(self, files: pa.RecordBatch, row: int) -> pa.NativeFile:
        if "content" in files.column_names:
            return pa.BufferReader(files["content"][row].as_buffer())
        file_system, fs_path = self.locate(files["path"][row].as_py())
        return file_system.open_input_file(fs_path)


def opens_in_tasks(path: str) -> bool:
    """Return whether PyArrow can access the existing ``path`` without Hadoop's configuration."""
    try:
        file_system, fs_path = FileSystemCache().locate(path)
        return file_system.get_file_info(fs_path).type != fs.FileType.NotFound
    except (OSError, pa.ArrowException):
        return False


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the files under ``folders`` as ``FILE_LISTING_SCHEMA`` rows.

    Paths use the format returned by ``filesystem.matching``. Marker and checksum files, whose
    names start with an underscore or a dot, are skipped. Filter the result first, then select its
    columns or pass it to one of the functions below.
    """
    if folders and not opens_in_tasks(folders[0]):
        return _list_files_with_spark(spark, folders)
    schema = pa.schema(
        {"path": pa.string(), "length": pa.int64(), "modified": pa.int64()}
    )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for directory in (
            name for batch in batches for name in batch["folder"].to_pylist()
        ):
            if columns := list(map(list, zip(*fs_cache.walk(directory)))):
                yield from pa.table(columns, schema=schema).to_batches(10_000)

    directories_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    return directories_df.mapInArrow(list_directories, FILE_LISTING_SCHEMA)


def _list_files_with_spark(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List files with a ``binaryFile`` scan, adding the empty files that Spark lists but skips."""
    scan_df = spark.read.load(list(folders), "binaryFile", recursiveFileLookup=True)
    jvm = spark._jvm
    input_files = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            scan_df._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    paths_df = DataFrame(input_files.toDF(), spark).select(
        normalize_file_uri("value").alias("path")
    )
    # Unlike filters on the scan's path column, filters on _metadata apply before a file is opened.
    path = normalize_file_uri("_metadata.file_path")
    modified = F.unix_millis("modificationTime")
    non_empty_df = scan_df.select(
        path.alias("path"), "length", modified.alias("modified"), "content"
    )
    empty_df = paths_df.join(non_empty_df, "path", "left_anti").withColumns(
        {"length": F.lit(0), "modified": F.lit(0), "content": F.lit(b"")}
    )
    return non_empty_df.unionByName(empty_df)


def normalize_file_uri(uri: Column | str) -> Column:
    """Convert a file URI, such as ``_metadata.file_path``, to the path format used in listings."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\A([^:/]+):///", "$1:/")


def extract_partition_path(depth: int) -> Column:
    """The last ``levels`` folders of a listed file's path, such as ``day=08/hour=09``."""
    return F.substring_index(F.substring_index("path", "/", -depth - 1), "/", depth)


def fingerprint() -> Column:
    """Aggregate listed files into a hash that changes if one is added, removed or rewritten."""
    digest = F.xxhash64(F.substring_index("path", "/", -1), "length", "modified")
    return F.bit_xor(digest)


def _repartition_by_path(files: DataFrame) -> DataFrame:
    # Use a fixed partition count, since AQE would size tasks by the paths rather than the files.
    return files.repartition(get_shuffle_partitions(files.sparkSession), "path")


def with_content(files: DataFrame) -> DataFrame:
    """Add each listed file's bytes as ``content``. A large directory is read by many tasks."""
    if "content" in files.columns:
        return files

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for row in range(len(batch)):
                with fs_cache.open(batch, row) as file:
                    buffer.append(file.read())
                buffered_bytes += len(buffer[-1])
                if buffered_bytes >= BATCH_BYTES or row == len(batch) - 1:
                    batch_slice = batch.slice(row + 1 - len(buffer), len(buffer))
                    yield batch_slice.append_column(
                        "content", pa.array(buffer, pa.binary())
                    )
                    buffer, buffered_bytes = [], 0

    return _repartition_by_path(files).mapInArrow(
        read_contents, files.withColumn("content", F.lit(b"")).schema
    )


def with_parquet_metadata(files: DataFrame) -> DataFrame:
    """Add each listed Parquet file's schema as ``layout`` and its row count as ``rows``.

    Only footers are read. Files with the same columns and types have the same ``layout``.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = FileSystemCache()
        for batch in batches:
            file_schemas, row_counts = [], []
            for row in range(len(batch)):
                with fs_cache.open(batch, row) as file:
                    footer = pq.read_metadata(file)
                # Drop the text before the first brace, which only names the writer's schema root.
                file_schemas.append(str(footer.schema).partition("{")[2])
                row_counts.append(footer.num_rows)
            listing_columns = {name: batch[name] for name in FILE_LISTING_SCHEMA.names}
            yield pa.record_batch(
                {**listing_columns, "layout": file_schemas, "rows": row_counts}
            )

    non_empty_df = files.filter(F.col("length") > 0)
    non_empty_df = (
        non_empty_df
        if "content" in files.columns
        else _repartition_by_path(non_empty_df)
    )
    return non_empty_df.mapInArrow(
        read_footers, build_struct(FILE_LISTING_SCHEMA, layout=STRING, rows=LONG)
    )
