"""Spark session creation and performance tuning.

These settings do not affect results, so the library also works with a caller's existing
session.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Approximate ratio of a row's size in a shuffle to its size in a Parquet file.
DECOMPRESSION_FACTOR = 8
MAX_CONCURRENT_PARTITIONS = 64
MAX_SHUFFLE_PARTITIONS = 20_000
# The optimizer's size estimate for a source without statistics exceeds this value.
UNKNOWN_SIZE_BYTES = 2**62

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default timestamp encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Daily runs and micro-batches reuse more generated code than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression takes longer than a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

LOCAL_SETTINGS = {
    # Small files are cheap to open on a local disk and should still be split across all cores.
    "spark.sql.files.openCostInBytes": "512k",
    # Without its native library, Hadoop spawns a subprocess for each local file it creates or
    # renames. These three settings reduce the number and cost of those subprocesses.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK",
}

# Keyed by (session, config key): the number of active overrides and the original value.
_override_counts: Counter[tuple[int, str]] = Counter()
_overridden_settings: dict[tuple[int, str], tuple[str | None, str]] = {}
_override_lock = RLock()


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Create a session whose master, resources and shared directory come from ``spark-submit``."""
    builder = SparkSession.builder.appName("spokehouse")
    spark = builder.config(map={**COMMON_SETTINGS, **(settings or {})}).getOrCreate()
    set_initial_shuffle_partitions(spark)
    return spark


def set_initial_shuffle_partitions(
    spark: SparkSession, num_partitions: int = 4000
) -> None:
    """Set the initial shuffle partition count, unless one is already configured.

    Adaptive query execution (AQE) coalesces small partitions but only splits large ones in joins,
    and the default of 200 is far too low for terabytes of data.
    """
    if not any(
        spark.conf.get(key, None)
        for key in (INITIAL_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY)
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, num_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get(SHUFFLE_PARTITIONS_KEY)
    )


def get_target_task_bytes(spark: SparkSession) -> int:
    """Return the target bytes per task, taken from the session's advisory partition size."""
    return _get_base_size_setting(spark, ADVISORY_PARTITION_SIZE_KEY)


def _get_base_size_setting(spark: SparkSession, key: str) -> int:
    """Return a size setting in bytes, ignoring any temporary override."""
    with _override_lock:
        original = _overridden_settings.get((spark._jsparkSession.hashCode(), key))
        size = original[1] if original else spark.conf.get(key)
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows``; an unknown size counts as very large."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_full_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is an unfiltered Parquet scan with only deterministic projections.

    Rescanning yields the same rows at the same positions and is cheaper than materializing them.
    """
    return _is_scan(rows, "Project")


def is_scan(rows: DataFrame) -> bool:
    """Like ``is_full_scan``, but also allow filters. Such scans are cheap to count."""
    return _is_scan(rows, "Project", "Filter")


def _is_scan(rows: DataFrame, *allowed_optimized_nodes: str) -> bool:
    def is_parquet_scan(plan, *allowed_nodes: str) -> bool:
        while plan.nodeName() in allowed_nodes:
            plan = plan.child()
        return (
            plan.nodeName() == "LogicalRelation"
            and plan.relation().toString() == "parquet"
        )

    query_execution = rows._jdf.queryExecution()
    analyzed_is_scan = is_parquet_scan(query_execution.analyzed(), "Project", "Filter")
    optimized_plan = query_execution.optimizedPlan()
    return (
        analyzed_is_scan
        and optimized_plan.deterministic()
        and is_parquet_scan(optimized_plan, *allowed_optimized_nodes)
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` may exceed the target task size once decompressed."""
    return estimate_input_bytes(rows) * DECOMPRESSION_FACTOR > get_target_task_bytes(
        rows.sparkSession
    )


@contextmanager
def overridden(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a setting. Contexts may overlap; the last one to exit restores it."""
    override_key = spark._jsparkSession.hashCode(), key
    with _override_lock:
        if not _override_counts[override_key]:
            _overridden_settings[override_key] = spark.conf.get(
                key, None
            ), spark.conf.get(key)
            spark.conf.set(key, value)
        _override_counts[override_key] += 1
    try:
        yield
    finally:
        with _override_lock:
            _override_counts[override_key] -= 1
            if not _override_counts[override_key]:
                del _override_counts[override_key]
                if (
                    original_value := _overridden_settings.pop(override_key)[0]
                ) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


@contextmanager
def small_scans(rows: DataFrame, *readers: SparkSession) -> Iterator[None]:
    """If ``rows`` is large, cap scan partitions at a size that one task can sort or aggregate.

    Spark sizes scans by on-disk bytes, which by default gives a task tens of millions of readings.
    Inside a streaming micro-batch, also pass the sessions that read tables as ``readers``.
    """
    with ExitStack() as stack:
        for spark in (rows.sparkSession, *readers) if is_large(rows) else ():
            max_bytes = min(
                _get_base_size_setting(spark, MAX_PARTITION_BYTES_KEY),
                max(get_target_task_bytes(spark) // 4, 1),
            )
            stack.enter_context(overridden(spark, MAX_PARTITION_BYTES_KEY, max_bytes))
        yield


@contextmanager
def small_groupings(rows: DataFrame) -> Iterator[None]:
    """If ``rows`` is large, scale the shuffle partition count with the input size.

    AQE never splits the partitions of an aggregation. With a fixed partition count, the number of
    groups per task would grow with the input until they spill to disk.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    partition_bytes = max(get_target_task_bytes(spark) // DECOMPRESSION_FACTOR, 1)
    with ExitStack() as stack:
        if partition_bytes < input_bytes < UNKNOWN_SIZE_BYTES:
            num_partitions = max(
                get_shuffle_partitions(spark),
                min(input_bytes // partition_bytes, MAX_SHUFFLE_PARTITIONS),
            )
            stack.enter_context(
                overridden(spark, INITIAL_PARTITIONS_KEY, num_partitions)
            )
            stack.enter_context(
                overridden(spark, ADVISORY_PARTITION_SIZE_KEY, partition_bytes)
            )
        yield


@contextmanager
def unsorted_writes(rows: DataFrame) -> Iterator[None]:
    """If ``rows`` is large, let each task keep one writer open per partition instead of sorting.

    AQE partitions are sized for compressed row batches, so rows per task stay about the same.
    """
    spark = rows.sparkSession
    with ExitStack() as stack:
        if is_large(rows):
            compressed_bytes = max(
                get_target_task_bytes(spark) // DECOMPRESSION_FACTOR, 1
            )
            stack.enter_context(
                overridden(spark, MAX_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_PARTITIONS)
            )
            stack.enter_context(
                overridden(spark, ADVISORY_PARTITION_SIZE_KEY, compressed_bytes)
            )
        yield


def create_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for development and tests."""
    resource_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**LOCAL_SETTINGS, **resource_settings, **(settings or {})}
    )
