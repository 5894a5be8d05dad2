"""Scratch space on the cluster's shared storage, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{get_checkpoint_dir(spark)}/spokehouse/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage like a checkpoint. It also gives the optimizer accurate size
    statistics, so later joins broadcast the result only if it really is small.
    """
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    # These shuffle files are never reused, so clean them up without waiting for garbage collection.
    cleanup_was_enabled = spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if not cleanup_was_enabled:
            spark.conf.unset(SHUFFLE_CLEANUP_KEY)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchWorkspace:
    """Context manager for a temporary directory of intermediate tables, deleted on exit.

    Use ``materialize`` for results that must outlive the ``with`` block.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, *exc_info) -> None:
        filesystem.remove_working_directory(self._spark, self._folder)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this workspace and read them back, like ``materialize``."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        self._tables.append((_write_and_read_back(rows, path), path))
        return self._tables[-1][0]

    def free(self, materialized_df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by ``keep`` once it has been superseded."""
        for df, path in self._tables:
            if df is materialized_df:
                filesystem.remove_working_directory(self._spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
