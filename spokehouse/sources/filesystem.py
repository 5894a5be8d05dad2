"""Hadoop FileSystem helpers that work on any storage Spark can access."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob ``pattern``. Intended for directories, not data files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def partition_glob(path: str, keys: Sequence[str]) -> str:
    """Build a glob for the ``key=value`` partitions under ``path``, escaping ``path`` itself."""
    escaped_path = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)
    return "/".join([escaped_path, *(f"{key}=*" for key in keys)])


def sizes(spark: SparkSession, pattern: str) -> list[int]:
    """Return the size in bytes of each file matching a glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getLen() for status in fs.globStatus(hadoop_path) or []]


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory to ``new_path``, an unused path on the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not move {path} to {new_path}")


def remove_working_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a uniquely named working directory that the caller created in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
