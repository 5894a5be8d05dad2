"""External SQL tables over Parquet directories, registered in the session's catalog.

Each directory is registered as a partition, so a query for one day lists only that day. Because
the tables are external, creating, updating or dropping one never copies or modifies a data file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.clock import HOUR_PARTITION_KEYS
from spokehouse.schemas import STRING, LONG, build_struct
from spokehouse.sources import filesystem, listing
from spokehouse.sources.scratch import new_scratch_path

PARTITION_STATE_SCHEMA = build_struct(folder=STRING, fingerprint=LONG)
SYNCED_MARKER = "_synced"


def quoted(*parts: str) -> str:
    """Return a backtick-quoted SQL identifier from ``parts``, such as a database and a table."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _location_clause(spark: SparkSession, directory: str) -> str:
    filesystem.ensure_directory(spark, directory)
    (path,) = filesystem.matching(spark, directory)
    return "LOCATION '" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create the database ``name`` if it does not exist, with managed tables under ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} {_location_clause(spark, location)}"
    )


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database and drop it on exit, leaving external table data intact."""
    name = f"spokehouse_{uuid.uuid4().hex}"
    create_database(spark, name, new_scratch_path(spark, "database"))
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@dataclass(frozen=True)
class PartitionChanges:
    """The partitions that changed since the last sync, and any columns they introduced."""

    added: list[str]
    replaced: list[str]
    removed: list[str]
    new_columns: list[str]


@dataclass(frozen=True)
class CatalogTable:
    """An external table over the ``key=value`` partitions under ``root``.

    ``name`` is a SQL identifier, already quoted where necessary.
    """

    spark: SparkSession
    name: str
    root: str
    keys: Sequence[str] = HOUR_PARTITION_KEYS

    def declare(self, schema: StructType | None = None) -> None:
        """Create the table if it does not exist, and register its partitions.

        If ``schema`` is omitted, it is inferred from the files, with partition keys as strings.
        """
        if not self.spark.catalog.tableExists(self.name):
            if schema is None:
                inferred_schema = self._columns_in(self._folders())
                if not inferred_schema:
                    raise ValueError(
                        f"{self.root} has no files to take the columns from"
                    )
                schema = build_struct(
                    inferred_schema, **dict.fromkeys(self.keys, STRING)
                )
            partition_clause = (
                f"PARTITIONED BY ({', '.join(map(quoted, self.keys))})"
                if self.keys
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet {partition_clause} "
                + _location_clause(self.spark, self.root)
            )
        self.recover()

    def recover(self) -> None:
        """Register new partitions, drop missing ones, and invalidate cached file listings."""
        if self.keys:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self.name)

    def sync(self, log_dir: str) -> PartitionChanges:
        """Sync the table's partitions and schema with changes made by an external writer.

        Partitions are listed on the executors and compared with the fingerprints that the last
        completed sync saved in ``log_dir``. Only changed partitions are checked for new columns.
        """
        markers = filesystem.matching(self.spark, f"{log_dir}/*/{SYNCED_MARKER}")
        last_version = max(
            (int(basename(dirname(marker))) for marker in markers), default=0
        )
        partition = listing.extract_partition_path(len(self.keys)).alias("folder")
        files = listing.list_files(self.spark, self._folders())
        fingerprints_df = files.groupBy(partition).agg(
            listing.fingerprint().alias("fingerprint")
        )
        fingerprints_df.write.parquet(f"{log_dir}/{last_version + 1}", "overwrite")

        previous_df = self._states(log_dir, last_version, "before")
        current_df = self._states(log_dir, last_version + 1, "now")
        joined_df = previous_df.join(current_df, "folder", "full")
        changed = sorted(
            joined_df.filter(~F.col("before").eqNullSafe(F.col("now"))).collect()
        )
        written = [row for row in changed if row.now is not None]
        (root,) = filesystem.matching(self.spark, self.root)
        new_columns = self._add_columns([f"{root}/{row.folder}" for row in written])
        self.recover()
        filesystem.mark(self.spark, f"{log_dir}/{last_version + 1}/{SYNCED_MARKER}")
        return PartitionChanges(
            added=[row.folder for row in written if row.before is None],
            replaced=[row.folder for row in written if row.before is not None],
            removed=[row.folder for row in changed if row.now is None],
            new_columns=new_columns,
        )

    def _states(self, log_dir: str, version: int, alias: str) -> DataFrame:
        paths = [f"{log_dir}/{version}"] if version else []
        return (
            self.spark.read.schema(PARTITION_STATE_SCHEMA)
            .parquet(*paths)
            .toDF("folder", alias)
        )

    def _folders(self) -> list[str]:
        return filesystem.matching(
            self.spark, filesystem.partition_glob(self.root, self.keys)
        )

    def _columns_in(self, partition_paths: Sequence[str]) -> StructType:
        """Infer the merged schema of ``partition_paths``, sampling one file per distinct schema."""
        files = listing.list_files(self.spark, partition_paths)
        samples = (
            listing.with_parquet_metadata(files)
            .groupBy("layout")
            .agg(F.min("path"))
            .collect()
        )
        if not samples:
            return StructType()
        paths = sorted(path for _, path in samples)
        return self.spark.read.parquet(*paths, mergeSchema=True).drop(*self.keys).schema

    def _add_columns(self, partition_paths: Sequence[str]) -> list[str]:
        existing_columns = {
            name.lower() for name in self.spark.table(self.name).columns
        }
        inferred_schema = self._columns_in(partition_paths) if partition_paths else []
        new_fields = StructType(
            [
                field
                for field in inferred_schema
                if field.name.lower() not in existing_columns
            ]
        )
        if new_fields:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_fields.toDDL()})"
            )
        return new_fields.names
