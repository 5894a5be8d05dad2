"""Atomic replacement of whole tables using blue-green slots.

Each table has two slots. Readers use the active one while the next version is written to the other.
A *release* maps each table in a set to a slot, and is published by creating one empty marker file.
A failure at any point therefore leaves either all old data or all new data, across every table.
A read that began before the switch stays valid until the following release is started.

SQL readers get one view per table, each of which looks up its slot in a shared pointer view.
Updating that view switches all tables together. A set of tables must have only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import sha256
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from spokehouse.schemas import STRING, build_struct
from spokehouse.sources import filesystem
from spokehouse.sources.catalog import CatalogTable, quoted
from spokehouse.sources.tables import DerivedPartitionTable

# The slot of a table that no release has written yet; it is read from its declared location.
UNRELEASED = "none"


class ReleaseCatalog:
    """A set of named ``tables`` that are published together, with slots stored under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, **tables: DerivedPartitionTable
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = tables

    def table(self, name: str) -> PublishedTable:
        """Return a handle to the table ``name`` that resolves to the current release on each use."""
        return PublishedTable(**vars(self.tables[name]), releases=self, name=name)

    def current(self) -> dict[str, DerivedPartitionTable]:
        """Return all tables pinned to the current release, for consistent reads across them."""
        _, slots = self.latest()
        return {name: self.in_slot(name, slot) for name, slot in slots.items()}

    def draft(self, label: str | None = None) -> DraftRelease:
        """Start the next release, or resume an interrupted one with the same ``label``."""
        return DraftRelease(self, label or uuid.uuid4().hex)

    def roll_back(self) -> None:
        """Republish the previous release, provided no draft has started overwriting it."""
        version, _ = self.latest()
        if version < 2 or filesystem.exists(
            self.spark, f"{self.folder}/begun/{version + 1}"
        ):
            raise ValueError(f"{self.folder} holds no whole earlier release")
        self.switch(version + 1, self._release(f"{version - 1:010d}-*")[1])

    def latest(self) -> tuple[int, dict[str, str]]:
        """Return the current release version (0 if there is none) and each table's slot in it."""
        return self._release("[0-9]*")

    def _release(self, pattern: str) -> tuple[int, dict[str, str]]:
        markers = map(
            basename,
            filesystem.matching(self.spark, f"{self.folder}/published/{pattern}"),
        )
        version, *slots = max(markers, default="0").split("-")
        return int(version), dict.fromkeys(self.tables, UNRELEASED) | dict(
            zip(self.tables, slots)
        )

    def in_slot(self, name: str, slot: str) -> DerivedPartitionTable:
        """Return the table ``name`` as stored in ``slot``."""
        table = self.tables[name]
        location = (
            table.location
            if slot == UNRELEASED
            else f"{self.folder}/{name}/slot={slot}"
        )
        return replace(table, location=location)

    def switch(self, version: int, slots: dict[str, str]) -> None:
        """Publish ``slots`` as release ``version`` and update any registered views."""
        marker_name = "-".join(
            [f"{version:010d}", *(slots[table] for table in self.tables)]
        )
        filesystem.mark(self.spark, f"{self.folder}/published/{marker_name}")
        for database_marker in filesystem.matching(
            self.spark, f"{self.folder}/databases/*"
        ):
            if self.spark.catalog.databaseExists(quoted(basename(database_marker))):
                self.declare(basename(database_marker))

    def declare(self, database: str) -> None:
        """Register and maintain a view for each table in ``database``, named after the table.

        A view is empty until a release has written its table.
        """
        filesystem.mark(self.spark, f"{self.folder}/databases/{database}")
        for name, table in self.tables.items():
            partition_keys = ("slot", *table.partition_by)
            slots_table = CatalogTable(
                self.spark,
                quoted(database, f"{name}_slots"),
                f"{self.folder}/{name}",
                partition_keys,
            )
            slots_table.declare(build_struct(table.stored_schema, slot=STRING))
        version, slots = self.latest()
        pointer_view = quoted(database, f"{basename(self.folder)}_release")
        slot_columns = ", ".join(f"'{slot}' AS {name}" for name, slot in slots.items())
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {pointer_view} AS SELECT 0 AS release"
        )
        # Unlike replacing a view, altering it does not drop it first.
        self.spark.sql(
            f"ALTER VIEW {pointer_view} AS SELECT {version} AS release, {slot_columns}"
        )
        for name in self.tables:
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {quoted(database, name)} AS SELECT * EXCEPT (slot) "
                f"FROM {quoted(database, f'{name}_slots')} "
                f"WHERE slot = (SELECT {name} FROM {pointer_view})"
            )


class DraftRelease:
    """A staged release that is not visible to readers until it is published."""

    def __init__(self, releases: ReleaseCatalog, label: str) -> None:
        self.releases = releases
        self.mark = f"_release-{sha256(label.encode()).hexdigest()}"
        self.number, self.live = releases.latest()
        self.slots = dict(self.live)

    def write(
        self, name: str, build_df: Callable[[], DataFrame]
    ) -> DerivedPartitionTable:
        """Write the result of ``build_df`` to the table ``name``, unless an earlier attempt did.

        Returns the new table version, from which later tables in the release can be built.
        """
        inactive_slot = "b" if self.live[name] == "a" else "a"
        for slot in (self.live[name], inactive_slot):
            self.slots[name], table = slot, self.releases.in_slot(name, slot)
            if filesystem.exists(table.spark, f"{table.path}/{self.mark}"):
                return table
        filesystem.mark(table.spark, f"{self.releases.folder}/begun/{self.number + 1}")
        table.overwrite(build_df())
        filesystem.mark(table.spark, f"{table.path}/{self.mark}")
        return table

    def publish(self) -> None:
        """Switch readers to the newly written tables, leaving the other tables unchanged."""
        if self.slots != self.live:
            self.releases.switch(self.number + 1, self.slots)
        elif self.number:
            # An earlier attempt published this release but may have failed before updating the views.
            self.releases.switch(self.number, self.slots)


@dataclass(frozen=True, eq=False, kw_only=True)
class PublishedTable(DerivedPartitionTable):
    """A table managed by ``releases``. Partition-level writes modify the current version in place."""

    releases: ReleaseCatalog
    name: str

    @property
    def path(self) -> str:
        """The directory of the current version."""
        return self.releases.current()[self.name].path

    def replace(self, df: DataFrame) -> None:
        """Publish a release that replaces the contents of this table with ``df``."""
        draft = self.releases.draft()
        draft.write(self.name, lambda: df)
        draft.publish()
