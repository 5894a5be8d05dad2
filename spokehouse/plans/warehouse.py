"""Warehouse layout: the storage path and partitioning of each table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from spokehouse import schemas
from spokehouse.functions.clock import DAY_PARTITION_KEYS
from spokehouse.sources.catalog import CatalogTable, create_database, quoted
from spokehouse.sources.raw import ParquetDocumentStore
from spokehouse.sources.releases import PublishedTable, ReleaseCatalog
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.tables import (
    DerivedPartitionTable,
    HourPartitionedTable,
    Table,
    day_table,
)

GOLD_HOURLY = "gold_station_weather_hourly"
GOLD_DAILY = "gold_daily_station_summary"


class Warehouse:
    """The raw zone and the bronze, silver and gold tables under a single ``root`` path.

    The two bronze tables that feed silver can be stored elsewhere, such as in an existing dataset.
    Rebuilds of a silver table, or of both gold tables together, are published atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        station_bronze: str | None = None,
        weather_bronze: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")

        self.raw_dynamic = ParquetDocumentStore(spark, f"{root}/raw/dynamic")
        self.raw_static = ParquetDocumentStore(
            spark, f"{root}/raw/static", time_keys=DAY_PARTITION_KEYS
        )
        self.raw_weather = ParquetDocumentStore(
            spark, f"{root}/raw/weather", by_feed=False
        )

        self.bronze_station_status = HourPartitionedTable(
            spark,
            station_bronze or f"{root}/bronze/station_status",
            schemas.BRONZE_STATION_STATUS,
        )
        self.bronze_system_alerts = HourPartitionedTable(
            spark, f"{root}/bronze/system_alerts", schemas.BRONZE_SYSTEM_ALERTS
        )
        self.bronze_weather = Table(
            spark,
            weather_bronze or f"{root}/bronze/weather",
            schemas.BRONZE_WEATHER,
            partition_by=("ingest_date",),
        )
        self.bronze_static = f"{root}/bronze/static"

        def define_table(
            name: str, schema: StructType, date_col: str, cluster_by: str
        ) -> DerivedPartitionTable:
            return day_table(spark, f"{root}/{name}", schema, date_col, (cluster_by,))

        def wrap_in_release_catalog(
            name: str, table: DerivedPartitionTable
        ) -> PublishedTable:
            return ReleaseCatalog(
                spark, f"{root}/releases/{name}", **{name: table}
            ).table(name)

        status_schema = schemas.SILVER_STATION_STATUS
        weather_schema = schemas.SILVER_WEATHER
        self.silver_station_status = wrap_in_release_catalog(
            "silver_station_status",
            define_table(
                "silver/station_status", status_schema, "data_date", "station_id"
            ),
        )
        self.silver_weather = wrap_in_release_catalog(
            "silver_weather",
            define_table("silver/weather", weather_schema, "data_date", "weather_main"),
        )
        self.gold = ReleaseCatalog(
            spark,
            f"{root}/releases/gold",
            gold_station_weather_hourly=define_table(
                "gold/station_weather_hourly",
                schemas.GOLD_HOURLY,
                "data_hour",
                "station_id",
            ),
            gold_daily_station_summary=define_table(
                "gold/daily_station_summary",
                schemas.GOLD_DAILY,
                "data_date",
                "station_id",
            ),
        )
        self.gold_station_weather_hourly = self.gold.table(GOLD_HOURLY)
        self.gold_daily_station_summary = self.gold.table(GOLD_DAILY)

        self.quarantine = f"{root}/quarantine"
        self.mended = f"{root}/mended"
        self.mended_weather = f"{root}/mended_weather"
        self.ledger = f"{root}/reports/hour_ledger"
        self.failed_files = f"{root}/reports/failed_files"
        self.runs = f"{root}/runs"
        # Partition by load ID to avoid write conflicts between loaders on different schedules.
        audit_schema = schemas.build_struct(schemas.LOAD_AUDIT, load_id=schemas.STRING)
        self.load_audit = Table(
            spark, f"{root}/reports/load_audit", audit_schema, ("load_id",)
        )
        self.quality_report = Table(
            spark, f"{root}/reports/quality", schemas.QUALITY_REPORT
        )

    def quality_report_of(self, day: date) -> Table:
        """Return the quality report table for the data changed by the given day's run."""
        path = f"{self.root}/reports/quality_by_day/day={day}"
        return Table(self.spark, path, schemas.QUALITY_REPORT)

    def create_views(self) -> None:
        """Register each table as a temporary SQL view named after its attribute.

        The views include partition columns such as ``stored_day`` to allow partition pruning.
        """
        for name, table in vars(self).items():
            if isinstance(table, Table):
                table.scan().createOrReplaceTempView(name)

    def declare_tables(self, database: str) -> None:
        """Register each table and its current partitions in ``database`` of the session catalog.

        Rebuilt tables are updated in the catalog automatically. Call this again after a job that
        adds daily partitions.
        """
        create_database(self.spark, database, f"{self.root}/managed/{database}")
        tables = {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, Table)
        }
        release_catalogs = {
            table.releases
            for table in tables.values()
            if isinstance(table, PublishedTable)
        }
        for release_catalog in release_catalogs:
            release_catalog.declare(database)
        for name, table in tables.items():
            if not isinstance(table, PublishedTable):
                table_args = quoted(database, name), table.path, table.partition_by
                CatalogTable(self.spark, *table_args).declare(table.stored_schema)

    @classmethod
    def in_scratch(cls, spark: SparkSession, **bronze_paths: str) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"), **bronze_paths)
