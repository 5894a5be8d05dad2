"""Read input tables from a directory with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from spokehouse import schemas

# In a dataset, alert column names use underscores instead of dots, such as ``scope_region``.
SYSTEM_ALERTS_SCHEMA = StructType(
    [
        StructField(field.name.replace(".", "_"), field.dataType)
        for field in schemas.BRONZE_SYSTEM_ALERTS
    ]
)

TABLE_SCHEMAS = {
    "station_status": schemas.BRONZE_STATION_STATUS,
    "system_alerts": SYSTEM_ALERTS_SCHEMA,
    "station_info": schemas.STATION_INFO,
    "weather_obs": schemas.BRONZE_WEATHER,
    "feed_polls": schemas.FEED_POLL,
    "static_polls": schemas.FEED_POLL,
    "weather_polls": schemas.POLL,
    "discovery_polls": schemas.POLL,
}


@dataclass(frozen=True)
class Dataset:
    """The ingested history and raw polled documents of one bike-share system."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table ``name`` with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
