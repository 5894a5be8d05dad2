"""Streaming data quality checks for station data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from spokehouse.functions.clock import DAY_PARTITION_KEYS, landing_hour
from spokehouse.operators import checks, silver
from spokehouse.operators.checks import AcceptedRange, NotNull
from spokehouse.operators.ranking import get_top_row_per_group
from spokehouse.schemas import (
    DOUBLE,
    SILVER_STATION_STATUS,
    STRING,
    TIMESTAMP,
    LONG,
    build_struct,
)
from spokehouse.sources.tables import Table, day_table
from spokehouse.streaming.job import StreamJob

# The checks declared for the silver station table, keyed by their failure count column.
QUALITY_CHECKS = {
    "null_ids": NotNull("station_id"),
    "null_times": NotNull("reported_at"),
    "negative_bikes": AcceptedRange("bikes_available", 0),
}
WINDOW_RATES_SCHEMA = build_struct(
    build_struct(window_start=TIMESTAMP, window_end=TIMESTAMP, row_count=LONG),
    build_struct(**dict.fromkeys(QUALITY_CHECKS, LONG)),
    failed_rows=LONG,
    failure_rate=DOUBLE,
)
QUARANTINE_SCHEMA = build_struct(
    SILVER_STATION_STATUS,
    failed_checks=ArrayType(build_struct(check_name=STRING, column_names=STRING)),
)


class QualityMonitor(StreamJob):
    """Quarantine failing rows and track failure rates in three-hour sliding windows of landing time."""

    def __init__(
        self, spark: SparkSession, root: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, root, interval)
        self.quarantine = Table(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, DAY_PARTITION_KEYS
        )
        self.rates = day_table(
            spark, f"{root}/rates", WINDOW_RATES_SCHEMA, "window_start"
        )

    def start(self, bronze_df: DataFrame) -> list[StreamingQuery]:
        """Start the queries on a stream of bronze station rows. State holds one row per hour."""
        readings = silver.build_station_readings(bronze_df)
        all_checks = list(QUALITY_CHECKS.values())
        has_failure = checks.any_check_fails(all_checks)
        failed_df = readings.filter(has_failure).withColumn(
            "failed_checks", checks.failed_checks(all_checks)
        )

        with_landing_hour = readings.withColumn("landing_hour", landing_hour())
        window_counts = with_landing_hour.groupBy(
            F.window("landing_hour", "3 hours", "1 hour")
        ).agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(check.fails()).alias(name)
                for name, check in QUALITY_CHECKS.items()
            ),
            F.count_if(has_failure).alias("failed_rows"),
        )
        rates = window_counts.withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "failure_rate": F.col("failed_rows") / F.col("row_count"),
            }
        ).select(*WINDOW_RATES_SCHEMA.names)
        return [
            self._append_to(self.quarantine, failed_df, "quarantine"),
            self._for_each_batch(rates, "rates", self._upsert, mode="update"),
        ]

    def _upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        def keep_highest_row_count(df: DataFrame) -> DataFrame:
            return get_top_row_per_group(df, ["window_start"], ["row_count"])

        self._merge(self.rates, keep_highest_row_count, updates_df, "rates", batch_id)
