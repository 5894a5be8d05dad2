"""Maintain the latest state of each alert from a stream of raw snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType

from spokehouse.feeds import RECORD_LIST_FIELDS, SYSTEM_ALERTS
from spokehouse.operators import snapshots
from spokehouse.operators.ranking import get_top_row_per_group
from spokehouse.schemas import ALERT_RECORD, STRING, TIMESTAMP, LONG, build_struct
from spokehouse.sources.tables import open_bucketed_table
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.state import KeyedState

ALERT_SCHEMA = build_struct(
    alert_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=LONG,
    type=STRING,
    summary=STRING,
    listed_stations=IntegerType(),
)
# Source of the alert's content, stored as a tiebreaker so a late-arriving snapshot cannot override it.
ORIGIN_SCHEMA = build_struct(poll_id=LONG, list_index=IntegerType())


def _aggregate_by_alert(sightings: DataFrame) -> DataFrame:
    return get_top_row_per_group(
        sightings,
        ["alert_id"],
        ["last_seen", *ORIGIN_SCHEMA.names],
        first_seen=F.min("first_seen"),
        sightings=F.sum("sightings"),
    )


class AlertTracker(StreamJob):
    """Tracks when each alert was first and last seen, along with its latest content."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        interval: str | None = None,
        buckets: int | None = None,
        compact_every: int = 30,
    ) -> None:
        super().__init__(spark, root, interval)
        table = open_bucketed_table(
            spark,
            f"{root}/alerts",
            build_struct(ALERT_SCHEMA, ORIGIN_SCHEMA),
            "alert_id",
            buckets,
        )
        merger = self._merger(table, _aggregate_by_alert, "alerts")
        self.state = KeyedState(
            merger, f"{root}/progress/alerts/changes", compact_every
        )

    def start(self, polls_df: DataFrame) -> list[StreamingQuery]:
        """Start the query on a stream of polls that includes ``poll_id`` and ``fetched_at``."""
        alerts_df = snapshots.filter_by_feed(polls_df, SYSTEM_ALERTS)
        records_df = snapshots.explode_records(
            alerts_df, RECORD_LIST_FIELDS[SYSTEM_ALERTS], ALERT_RECORD
        )
        sightings = records_df.filter(F.col("record.alert_id").isNotNull()).select(
            "record.alert_id",
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
            F.lit(1).alias("sightings"),
            "record.type",
            "record.summary",
            F.coalesce(F.array_size("record.station_ids"), F.lit(0)).alias(
                "listed_stations"
            ),
            *ORIGIN_SCHEMA.names,
        )
        return [self._for_each_batch(sightings, "alerts", self.state.add)]

    def read(self) -> DataFrame:
        """Return one row per alert seen so far."""
        return self.state.read().select(*ALERT_SCHEMA.names)
