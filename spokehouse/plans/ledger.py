"""Incrementally reload the landing hours whose raw files have changed since compaction.

Raw files are immutable once landed, so the file names, sizes and timestamps in an hourly partition
fingerprint its documents. A run lists the partitions in Spark tasks, compares them with the ledger
and reads only the hours that differ. Each batch of hours is recorded as soon as it is loaded, so a
restarted run resumes where it stopped. Late-arriving documents are detected automatically.

Changed hours of dynamic feeds are overwritten. Weather is append-only, so only the missing rows
are added to its changed hours.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from posixpath import basename

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from spokehouse.feeds import DYNAMIC_FEEDS, WEATHER
from spokehouse.functions.clock import landing_hour, utc_date
from spokehouse.operators import snapshots
from spokehouse.plans.bronze import (
    HOURS_PER_STEP,
    HourLoad,
    compact_documents,
    stored_hours,
    top_up_weather,
)
from spokehouse.plans.warehouse import Warehouse
from spokehouse.schemas import STRING, TIMESTAMP, LONG, build_struct
from spokehouse.sources import filesystem, listing
from spokehouse.sources.hours import ALL_HOURS, HourRange, merge_hour_ranges
from spokehouse.sources.tables import Table, create_small_df

HOURLY_FEEDS = (*DYNAMIC_FEEDS, WEATHER)
FEED_HOUR_KEYS = ["feed", "landing_hour"]
LEDGER_ENTRY_SCHEMA = build_struct(
    run_number=IntegerType(),
    feed=STRING,
    landing_hour=TIMESTAMP,
    fingerprint=LONG,
    revision=LONG,
    documents=LONG,
    action=STRING,
    records=LONG,
)

# Maps (feed, landing hour) to (current fingerprint, next revision number).
HourChanges = dict[tuple[str, datetime], tuple[int, int]]


class HourLedger:
    """Tracks the last loaded fingerprint of each feed and hour, and the actions of each run.

    A run writes entries only for changed hours, so the ledger grows with the number of hours
    rather than the number of runs. A failed hour is retried when its files change.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.entries = Table(
            self.spark, f"{warehouse.ledger}/entries", LEDGER_ENTRY_SCHEMA
        )

    def reload(
        self,
        ranges: Sequence[HourRange] = ALL_HOURS,
        feeds: Collection[str] = DYNAMIC_FEEDS,
        hours_per_batch: int = HOURS_PER_STEP,
    ) -> list[HourLoad]:
        """Compact the new and changed hours in ``ranges``. A resumed run reuses its run number."""
        run_number = self.finished_runs() + 1
        changes = self.changes(ranges, feeds)
        loads = []
        hours = sorted({hour for _, hour in changes})
        for start in range(0, len(hours), hours_per_batch):
            batch = set(hours[start : start + hours_per_batch])
            loads += self._load(
                {key: changes[key] for key in changes if key[1] in batch}, run_number
            )
        filesystem.mark(self.spark, f"{self.warehouse.ledger}/finished/{run_number}")
        return sorted(loads)

    def finished_runs(self) -> int:
        """Return the number of the last completed run, or 0 if there is none."""
        markers = filesystem.matching(
            self.spark, f"{self.warehouse.ledger}/finished/[0-9]*"
        )
        return max((int(basename(marker)) for marker in markers), default=0)

    def changes(
        self, ranges: Sequence[HourRange], feeds: Collection[str]
    ) -> HourChanges:
        """Return the hours whose files differ from their latest entry, without reading raw files."""
        files_df = snapshots.filter_by_feed(
            self.warehouse.raw_dynamic.files(ranges), *feeds
        )
        if WEATHER in feeds:
            weather_files_df = self.warehouse.raw_weather.files(ranges)
            files_df = files_df.unionByName(
                weather_files_df.withColumn("feed", F.lit(WEATHER))
            )
        current_df = files_df.groupBy("feed", landing_hour().alias("landing_hour")).agg(
            listing.fingerprint().alias("fingerprint")
        )
        previous_df = (
            self.entries.read()
            .groupBy(*FEED_HOUR_KEYS)
            .agg(
                F.max_by("fingerprint", "revision").alias("known"),
                F.max("revision").alias("revision"),
            )
        )
        changed_df = current_df.join(previous_df, FEED_HOUR_KEYS, "left").filter(
            "NOT fingerprint <=> known"
        )
        result_df = changed_df.select(
            "feed", F.unix_seconds("landing_hour"), "fingerprint", "revision"
        )
        return {
            (feed, datetime.fromtimestamp(start, UTC)): (
                fingerprint,
                (revision or 0) + 1,
            )
            for feed, start, fingerprint, revision in result_df.collect()
        }

    def written_days(self, feed: str, after_run: int) -> list[date]:
        """Return the landing days of ``feed`` that were written by runs after ``after_run``."""
        is_new_write = (F.col("run_number") > after_run) & (
            F.col("action") == "written"
        )
        entries_df = snapshots.filter_by_feed(self.entries.read(), feed).filter(
            is_new_write
        )
        days_df = entries_df.select(utc_date("landing_hour")).distinct()
        return sorted(day for (day,) in days_df.collect())

    def history(self) -> DataFrame:
        """Return the document count, action and row count per completed run and known feed-hour.

        The action is ``unchanged`` unless the hour was new or changed in that run.
        """
        window = Window.partitionBy(*FEED_HOUR_KEYS).orderBy("revision")
        last_run = F.least(
            F.lead("run_number").over(window) - 1, F.lit(self.finished_runs())
        )
        spans_df = (
            self.entries.read()
            .withColumn("until", last_run)
            .filter("until >= run_number")
        )
        runs_df = spans_df.withColumn(
            "run", F.explode(F.sequence("run_number", "until"))
        )
        action = F.when(F.col("run") == F.col("run_number"), F.col("action")).otherwise(
            "unchanged"
        )
        run_number = F.col("run").alias("run_number")
        return runs_df.select(
            run_number, *FEED_HOUR_KEYS, "documents", action.alias("action"), "records"
        )

    def _load(self, changes: HourChanges, run_number: int) -> list[HourLoad]:
        ranges_by_feed = _group_ranges_by_feed(changes)
        store = self.warehouse.raw_dynamic
        loads = (
            top_up_weather(self.warehouse, ranges_by_feed.pop(WEATHER))
            if WEATHER in ranges_by_feed
            else []
        )
        if ranges_by_feed:
            feed_dfs = (
                snapshots.filter_by_feed(store.read(ranges), feed)
                for feed, ranges in ranges_by_feed.items()
            )
            documents_df = reduce(DataFrame.unionByName, feed_dfs)
            loads += compact_documents(self.warehouse, documents_df, ranges_by_feed)
        existing_counts = self._stored_rows(
            [(load.feed, load.hour) for load in loads if load.status != "written"]
        )
        entries = []
        for load in loads:
            key = load.feed, load.hour
            outcome = (
                load.documents,
                load.status,
                existing_counts.get(key, load.records),
            )
            entries.append((run_number, *key, *changes[key], *outcome))
        self.entries.append(create_small_df(self.spark, entries, LEDGER_ENTRY_SCHEMA))
        return loads

    def _stored_rows(
        self, feed_hours: Collection[tuple[str, datetime]]
    ) -> dict[tuple, int]:
        """Count the existing bronze rows for ``feed_hours`` that were not rewritten."""
        row_counts = {}
        for feed, ranges in _group_ranges_by_feed(feed_hours).items():
            bronze_df = stored_hours(self.warehouse, feed, ranges)
            for start, count in (
                bronze_df.groupBy(F.unix_seconds(landing_hour())).count().collect()
            ):
                row_counts[feed, datetime.fromtimestamp(start, UTC)] = count
        return row_counts


def _group_ranges_by_feed(
    feed_hours: Collection[tuple[str, datetime]],
) -> dict[str, list[HourRange]]:
    return {
        feed: merge_hour_ranges(
            HourRange.of_hour(hour)
            for hour_feed, hour in feed_hours
            if hour_feed == feed
        )
        for feed in sorted({feed for feed, _ in feed_hours})
    }
