"""Ranges of landing hours and their partition paths."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.clock import DAY_PARTITION_KEYS, HOUR_PARTITION_KEYS
from spokehouse.sources import filesystem

ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)
NUMERIC_PARTITION_PATTERN = re.compile(r"/year=\d+(/\w+=\d+)+\Z")

# An hourly load runs this long after the start of its target hour.
RUN_DELAY = timedelta(minutes=5)


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def _truncate_to_hour(moment: datetime) -> datetime:
    return as_utc(moment).replace(minute=0, second=0, microsecond=0)


def _partition_values(moment: datetime) -> dict[str, str]:
    return dict(
        zip(HOUR_PARTITION_KEYS, f"{moment.year:04d} {moment:%m %d %H}".split())
    )


def format_hour_partition(moment: datetime) -> str:
    """The folder of the hour that holds ``moment``, as in ``year=2026/month=02/day=08/hour=09``."""
    return "/".join(
        f"{key}={value}" for key, value in _partition_values(as_utc(moment)).items()
    )


def parse_partition_hour(path: str) -> datetime:
    """Parse the start time of the hour or day partition at the end of ``path``."""
    values = dict(
        segment.partition("=")[::2]
        for segment in path[path.rindex("year=") :].split("/")
    )
    return datetime(
        *(int(values.get(key, 0)) for key in HOUR_PARTITION_KEYS), tzinfo=UTC
    )


@dataclass(frozen=True)
class HourRange:
    """The half-open range ``[start, end)`` of landing hours. Either end may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound is not None and as_utc(bound) != _truncate_to_hour(bound):
                raise ValueError(f"{bound} is not the start of an hour")

    @classmethod
    def of_hour(cls, moment: datetime) -> HourRange:
        """Return the one-hour range containing ``moment``."""
        return cls(_truncate_to_hour(moment), _truncate_to_hour(moment) + ONE_HOUR)

    @classmethod
    def of_day(cls, day: date) -> HourRange:
        """Return the 24-hour range of a UTC day."""
        start = datetime.combine(day, time.min, UTC)
        return cls(start, start + ONE_DAY)

    @classmethod
    def of_run(cls, run_time: datetime) -> HourRange:
        """Return the target hour of a scheduled load that started at ``run_time``."""
        return cls.of_hour(run_time - RUN_DELAY)

    @property
    def bounded(self) -> bool:
        """Whether both ``start`` and ``end`` are set."""
        return self.start is not None and self.end is not None

    def __contains__(self, moment: datetime) -> bool:
        after_start = self.start is None or as_utc(self.start) <= as_utc(moment)
        return after_start and (self.end is None or as_utc(moment) < as_utc(self.end))

    def holds_folder(self, keys: Sequence[str] = HOUR_PARTITION_KEYS) -> Column:
        """Build a predicate on string partition ``keys`` that prunes partitions and row groups."""

        def at_or_after(bound: datetime) -> Column:
            values = _partition_values(as_utc(bound))
            predicate = F.lit(True)
            for key in reversed(keys):
                predicate = (F.col(key) > values[key]) | (
                    (F.col(key) == values[key]) & predicate
                )
            return predicate

        return self._between(at_or_after)

    def holds_time(self, column: str) -> Column:
        """Build a predicate that checks whether the timestamp ``column`` is in this range."""
        return self._between(lambda bound: F.col(column) >= F.lit(as_utc(bound)))

    def _between(self, at_or_after) -> Column:
        after_start = F.lit(True) if self.start is None else at_or_after(self.start)
        before_end = F.lit(True) if self.end is None else ~at_or_after(self.end)
        return after_start & before_end

    def folders(self) -> Iterator[str]:
        """Yield the minimal set of day and hour partition paths covering a bounded range."""
        current = as_utc(self.start)
        end = as_utc(self.end)
        while current < end:
            is_full_day = current.hour == 0 and current + ONE_DAY <= end
            values = _partition_values(current)
            yield "/".join(
                f"{key}={values[key]}"
                for key in (DAY_PARTITION_KEYS if is_full_day else HOUR_PARTITION_KEYS)
            )
            current += ONE_DAY if is_full_day else ONE_HOUR


ALL_HOURS = (HourRange(),)


def merge_hour_ranges(ranges: Iterable[HourRange]) -> list[HourRange]:
    """Merge overlapping and adjacent ``ranges``, all of which must be bounded."""
    merged: list[HourRange] = []
    for start, end in sorted(
        (as_utc(hour_range.start), as_utc(hour_range.end)) for hour_range in ranges
    ):
        if merged and start <= merged[-1].end:
            previous = merged.pop()
            start = previous.start
            end = max(previous.end, end)
        merged.append(HourRange(start, end))
    return merged


def in_hour_ranges(
    ranges: Sequence[HourRange], keys: Sequence[str] = HOUR_PARTITION_KEYS
) -> Column:
    """Build a predicate that matches rows whose partition ``keys`` fall in any of ``ranges``."""
    return reduce(
        operator.or_,
        (hour_range.holds_folder(keys) for hour_range in ranges),
        F.lit(False),
    )


def list_scan_paths(
    spark: SparkSession, root: str, ranges: Sequence[HourRange], prefix_glob: str = ""
) -> list[str]:
    """Return the existing directories under ``root`` that a scan of ``ranges`` must list.

    With only a filter, Spark would list every partition before pruning, so bounded ranges are
    converted to explicit paths. ``prefix_glob`` matches the directory levels above ``year=``.
    """
    partitions = {"year=*"}
    if all(hour_range.bounded for hour_range in ranges):
        partitions = {
            partition
            for hour_range in merge_hour_ranges(ranges)
            for partition in hour_range.folders()
        }
    return [
        path
        for partition in sorted(partitions)
        for path in filesystem.matching(spark, f"{root}/{prefix_glob}{partition}")
    ]


def list_leaf_partitions(
    spark: SparkSession,
    root: str,
    ranges: Sequence[HourRange] = ALL_HOURS,
    prefix_glob: str = "",
    keys: Sequence[str] = HOUR_PARTITION_KEYS,
) -> list[str]:
    """Return the existing hour or day partition paths in ``ranges``, without listing any files.

    Directories with non-numeric partition values, such as ``hour=09.old``, are skipped.
    """
    leaf_paths = []
    for path in list_scan_paths(spark, root, ranges, prefix_glob):
        remaining_keys = keys[path[path.rindex("year=") :].count("/") + 1 :]
        leaf_paths += filesystem.matching(
            spark, filesystem.partition_glob(path, remaining_keys)
        )
    valid_paths = (
        path for path in leaf_paths if NUMERIC_PARTITION_PATTERN.search(path)
    )
    return [
        path
        for path in valid_paths
        if any(parse_partition_hour(path) in hour_range for hour_range in ranges)
    ]
