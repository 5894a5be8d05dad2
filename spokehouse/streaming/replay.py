"""Playing stored history through a streaming job, to seed its tables or to rehearse a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.session import small_scans, unsorted_writes
from spokehouse.sources import filesystem
from spokehouse.sources.raw import BATCH_BYTES
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.streaming.job import stopping

# The trigger interval for a job that is being replayed: it should not wait between deliveries.
REPLAY_TRIGGER_INTERVAL = "100 milliseconds"


class PlannedStop(Exception):
    """Raised by a job to rehearse a stop in the middle of a batch; the replay starts it again."""


@dataclass(frozen=True)
class History:
    """Stored ``rows``, and a number that says in which order they arrived.

    If ``after_restart`` is given, the last delivery is the rows for which it holds.
    """

    rows: DataFrame
    arrival: Column
    after_restart: Column | None = None


class _ReplayInputDir:
    """A folder that receives a history in equal spans of its arrival order.

    All deliveries are written in one pass, and each then appears in the inbox as a whole.
    """

    def __init__(self, history: History, deliveries: int) -> None:
        rows = history.rows
        arrival = history.arrival.cast("double")
        self.spark = rows.sparkSession
        self.schema = rows.schema
        self.folder = new_scratch_path(self.spark, "replay")

        held_back = history.after_restart
        spans = deliveries - 1
        if held_back is None:
            held_back, spans = F.lit(False), deliveries
        first, last = (
            rows.filter(~held_back).agg(F.min(arrival), F.max(arrival)).first()
        )
        span = 1.0 if first is None else last - first + 1
        share = F.least(
            F.floor((arrival - F.lit(first)) / span * spans), F.lit(spans - 1)
        )
        numbered = rows.withColumn("due", F.when(held_back, spans).otherwise(share))
        with small_scans(rows), unsorted_writes(rows):
            numbered.write.partitionBy("due").parquet(f"{self.folder}/waiting")
        filesystem.ensure_directory(self.spark, f"{self.folder}/inbox")

    def deliver(self, number: int) -> None:
        for waiting in filesystem.matching(
            self.spark, f"{self.folder}/waiting/due={number}"
        ):
            filesystem.move(self.spark, waiting, f"{self.folder}/inbox/{number}")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(
            f"{self.folder}/inbox"
        )


def replay(
    start: Callable[..., list[StreamingQuery]], *histories: History, deliveries: int = 3
) -> None:
    """Feed ``histories`` to ``start``, which takes one stream for each of them.

    The job works off one delivery after the other and is stopped before the last. That one arrives
    while it is down, and it is then started again from its checkpoint.
    """
    inboxes = [_ReplayInputDir(history, deliveries) for history in histories]

    def deliver(number: int) -> None:
        for inbox in inboxes:
            inbox.deliver(number)

    def run(while_running: Iterator[int]) -> None:
        try:
            with stopping(start(*(inbox.stream() for inbox in inboxes))) as queries:
                _process_all_available(queries)
                for number in while_running:
                    deliver(number)
                    _process_all_available(queries)
        except StreamingQueryException as error:
            if f"{PlannedStop.__module__}.{PlannedStop.__name__}" not in str(error):
                raise
            run(while_running)

    with ExitStack() as stack:
        for history in histories:
            stack.enter_context(small_scans(history.rows))
        deliver(0)
        run(while_running=iter(range(1, deliveries - 1)))
        deliver(deliveries - 1)
        run(while_running=iter(()))


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()
