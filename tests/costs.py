"""Collect shuffle, output and memory metrics for tasks from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def with_small_tasks(spark: SparkSession) -> SparkSession:
    """Return a session with 1 MB advisory partitions instead of 64 MB, so small inputs count as large."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    return session


@contextmanager
def costs(spark: SparkSession, folder: Path) -> Iterator[Counter]:
    """Yield a counter of task metrics, populated on exit. The event log is stored under ``folder``."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "costs",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    metrics = Counter()
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "costs").read_text().splitlines()):
        if task_metrics := event.get("Task Metrics"):
            metrics["shuffled_bytes"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            metrics["shuffled_rows"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics["receiver_rows"] = max(
                metrics["receiver_rows"], shuffle_records_read
            )
            metrics["task_memory"] = max(
                metrics["task_memory"], task_metrics["Peak Execution Memory"]
            )
            if task_metrics["Input Metrics"]["Records Read"]:
                metrics["reader_memory"] = max(
                    metrics["reader_memory"], task_metrics["Peak Execution Memory"]
                )
            if records_written := task_metrics["Output Metrics"]["Records Written"]:
                metrics["written_rows"] += records_written
                metrics["writer_rows"] = max(metrics["writer_rows"], records_written)
                metrics["writer_memory"] = max(
                    metrics["writer_memory"], task_metrics["Peak Execution Memory"]
                )
