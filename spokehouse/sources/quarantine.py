"""Quarantine rows that a job rejects, so they can be inspected later."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from spokehouse.sources import filesystem
from spokehouse.sources.scratch import cached

log = logging.getLogger(__name__)


def quarantine_rows(rejected_df: DataFrame, path: str, description: str) -> None:
    """Append rejected rows that are not already in the table at ``path``, and log their count.

    The write is idempotent: a rerun appends nothing.
    """
    spark = rejected_df.sparkSession
    if filesystem.exists(spark, path):
        rejected_df = rejected_df.exceptAll(
            spark.read.schema(rejected_df.schema).parquet(path)
        )
    with cached(rejected_df):
        if new_row_count := rejected_df.count():
            rejected_df.write.mode("append").parquet(path)
            log.warning("%d %s, set aside in %s", new_row_count, description, path)
