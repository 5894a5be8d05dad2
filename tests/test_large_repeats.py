"""Tests that highly compressible input is still sorted with a bounded number of rows per task."""

import pytest
from pyspark.sql import functions as F

from spokehouse.session import is_large
from spokehouse.sources import clustering
from spokehouse.sources.tables import day_table
from tests.comparing import assert_same_rows
from tests.costs import costs, with_small_tasks

NUM_ROWS = 120_000


@pytest.mark.parametrize("kept", ["true", "count_0 < 8"])
def test_partition_of_duplicate_polls_is_sorted_by_multiple_tasks(
    spark, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(clustering, "TASK_ROWS", 1)
    session = with_small_tasks(spark)
    station = F.floor(F.col("id") / 600)
    session.range(NUM_ROWS, numPartitions=1).select(
        F.timestamp_seconds(F.lit(0)).alias("moment"),
        station.cast("string").alias("station"),
        *((station % 9).alias(f"count_{i}") for i in range(10)),
    ).write.parquet(str(tmp_path / "polls"))
    polls_df = session.read.parquet(str(tmp_path / "polls")).filter(kept)
    assert not is_large(polls_df)
    table = day_table(
        session, str(tmp_path / "table"), polls_df.schema, "moment", ("station",)
    )
    with costs(session, tmp_path) as metrics:
        table.overwrite(polls_df)
    assert metrics["receiver_rows"] < NUM_ROWS / 3
    assert_same_rows(table.read(), polls_df)
