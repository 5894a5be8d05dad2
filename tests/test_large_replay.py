"""Tests for replaying history that is too large to sort in a single task."""

from pyspark.sql import functions as F

from spokehouse.streaming.replay import History, replay
from tests.costs import costs, with_small_tasks


def test_history_is_split_into_batches_without_sorting(spark, tmp_path):
    session = with_small_tasks(spark)
    max_partition_sizes = []

    def start_queries(stream_df):
        max_partition_sizes.append(
            session.conf.get("spark.sql.files.maxPartitionBytes")
        )
        return []

    with costs(session, tmp_path) as metrics:
        replay(
            start_queries, History(session.range(30_000, numPartitions=2), F.col("id"))
        )
    assert (metrics["written_rows"], metrics["writer_memory"]) == (30_000, 0)
    assert max_partition_sizes == [str(2**18)] * 2
