"""Tests for landing one raw file per document, using synthetic documents."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spokehouse.sources import listing
from spokehouse.sources.raw import FileDocumentStore
from tests.costs import costs


def polls(spark, feeds: list):
    return spark.range(3 * len(feeds), numPartitions=2).select(
        F.get(F.lit(feeds), (F.col("id") % len(feeds)).cast("int")).alias("feed"),
        F.timestamp_seconds(F.nullif("id", F.lit(4)) * 900).alias("fetched_at"),
        F.when(
            F.col("id") > 0, F.repeat(F.lit("ü\n"), (F.col("id") % 3).cast("int"))
        ).alias("payload"),
    )


def read_stored_files(store: FileDocumentStore) -> list[tuple[str, bytes]]:
    files = Path(store.path).rglob("part-*")
    return sorted(
        (str(file.parent.relative_to(store.path)), file.read_bytes()) for file in files
    )


def test_direct_task_writes_match_spark_writer_without_commit_protocol(
    spark, tmp_path, monkeypatch
):
    polls_df = polls(spark, ["plain", "a b/*%=ü", "", None])
    direct_store, spark_store = (
        FileDocumentStore(spark, str(tmp_path / name)) for name in ("in tasks", "spark")
    )
    with costs(spark, tmp_path) as metrics:
        direct_store.land(polls_df)
    monkeypatch.setattr(listing, "opens_in_tasks", lambda path: False)
    spark_store.land(polls_df)
    assert (
        read_stored_files(direct_store) == read_stored_files(spark_store)
        and len(read_stored_files(direct_store)) == 12
    )
    assert metrics["written_rows"] == 0


def test_failed_landing_leaves_no_documents(spark, tmp_path):
    store = FileDocumentStore(spark, str(tmp_path / "raw"))
    polls_df = polls(spark, ["a", "b"])
    failing_df = polls_df.withColumn(
        "payload", F.raise_error(F.concat("feed", F.lit(" is cut off")))
    )
    with pytest.raises(Exception, match="is cut off"):
        store.land(polls_df.union(failing_df))
    assert store.files().isEmpty()
