"""Tests that writes too large for a single task keep shuffle size and sorting bounded."""

import pytest
from pyspark.sql import functions as F

from spokehouse.sources import clustering
from spokehouse.sources.tables import Table, rebalance_for_write, day_table
from tests.comparing import assert_same_rows
from tests.costs import costs, with_small_tasks

NUM_ROWS = 60_000


@pytest.fixture
def rows(spark):
    count_columns = {
        f"count_{i}": F.pmod(F.xxhash64("id", F.lit(i)), 9) for i in range(14)
    }
    station = F.md5(F.hex(F.pmod(F.xxhash64("id"), 500)))
    ids_df = with_small_tasks(spark).range(NUM_ROWS, numPartitions=2)
    columns = {"moment": F.timestamp_seconds("id"), "station": station, **count_columns}
    return ids_df.withColumns(columns).drop("id")


def test_clustered_write_bounds_shuffle_bytes_and_rows_per_file(
    rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(clustering, "TASK_ROWS", 1)
    spark = rows.sparkSession
    table = day_table(
        spark, str(tmp_path / "table"), rows.schema, "moment", ("station",)
    )
    with costs(spark, tmp_path) as metrics:
        table.overwrite(rows)
    rows_per_file_df = table.scan().groupBy("_metadata.file_name").count()
    assert max(row["count"] for row in rows_per_file_df.collect()) <= NUM_ROWS / 3
    assert metrics["shuffled_bytes"] < 15 * NUM_ROWS
    assert_same_rows(table.read(), rows)


def test_unclustered_write_skips_sort_and_restores_session_config(rows, tmp_path):
    spark = rows.sparkSession
    table = day_table(spark, str(tmp_path / "table"), rows.schema, "moment")
    original_conf = spark.conf.getAll
    with costs(spark, tmp_path) as metrics:
        table.append(rows)
    assert metrics["writer_memory"] == 0 and metrics["shuffled_bytes"] < 15 * NUM_ROWS
    assert spark.conf.getAll == original_conf
    assert_same_rows(table.read(), rows)


def test_large_shuffle_preserves_values_across_data_types(spark, tmp_path):
    session = with_small_tasks(spark)
    df = session.range(20_000, numPartitions=2).selectExpr(
        "nullif(id % 3, 0) AS folder",
        "if(id % 5 = 0, null, concat('𝄞', id)) AS `scope.region`",
        "timestamp_micros(-id * 99999999999) AS moment",
        "date_from_unix_date(int(id)) AS day",
        "if(id % 7 = 0, null, array(named_struct('1h', id / 3), null)) AS nested",
        "if(id % 2 = 0, null, parse_json(concat('{\"a\":[', id, ']}'))) AS members",
        "map('key', id % 2 = 0) AS pairs",
    )
    table = Table(session, str(tmp_path / "table"), df.schema, ("folder",))
    table.append(df)
    assert rebalance_for_write(df, ["folder"]).schema == df.schema
    row_json = F.to_json(F.struct("*")).alias("row")
    assert_same_rows(table.read().select(row_json), df.select(row_json))


def test_overwrite_from_external_files_writes_each_row_once(rows, tmp_path):
    spark = rows.sparkSession
    rows.write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source")).withColumn(
        "station", F.upper("station")
    )
    table = day_table(
        spark, str(tmp_path / "table"), rows.schema, "moment", ("station",)
    )
    with costs(spark, tmp_path) as metrics:
        table.overwrite(source_df)
    assert metrics["written_rows"] < 1.1 * NUM_ROWS
    assert_same_rows(table.read(), source_df)
    table.overwrite(table.read())
    assert_same_rows(table.read(), source_df)
