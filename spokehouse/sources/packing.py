"""Shuffle large DataFrames as compressed columnar blocks.

Spark shuffles row by row, which makes readings about ten times larger than they are on disk.
Here, each task serializes rows with the same destination into a Parquet block. Spark shuffles the
blocks, and the receiving tasks deserialize them. Small inputs do not justify the overhead and use
a regular shuffle. Rows that will be aggregated can instead be pre-aggregated on the map side.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.session import is_large

# Pickle task functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GROUP_COLUMN = "_group"
# Approximate number of bytes a task buffers before splitting the rows into blocks.
BUFFER_BYTES = 48 * 2**20
UNPACK_BATCH_ROWS = 10_000
# With more groups than this, the Parquet footer could dominate the size of a block.
MAX_GROUPS = 2048


def repartition_by_id(df: DataFrame, num_partitions: int, id_column: str) -> DataFrame:
    """Send each row to the partition given by ``id_column``, then drop that column."""
    if num_partitions > MAX_GROUPS or not is_large(df):
        return df.repartitionById(num_partitions, id_column).drop(id_column)
    grouped_df = df.withColumn(
        GROUP_COLUMN, F.coalesce(F.pmod(id_column, num_partitions), F.lit(0))
    ).drop(id_column)
    return _shuffle_packed(
        grouped_df,
        lambda packed_df: packed_df.repartitionById(num_partitions, GROUP_COLUMN),
    )


def rebalance(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Colocate rows with the same ``keys``, splitting groups that are too large for one task."""
    if not keys or not is_large(df):
        return df.hint("rebalance", *keys)
    grouped_df = df.withColumn(GROUP_COLUMN, F.pmod(F.hash(*keys), MAX_GROUPS))
    return _shuffle_packed(
        grouped_df, lambda packed_df: packed_df.hint("rebalance", GROUP_COLUMN)
    )


def pre_aggregate(df: DataFrame, aggregations: Mapping[str, str]) -> DataFrame:
    """Partially aggregate ``df`` without a shuffle, applying Arrow's "sum" or "max" per column.

    Columns not in ``aggregations`` are the grouping keys. A key may appear more than once in the
    output, so a final aggregation must follow. Unlike Spark's own partial aggregation, this lets
    the caller choose how the result is shuffled.
    """
    columns = df.columns
    keys = [name for name in columns if name not in aggregations]
    result_columns = [
        f"{name}_{aggregations[name]}" if name in aggregations else name
        for name in columns
    ]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            aggregated = table.group_by(keys, use_threads=False).aggregate(
                list(aggregations.items())
            )
            yield from aggregated.select(result_columns).rename_columns(
                columns
            ).to_batches(UNPACK_BATCH_ROWS)

    return df.mapInArrow(aggregate_batches, df.schema)


def _shuffle_packed(
    grouped_df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack rows by the group id in their last column, shuffle the blocks and unpack them.

    A row's group id does not depend on other rows, so tasks are safe to retry.
    """
    columns = grouped_df.columns[:-1]
    # Use positional names, since names with dots would be parsed as nested field paths.
    renamed_df = grouped_df.toDF(
        *(f"column_{index}" for index in range(len(columns))), GROUP_COLUMN
    )
    packed_df = renamed_df.mapInArrow(_pack_batches, f"{GROUP_COLUMN} int, pack binary")
    return (
        shuffle(packed_df)
        .mapInArrow(_unpack_batches, renamed_df.drop(GROUP_COLUMN).schema)
        .toDF(*columns)
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= BUFFER_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _buffer_batches(batches):
        group_ids = table[GROUP_COLUMN].to_numpy()
        sorted_table = table.drop_columns(GROUP_COLUMN).take(
            np.argsort(group_ids, kind="stable")
        )
        unique_ids, counts = np.unique(group_ids, return_counts=True)
        blocks = [
            _serialize_rows(sorted_table.slice(end - count, count))
            for count, end in zip(counts, counts.cumsum())
        ]
        yield pa.record_batch(
            {
                GROUP_COLUMN: pa.array(unique_ids, pa.int32()),
                "pack": pa.array(blocks, pa.binary()),
            }
        )


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    try:
        pq.write_table(table, sink, compression="zstd", write_statistics=False)
    except pa.ArrowInvalid:
        # Parquet rejects a null struct with required fields (e.g. a null variant), so use Arrow IPC.
        sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(
            compression="zstd"
        )
        with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
            writer.write_table(table, UNPACK_BATCH_ROWS)
    return sink.getvalue().to_pybytes()


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (value.as_buffer() for batch in batches for value in batch["pack"]):
        if block[:4].to_pybytes() == b"PAR1":
            parquet_file = pq.ParquetFile(pa.BufferReader(block))
            yield from parquet_file.iter_batches(UNPACK_BATCH_ROWS, use_threads=False)
        else:
            yield from pa.ipc.open_stream(block)
