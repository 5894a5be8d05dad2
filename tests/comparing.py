"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spokehouse.queries.statements import expand_includes
from spokehouse.sources.dataset import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB after expanding any includes of the library's SQL statements."""
    with connect(data_dir) as connection:
        return connection.sql(expand_includes(sql)).to_arrow_table()


def to_arrow_table(df: DataFrame) -> pa.Table:
    """Convert a DataFrame to an Arrow table with naive UTC timestamps, matching DuckDB."""
    table = df.toArrow()
    naive_fields = [
        (
            field.with_type(pa.timestamp("us"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, in a sort order that is robust to floating-point noise."""
    table = to_arrow_table(data) if isinstance(data, DataFrame) else data

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            float(f"{value:.8g}") for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, non-nested column types and rows match, ignoring row order."""
    actual, expected = (
        to_arrow_table(t) if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), (actual_item, expected_item)
    assert actual.num_rows == expected.num_rows
    for actual_item, expected_item in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert all(map(_values_match, actual_item, expected_item)), (
            actual_item,
            expected_item,
        )
