"""Select the top-ranked row per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_top_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per ``keys`` group, ranking nulls lowest.

    Columns named in ``aggregates`` are replaced by that aggregate over the whole group. Uses an
    aggregation rather than a window, so each task shuffles only its top row per group and no
    group has to be collected into one partition.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    top_rows = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_winner"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return top_rows.select(*keys, "_winner.*", *aggregates).select(*rows.columns)
