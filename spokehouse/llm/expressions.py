"""Helpers for array column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def indices(count: Column) -> Column:
    """Return the integers from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def coalesce_empty_array(values: Column) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())
