"""Jobs and analyses exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only dataset directory, as described in ``sources.dataset``. Queries that
write tables use a new directory under ``spark.checkpoint.dir`` and return the data read back from
it. Where a query has a SQL equivalent, it is stored in ``sql/`` under the query's name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.queries import (
    analyses,
    documents,
    models,
    predictions,
    quality,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    return {
        name: function
        for module in (documents, models, quality, analyses, predictions, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
