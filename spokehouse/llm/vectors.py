"""Embeddings as expressions and as NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` is not null and has only finite components. Never null."""
    # NaN sorts above infinity, and both extremes are null for a vector without components.
    bounded = (F.array_min(vector) > -np.inf) & (F.array_max(vector) < np.inf)
    # Looking for a value that is absent gives null, and not false, if a component is null.
    complete = F.array_contains(vector, F.lit(np.inf).cast("float")).isNotNull()
    return complete & F.coalesce(bounded, F.lit(True))


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """One row of doubles per vector, filled up with zeros to ``width`` or to the longest."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    components = vectors.flatten().to_numpy()
    if len(components) == len(vectors) * width:
        return components.reshape(len(vectors), width).astype(np.float64)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """The non-zero rows of ``matrix`` at length one, however large or small they were."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
