"""Additive fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors
modulo 2 ** 16, as in the lattice hash of Bellare and Micciancio (1997). It is therefore independent
of paragraph order, and can be updated for an inserted or deleted paragraph without the full text.

Half of the lanes are uniformly distributed and determine equality. The other half are +1 or -1, so
the dot product of two fingerprints also estimates how many paragraphs their texts share.

A paragraph is a non-empty run of characters between line feeds, with no normalization. Null text is
treated as empty and has the zero fingerprint. A task needs memory of about five times the size of
its longest text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from hashlib import shake_128
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

NUM_LANES = 256
LANE_DTYPE = np.dtype("<u2")
EMPTY_FINGERPRINT = np.zeros(2 * NUM_LANES, LANE_DTYPE)
PARAGRAPH_BATCH_SIZE = 4096
COMPARISON_TYPE = pa.struct(
    {
        "fingerprint": pa.binary(),
        "revised_fingerprint": pa.binary(),
        "near_revised": pa.float64(),
        "near_other": pa.float64(),
    }
)


def compute_fingerprint(text: Column) -> Column:
    """Return the fingerprint of ``text`` as a 1 KiB binary value."""
    return _apply_row_udf(
        lambda value: _sum_paragraph_hashes(_split_paragraphs(value)).tobytes(),
        pa.binary(),
        text,
    )


def update_fingerprint(
    fingerprint: Column, inserted: Column, deleted: Column
) -> Column:
    """Update ``fingerprint`` by adding the ``inserted`` paragraphs and removing the ``deleted`` ones."""

    def update(
        current: bytes | None, added: bytes | None, removed: bytes | None
    ) -> bytes:
        return (
            _decode_lanes(current)
            + _sum_paragraph_hashes(_split_paragraphs(added))
            - _sum_paragraph_hashes(_split_paragraphs(removed))
        ).tobytes()

    return _apply_row_udf(update, pa.binary(), fingerprint, inserted, deleted)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, shared by two fingerprinted texts.

    The result is 1 only for equal fingerprints. Otherwise its standard error is about 0.06, unless
    a text repeats one paragraph over 30,000 times. Null is treated as the zero fingerprint.
    """
    return _apply_row_udf(
        lambda a, b: _compute_similarity(_decode_lanes(a), _decode_lanes(b)),
        pa.float64(),
        left,
        right,
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of each document."""
    return docs.select(
        "doc_id", compute_fingerprint(F.col("text")).alias("fingerprint")
    )


def compare_revision(text: Column, revised: Column, other: Column) -> Column:
    """Return a struct comparing ``text`` with its ``revised`` version and with an ``other`` text.

    The struct holds the ``fingerprint`` of ``text``, the ``revised_fingerprint`` (computed by hashing
    only the changed paragraphs), and the similarity scores ``near_revised`` and ``near_other``.
    """

    def compare(
        old_text: bytes | None, new_text: bytes | None, other_text: bytes | None
    ) -> tuple:
        old_counts = Counter(_split_paragraphs(old_text))
        new_counts = Counter(_split_paragraphs(new_text))
        unchanged_hash = _sum_paragraph_hashes((old_counts & new_counts).elements())
        old_hash = unchanged_hash + _sum_paragraph_hashes(
            (old_counts - new_counts).elements()
        )
        new_hash = unchanged_hash + _sum_paragraph_hashes(
            (new_counts - old_counts).elements()
        )
        similarities = _compute_similarity(old_hash, new_hash), _compute_similarity(
            old_hash, _sum_paragraph_hashes(_split_paragraphs(other_text))
        )
        return old_hash.tobytes(), new_hash.tobytes(), *similarities

    return _apply_row_udf(compare, COMPARISON_TYPE, text, revised, other)


def _apply_row_udf(func, arrow_type: pa.DataType, *columns: Column) -> Column:
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(scalar.as_py() for scalar in row)) for row in zip(*arrays)],
            arrow_type,
        )

    udf = F.arrow_udf(apply, from_arrow_type(arrow_type))
    return udf(*(column.cast("binary") for column in columns))


def _split_paragraphs(text: bytes | None) -> Iterable[bytes]:
    return filter(None, (text or b"").split(b"\n"))


def _decode_lanes(fingerprint: bytes | None) -> np.ndarray:
    return (
        EMPTY_FINGERPRINT
        if fingerprint is None
        else np.frombuffer(fingerprint, LANE_DTYPE)
    )


def _sum_paragraph_hashes(paragraphs: Iterable[bytes]) -> np.ndarray:
    total = EMPTY_FINGERPRINT.copy()
    paragraphs = iter(paragraphs)
    uniform_bytes = NUM_LANES * LANE_DTYPE.itemsize
    while batch := list(islice(paragraphs, PARAGRAPH_BATCH_SIZE)):
        digests = b"".join(
            [
                shake_128(paragraph).digest(uniform_bytes + NUM_LANES // 8)
                for paragraph in batch
            ]
        )
        vectors = np.frombuffer(digests, np.uint8).reshape(len(batch), -1)
        total[:NUM_LANES] += (
            vectors[:, :uniform_bytes].view(LANE_DTYPE).sum(axis=0, dtype=LANE_DTYPE)
        )
        set_bit_counts = np.unpackbits(vectors[:, uniform_bytes:], axis=1).sum(
            axis=0, dtype=LANE_DTYPE
        )
        total[NUM_LANES:] += 2 * set_bit_counts - len(batch)
    return total


def _compute_similarity(left: np.ndarray, right: np.ndarray) -> float:
    if left.tobytes() == right.tobytes():
        return 1.0
    a, b = (lanes[NUM_LANES:].view("<i2").astype(np.float64) for lanes in (left, right))
    return min(max(2 * (a @ b) / max(a @ a + b @ b, 1), 0.0), 1 - 1e-9)
