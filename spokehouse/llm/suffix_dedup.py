"""Exact substring deduplication of long byte strings, using an external suffix sort per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    segmented_sum,
)
from spokehouse.llm.disk_queue import allocate_spillable_array
from spokehouse.llm.induced_sort import ARRAY_BLOCKS, COMMON, POSITION, sort_suffixes
from spokehouse.llm.passages import WindowConfig, compute_repeat_coverage, with_repeats

# For sorting, bytes map to symbols starting at 2; symbol 1 separates passages.
SEPARATOR, FIRST_BYTE = 1, 2
SORT_BYTES = 1 << 20
RESULT_SCHEMA = (
    "doc_id long, kept binary, n_bytes long, n_removed long, "
    "spans array<struct<start int, end int>>, n_repeated long"
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    max_shard_bytes: int = 8 << 20,
    block_rows: int = 1 << 16,
    report_from: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Texts are read as UTF-8 and null is treated as empty. All occurrences are removed, including
    the first. They may overlap or fall in the same document but never cross a document boundary,
    and they are detected on the original input. The result has ``doc_id``, the ``kept`` bytes (a
    removal may split a character), ``n_bytes``, ``n_removed`` and the maximal removed ``spans``
    (zero-based, end-exclusive). ``n_repeated`` counts the bytes in duplicate substrings of at least
    ``report_from`` bytes, which reveals duplicates too short to be removed.

    Regardless of shard size, each task's sort uses about ``block_rows`` kilobytes of memory and
    spills the rest to the executor's disk, so ``max_shard_bytes`` only bounds task duration.
    Sharding a text needs about fifty times its size in memory.
    """
    shortest = min(report_from or window, window)
    if shortest < 2:
        raise ValueError("A window needs at least two bytes")
    ngram_size = max(min(window // 3, shortest * 9 // 20), 1)
    tail_length = window - shortest
    config = WindowConfig(
        shortest,
        ngram_size,
        _byte_values,
        _to_binary,
        F.octet_length,
        _extract_passage,
        tail_length,
    )
    find_repeats = partial(repeated_strings, sizes=config.sizes, block_rows=block_rows)
    repeats = with_repeats(
        docs, config, find_repeats, False, SORT_BYTES, max_shard_bytes
    )
    return repeats.mapInArrow(
        partial(_remove_duplicate_spans, window=window, shortest=shortest),
        RESULT_SCHEMA,
    )


def repeated_strings(
    passages: pa.Table, sizes: list[int], block_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest of ``sizes`` at which each window is duplicated, and the passage offsets.

    ``sizes`` must be ascending. Windows start at the first ``count`` bytes of each ``text``.
    Passages are read one batch at a time, and arrays that span all of them spill to disk if large.
    """
    offsets = lengths_to_offsets(pc.binary_length(passages["text"]).to_numpy() + 1)
    symbols, max_lengths, match_lengths = (
        allocate_spillable_array(offsets[-1] + 1, dtype, ARRAY_BLOCKS * block_rows)
        for dtype in (np.uint16, *[np.min_scalar_type(sizes[-1])] * 2)
    )
    rows_read = 0
    for batch in passages.to_batches():
        batch_offsets = offsets[rows_read : rows_read + len(batch) + 1]
        rows_read = rows_read + len(batch)
        (data, byte_offsets), counts = (
            flatten_to_bytes(batch["text"]),
            batch["count"].to_numpy(),
        )
        symbols[batch_offsets[0] : batch_offsets[-1]] = np.insert(
            data.astype(np.uint16) + FIRST_BYTE, byte_offsets[1:], SEPARATOR
        )
        starts = concat_ranges(batch_offsets[:-1], counts)
        max_lengths[starts] = np.minimum(
            np.repeat(batch_offsets[1:] - 1, counts) - starts, sizes[-1]
        )
    for previous, current, lcp in _iter_adjacent_suffixes(
        sort_suffixes(symbols[:-1], block_rows), max_lengths
    ):
        for size in sizes:
            matches = np.flatnonzero(lcp >= size)
            positions = np.append(previous[matches], current[matches])
            match_lengths[positions] = np.maximum(match_lengths[positions], size)
    return match_lengths[:-1], offsets


def _iter_adjacent_suffixes(
    blocks: Iterator[np.ndarray], max_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the positions of adjacent sorted suffixes and their longest common prefix (LCP) lengths.

    Suffixes whose entry in ``max_lengths`` is zero are skipped.
    """
    last_position, carried_lcp = 0, 0
    for block in blocks:
        selected = np.flatnonzero(max_lengths[block[:, POSITION]])
        # The LCP of two suffixes is the minimum LCP of the adjacent pairs between them.
        adjacent_lcp = np.concatenate(
            [[carried_lcp], block[:, COMMON], [np.iinfo(np.int64).max]]
        )
        min_lcp = np.minimum.reduceat(adjacent_lcp, np.append(0, selected + 2))
        positions = np.append(last_position, block[selected, POSITION])
        yield positions[:-1], positions[1:], np.minimum(
            min_lcp[:-1], max_lengths[positions[1:]]
        )
        last_position = positions[-1]
        carried_lcp = min_lcp[-1]


def _byte_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_to_bytes(texts)
    return data.astype(np.uint64), offsets


def _to_binary(text: Column) -> Column:
    return text.cast("binary")


def _extract_passage(data: Column, start: Column, length: Column) -> Column:
    return F.substring(data, start + 1, length)


def _count_span_bytes(spans: pa.Array) -> np.ndarray:
    start, end = (spans.values.field(name).to_numpy() for name in ("start", "end"))
    return segmented_sum((end - start).astype(np.int64), spans.offsets.to_numpy())


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int, shortest: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_to_bytes(batch["text"])
        removed_mask, spans = compute_repeat_coverage(batch["repeats"], window, offsets)
        n_removed = _count_span_bytes(spans)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": to_binary_array(
                    data[~removed_mask], offsets - np.append(0, np.cumsum(n_removed))
                ),
                "n_bytes": np.diff(offsets),
                "n_removed": n_removed,
                "spans": spans,
                "n_repeated": _count_span_bytes(
                    compute_repeat_coverage(batch["repeats"], shortest, offsets)[1]
                ),
            }
        )
