"""Deduplicate word sequences across the corpus, using one FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    WordSpans,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    slice_batches,
    split_words,
    hash_words,
)
from spokehouse.llm.fm_index import SEPARATOR, FMIndex
from spokehouse.llm.passages import WindowConfig, compute_repeat_coverage, with_repeats

WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]+"
INDEX_BYTES = 1 << 18
RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "spans array<struct<start int, end int>>"
)


def remove_repeated_words(
    docs: DataFrame, window: int = 20, max_shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word covered by an n-gram of ``window`` words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalisation. Occurrences are ordered
    by ``doc_id``, then by start position; different texts with the same id are ordered by hash.
    Duplicates are detected on the original input. The result has ``doc_id``, the remaining words
    joined by spaces as ``text``, ``n_words``, ``n_removed`` and the maximal removed word ``spans``
    (zero-based, end exclusive). Null and empty texts have no words and produce an empty text.
    Task memory is about fifty times the size of the longest text or shard.
    """
    if window < 2:
        raise ValueError("A window needs at least two words")
    window_config = WindowConfig(
        window, max(window // 4, 1), _hash_words, _words, F.size, _extract_passage
    )
    find_repeats = partial(later_occurrences, window=window)
    repeats_df = with_repeats(
        docs, window_config, find_repeats, True, INDEX_BYTES, max_shard_bytes
    )
    return repeats_df.mapInArrow(
        partial(_remove_duplicate_spans, window=window), RESULT_SCHEMA
    )


def later_occurrences(passages: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-position repeat lengths and the offsets of ``passages``.

    The length is ``window`` where an n-gram of that many words also starts earlier, otherwise 0.
    Passages are matched against their own index, so a match must occur at least twice. Among
    matches of ``window`` words, all but the first in each suffix array interval are duplicates.
    """
    words = pc.split_pattern(passages["text"].combine_chunks(), " ")
    offsets = lengths_to_offsets(words.value_lengths().to_numpy())
    symbols = words.flatten().dictionary_encode().indices.to_numpy() + 1
    symbols = np.insert(symbols, offsets[1:], SEPARATOR)
    match_lengths, index_rows = FMIndex(symbols, window).matching_statistics(
        symbols, min_count=2
    )
    match_ends = np.flatnonzero(match_lengths == window)
    repeat_lengths = np.zeros(len(symbols), np.int32)
    repeat_lengths[
        np.delete(match_ends, np.unique(index_rows[match_ends], return_index=True)[1])
        - window
        + 1
    ] = window
    return repeat_lengths, offsets + np.arange(len(offsets))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    return hash_words(words), words.offsets


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def _extract_passage(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        is_removed, spans = compute_repeat_coverage(
            batch["repeats"], window, words.offsets
        )
        kept_indices = np.flatnonzero(~is_removed)
        kept_offsets = np.searchsorted(kept_indices, words.offsets)
        text = pc.binary_join(
            to_list_array(_take_words(words, kept_indices), kept_offsets), b" "
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text.view(pa.string()),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(words.offsets - kept_offsets),
                "spans": spans,
            }
        )


def _take_words(words: WordSpans, indices: np.ndarray) -> pa.Array:
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    words_and_gaps = to_binary_array(words.data, boundaries)
    return words_and_gaps.take(2 * indices)
