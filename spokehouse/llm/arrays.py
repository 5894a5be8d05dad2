"""Vectorized operations on text batches stored as flat NumPy arrays, avoiding per-word loops.

A batch consists of a flat array of values and an array of ``offsets``: the values of text ``i``
are ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are several times larger than the input text and should fit in the CPU cache.
SLICE_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
IS_NON_WHITESPACE_BYTE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))
IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])


class WordSpans(NamedTuple):
    """The byte ranges of the words in ``data``, and the ``offsets`` of each text's words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def compute_slice_bounds(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> list[tuple[int, int]]:
    """Return ``(start, length)`` for slices of about ``target_bytes``, without splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        flag_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
    )
    return list(zip(starts.tolist(), np.diff(starts, append=len(texts)).tolist()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty slices with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        for bounds in compute_slice_bounds(batch["text"], target_bytes):
            yield batch.slice(*bounds)


def apply_in_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` to ``texts`` one slice at a time and concatenate the results."""
    results = [
        func(texts.slice(*bounds)) for bounds in compute_slice_bounds(texts) or [(0, 0)]
    ]
    return pa.concat_arrays(results)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of ``texts`` and their offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list of ``values`` per text."""
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(values)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first position and every position where any column's value changes."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per text, preserving the dtype. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    if non_empty.any():
        totals[non_empty] = np.add.reduceat(
            values, offsets[:-1][non_empty], axis=0, dtype=values.dtype
        )
    return totals


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset of ``data``, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def split_words(
    texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE_BYTE
) -> WordSpans:
    """Split each text into maximal runs of bytes allowed by the ``is_word_byte`` lookup table."""
    data, offsets = flatten_to_bytes(texts)
    in_word = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def hash_words(words: WordSpans) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    chunks = read_uint64_windows(words.data)
    lengths = words.ends - words.starts
    hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
    hashes = splitmix64(
        splitmix64(hashes)
        ^ chunks[words.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, 64, 8):
        remaining_bytes = lengths[pending] - byte_offset
        chunk = (
            chunks[words.starts[pending] + byte_offset]
            & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for word_idx in pending:
        digest = hashlib.blake2b(
            words.data[words.starts[word_idx] : words.ends[word_idx]], digest_size=8
        )
        hashes[word_idx] = int.from_bytes(digest.digest())
    return hashes


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and replace non-ASCII punctuation and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]+", " "
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes`` of text, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in slice_batches(batches, max(target_bytes // 4, 1)):
        keys = batch[key].to_numpy()
        same_key_rows = (
            int(np.count_nonzero(keys == buffered[-1][key][-1].as_py()))
            if buffered
            else 0
        )
        if buffered_bytes >= target_bytes and same_key_rows < len(batch):
            yield pa.concat_batches([*buffered, batch.slice(0, same_key_rows)])
            buffered = []
            buffered_bytes = 0
            batch = batch.slice(same_key_rows)
        buffered.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values; ``combine`` may see a value twice."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true ``flags``."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]
