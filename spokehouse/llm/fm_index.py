"""An FM-index (Ferragina and Manzini, 2000) with vectorized backward search.

Only the Burrows-Wheeler transform is stored, in a wavelet tree; the text and its suffix array are
not retained. Each symbol takes about ``2 * log2(alphabet size)`` bits.
"""

from __future__ import annotations

import numpy as np

from spokehouse.llm.arrays import lengths_to_offsets, flag_run_starts

SEPARATOR = 0
# Sized so that a batch's working arrays fit in the CPU cache.
SEARCH_BATCH_SIZE = 6000
LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.concatenate([bits, np.zeros(64 - len(bits) % 64, bool)])
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words.view(np.uint8).take(positions >> 3) >> (positions & 7) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each of ``positions``."""
        word_index = positions >> 6
        low_bits = self._words.take(word_index) & LOW_BIT_MASKS.take(positions & 63)
        return self._before.take(word_index) + np.bitwise_count(low_bits)


class WaveletTree:
    """A sequence stored as one bit vector per level, in the pointerless wavelet matrix layout."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols >> bit & 1 == 1
            self._levels.append(
                (BitVector(is_set), np.int64(len(is_set) - is_set.sum()))
            )
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the LF mapping: the count of smaller symbols plus the symbol's rank at each position.

        Levels start at the least significant bit, so the leaves are sorted by symbol.
        """
        for bit, (bit_vector, num_zeros) in enumerate(self._levels):
            ones_before = bit_vector.rank(positions)
            zeros_before = positions - ones_before
            positions = zeros_before + (symbols >> bit & 1) * (
                ones_before + num_zeros - zeros_before
            )
        return positions


class FMIndex:
    """An index over positive integer ``symbols`` for patterns of up to ``max_depth`` symbols.

    Every indexed passage, including the last, must end with ``SEPARATOR``, which never matches.
    """

    def __init__(self, symbols: np.ndarray, max_depth: int):
        self._size = len(symbols)
        self._depth = max_depth
        self._largest = symbols.max()
        self._transform = WaveletTree(
            symbols[_build_suffix_array(symbols, max_depth) - 1]
        )

    def matching_statistics(
        self, query: np.ndarray, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first BWT row of the longest match ending at each ``query`` position.

        A match has at most ``max_depth`` symbols and occurs at least ``min_count`` times in the
        index. Matches of the same length share a row if and only if they are identical.
        """
        query = query.astype(np.int64)
        lengths, rows = np.zeros((2, len(query)), np.int64)
        is_searchable = np.append(
            (query != SEPARATOR) & (query <= self._largest), False
        )
        for batch_start in range(0, len(query), SEARCH_BATCH_SIZE):
            ends = np.arange(
                batch_start, min(batch_start + SEARCH_BATCH_SIZE, len(query))
            )
            intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
            for depth in range(self._depth):
                active = np.flatnonzero(is_searchable[ends - depth])
                ends = ends[active]
                intervals = self._transform.descend(
                    query[ends - depth], intervals.take(active, 1)
                )
                active = np.flatnonzero(intervals[1] - intervals[0] >= min_count)
                ends = ends[active]
                intervals = intervals.take(active, 1)
                lengths[ends], rows[ends] = depth + 1, intervals[0]
        return lengths, rows


def _build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes by at least their first ``depth`` symbols using prefix doubling."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(flag_run_starts(keys[order]))
