"""Suffix array and longest common prefix (LCP) construction by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) in bounded memory, with queues in place of the suffix
array as in Bingmann, Fischer and Osipov (2013). A suffix is L-type if it is larger than the next one
and S-type otherwise, and an S-type suffix after an L-type suffix is leftmost-S (LMS). Given the
sorted LMS suffixes as seeds, one ascending pass induces the order of all L-type suffixes and one
descending pass that of all S-type suffixes. The LMS suffixes are sorted by naming (ranking) the LMS
substrings and recursively sorting the reduced text of names.

Suffixes are stored in disk-backed priority queues as ``(position, partner, common)`` tuples, where
``common`` is the LCP length with the suffix at ``partner``. Each suffix propagates its LCP, plus one,
to the preceding suffix. Symbols are compared only when the neighbour in the output is not the
partner. The text and its suffix types are memory-mapped and read on demand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spokehouse.llm.arrays import lengths_to_offsets, concat_ranges, flag_run_starts
from spokehouse.llm.disk_queue import DiskQueue, allocate_spillable_array

POSITION, PARTNER, COMMON = range(3)
NO_POSITION = -1
MAX_COMPARISON_WIDTH = 1024
# In-memory capacity of queues and arrays, in blocks, before they spill to disk.
QUEUE_BLOCKS, ARRAY_BLOCKS = 8, 32


def sort_suffixes(text: np.ndarray, block_rows: int = 1 << 16) -> Iterator[np.ndarray]:
    """Yield blocks of tuples for all suffixes of ``text`` in descending order, the empty suffix last.

    Symbols must be positive, and ``text`` may be memory-mapped. Each suffix's partner is the next
    larger suffix. Memory use is proportional to ``block_rows``, regardless of the text length.
    """
    level = _RecursionLevel(len(text) + 1, text.dtype, block_rows)
    level.text[: len(text)] = text
    return level.suffixes(int(text.max(initial=0)) + 1)


def _make_tuples(positions: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [positions, np.full_like(positions, NO_POSITION), np.zeros_like(positions)]
    )


class _RecursionLevel:
    """One recursion level: a text of ``size`` symbols that ends in a unique zero sentinel."""

    def __init__(self, size: int, dtype: np.dtype, block_rows: int):
        self.size, self.block_rows = size, block_rows
        self.index_type = np.int32 if size < 1 << 30 else np.int64
        self.text = self._array(size + MAX_COMPARISON_WIDTH, dtype)

    def suffixes(self, alphabet_size: int) -> Iterator[np.ndarray]:
        if self.size == 1:
            yield _make_tuples(np.zeros(1, np.int64))
            return
        self._classify(alphabet_size)
        yield from self._induce_all(self._sorted_seeds(), with_prefixes=True)

    def _array(self, length: int, dtype: np.dtype) -> np.ndarray:
        return allocate_spillable_array(length, dtype, ARRAY_BLOCKS * self.block_rows)

    def _stretches(self, length: int) -> list[slice]:
        starts = range(0, length, self.block_rows)
        return [slice(start, min(start + self.block_rows, length)) for start in starts]

    def _classify(self, alphabet_size: int) -> None:
        """Assign each suffix to bucket ``2 * symbol + is_s_type`` and group the buckets.

        Each group is one queue priority, and either fits in memory or consists of a single bucket.
        """
        self.buckets = self._array(
            self.size, np.uint16 if alphabet_size < 1 << 15 else self.index_type
        )
        counts = self._array(2 * alphabet_size, self.index_type)
        next_is_s_type = True
        for chunk in reversed(self._stretches(self.size)):
            symbols = self.text[chunk]
            next_symbols = self.text[chunk.start + 1 : chunk.stop + 1]
            mismatches = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            is_s_type = np.append(symbols < next_symbols, next_is_s_type)[
                np.minimum.accumulate(mismatches[::-1])[::-1]
            ]
            self.buckets[chunk] = 2 * symbols.astype(np.int64) + is_s_type
            np.add.at(counts, self.buckets[chunk], self.index_type(1))
            next_is_s_type = is_s_type[0]
        starts, total = {0, len(counts)}, 0
        for chunk in self._stretches(len(counts)):
            offsets = total + lengths_to_offsets(counts[chunk])
            starts.update(
                chunk.start + 1 + np.flatnonzero(np.diff(offsets // self.block_rows))
            )
            starts.update(chunk.start + np.flatnonzero(counts[chunk] > self.block_rows))
            total = offsets[-1]
        self.group_starts = np.array(sorted(starts))

    def _is_seed(self, positions: np.ndarray) -> np.ndarray:
        return (self.buckets[positions] & 1) > (self.buckets[positions - 1] & 1)

    def _sorted_seeds(self) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in ascending order, each with the next smaller one as its partner."""
        lms = self._array(self.size // 2 + 1, self.index_type)
        num_lms = 0
        for chunk in self._stretches(self.size):
            chunk_lms = chunk.start + np.flatnonzero(
                self._is_seed(np.arange(chunk.start, chunk.stop))
            )
            lms[num_lms : num_lms + len(chunk_lms)] = chunk_lms
            num_lms += len(chunk_lms)
        reduced = _RecursionLevel(num_lms, self.index_type, self.block_rows)
        num_names = self._name_substrings(lms[:num_lms], reduced.text)
        sorted_blocks = (
            reduced.suffixes(num_names)
            if num_names < num_lms
            else reduced._suffixes_of_distinct()
        )
        for block in self._reversed(sorted_blocks):
            positions = lms[block[:, POSITION]].astype(np.int64)
            partners = np.where(
                block[:, PARTNER] == NO_POSITION, NO_POSITION, lms[block[:, PARTNER]]
            )
            # Equal names imply equal substrings, so only the first mismatching pair is compared.
            lcp = lms[block[:, POSITION] + block[:, COMMON]] - positions
            paired = np.flatnonzero(partners != NO_POSITION)
            lcp[paired] += self._common_prefix(
                *((starts + lcp)[paired] for starts in (positions, partners))
            )
            yield np.column_stack([positions, partners, lcp])

    def _suffixes_of_distinct(self) -> Iterator[np.ndarray]:
        suffix_array = self._array(self.size + 1, self.index_type)
        suffix_array[-1] = NO_POSITION
        for chunk in self._stretches(self.size):
            suffix_array[self.text[chunk]] = np.arange(chunk.start, chunk.stop)
        for chunk in reversed(self._stretches(self.size)):
            block = _make_tuples(suffix_array[chunk].astype(np.int64))
            block[:, PARTNER] = suffix_array[chunk.start + 1 : chunk.stop + 1]
            yield block[::-1]

    def _name_substrings(self, lms: np.ndarray, names: np.ndarray) -> int:
        """Write the rank of each LMS substring to ``names`` and return the distinct count."""
        # LMS positions are never adjacent, so position // 2 is a unique slot.
        slots = self._array(self.size // 2 + 1, self.index_type)
        slots[lms[-1] // 2] = 1
        for chunk in self._stretches(len(lms) - 1):
            slots[lms[chunk] // 2] = (
                lms[chunk.start + 1 : chunk.stop + 1] - lms[chunk] + 1
            )
        unsorted = (
            _make_tuples(lms[chunk].astype(np.int64))
            for chunk in self._stretches(len(lms))
        )
        num_names = 0
        last_position = NO_POSITION
        last_length = 0
        for block in self._induce_all(unsorted, with_prefixes=False):
            positions = block[:, POSITION][self._is_seed(block[:, POSITION])]
            if not len(positions):
                continue
            lengths = slots[positions // 2]
            previous = np.append(last_position, positions[:-1])
            same_length = np.flatnonzero(
                lengths == np.append(last_length, lengths[:-1])
            )
            is_new = np.ones(len(positions), bool)
            limits = lengths[same_length]
            is_new[same_length] = (
                self._common_prefix(
                    positions[same_length], previous[same_length], limits
                )
                < limits
            )
            slots[positions // 2] = num_names + np.cumsum(is_new)
            num_names = num_names + int(is_new.sum())
            last_position = positions[-1]
            last_length = lengths[-1]
        for chunk in self._stretches(len(lms)):
            names[chunk] = num_names - slots[lms[chunk] // 2]
        return num_names

    def _induce_all(
        self, lms_blocks: Iterable[np.ndarray], with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        def induce_l_suffixes() -> Iterator[np.ndarray]:
            for block in self._reversed(self._induce(lms_blocks, False, with_prefixes)):
                yield block.compress(self.buckets[block[:, POSITION]] & 1 == 0, axis=0)
            yield _make_tuples(np.array([self.size - 1]))

        return self._induce(induce_l_suffixes(), True, with_prefixes)

    def _reversed(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the suffixes in reverse order, each with its other neighbour as its partner."""
        with DiskQueue(QUEUE_BLOCKS * self.block_rows) as stack:
            for block_index, block in enumerate(blocks):
                reversed_block = block[: None if block_index else 0 : -1]
                stack.push(
                    -block_index,
                    np.column_stack(
                        [reversed_block[:, c] for c in (PARTNER, POSITION, COMMON)]
                    ),
                )
            yield _make_tuples(block[-1:, POSITION])
            while stack.lowest() is not None:
                yield stack.pop()

    def _induce(
        self, sorted_blocks: Iterable[np.ndarray], descending: bool, with_prefixes: bool
    ) -> Iterator[np.ndarray]:
        """Merge the suffixes in ``sorted_blocks`` with all opposite-type suffixes that they induce.

        The sort key is the bucket, mirrored in the descending pass, so in both passes keys ascend
        and the suffixes to induce are those with an even key.
        """
        num_buckets = self.group_starts[-1]
        starts = (
            num_buckets - self.group_starts[::-1] if descending else self.group_starts
        )

        def sort_key(positions: np.ndarray) -> np.ndarray:
            buckets = self.buckets.take(positions, mode="clip")
            return (
                buckets.dtype.type(num_buckets - 1) - buckets if descending else buckets
            )

        def enqueue(block: np.ndarray) -> None:
            groups = np.searchsorted(starts, sort_key(block[:, POSITION]), "right") - 1
            order = np.argsort(
                groups.astype(np.min_scalar_type(len(starts))), kind="stable"
            )
            run_starts = np.flatnonzero(flag_run_starts(groups[order]))
            for group, group_rows in zip(
                groups[order[run_starts]],
                np.split(block.take(order, axis=0), run_starts[1:]),
            ):
                queue.push(group, group_rows)

        with DiskQueue(QUEUE_BLOCKS * self.block_rows) as queue:
            for block in sorted_blocks:
                enqueue(block)
            last_position = NO_POSITION
            while (group := queue.lowest()) is not None:
                if starts[group + 1] - starts[group] > 1:
                    roots, max_length = queue.pop(), self.size
                else:
                    roots = queue.pop(self.block_rows)
                    max_length = (
                        0 if queue.lowest() == group else self.block_rows // len(roots)
                    )
                lengths = 1 + _compute_chain_lengths(
                    roots[:, POSITION], sort_key, starts[group + 1], max_length
                )
                offsets = lengths_to_offsets(lengths)
                positions = -concat_ranges(-roots[:, POSITION], lengths)
                order = _compute_chain_order(sort_key(positions), offsets)
                block = np.zeros((len(positions), 3), np.int64)
                block[:, POSITION] = sorted_positions = positions[order]
                block[:, PARTNER] = np.append(last_position, sorted_positions[:-1])
                if with_prefixes:
                    partners = np.empty_like(positions)
                    partners[order] = block[:, PARTNER]
                    block[:, COMMON] = self._prefixes(
                        positions, partners, roots, offsets
                    )[order]
                last_position = sorted_positions[-1]
                yield block
                is_tail = np.zeros(len(positions), bool)
                is_tail[offsets[1:] - 1] = True
                can_induce = (
                    is_tail[order]
                    & (sort_key(sorted_positions - 1) & 1 == 0)
                    & (sorted_positions > 0)
                )
                enqueue(block.compress(can_induce, axis=0) + (-1, -1, 1))

    def _prefixes(
        self, positions, partners, roots: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Compute each chained suffix's LCP with its partner, reusing known values where possible."""
        same_symbol = (self.text[positions] == self.text[partners]) & (
            partners != NO_POSITION
        )
        extends_previous = same_symbol & (partners + 1 == np.roll(partners, 1))
        heads = offsets[:-1]
        extends_previous[heads] = False
        reusable = np.flatnonzero(
            same_symbol[heads] & (partners[heads] == roots[:, PARTNER])
        )
        lcp = np.zeros_like(positions)
        lcp[heads[reusable]] = roots[reusable, COMMON]
        same_symbol[heads[reusable]] = False
        unknown = np.flatnonzero(same_symbol & ~extends_previous)
        lcp[unknown] = 1 + self._common_prefix(
            positions[unknown] + 1, partners[unknown] + 1
        )
        index = np.arange(len(positions))
        source = np.maximum.accumulate(np.where(extends_previous, 0, index))
        return lcp[source] + index - source

    def _common_prefix(
        self, left, right, limits: np.ndarray | None = None
    ) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        width = 8
        while len(active):
            windows = sliding_window_view(self.text, width)
            matched = lcp[active]
            mismatches = (
                windows[left[active] + matched] != windows[right[active] + matched]
            )
            first_mismatch = mismatches.argmax(axis=1)
            all_equal = (first_mismatch == 0) & ~mismatches[:, 0]
            lcp[active] = matched + np.where(all_equal, width, first_mismatch)
            active = active[all_equal]
            if limits is not None:
                active = active[lcp[active] < limits[active]]
            width = min(
                2 * width,
                MAX_COMPARISON_WIDTH,
                16 * self.block_rows // max(len(active), 1) + 8,
            )
        return lcp


def _compute_chain_lengths(
    roots: np.ndarray, sort_key, end_key: int, max_length: int
) -> np.ndarray:
    """Count the consecutive suffixes each root induces with keys below ``end_key``, up to ``max_length``."""
    lengths = np.zeros(len(roots), np.int64)
    active = np.arange(len(roots))
    depth = 0
    while len(active) and depth < max_length:
        # Scan short chains one step at a time and long chains in increasing strides.
        stride = min(depth // 4 + 1, max_length - depth)
        preceding = roots[active] - np.arange(depth + 1, depth + stride + 1)[:, None]
        keys = sort_key(preceding)
        is_induced = (keys & 1 == 0) & (keys < end_key) & (preceding >= 0)
        steps = (
            np.logical_and.accumulate(is_induced).sum(axis=0)
            if stride > 1
            else is_induced[0]
        )
        lengths[active] = depth + steps.astype(np.int64)
        active = active[steps == stride]
        depth = depth + stride
    return lengths


def _compute_chain_order(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sort order of suffixes in chains, each a root followed by the suffixes it induces.

    Within a key, roots come first in arrival order. The remaining suffixes follow the order of the
    suffixes that induced them, which is resolved by pointer doubling.
    """
    count = len(keys)
    index, bits = np.arange(count), count.bit_length()
    classes = 2 * (keys - keys.min()).astype(np.int64) + 1
    classes[offsets[:-1]] -= 1
    packed = np.sort(classes << bits | index)
    order = packed & (1 << bits) - 1
    classes = packed >> bits
    is_run_start = flag_run_starts(classes) | (classes & 1 == 0)
    ranks = np.empty_like(index)
    inducer = index - 1
    slots = index
    unresolved = order
    while True:
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        if not is_tied.any():
            return order
        ranks[unresolved] = np.maximum.accumulate(np.where(is_run_start, slots, 0))
        slots = slots[is_tied]
        unresolved = unresolved[is_tied]
        rank_pairs = ranks[unresolved] << bits | ranks[inducer[unresolved]]
        inducer[unresolved] = inducer[inducer[unresolved]]
        pair_order = np.argsort(rank_pairs)
        order[slots] = unresolved = unresolved[pair_order]
        is_run_start = flag_run_starts(rank_pairs[pair_order])
