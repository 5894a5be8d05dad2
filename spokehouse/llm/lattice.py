"""Segmentation lattices for a batch of texts, with exact transition probabilities.

No piece spans two words, so a text's lattice is the concatenation of its word lattices, and each
distinct word is built once. A node is a word and its number of remaining bytes. Long words, as in
scripts without spaces, are first split wherever no piece spans them, which preserves every path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from spokehouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    flatten_to_bytes,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from spokehouse.llm.vocabulary import NO_PIECE_ID, Vocabulary

# Terminal node shared by all words.
WORD_END = 0
SPACE = 32
LONG_WORD = 48
# Byte length of a UTF-8 character, indexed by its lead byte; zero for continuation bytes.
UTF8_LENGTH_BY_LEAD_BYTE = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


class Lattice:
    """A lattice in CSR layout: ``first_edge[node]`` is the offset of a node's edges, longest first.

    Each edge has a ``piece``, a ``length``, a ``source`` and a ``target`` node, and ``log_chance``:
    the log probability that a segmentation passing through its source takes this edge.
    """

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        data, offsets = flatten_to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], SPACE)
        self.byte_offsets = offsets + lengths_to_offsets(non_empty)
        is_word_start = np.append(data == SPACE, True)
        is_word_start[1:-1] &= data[:-1] != SPACE
        is_word_start[self.byte_offsets] = True
        is_word_start[
            _find_forced_boundaries(data, np.flatnonzero(is_word_start), vocabulary)
        ] = True
        self.word_starts = np.flatnonzero(is_word_start)
        self.word_offsets = np.searchsorted(self.word_starts, self.byte_offsets)
        words = to_binary_array(data, self.word_starts).dictionary_encode()
        entry_nodes = self._build(*flatten_to_bytes(words.dictionary), vocabulary)
        self.entries = entry_nodes[words.indices.to_numpy()]

    def _build(
        self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ) -> np.ndarray:
        """Build the edges for the distinct words and return each word's entry node."""
        lengths = np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        # Nodes are sorted by remaining bytes; layer r has one node per word of at least r bytes.
        layer_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        layer_sizes[0] = 1
        layer_offsets = lengths_to_offsets(layer_sizes)
        remaining = offsets_to_row_indices(layer_offsets)
        word_ranks = np.arange(layer_offsets[-1]) - layer_offsets[remaining]
        positions = np.append(0, offsets[1:][by_length[word_ranks[1:]]] - remaining[1:])

        matches = _match_pieces(data, positions, remaining, vocabulary)
        out_degree = np.zeros(len(positions), np.int64)
        for nodes, _, _ in matches:
            out_degree[nodes] += 1
        self.first_edge = lengths_to_offsets(out_degree)
        self.piece, self.length = np.empty((2, self.first_edge[-1]), np.int32)
        for nodes, length, pieces in matches:
            out_degree[nodes] -= 1
            edges = self.first_edge[nodes] + out_degree[nodes]
            self.piece[edges], self.length[edges] = pieces, length
        self.source = offsets_to_row_indices(self.first_edge)
        target_layers = remaining[self.source] - self.length
        self.target = (layer_offsets[target_layers] + word_ranks[self.source]) * (
            target_layers > 0
        )
        self._weigh(vocabulary.log_weights[self.piece], layer_offsets)
        entry_nodes = np.empty(len(lengths), np.int64)
        entry_nodes[by_length] = layer_offsets[lengths[by_length]] + np.arange(
            len(lengths)
        )
        return entry_nodes

    def _weigh(self, log_weights: np.ndarray, layer_offsets: np.ndarray) -> None:
        """Compute edge probabilities with the backward algorithm, vectorized per layer."""
        log_beta = np.zeros(layer_offsets[-1])
        for start, end in zip(layer_offsets[1:].tolist(), layer_offsets[2:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            edge_starts = self.first_edge[start:end] - edges.start
            sources = self.source[edges] - start
            scores = log_weights[edges] + log_beta[self.target[edges]]
            max_scores = np.maximum.reduceat(scores, edge_starts)
            log_beta[start:end] = max_scores + np.log(
                np.bincount(sources, np.exp(scores - max_scores[sources]))
            )
            log_weights[edges] = scores - log_beta[start:end][sources]
        self.log_chance, self.chance = log_weights, np.exp(log_weights)

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per word and return the edges in order, with each word's offset into them.

        The random numbers depend only on a text's seed and the position within that text.
        """
        salts = (
            splitmix64(seeds) - self.byte_offsets[:-1].view(np.uint64) * HASH_MULTIPLIER
        )
        salts = np.repeat(salts, np.diff(self.word_offsets))
        sampled_edges = np.full(self.byte_offsets[-1], -1, np.int32)
        nodes = self.entries
        positions = self.word_starts[:-1]
        while len(nodes):
            random_bits = splitmix64(
                salts + positions.view(np.uint64) * HASH_MULTIPLIER
            )
            edges = self.choose(
                nodes, (random_bits >> np.uint64(11)).view(np.int64) * 2.0**-53
            )
            sampled_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != WORD_END)
            nodes = nodes[active]
            positions = (positions + self.length[edges])[active]
            salts = salts[active]
        starts = np.flatnonzero(sampled_edges >= 0)
        edges = sampled_edges[starts]
        return edges, np.append(0, 1 + np.flatnonzero(self.target[edges] == WORD_END))

    def choose(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Select one edge per node by inverse CDF sampling, given uniform values between 0 and 1."""
        edges = self.first_edge[nodes]
        last_edges = self.first_edge[nodes + 1] - 1
        residuals = uniforms - self.chance[edges]
        pending = np.flatnonzero((residuals >= 0) & (edges < last_edges))
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            residuals[pending] = next_residuals = (
                residuals[pending] - self.chance[next_edges]
            )
            pending = pending[
                (next_residuals >= 0) & (next_edges < last_edges[pending])
            ]
        return edges


def _find_forced_boundaries(
    data: np.ndarray, word_starts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the positions within long words that are a boundary in every segmentation."""
    lengths = np.diff(word_starts)
    long_words = np.flatnonzero(lengths > LONG_WORD)
    positions = concat_ranges(word_starts[long_words], lengths[long_words])
    remaining = np.repeat(word_starts[long_words + 1], lengths[long_words]) - positions
    order = np.argsort(remaining, kind="stable")
    match_ends = positions + 1
    sorted_node_arrays = (
        np.append(0, values[order]) for values in (positions, remaining)
    )
    for nodes, length, _ in _match_pieces(data, *sorted_node_arrays, vocabulary):
        match_ends[order[nodes - 1]] = positions[order[nodes - 1]] + length
    return positions[1:][np.maximum.accumulate(match_ends)[:-1] <= positions[1:]]


def _match_pieces(
    data: np.ndarray, place: np.ndarray, remaining: np.ndarray, vocabulary: Vocabulary
):
    """Return all edges as (nodes, length, pieces) by length. Unknown characters use byte fallback."""
    matches = []
    is_known_char = np.zeros(len(place), bool)
    nodes = np.arange(1, len(place))
    state = np.zeros(len(place) - 1, np.int64)
    length = 0
    lead_bytes = data[place[1:]]
    char_lengths = np.append(0, UTF8_LENGTH_BY_LEAD_BYTE[lead_bytes])
    while len(nodes):
        keys = 256 * state + data[place[nodes] + length]
        active = np.flatnonzero(vocabulary.branches[keys])
        nodes = nodes[active]
        state = vocabulary.branches.rank(keys[active]) + 1
        length = length + 1
        pieces = vocabulary.piece_at[state]
        matched = np.flatnonzero(pieces != NO_PIECE_ID)
        matches.append((nodes[matched], length, pieces[matched]))
        if length <= 4:
            is_known_char[nodes[matched]] |= char_lengths[nodes[matched]] == length
        # Nodes are sorted by remaining bytes, so the exhausted ones form a prefix.
        num_exhausted = np.searchsorted(
            nodes, np.searchsorted(remaining, length, "right")
        )
        nodes = nodes[num_exhausted:]
        state = state[num_exhausted:]
    unknown = np.flatnonzero(~is_known_char[1:])
    return [(unknown + 1, 1, vocabulary.byte_ids[lead_bytes[unknown]]), *matches]
