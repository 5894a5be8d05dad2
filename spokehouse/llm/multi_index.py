"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner-product search.

Each half of a vector is assigned to the nearest codeword in that half's codebook, and the codeword
pair identifies its cell. A codeword's radius is its maximum distance to any half assigned to it, so
``query . codeword + |query| * radius`` is an upper bound on that half's score, and the two bounds
sum to the cell's bound. The multi-sequence algorithm visits cells in descending bound order without
sorting them all. A search terminates once no remaining cell could change its results.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import flag_run_starts

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Bounds are computed in float64; this tolerance, relative to the vector norms, covers rounding error.
BOUND_TOLERANCE = 1e-9
MAX_PENDING = 1 << 20
MAX_SCORES = 1 << 20

Codebooks = tuple[np.ndarray, np.ndarray]
# Takes parallel arrays of query and row indices; returns whether each row is eligible for its query.
CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


def split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    """Split vectors into the first and second half of their dimensions."""
    return np.array_split(vectors, 2, axis=1)


def find_nearest_codewords(points: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return the index of the nearest codeword for each point."""
    return np.argmin((codewords**2).sum(axis=1) - 2 * points @ codewords.T, axis=1)


def fit_codebooks(sample: np.ndarray, size: int, num_iterations: int = 8) -> Codebooks:
    """Fit up to ``size`` codewords per half using k-means with farthest-point initialization."""

    def fit_kmeans(points: np.ndarray) -> np.ndarray:
        seed_indices = [0]
        min_sq_distances = np.full(len(points), np.inf)
        while len(seed_indices) < min(size, len(points)):
            min_sq_distances = np.minimum(
                min_sq_distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
            )
            seed_indices.append(int(min_sq_distances.argmax()))
        codewords = points[seed_indices]
        for _ in range(num_iterations):
            members = (
                find_nearest_codewords(points, codewords)
                == np.arange(len(codewords))[:, None]
            )
            non_empty = members.any(axis=1)
            codewords[non_empty] = (
                members[non_empty]
                @ points
                / members[non_empty].sum(axis=1, keepdims=True)
            )
        return codewords

    first, second = map(fit_kmeans, split_halves(sample.astype(np.float64)))
    return first, second


class MultiSequence:
    """Enumerates cells in descending order of their summed half bounds, for a batch of queries.

    Each query has a binary max-heap holding the best unvisited cell of every first-half codeword.
    A pop replaces the root with the next cell of the same codeword and sifts it down.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray) -> None:
        num_queries, self.size = first.shape
        self.first = first
        self.second_size = second.shape[1]
        self.second_order = np.argsort(-second, axis=1)
        sentinel = np.full((num_queries, 1), -np.inf)
        self.second = np.hstack(
            [np.take_along_axis(second, self.second_order, 1), sentinel]
        )
        self.taken = np.zeros(first.shape, np.intp)
        # A descending array is already a max-heap. Padding gives every entry two children.
        self.words = np.argsort(-first, axis=1)
        self.bounds = np.full((num_queries, 2 * self.size + 1), -np.inf)
        self.bounds[:, : self.size] = (
            np.take_along_axis(first, self.words, 1) + self.second[:, :1]
        )

    def next_bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return the bound of each query's next cell, or ``-inf`` once all cells are visited."""
        return self.bounds[queries, 0]

    def pop(self, queries: np.ndarray) -> np.ndarray:
        """Remove and return the next cell for each of ``queries``."""
        codeword = self.words[queries, 0]
        rank = self.taken[queries, codeword]
        cells = codeword * self.second_size + self.second_order[queries, rank]
        self.taken[queries, codeword] = rank + 1
        bound = self.first[queries, codeword] + self.second[queries, rank + 1]
        parent = np.zeros(len(queries), np.intp)
        while len(queries):
            self.bounds[queries, parent], self.words[queries, parent] = bound, codeword
            child = 2 * parent + 1
            child += self.bounds[queries, child + 1] > self.bounds[queries, child]
            needs_swap = self.bounds[queries, child] > bound
            queries, parent, child, bound, codeword = (
                values[needs_swap]
                for values in (queries, parent, child, bound, codeword)
            )
            self.bounds[queries, parent] = self.bounds[queries, child]
            self.words[queries, parent] = self.words[queries, child]
            parent = child
        return cells


class Hits(NamedTuple):
    """Search results: each matching row with its query, score range (``window``) and score."""

    query: np.ndarray
    window: np.ndarray
    row: np.ndarray
    score: np.ndarray


class _TopKByScoreRange:
    """Tracks the top ``limit`` hits per score range, raising a range's lower bound once it is full."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, limit: int) -> None:
        self.lows = np.where(lows <= highs, lows, HIGHEST)
        self.highs = highs
        self.limit = limit
        self.needed = self.lows.min(axis=1)
        self.parts = [Hits(*np.zeros((4, 0), np.int64))]
        self.pending = 0

    def offer(self, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> None:
        in_range = (self.lows[query] <= score[:, None]) & (
            score[:, None] <= self.highs[query]
        )
        hit_idx, range_idx = np.nonzero(in_range)
        self.parts.append(Hits(query[hit_idx], range_idx, row[hit_idx], score[hit_idx]))
        self.pending += len(hit_idx)
        if self.pending > MAX_PENDING:
            self.settle()

    def settle(self) -> Hits:
        hits = Hits(*map(np.concatenate, zip(*self.parts)))
        group_key = hits.query * self.lows.shape[1] + hits.window
        order = np.lexsort((hits.row, -hits.score, group_key))
        positions = np.arange(len(order))
        rank = positions - np.maximum.accumulate(
            np.where(flag_run_starts(group_key[order]), positions, 0)
        )
        kth_hits = order[rank == self.limit - 1]
        self.lows[hits.query[kth_hits], hits.window[kth_hits]] = hits.score[kth_hits]
        self.needed = self.lows.min(axis=1)
        self.parts, self.pending = [
            Hits(*(field[order[rank < self.limit]] for field in hits))
        ], 0
        return self.parts[0]


class MultiIndex:
    """An index of integer ``vectors`` by cell. ``scored`` counts inner products across searches."""

    def __init__(self, vectors: np.ndarray, codebooks: Codebooks) -> None:
        self.codebooks = codebooks
        self.radii = []
        self.scored = 0
        cells = np.zeros(len(vectors), np.intp)
        for points, codewords in zip(split_halves(vectors), codebooks):
            codes = find_nearest_codewords(points.astype(np.float64), codewords)
            self.radii.append(np.zeros(len(codewords)))
            np.maximum.at(
                self.radii[-1], codes, np.linalg.norm(points - codewords[codes], axis=1)
            )
            cells = cells * len(codewords) + codes
        self.rows = np.argsort(cells, kind="stable")
        num_cells = len(codebooks[0]) * len(codebooks[1])
        self.starts = np.searchsorted(cells[self.rows], np.arange(num_cells + 1))
        self.longest = _max_norm(vectors)
        self.vectors = vectors[self.rows].astype(_select_exact_dtype(self.longest))

    def search(
        self,
        queries: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        limit: int,
        candidate_filter: CandidateFilter,
    ) -> Hits:
        """Return the top ``limit`` eligible rows per score range, breaking ties by lowest row index.

        ``lows`` and ``highs`` are inclusive bounds, with one row per query and one column per range.
        """
        top_k = _TopKByScoreRange(lows, highs, limit)
        sequence = MultiSequence(*self._half_bounds(queries))
        exact_queries = queries.astype(
            _select_exact_dtype(_max_norm(queries) * self.longest)
        )
        active = np.arange(len(queries))
        probes_per_round = 1
        while len(active):
            # Probe more cells each round so that many queries share each matrix multiplication.
            probes = []
            while len(active) and len(probes) < probes_per_round:
                active = active[sequence.next_bounds(active) >= top_k.needed[active]]
                probes.append((active, sequence.pop(active)))
            query_ids, cells = map(np.concatenate, zip(*probes))
            order = np.argsort(cells)
            group_starts = np.flatnonzero(flag_run_starts(cells[order]))
            for cell, cell_query_ids in zip(
                cells[order[group_starts]], np.split(query_ids[order], group_starts[1:])
            ):
                self._visit(
                    cell,
                    cell_query_ids,
                    exact_queries[cell_query_ids],
                    top_k,
                    candidate_filter,
                )
            top_k.settle()
            probes_per_round *= 3
        return top_k.settle()

    def _half_bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        bounds = []
        for half, codewords, radii in zip(
            split_halves(queries.astype(float)), self.codebooks, self.radii
        ):
            padded_radii = radii + BOUND_TOLERANCE * (
                radii + np.linalg.norm(codewords, axis=1)
            )
            bounds.append(
                half @ codewords.T
                + np.outer(np.linalg.norm(half, axis=1), padded_radii)
            )
        return bounds

    def _visit(
        self,
        cell: int,
        query_ids: np.ndarray,
        queries: np.ndarray,
        top_k: _TopKByScoreRange,
        candidate_filter: CandidateFilter,
    ) -> None:
        end = self.starts[cell + 1]
        chunk_size = max(MAX_SCORES // len(query_ids), 1)
        for start in range(self.starts[cell], end, chunk_size):
            scores = (
                queries
                @ self.vectors[start : min(start + chunk_size, end)]
                .astype(queries.dtype)
                .T
            )
            self.scored += scores.size
            thresholds = top_k.needed[query_ids, None].astype(scores.dtype)
            candidates = np.flatnonzero(scores >= thresholds)
            if len(candidates):
                query_idx, vector_idx = np.divmod(candidates, scores.shape[1])
                query = query_ids[query_idx]
                row = self.rows[start + vector_idx]
                eligible = candidate_filter(query, row)
                top_k.offer(
                    query[eligible],
                    row[eligible],
                    scores.ravel()[candidates[eligible]].astype(np.int64),
                )


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors, axis=1).max(initial=1))


def _select_exact_dtype(max_value: float) -> type:
    """Return the fastest dtype that represents every integer up to ``max_value`` exactly."""
    return (
        np.float32
        if max_value < 2**23
        else np.float64 if max_value < 2**52 else np.int64
    )
