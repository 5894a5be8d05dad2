"""Sample lattice paths without replacement using A* search with Gumbel noise.

Adding Gumbel noise to each path's log-probability and taking the top k gives a sample without
replacement (the Gumbel-top-k trick). The noise is generated top-down (Maddison et al., 2014; Kool
et al., 2019): a set of paths is scored by the maximum over its members, and one of its subsets
inherits that score. The score is an exact heuristic, so the best path in the best set can be drawn
directly by ordinary sampling. The rest of the set is pushed back onto the priority queue and split
lazily, only when it is popped.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from itertools import count
from math import exp, expm1, inf, log, log1p
from random import Random
from typing import NamedTuple

import numpy as np

from spokehouse.llm.lattice import WORD_END, Lattice


class PathSample(NamedTuple):
    """A sampled path, its log-probability, and its log inclusion probability given the other paths."""

    edges: np.ndarray
    log_prob: float
    log_inclusion: float


class _PrefixSet(NamedTuple):
    """All paths that start with ``edges``."""

    edges: np.ndarray
    log_mass: float


class _DeviationSet(NamedTuple):
    """All paths that follow ``path`` up to ``step`` and deviate from it at or after that step.

    ``tails[i]`` is the log-probability of following ``path`` from step ``i`` to the end.
    """

    path: np.ndarray
    tails: np.ndarray
    step: int
    log_reach: float

    @property
    def log_mass(self) -> float:
        return self.log_reach + _log_one_minus_exp(min(self.tails[self.step], -1e-300))


def sample_top_k_paths(
    lattice: Lattice,
    sample_suffix: Callable[[int, int], np.ndarray],
    k: int,
    rng: Random,
) -> list[PathSample]:
    """Return ``k`` distinct paths through one text in sampling order, or all if there are fewer.

    ``sample_suffix(n, num_words)`` returns the ``n``-th independent sample of the path that follows
    the first ``num_words`` words of the text.
    """
    tiebreaker, samples = count(), []
    queue = [
        (-_sample_gumbel(rng), next(tiebreaker), _PrefixSet(np.zeros(0, np.int32), 0.0))
    ]
    while queue and len(samples) < k:
        neg_score, _, path_set = heapq.heappop(queue)
        if isinstance(path_set, _PrefixSet):
            path = _complete_path(
                lattice,
                path_set.edges,
                lambda num_words: sample_suffix(len(samples), num_words),
                rng,
            )
            suffix_log_probs = np.cumsum(lattice.log_chance[path][::-1])[::-1]
            samples.append((path, float(suffix_log_probs[0]) if len(path) else 0.0))
            subsets = _advance_to_next_branch(
                lattice,
                _DeviationSet(
                    path, suffix_log_probs, len(path_set.edges), path_set.log_mass
                ),
            )
            scores = [
                _truncate_gumbel(-neg_score, subset.log_mass + _sample_gumbel(rng))
                for subset in subsets
            ]
        else:
            subsets = _split_path_set(lattice, path_set)
            scores = _condition_on_maximum(
                -neg_score,
                [subset.log_mass + _sample_gumbel(rng) for subset in subsets],
            )
        for score, subset in zip(scores, subsets):
            heapq.heappush(queue, (-score, next(tiebreaker), subset))
    threshold = -queue[0][0] if queue else -inf
    return [
        PathSample(path, log_prob, _log_inclusion_probability(log_prob - threshold))
        for path, log_prob in samples
    ]


def _complete_path(
    lattice: Lattice, prefix: np.ndarray, sample_suffix: Callable, rng: Random
) -> np.ndarray:
    if not len(prefix):
        return sample_suffix(0)
    word_edges, node = [], lattice.target[prefix[-1:]]
    num_words = np.count_nonzero(lattice.target[prefix[:-1]] == WORD_END) + 1
    while node[0] != WORD_END:
        word_edges.append(lattice.choose(node, np.array([rng.random()])))
        node = lattice.target[word_edges[-1]]
    return np.concatenate([prefix, *word_edges, sample_suffix(num_words)])


def _get_sibling_edges(lattice: Lattice, edge: int) -> range:
    node = lattice.source[edge]
    return range(lattice.first_edge[node], lattice.first_edge[node + 1])


def _advance_to_next_branch(
    lattice: Lattice, path_set: _DeviationSet
) -> list[_DeviationSet]:
    """Advance the set to its next branching step, or return an empty list if there is none."""
    for step in range(path_set.step, len(path_set.path)):
        if len(_get_sibling_edges(lattice, path_set.path[step])) > 1:
            return [
                _DeviationSet(path_set.path, path_set.tails, step, path_set.log_reach)
            ]
    return []


def _split_path_set(
    lattice: Lattice, path_set: _DeviationSet
) -> list[_PrefixSet | _DeviationSet]:
    path, suffix_log_probs, step, prefix_log_prob = path_set
    chosen_edge = path[step]
    sibling_sets = [
        _PrefixSet(
            np.append(path[:step], edge), prefix_log_prob + lattice.log_chance[edge]
        )
        for edge in _get_sibling_edges(lattice, chosen_edge)
        if edge != chosen_edge
    ]
    remaining_set = _DeviationSet(
        path,
        suffix_log_probs,
        step + 1,
        prefix_log_prob + lattice.log_chance[chosen_edge],
    )
    return [*sibling_sets, *_advance_to_next_branch(lattice, remaining_set)]


def _sample_gumbel(rng: Random) -> float:
    return -log(-log(rng.random() or 2.0**-54))


def _truncate_gumbel(upper_bound: float, score: float) -> float:
    """Convert a Gumbel ``score`` to one with the same location, truncated at ``upper_bound``."""
    return min(upper_bound, score) - log1p(exp(-abs(upper_bound - score)))


def _condition_on_maximum(maximum: float, scores: list[float]) -> list[float]:
    """Condition independent Gumbel ``scores`` on their ``maximum``."""
    observed_max = max(scores)
    return [
        (
            maximum
            if score == observed_max
            else _truncate_gumbel(
                maximum, score - _log_one_minus_exp(score - observed_max)
            )
        )
        for score in scores
    ]


def _log_one_minus_exp(value: float) -> float:
    return log(-expm1(value))


def _log_inclusion_probability(margin: float) -> float:
    """Return the log-probability that Gumbel noise exceeds ``-margin``."""
    return margin if margin < -40 else _log_one_minus_exp(-exp(min(margin, 40)))
