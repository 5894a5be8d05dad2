"""Jaccard similarity join of two collections of sets, using a pair of signature trees.

Each leaf stores one set as a token bitmap. Each inner node stores the bitwise OR of its children
and the range of their set sizes. Both trees are traversed together, and a node pair is pruned as
soon as no two sets below it can overlap enough, or all of its sets are already connected.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np

from spokehouse.llm.arrays import offsets_to_row_indices

BITS_PER_TOKEN = 16
# Node pairs are compared in chunks of this many bitmap words.
CHUNK_WORDS = 1 << 17
MIXED_CLASS = -1


class TreeLevel(NamedTuple):
    """The nodes at one height. ``hidden`` is the most tokens any set lost to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray


class SignatureTree:
    """A binary tree with ``height`` levels above the ``leaves`` indexed by ``members``."""

    def __init__(self, leaves: TreeLevel, members: np.ndarray, height: int):
        self.members = members[np.argsort(leaves.smallest[members], kind="stable")]
        self.levels = [TreeLevel(*(column[self.members] for column in leaves))]
        for _ in range(height):
            merge_ops = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
            self.levels.append(
                TreeLevel(*map(_merge_pairs, merge_ops, self.levels[-1]))
            )

    def classes(self, labels: np.ndarray, height: int) -> np.ndarray:
        """Return the class shared by all sets under each node at ``height``, or ``MIXED_CLASS``."""
        leaf_labels = labels[self.members]
        starts = np.arange(0, len(self.members), 1 << height)
        min_labels = np.minimum.reduceat(leaf_labels, starts)
        return np.where(
            min_labels == np.maximum.reduceat(leaf_labels, starts),
            min_labels,
            MIXED_CLASS,
        )


class UnionFind:
    """Equivalence classes of sets. Unions relabel the smaller class, keeping ``labels`` current."""

    def __init__(self, classes: np.ndarray):
        self.labels = np.unique(classes, return_inverse=True)[1]
        self._members = defaultdict(list)
        for member, label in enumerate(self.labels.tolist()):
            self._members[label].append(member)

    def unite(self, left_id: int, right_id: int) -> None:
        """Merge the classes of ``left_id`` and ``right_id``, which must be different classes."""
        pair_labels = self.labels[[left_id, right_id]].tolist()
        smaller, larger = sorted(
            pair_labels, key=lambda label: len(self._members[label])
        )
        moved_members = self._members.pop(smaller)
        self.labels[moved_members] = larger
        self._members[larger] += moved_members


def find_spanning_links(
    tokens: np.ndarray,
    offsets: np.ndarray,
    sides: tuple[np.ndarray, np.ndarray],
    classes: np.ndarray,
    threshold_pct: int,
) -> list[tuple[int, int]]:
    """Return a spanning forest of the similarity graph between the two join ``sides``.

    Each set is a sorted, non-empty slice of ``tokens``. Sets with equal ``classes`` are treated as
    already connected. Every returned pair is verified exactly and has a Jaccard similarity of at
    least ``threshold_pct`` percent.
    """
    if not all(map(len, sides)):
        return []
    leaves = _build_leaf_level(tokens, offsets)
    height = (max(map(len, sides)) - 1).bit_length()
    left, right = (SignatureTree(leaves, members, height) for members in sides)
    union_find = UnionFind(classes)
    classes = union_find.labels
    chunk_size = max(CHUNK_WORDS // leaves.bitmaps.shape[1], 1)
    links = []
    stack = [(height, np.zeros((2, 1), np.int64))]
    while stack:
        height, pairs = stack.pop()
        left_classes = left.classes(classes, height)[pairs[0]]
        right_classes = right.classes(classes, height)[pairs[1]]
        pairs = pairs[
            :, (left_classes != right_classes) | (left_classes == MIXED_CLASS)
        ]
        is_candidate = _may_be_similar(
            left.levels[height], right.levels[height], *pairs, threshold_pct
        )
        pairs = pairs[:, is_candidate]
        if height:
            child_pairs = (
                2 * pairs[:, :, None] + [[[0, 0, 1, 1]], [[0, 1, 0, 1]]]
            ).reshape(2, -1)
            node_counts = [
                [len(tree.levels[height - 1].hidden)] for tree in (left, right)
            ]
            child_pairs = child_pairs[:, (child_pairs < node_counts).all(axis=0)]
            stack += [
                (height - 1, child_pairs[:, i : i + chunk_size])
                for i in range(0, child_pairs.shape[1], chunk_size)
            ]
            continue
        for left_id, right_id in zip(
            left.members[pairs[0]].tolist(), right.members[pairs[1]].tolist()
        ):
            if classes[left_id] != classes[right_id] and _is_similar(
                tokens, offsets, left_id, right_id, threshold_pct
            ):
                union_find.unite(left_id, right_id)
                links.append((left_id, right_id))
    return links


def _build_leaf_level(tokens: np.ndarray, offsets: np.ndarray) -> TreeLevel:
    sizes = np.diff(offsets)
    n_words = -(-BITS_PER_TOKEN * len(tokens) // (64 * len(sizes)))
    bit_indices = (tokens % np.uint64(64 * n_words)).astype(np.int64)
    bitmaps = np.zeros((len(sizes), n_words), np.uint64)
    masks = np.uint64(1) << (bit_indices & 63).view(np.uint64)
    np.bitwise_or.at(
        bitmaps, (offsets_to_row_indices(offsets), bit_indices >> 6), masks
    )
    return TreeLevel(bitmaps, sizes, sizes, sizes - _popcount(bitmaps))


def _merge_pairs(merge: np.ufunc, values: np.ndarray) -> np.ndarray:
    merged = values[::2].copy()
    paired = merged[: len(values) // 2]
    merge(paired, values[1::2], out=paired)
    return merged


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)


def _may_be_similar(
    left: TreeLevel, right: TreeLevel, left_nodes, right_nodes, threshold_pct: int
) -> np.ndarray:
    """Flag node pairs whose upper bound on Jaccard similarity reaches the threshold.

    Two sets share at most one token per common bit, plus the tokens lost to bit collisions.
    """
    overlap = _popcount(left.bitmaps[left_nodes] & right.bitmaps[right_nodes])
    overlap += np.minimum(left.hidden[left_nodes], right.hidden[right_nodes])
    overlap = np.minimum(
        overlap, np.minimum(left.largest[left_nodes], right.largest[right_nodes])
    )
    min_sizes = left.smallest[left_nodes], right.smallest[right_nodes]
    return 100 * overlap >= threshold_pct * np.maximum(
        np.maximum(*min_sizes), sum(min_sizes) - overlap
    )


def _is_similar(
    tokens: np.ndarray,
    offsets: np.ndarray,
    left_id: int,
    right_id: int,
    threshold_pct: int,
) -> bool:
    left, right = (
        tokens[offsets[member] : offsets[member + 1]] for member in (left_id, right_id)
    )
    overlap = np.count_nonzero(
        right.take(np.searchsorted(right, left), mode="clip") == left
    )
    return 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
