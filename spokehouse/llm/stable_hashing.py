"""Euclidean locality-sensitive hashing (Datar, Immorlica, Indyk and Mirrokni, 2004).

Each hash is ``floor((a . v + b) / width)`` for a Gaussian, and therefore 2-stable, projection
``a``, so the collision probability of two vectors depends only on their distance. A key combines
several hashes to separate distant vectors, and a family has enough keys that nearby vectors are
likely to collide on at least one.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from spokehouse.llm.arrays import splitmix64

# Bucket width as a multiple of the search radius, as recommended by the method's authors.
WIDTH_IN_RADII = 4.0


def cosine_to_distance(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return math.sqrt(max(2 - 2 * cosine, 1e-12))


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart collide on a single hash."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - correction


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``size`` independent keys with ``depth`` hashes each."""

    size: int
    depth: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls, cosine: float, reduction_factor: float, max_miss_rate: float, seed: int
    ) -> HashFamily:
        """Return the smallest family that meets the given collision bounds for unit vectors.

        At most one in ``reduction_factor`` orthogonal pairs collides on a given key, and a pair
        with similarity ``cosine`` shares no key with probability at most ``max_miss_rate``.
        """
        width = WIDTH_IN_RADII * cosine_to_distance(cosine)
        p_near, p_far = (
            collision_probability(cosine_to_distance(value), width)
            for value in (cosine, 0.0)
        )
        depth = max(math.ceil(math.log(reduction_factor) / -math.log(p_far)), 1)
        return cls(
            math.ceil(math.log(max_miss_rate) / math.log1p(-(p_near**depth))),
            depth,
            width,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the 64-bit keys of each row. Padding with trailing zeros does not change them."""
        rng = np.random.default_rng(self.seed)
        n_hashes = self.size * self.depth
        shifts = rng.random(n_hashes)
        multipliers = rng.integers(2**63, size=(self.size, self.depth)) | 1
        salts = rng.integers(2**63, size=self.size)
        projections = (
            rng.standard_normal((unit_vectors.shape[1], n_hashes)) / self.width
        )
        buckets = np.floor(unit_vectors @ projections + shifts).astype(np.int64)
        combined = (
            np.einsum(
                "nkd,kd->nk", buckets.reshape(-1, self.size, self.depth), multipliers
            )
            + salts
        )
        return splitmix64(combined.view(np.uint64)).view(np.int64)
