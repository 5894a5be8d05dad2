"""Test LSH near-duplicate search against all-pairs comparison. All vectors are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.embedding_dedup import EmbeddingDedup
from spokehouse.llm.stable_hashing import (
    HashFamily,
    cosine_to_distance,
    collision_probability,
)
from spokehouse.llm.vectors import normalize_rows
from tests.llm.corpus import to_sorted_tuples, make_embeddings_df


def make_vectors_at_cosine(rng, unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector, return a random vector with the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = normalize_rows(vectors.astype(np.float32).astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    min_ids = ids
    while not np.array_equal(
        next_min_ids := np.where(adjacency, min_ids, ids.max()).min(1), min_ids
    ):
        min_ids = next_min_ids
    columns = (ids, adjacency.sum(axis=1) - 1, min_ids, min_ids == ids)
    return list(zip(*(column.tolist() for column in columns)))


@pytest.mark.parametrize("block_rows", [16_384, 64])
def test_components_match_brute_force_with_skew_chains_and_duplicates(
    spark, block_rows
):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.standard_normal((400, 32)))
    dense_cluster = make_vectors_at_cosine(rng, base[[0] * 300], 0.99)
    chain = [
        np.cos(step / 4) * base[1] + np.sin(step / 4) * base[2] for step in range(9)
    ]
    vectors = np.vstack(
        [
            base,
            dense_cluster,
            chain,
            dense_cluster[[5] * 30],
            7 * base[:50],
            base[40:90],
        ]
    )
    labels = [0] * (len(vectors) - 20) + [1] * 20
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels))
    dedup = EmbeddingDedup(recall=0.9999, block_rows=block_rows, copies_per_pass=12)
    assert to_sorted_tuples(
        dedup.components(make_embeddings_df(spark, rows))
    ) == to_sorted_tuples(brute_force(rows))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.standard_normal((3000, 64)))
    neighbors = [
        make_vectors_at_cosine(rng, unit_vectors[:2000], 0.9301),
        make_vectors_at_cosine(rng, unit_vectors[2000:], 0.9299),
    ]
    rows = [
        (i, vector, 0)
        for i, vector in enumerate(np.vstack([unit_vectors, *neighbors]).tolist())
    ]
    components_df = EmbeddingDedup().components(make_embeddings_df(spark, rows))
    avg_links = dict(
        components_df.groupBy(F.col("vec_id") % 3000 < 2000).avg("n_links").collect()
    )
    assert avg_links[True] > 0.98 and avg_links[False] == 0


def test_collision_rate_matches_theoretical_probability():
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((200, 48)))
    family = HashFamily(500, 1, 1.5, 0)
    for cosine in (0.0, 0.93):
        collisions = family.keys(unit_vectors) == family.keys(
            make_vectors_at_cosine(rng, unit_vectors, cosine)
        )
        assert collisions.mean() == pytest.approx(
            collision_probability(cosine_to_distance(cosine), 1.5), abs=0.01
        )


@pytest.mark.parametrize("largest_label", [0, 10**6, 10**10])
def test_hash_families_bound_bucket_size_and_meet_recall_at_any_scale(largest_label):
    dedup = EmbeddingDedup()
    outer, inner = dedup.families(largest_label)
    p_near, p_far = (
        collision_probability(cosine_to_distance(cosine), outer.width)
        for cosine in (0.93, 0.0)
    )
    assert largest_label * p_far**outer.depth <= dedup.block_rows / 2
    assert (
        np.prod(
            [1 - (1 - p_near**family.depth) ** family.size for family in (outer, inner)]
        )
        >= 0.99
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    singletons = [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
    ]
    duplicates = [(31, [1.0, 2.0], 0), (31, [1.0, 2.0], 0), (None, [1e-30, 2e-30], 0)]
    duplicates.append((32, [1e38, 2e38], 0))
    assert to_sorted_tuples(
        EmbeddingDedup().components(
            make_embeddings_df(spark, rows + singletons + duplicates)
        )
    ) == to_sorted_tuples(
        [(row[0], 0, row[0], True) for row in rows + singletons]
        + [(row[0], 3, 31, row[0] == 31) for row in duplicates]
    )
    assert EmbeddingDedup().components(make_embeddings_df(spark, [])).collect() == []
