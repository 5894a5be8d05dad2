"""Test the multi-index and hard negative miner against brute force. All vectors are synthetic."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.hard_negatives import HardNegativeMiner
from spokehouse.llm.multi_index import (
    HIGHEST,
    LOWEST,
    MultiIndex,
    MultiSequence,
    fit_codebooks,
)
from tests.llm.corpus import to_sorted_tuples, make_embeddings_df


def brute_force(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    quantized = [
        [math.floor(256 * float(np.float32(x))) for x in row[1]] for row in rows
    ]
    triples = []
    for i, (anchor_id, _, label) in enumerate(rows):
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(quantized[i], quantized[j])),
                row[0],
                row[2] == label,
            )
            for j, row in enumerate(rows)
            if j != i
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranked
                if not same_label
                and 50 * positive_score <= -100 * score <= 95 * positive_score
            ]
            triples += [
                (anchor_id, positive_id, rank, negative_id, positive_score, score)
                for rank, (negative_id, score) in enumerate(negatives[:3], 1)
            ]
    return triples


def mine_triples(
    spark, rows: list[tuple], anchor_stride: int, **miner_kwargs
) -> list[tuple]:
    is_anchor = F.col("vec_id") % anchor_stride == 0
    return to_sorted_tuples(
        HardNegativeMiner(**miner_kwargs).mine(
            make_embeddings_df(spark, rows), is_anchor
        )
    )


@pytest.mark.parametrize("shard_rows", [131_072, 40])
def test_mining_matches_brute_force_with_ties_and_duplicates(spark, shard_rows):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (600, 7)) / 4
    vectors[:200] = vectors[0]
    labels = [*rng.integers(3, size=597).tolist(), 7, 7, 8]
    ids = [*range(-300, 297), 1000, 1001, 1010]
    rows = list(zip(ids, vectors.tolist(), labels))
    expected = brute_force(rows, 10)
    assert len(expected) > 500
    assert mine_triples(spark, rows, 10, shard_rows=shard_rows) == to_sorted_tuples(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rng = np.random.default_rng(1)
    scales = [1, 300, 10**6] * 20
    rows = [
        (i, (rng.random(4) * scale).tolist(), i % 2) for i, scale in enumerate(scales)
    ]
    rows += [
        rows[0],
        (60, [0.0] * 4, 0),
        (61, [], 1),
        (62, [0.5], 1),
        (63, [-1.0] * 5, 0),
    ]
    invalid_vectors = [None, [1.0, None], [np.nan], [np.inf, 1.0], [3e38] * 4]
    invalid_rows = [(70 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    invalid_rows += [(80, [1.0] * 4, None), (None, [1.0] * 4, 0)]
    assert mine_triples(spark, rows + invalid_rows, 1) == to_sorted_tuples(
        brute_force(rows, 1)
    )
    assert mine_triples(spark, [], 1) == mine_triples(spark, rows[:1], 1) == []


def test_multi_sequence_pops_each_cell_once_in_descending_bound_order():
    rng = np.random.default_rng(2)
    first_bounds, second_bounds = (
        rng.integers(9, size=(5, n_codewords)).astype(float) for n_codewords in (7, 4)
    )
    sequence = MultiSequence(first_bounds, second_bounds)
    queries = np.arange(5)
    cells = np.column_stack([sequence.pop(queries) for _ in range(28)])
    cell_bounds = (first_bounds[:, :, None] + second_bounds[:, None, :]).reshape(5, 28)
    assert (np.sort(cells) == np.arange(28)).all()
    assert (np.diff(np.take_along_axis(cell_bounds, cells, 1)) <= 0).all()
    assert (sequence.next_bounds(queries) == -np.inf).all()


def test_search_on_clustered_vectors_is_exact_and_terminates_early():
    rng = np.random.default_rng(3)
    centroids = rng.standard_normal((16, 32))[rng.integers(16, size=4000)]
    vectors = np.floor(
        50 * centroids + 5 * rng.standard_normal(centroids.shape)
    ).astype(np.int64)
    index = MultiIndex(vectors, fit_codebooks(vectors[:500], 16))
    queries = vectors[:100]
    score_limits = (np.full((100, 1), limit) for limit in (LOWEST, HIGHEST))
    hits = index.search(queries, *score_limits, 5, lambda query, row: query != row)

    scores = queries @ vectors.T
    np.fill_diagonal(scores, -(10**9))
    assert (hits.row.reshape(100, 5) == np.argsort(-scores, kind="stable")[:, :5]).all()
    assert index.scored < scores.size / 5
