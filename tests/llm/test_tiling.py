"""Test that similarity join tiling bounds cell size and count and covers all candidate pairs."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

from spokehouse.llm.tiling import Tiling
from spokehouse.sources.scratch import ScratchWorkspace

TILING = Tiling(percent=80, tokens=4000, sets=20)


def collect_tiles_and_pairs(
    spark, members: list[tuple[int, int, int]], tiling: Tiling = TILING
) -> tuple[list, list]:
    """Collect the single tiles and tile pairs for one block of ``(size, reach, component)`` sets."""
    rows = [(0, node, *member) for node, member in enumerate(members)]
    schema = "block long, node long, size long, reach long, component long"
    members_df = spark.createDataFrame(rows, schema)
    with ScratchWorkspace(spark, "tiling") as workspace:
        members_df = workspace.keep(members_df)
        block_df = tiling.with_tile_counts(members_df.drop("component"), workspace)
        pairs_df = tiling.tile_pairs(
            block_df, members_df.select("node", "component"), workspace
        )
        return tiling.single_tiles(block_df).collect(), pairs_df.collect()


def test_every_cross_component_candidate_pair_shares_a_cell(spark):
    rng = Random(1)
    sizes = [rng.randrange(50, 150) for _ in range(400)]
    members = [
        (n, rng.randint(-(-4 * n // 5), n), rng.choice([0, 0, n])) for n in sizes
    ]
    left_cells = defaultdict(set)
    right_cells = defaultdict(set)
    for row in collect_tiles_and_pairs(spark, members)[1]:
        (left_cells if row.left else right_cells)[row.node].add(row.cell)

    def is_candidate_pair(left: tuple, right: tuple) -> bool:
        max_overlap = min(left[1], right[1])
        return left[2] != right[2] and 100 * max_overlap >= 80 * (
            left[0] + right[0] - max_overlap
        )

    candidate_pairs = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if is_candidate_pair(members[a], members[b])
    ]
    assert len(candidate_pairs) > 1000
    assert all(
        left_cells[a] & right_cells[b] or left_cells[b] & right_cells[a]
        for a, b in candidate_pairs
    )


def test_prunes_tile_pairs_that_cannot_match_for_templated_texts(spark):
    # All sets share 400 tokens. Sets with 99 unique tokens can only match sets with 0 or 1.
    similar_members = [(400 + i % 50, 400, 0) for i in range(500)]
    dissimilar_members = [(499, 400, i + 1) for i in range(500)]
    unpruned_row_count = 500 * (500 * 425 + 500 * 499) // TILING.tokens
    assert (
        0
        < len(collect_tiles_and_pairs(spark, similar_members + dissimilar_members)[1])
        < unpruned_row_count / 15
    )


def test_cell_size_is_bounded_for_large_component_of_short_texts(spark):
    members = [(10, 10, 0)] * 3000 + [(10, 10, 1), (10, 9, 2)]
    for rows in collect_tiles_and_pairs(
        spark, members, Tiling(percent=80, tokens=1 << 19, sets=64)
    ):
        assert max(Counter(row.cell for row in rows).values()) < 2 * 64
        assert len(rows) < 3 * len(members)
