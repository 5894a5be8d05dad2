"""Test the Jaccard similarity join and its signature trees against all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from spokehouse.llm.arrays import lengths_to_offsets
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.signature_tree import find_spanning_links
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
    make_docs_with_duplicates,
)


def get_shingles(text: str | None) -> set:
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} if words else set()


def find_similar_pairs(sets: list[set]) -> list[tuple[int, int]]:
    pairs = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def find_connected_components(n_nodes: int, links: list[tuple[int, int]]) -> list[int]:
    components = list(range(n_nodes))
    for src, dst in links:
        low, high = sorted((components[src], components[dst]))
        components = [low if label == high else label for label in components]
    return components


def make_corpus() -> list[tuple]:
    rng = Random(11)
    template = generate_words(rng, 90)
    chain = generate_words(rng, 400, 10**6)
    texts = [
        template + generate_words(rng, rng.randrange(22), 10**6) for _ in range(60)
    ]
    for _ in range(60):
        texts.append(list(template))
        for i in rng.sample(range(90), rng.randrange(4)):
            texts[-1][i] = rng.choice(["x", "y"])
    texts += [chain[start : start + 104] for start in range(0, 290, 10)]
    # The 12/14-word pair shares 8 of 10 shingles (exactly the threshold); the 11/13 pair, 7 of 9.
    at_threshold = generate_words(rng, 14)
    below_threshold = generate_words(rng, 13)
    texts += [
        at_threshold,
        at_threshold[:12],
        below_threshold,
        below_threshold[:11],
        ["Two", "WORDS"],
        ["two\twords"],
        ["É"],
        ["é"],
    ]
    rows = [(1000 + i, " ".join(words)) for i, words in enumerate(texts)]
    return rows + make_docs_with_duplicates(rng, 80, 150) + make_edge_case_rows(rng)


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_shingles": 700}, {"tile_sets": 1}], ids=str
)
def test_components_match_brute_force(spark, tiles):
    rows = make_corpus()
    sets = [get_shingles(text) for _, text in rows]
    components = find_connected_components(len(rows), find_similar_pairs(sets))
    ids_by_component = {
        c: [
            doc_id
            for (doc_id, _), label in zip(rows, components)
            if label == c and doc_id is not None
        ]
        for c in components
    }
    expected = [
        (doc_id, len(s), min(ids_by_component[c], default=None))
        for (doc_id, _), s, c in zip(rows, sets, components)
    ]
    result_df = JaccardJoin(**tiles).components(make_docs_df(spark, rows))
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    words = generate_words(Random(2), 200)
    text = " ".join(words)
    edited = " ".join(words[:-1])
    rows = [
        (5, text),
        (3, edited),
        (3, edited),
        (None, text),
        (7, None),
        (8, None),
        (9, "other"),
    ]
    docs_df = make_docs_df(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().components(make_docs_df(spark, [])).collect() == []


def test_spanning_links_preserve_components_with_fewer_edges():
    rng = Random(4)
    base_sets = [rng.sample(range(10**12), rng.randrange(1, 60)) for _ in range(12)]
    sets = [
        {t for t in rng.choice(base_sets) if rng.random() < 0.85} or {1}
        for _ in range(200)
    ]
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    set_ids = np.arange(len(sets))
    offsets = lengths_to_offsets([len(token_set) for token_set in sets])
    links = find_spanning_links(tokens, offsets, (set_ids, set_ids), set_ids, 80)
    pairs = find_similar_pairs(sets)
    assert {tuple(sorted(link)) for link in links} <= set(pairs)
    assert find_connected_components(len(sets), links) == find_connected_components(
        len(sets), pairs
    )
    assert len(links) < len(sets) < len(pairs)


def test_deduplicate_is_independent_of_input_order(spark):
    rows = [(1, "the same text", source) for source in "abc"]
    input_dfs = (
        spark.createDataFrame(
            ordered_rows, "doc_id long, text string, source string"
        ).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        JaccardJoin().deduplicate(df).collect() for df in input_dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 1
