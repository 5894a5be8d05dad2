"""Test winnowing-based decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm import decontamination
from spokehouse.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    winnow,
)
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
)


def words(text: str | None) -> tuple:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, tokens in ((item_id, words(text)) for item_id, text in items):
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[tokens[start : start + size]] - {
                        None
                    }
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_positions),
                sorted(matched_item_ids),
                0 < len(matched_positions) >= len(tokens) / 20,
            )
        )
    return results


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_all_benchmark_ngram_matches(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", 0)
    rng = Random(0)
    item_tokens = [
        generate_words(rng, size) for size in (1, 2, 3, 7, 12, 13, 14, 40, 60)
    ] + [["la"] * 15]
    items = [(item_id, " ".join(tokens)) for item_id, tokens in enumerate(item_tokens)]
    items += [
        items[7],
        (20, items[7][1]),
        (None, " ".join(generate_words(rng, 20))),
        (21, None),
        (22, "?!"),
    ]
    rows = [(500, items[11 + 1][1]), (501, "la " * 40), (502, "la " * 12)]
    for doc_id in range(150):
        tokens = rng.choice(item_tokens)
        excerpt = tokens[rng.randrange(2) * rng.randrange(len(tokens)) :][
            : rng.choice([12, 13, 99])
        ]
        excerpt = (
            rng.choice([" ", ", ", "_\n"]).join(excerpt).replace("w", rng.choice("wW"))
        )
        prefix, suffix = (
            " ".join(generate_words(rng, rng.choice([0, 3, 150]))) for _ in range(2)
        )
        rows.append(
            (doc_id, f"{prefix} {excerpt.replace('é', rng.choice('ééÉ'))} {suffix}")
        )
    rows += make_edge_case_rows(rng)
    expected = brute_force(rows, items)
    assert {(row[2] > 0, row[5]) for row in expected} == {
        (False, False),
        (True, False),
        (True, True),
    }

    docs_df = make_docs_df(spark, rows)
    assert to_sorted_tuples(
        (
            *row[:3],
            [position for span in row.spans for position in range(*span)],
            *row[4:],
        )
        for row in compute_benchmark_overlap(docs_df, benchmark(spark, items)).collect()
    ) == to_sorted_tuples(expected)
    if broadcast:
        clean_df = drop_contaminated(docs_df, benchmark(spark, items))
        assert clean_df.columns == docs_df.columns
        assert to_sorted_tuples(clean_df.select("doc_id")) == to_sorted_tuples(
            row[:1] for row in expected if not row[5]
        )


def test_winnowing_fingerprints_are_sparse_and_cover_every_window(spark):
    hashes = decontamination.hash_words(F.lit(generate_words(Random(1), 400)))
    fingerprints = spark.range(1).select(winnow(hashes, 13)).first()[0]
    positions = [fingerprint.position for fingerprint in fingerprints]
    assert len(positions) < 400 / 3
    assert all(
        any(start <= position <= start + 6 for position in positions)
        for start in range(400 - 12)
    )


def test_handles_empty_tables(spark):
    assert to_sorted_tuples(
        compute_benchmark_overlap(
            make_docs_df(spark, [(1, "a b")]), benchmark(spark, [])
        )
    ) == [(1, 2, 0, [], [], False)]
    assert (
        compute_benchmark_overlap(
            make_docs_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
