"""Test count-bucketed source divergence against per-term brute force. All texts are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.source_divergence import compute_source_divergence
from tests.llm.corpus import to_sorted_tuples


def brute_force(rows: list[tuple], top_terms: int) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        term_counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    report = []
    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]

        def compute_smoothed_distribution(counts: Counter) -> dict:
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        overall_distribution = compute_smoothed_distribution(
            sum(counts_by_source.values(), Counter())
        )
        for source, source_counts in counts_by_source.items():
            p = compute_smoothed_distribution(source_counts)
            other_distributions = {
                name.encode(): compute_smoothed_distribution(counts_by_source[name])
                for name in counts_by_source
                if name != source
            }
            scores_by_part = {
                "pair": {
                    name: sum(
                        (p[term] - q[term]) ** 2 // q[term] for term in vocabulary
                    )
                    for name, q in other_distributions.items()
                },
                "term": {
                    term: (p[term] - q) ** 2 // q
                    for term, q in overall_distribution.items()
                    if source_counts[term] and p[term] > q
                },
            }
            for part, scores in scores_by_part.items():
                ranked = sorted(scores, key=lambda item: (-scores[item], item))
                report += [
                    (lang, source, part, item.decode(), scores[item], rank)
                    for rank, item in enumerate(
                        ranked[: top_terms if part == "term" else None], 1
                    )
                ]
    return report


def make_docs_df(spark, rows: list[tuple]):
    docs_df = spark.createDataFrame(
        rows, "lang string, source string, text string"
    ).repartition(3)
    return docs_df.select(
        "*", *(F.lit(1).alias(name) for name in ("term", "count", "other", "rank"))
    )


@pytest.mark.parametrize("top", [200, 7])
def test_ranks_match_brute_force_with_ties_and_edge_case_rows(spark, top):
    rng = Random(0)
    # The last two letters sort in opposite orders in UTF-8 and UTF-16.
    letters = "abAéÉｚ\U0001d49c"
    words = ["".join(rng.choices(letters, k=rng.randrange(1, 6))) for _ in range(1500)]

    def generate_text(n_words: int) -> str:
        return "".join(
            word + rng.choice(" 1_\n") for word in rng.choices(words, k=n_words)
        )

    rows = [
        (
            rng.choice(["en", "en", None, ""]),
            rng.choice([*"aaabé", None]),
            generate_text(40),
        )
        for _ in range(400)
    ]
    rows += [
        ("en", "silent", None),
        ("en", "silent", ""),
        ("en", "long", generate_text(100_000)),
    ]
    rows += [
        ("en", "quiet", "123"),
        ("rare", "a", "once"),
        ("rare", "b", "twice twice"),
    ]
    rows += [("alone", "a", "the same row")] * 3
    expected = brute_force(rows, top)
    assert max(row[5] for row in expected if row[2] == "term") == top
    assert to_sorted_tuples(
        compute_source_divergence(make_docs_df(spark, rows), top_terms=top)
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(make_docs_df(spark, [])).collect() == []
