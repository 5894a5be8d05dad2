"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

from __future__ import annotations

from base64 import b64encode
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from spokehouse.llm import lattice
from spokehouse.llm.documents import get_tokenizer_path
from spokehouse.llm.queries import PIECE_MODEL_FILE
from spokehouse.llm.segmentation import (
    decode_piece_ids,
    sample_segmentations,
    segment_batch,
)
from spokehouse.llm.vocabulary import load_vocabulary
from tests.llm.corpus import to_sorted_tuples, make_docs_df, make_edge_case_rows


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(get_tokenizer_path(PIECE_MODEL_FILE), alpha=0.2)


def enumerate_segmentations(text: str, vocabulary) -> dict[tuple, float]:
    """Return the probability of each segmentation of ``text`` into vocabulary pieces."""
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces.to_pylist())
    }

    def enumerate_paths(suffix: bytes) -> list[tuple]:
        piece_ends = [
            end for end in range(1, len(suffix) + 1) if suffix[:end] in piece_to_id
        ]
        return (
            [
                (piece_to_id[suffix[:end]], *path)
                for end in piece_ends
                for path in enumerate_paths(suffix[end:])
            ]
            if suffix
            else [()]
        )

    weights = {
        path: np.exp(vocabulary.log_weights[list(path)].sum())
        for path in enumerate_paths(f" {text}".encode())
    }
    total = sum(weights.values())
    return {path: weight / total for path, weight in weights.items()}


def samples(text: str, vocabulary, k: int, n_trials: int) -> list[list[dict]]:
    seeds = np.random.default_rng(0).integers(0, 2**63, n_trials).view(np.uint64)
    return segment_batch(pa.array([text] * n_trials), seeds, vocabulary, k)[
        "segmentations"
    ].to_pylist()


def test_returns_each_segmentation_once_when_k_exceeds_total(vocabulary):
    expected = enumerate_segmentations("the  cat", vocabulary)
    (actual,) = samples("the  cat", vocabulary, len(expected) + 5, 1)
    assert len(actual) == len(expected) == 96
    assert {tuple(s["ids"]): np.exp(s["log_prob"]) for s in actual} == pytest.approx(
        expected
    )
    assert {sample["log_inclusion"] for sample in actual} == {0.0}


def test_samples_without_replacement_with_unbiased_weights(vocabulary):
    probabilities = enumerate_segmentations("to her", vocabulary)
    n_trials = 5000
    trials = samples("to her", vocabulary, 3, n_trials)
    assert all(len({tuple(sample["ids"]) for sample in row}) == 3 for row in trials)
    first_counts, second_counts = (
        Counter(tuple(row[rank]["ids"]) for row in trials) for rank in (0, 1)
    )
    for path, p in probabilities.items():
        p_second = sum(
            q * p / (1 - q)
            for other_path, q in probabilities.items()
            if other_path != path
        )
        assert first_counts[path] / n_trials == pytest.approx(p, abs=0.025)
        assert second_counts[path] / n_trials == pytest.approx(p_second, abs=0.025)
    weighted_length_sum = sum(
        np.exp(s["log_prob"] - s["log_inclusion"]) * len(s["ids"])
        for row in trials
        for s in row
    )
    assert weighted_length_sum / n_trials == pytest.approx(
        sum(p * len(path) for path, p in probabilities.items()), rel=0.04
    )


def test_splitting_long_words_preserves_segmentation_probabilities(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(lattice, "LONG_WORD", 2)
    expected = enumerate_segmentations("the7cat", vocabulary)
    (actual,) = samples("the7cat", vocabulary, len(expected) + 5, 1)
    assert {tuple(s["ids"]): np.exp(s["log_prob"]) for s in actual} == pytest.approx(
        expected
    )


def test_lattice_depth_is_bounded_for_long_text_without_spaces(vocabulary):
    for text in (
        b64encode(Random(0).randbytes(30_000)).decode(),
        "これは日本語の文章です。" * 1000,
    ):
        assert (
            np.diff(lattice.Lattice(pa.array([text]), vocabulary).word_starts).max()
            < 64
        )


def test_segmentations_round_trip_and_are_independent_of_partitioning(
    spark, vocabulary
):
    rows = make_edge_case_rows(Random(0)) + [
        (1, "  two\r\nlines 𝄞 梦 \x00 "),
        (2, "a" * 5000),
        (3, "<s> <0x41>"),
    ]
    docs_df = make_docs_df(spark, rows)
    result_df = sample_segmentations(docs_df, vocabulary, k=3)
    result_rows = result_df.collect()
    assert to_sorted_tuples(result_rows) == to_sorted_tuples(
        sample_segmentations(docs_df.coalesce(1), vocabulary, k=3)
    )
    assert len(result_rows) == len(rows) and all(row.round_trip for row in result_rows)
    counts = {row.doc_id: len(row.segmentations) for row in result_rows}
    assert (counts[9001], counts[9002], counts[9004]) == (0, 1, 3)
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL_FILE)
    )
    for row in result_rows:
        assert all(
            (row.doc_id, model.decode(sample.ids)) in rows
            for sample in row.segmentations
        )
    decoded_df = result_df.select(
        "doc_id", decode_piece_ids(F.get("segmentations", 0)["ids"], vocabulary)
    )
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(rows)


def test_samples_vary_with_row_key_and_seed(spark, vocabulary):
    docs_df = make_docs_df(
        spark, [(doc_id, "segmentation of several words " * 9) for doc_id in (1, 2)]
    )
    rows = [
        row
        for seed in (0, 1)
        for row in sample_segmentations(docs_df, vocabulary, 1, seed).collect()
    ]
    assert len({tuple(row.segmentations[0].ids) for row in rows}) == 4


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert sample_segmentations(make_docs_df(spark, []), vocabulary).collect() == []
    assert to_sorted_tuples(
        sample_segmentations(make_docs_df(spark, [(1, None)]), vocabulary)
    ) == [(1, [], True)]
