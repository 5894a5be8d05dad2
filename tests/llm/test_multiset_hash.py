"""Test that multiset fingerprints are order-independent, duplicate-sensitive and additive."""

from __future__ import annotations

import struct
from hashlib import shake_128
from random import Random

import pytest
from pyspark.sql import functions as F

from spokehouse.llm.multiset_hash import (
    compare_revision,
    compute_fingerprint,
    fingerprint_documents,
    estimate_similarity,
    update_fingerprint,
)
from tests.llm.corpus import make_docs_df, make_edge_case_rows


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = ["a\nb\nb", "\nb\n\na\nb\n", "a\nb", "a\na\nb", "a b b", "x\n" * 10_000]
    rows = [*enumerate(texts), *make_edge_case_rows(Random(0))]
    result = fingerprint_documents(make_docs_df(spark, rows)).collect()
    fingerprints = {doc_id: bytes(value) for doc_id, value in result}
    assert len(result) == len(rows) and fingerprints[9001] == fingerprints[
        9002
    ] == bytes(1024)
    assert (
        fingerprints[0] == fingerprints[1]
        and len({fingerprints[doc_id] for doc_id in range(6)}) == 5
    )
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []


def test_fingerprint_equals_sum_of_paragraph_hashes(spark):
    text, expected_lanes = "één\n\ntwo words\n" * 300 + "last", [0] * 512
    for paragraph in filter(None, text.split("\n")):
        digest = shake_128(paragraph.encode()).digest(544)
        signs = (2 * int(bit) - 1 for byte in digest[512:] for bit in f"{byte:08b}")
        vector = [*struct.unpack("<256H", digest[:512]), *signs]
        expected_lanes = [
            (total + lane) % 2**16 for total, lane in zip(expected_lanes, vector)
        ]
    ((_, actual),) = fingerprint_documents(make_docs_df(spark, [(1, text)])).collect()
    assert list(struct.unpack("<512H", actual)) == expected_lanes


def test_fingerprint_supports_incremental_inserts_and_deletes(spark):
    def fingerprint_literal(text: str | None):
        return compute_fingerprint(F.lit(text).cast("string"))

    null_col = F.lit(None).cast("string")
    checks_df = spark.range(1).select(
        update_fingerprint(
            fingerprint_literal("a\nb\nb\nc"), F.lit("d\na"), F.lit("b\nc")
        )
        == fingerprint_literal("a\na\nb\nd"),
        update_fingerprint(
            update_fingerprint(null_col, null_col, F.lit("z")), F.lit("z"), null_col
        )
        == fingerprint_literal(None),
        estimate_similarity(fingerprint_literal("a\nb"), fingerprint_literal("b\na"))
        == 1,
        estimate_similarity(fingerprint_literal("a"), null_col) == 0,
    )
    assert all(checks_df.first())


def test_revision_similarity_approximates_fraction_of_shared_paragraphs(spark):
    def make_text_col(start: int):
        return F.lit("\n".join(f"paragraph {i}" for i in range(start, start + 100)))

    for n_shared in (0, 30, 90):
        comparison, expected_fingerprint = (
            spark.range(1)
            .select(
                compare_revision(
                    make_text_col(0), make_text_col(100 - n_shared), make_text_col(500)
                ),
                compute_fingerprint(make_text_col(100 - n_shared)),
            )
            .first()
        )
        assert comparison.revised_fingerprint == expected_fingerprint
        assert comparison.near_revised == pytest.approx(n_shared / 100, abs=0.15)
        assert 0 <= comparison.near_other < 0.15
