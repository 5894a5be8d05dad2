"""Test the reports on the sample corpus and the pipeline on a synthetic corpus with known cases."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256
from random import Random

import duckdb
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from spokehouse.llm import queries
from spokehouse.llm.documents import read_table, get_tokenizer_path
from spokehouse.llm.segmentation import decode_piece_ids
from spokehouse.llm.vocabulary import load_vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    to_sorted_tuples,
    make_docs_df,
    make_edge_case_rows,
    generate_words,
)
from tests.llm.test_repeats import brute_force

JOBS_WITH_REFERENCE_SQL = (
    "benchmark_contamination",
    "embedding_groups",
    "hard_negative_triples",
    "near_duplicate_groups",
    "repeated_word_removal",
    "source_audit",
)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_report_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    docs = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    return dict(docs.select("doc_id, text").fetchall())


def test_repeated_byte_removal_matches_brute_force(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            num_removed,
            len(spans),
            sha256(bytes(retained_bytes)).hexdigest(),
        )
        for doc_id, retained_bytes, size, num_removed, spans in brute_force(
            [*texts.items()], bytes, 400, False
        )
    ]
    actual = queries.repeated_byte_removal(spark, sample_dir).collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(expected)


def test_held_out_labels_do_not_leak_into_toxicity_report(spark, tmp_path):
    # The synthetic insult appears only in texts whose labels are held out.
    rng = Random(0)
    held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in range(200)]
    rows = [
        (doc_id, " ".join(generate_words(rng, 9)) + " snark" * is_held_out)
        for doc_id, is_held_out in enumerate(held_out)
    ]
    labels = [(doc_id, int(is_held_out)) for doc_id, is_held_out in enumerate(held_out)]
    report_df = queries.compute_toxicity_scores(
        spark, write_corpus(spark, tmp_path, rows, labels, [])
    )
    assert to_sorted_tuples(report_df.drop("score")) == to_sorted_tuples(
        (doc_id, is_held_out, 0) for doc_id, is_held_out in enumerate(held_out)
    )


def test_pseudonymisation_changes_exactly_the_texts_with_nonzero_counts(
    spark, sample_dir, texts
):
    rows = queries.pseudonymise_corpus(spark, sample_dir).collect()
    flagged_ids = {row.doc_id for row in rows if any(row[2:])}
    assert flagged_ids and flagged_ids == {
        row.doc_id for row in rows if row.text != texts[row.doc_id]
    }


def test_sampled_encodings_decode_to_original_texts(spark, sample_dir, texts):
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    rows = queries.sample_encodings(spark, sample_dir).collect()
    decodings = {
        (row.doc_id, model.decode(segmentation.ids))
        for row in rows
        for segmentation in row.segmentations
    }
    assert decodings == set(texts.items())


def test_language_id_accuracy_on_held_out_docs(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "documents").select("doc_id", "lang")
    predictions_df = (
        queries.predict_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_fallback_to_public_pseudonym_key_is_logged(spark, caplog):
    session = spark.newSession()
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, "made up for the test")
    assert queries.get_pseudonym_key(session) == "made up for the test"
    assert queries.PSEUDONYM_KEY_SETTING not in caplog.text
    assert queries.get_pseudonym_key(spark) == queries.SAMPLE_PSEUDONYM_KEY
    assert queries.PSEUDONYM_KEY_SETTING in caplog.text


def write_corpus(
    spark,
    output_dir,
    rows: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    docs_df = make_docs_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_pipeline_filters_or_pseudonymises_only_targeted_docs(spark, tmp_path):
    # The insult and the card number are synthetic.
    rng, card_number = Random(0), "4111111111111111"
    texts = {
        doc_id: " ".join(generate_words(rng, 120, 10**6)) + " snark" * (doc_id % 4 == 0)
        for doc_id in range(120)
    }
    benchmark_text = " ".join(generate_words(rng, 30, 10**6))
    texts |= {
        201: texts[1],
        202: texts[2] + " more",
        203: f"{texts[3][:50]} {benchmark_text}",
        205: f"pay {card_number} now",
    }
    edge_case_rows = make_edge_case_rows(rng)
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*texts.items(), *edge_case_rows],
        labels,
        [(1, benchmark_text)],
    )

    vocabulary = load_vocabulary(get_tokenizer_path(queries.PIECE_MODEL_FILE))
    decoded_text = decode_piece_ids(F.get("segmentations", 0)["ids"], vocabulary)
    output_rows = {
        tuple(row)
        for row in corpus_pipeline.run(spark, corpus_dir)
        .select("doc_id", decoded_text)
        .collect()
    }
    (card_row,) = (row for row in output_rows if row[0] == 205)
    assert card_number not in card_row[1] and len(card_row[1]) == len(texts[205])
    assert output_rows - {card_row} == {
        *((doc_id, texts[doc_id]) for doc_id in range(120) if doc_id % 4),
        *edge_case_rows,
    }


def test_stages_before_encoding_preserve_schema_on_empty_input(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [], [], [])
    docs_df = read_table(spark, corpus_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, corpus_dir)
        assert result_df.dtypes == docs_df.dtypes and result_df.collect() == []
    assert corpus_pipeline.encode(spark, docs_df, corpus_dir).collect() == []
