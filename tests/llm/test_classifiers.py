"""Test the toxicity and language ID models on held-out texts. Insults and languages are synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import toxicity
from spokehouse.llm.documents import sample_labelled_docs
from spokehouse.llm.language_id import BUCKET_BITS, LanguageModel, fit_language_model
from spokehouse.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import make_docs_df, make_edge_case_rows, generate_words

SYLLABLES = {
    "ka": "ka ki ku na ne mo",
    "th": "the ing er st ou ly",
    "äö": "sch ä ö ung ei ch",
}


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def collect_scores(docs_df, model) -> dict:
    return dict(docs_df.select("doc_id", model.score(F.col("text"))).collect())


@pytest.mark.parametrize("texts_per_step", [toxicity.TEXTS_PER_STEP, 128])
def test_learns_term_interactions_that_linear_model_misses(
    spark, monkeypatch, texts_per_step
):
    monkeypatch.setattr(toxicity, "TEXTS_PER_STEP", texts_per_step)
    # Each insult is toxic only when it co-occurs with its target group.
    rng, rows, true_labels = Random(0), [], {}
    for doc_id in range(1500):
        insult = rng.choice(["grub", "snark", ""])
        group = rng.choice(["Elves", "gnomes", ""])
        rows.append((doc_id, " ".join([*generate_words(rng, 20), f"{insult}!", group])))
        true_labels[doc_id] = int(
            (insult, group) in [("grub", "Elves"), ("snark", "gnomes")]
        )
    docs_df = make_docs_df(spark, rows)
    labels_df = labels(spark, [row for row in true_labels.items() if row[0] >= 300])

    def compute_accuracy(rank: int) -> float:
        scores = collect_scores(
            docs_df, fit_toxicity_model(docs_df, labels_df, rank=rank)
        )
        return (
            sum((scores[doc_id] >= 0.5) == true_labels[doc_id] for doc_id in range(300))
            / 300
        )

    assert compute_accuracy(rank=4) > 0.98 and compute_accuracy(rank=0) < 0.9


def test_learns_interaction_of_individually_uninformative_terms(spark):
    rng = Random(0)
    pairs = ["grub elves", "snark gnomes", "grub gnomes", "snark elves"]
    rows = [
        (doc_id, " ".join([*generate_words(rng, 20), pairs[doc_id % 4]]))
        for doc_id in range(1500)
    ]
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 4 < 2)) for doc_id in range(300, 1500)]
    )
    scores = collect_scores(
        make_docs_df(spark, rows),
        fit_toxicity_model(make_docs_df(spark, rows), labels_df),
    )
    assert (
        sum((scores[doc_id] >= 0.5) == (doc_id % 4 < 2) for doc_id in range(300)) > 294
    )


def test_scores_and_gradients_match_explicit_pairwise_sum(spark):
    def compute_logits(bias, weights, factors) -> np.ndarray:
        return np.array(
            [
                bias[0]
                + weights[doc_features].sum()
                + sum(a @ b for a, b in combinations(factors[doc_features], 2))
                for doc_features in np.split(features, offsets[1:-1])
            ]
        )

    texts = ["a grub to elves", "", "Elves, elves and a snark"]
    targets = np.array([1, 0, 0])
    hashes, offsets = toxicity.hash_terms(pa.array(texts))
    terms, features = np.unique(hashes, return_inverse=True)
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(0, 0.3, shape) for shape in (1, len(terms), (len(terms), 2))
    ]
    model = toxicity.ToxicityModel(terms, parameters[0][0], *parameters[1:])
    expected = dict(enumerate(1 / (1 + np.exp(-compute_logits(*parameters)))))
    assert collect_scores(
        make_docs_df(spark, list(enumerate(texts))), model
    ) == pytest.approx(expected)

    gradients = toxicity.compute_gradients(*parameters, features, offsets, targets)
    for parameter, gradient in zip(parameters, gradients):
        for index, derivative in enumerate(np.ravel(gradient)):
            losses = []
            for delta in (1e-6, -1e-6):
                parameter.flat[index] += delta
                losses.append(
                    np.logaddexp(
                        0, compute_logits(*parameters) * (1 - 2 * targets)
                    ).sum()
                )
            assert derivative == pytest.approx((losses[0] - losses[1]) / 1e-6, abs=1e-4)


def test_detects_unseen_variants_of_an_insult(spark):
    rng = Random(0)
    rows = [
        (
            doc_id,
            " ".join(generate_words(rng, 20))
            + f" Snark{doc_id}ish" * (doc_id % 4 == 0),
        )
        for doc_id in range(400)
    ]
    docs_df = make_docs_df(spark, rows)
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)]
    )
    scores = collect_scores(docs_df, fit_toxicity_model(docs_df, labels_df))
    assert all((scores[doc_id] >= 0.5) == (doc_id % 4 == 0) for doc_id in range(100))
    assert (
        collect_scores(docs_df, fit_toxicity_model(docs_df.coalesce(1), labels_df))
        == scores
    )


def test_duplicates_of_a_toxic_text_do_not_make_its_words_toxic(spark):
    rng = Random(0)
    duplicate_text = " ".join(generate_words(rng, 20))
    rows = [(doc_id, " ".join(generate_words(rng, 20))) for doc_id in range(200)]
    rows += [(doc_id, duplicate_text + " " * doc_id) for doc_id in range(200, 300)]
    labels_df = labels(spark, [(doc_id, int(doc_id >= 200)) for doc_id in range(300)])
    assert (
        max(
            collect_scores(
                make_docs_df(spark, rows),
                fit_toxicity_model(make_docs_df(spark, rows), labels_df),
            ).values()
        )
        < 0.5
    )


def test_toxicity_model_handles_edge_case_rows_and_labels(spark):
    docs_df = make_docs_df(spark, make_edge_case_rows(Random(0)))
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9004, None),
        (None, 1),
        (9007, 0),
        (9007, 1),
        (5, 1),
    ]
    for label_rows in ([], edge_case_labels):
        scores = collect_scores(
            docs_df, fit_toxicity_model(docs_df, labels(spark, label_rows))
        )
        assert (
            all(0 < score < 1 for score in scores.values())
            and scores[9001] == scores[9002]
        )
        assert label_rows or max(scores.values()) < 0.5
    assert (
        collect_scores(
            make_docs_df(spark, []),
            fit_toxicity_model(make_docs_df(spark, []), labels(spark, [])),
        )
        == {}
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_docs_df(spark, [(doc_id, "text") for doc_id in range(900)])
    labels_df = docs_df.select("doc_id", F.lit(1).alias("label"))
    sample, coalesced_sample = (
        sorted(sample_labelled_docs(df, labels_df, 20).collect())
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert sample == coalesced_sample and len(sample) == 20


def generate_text(rng: Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def collect_predictions(docs_df, model) -> dict:
    return dict(docs_df.select("doc_id", model.predict(F.col("text"))).collect())


@pytest.mark.parametrize("dimensions", [16, 3])
def test_identifies_known_languages_and_rejects_unknown_ones(spark, dimensions):
    rng, languages = Random(0), list(SYLLABLES)
    rows = [
        (doc_id, generate_text(rng, languages[doc_id % 3], rng.randint(2, 40)))
        for doc_id in range(600)
    ]
    edge_case_rows = [
        *make_edge_case_rows(rng),
        (700, "12 + 34 €"),
        (701, "これは日本語の文章です。" * 9),
    ]
    docs_df = make_docs_df(spark, rows + edge_case_rows)
    lang = F.when(
        F.col("doc_id").between(150, 599),
        F.get(F.lit(languages), (F.col("doc_id") % 3).cast("int")),
    )
    predictions = collect_predictions(
        docs_df,
        fit_language_model(docs_df.withColumn("lang", lang), dimensions=dimensions),
    )

    assert all(
        predictions[doc_id].lang == languages[doc_id % 3] for doc_id in range(150)
    )
    assert sum(predictions[doc_id].accepted for doc_id in range(150)) > 140
    assert {tuple(predictions[doc_id]) for doc_id in (700, 9001, 9002, 9003)} == {
        ("und", 0.0, False)
    }
    assert predictions[701].lang in languages and not predictions[701].accepted
    assert all(0 <= prediction.score <= 1 for prediction in predictions.values())


def test_prediction_matches_ngram_loop_and_ties_resolve_to_first_language(spark):
    embeddings = np.random.default_rng(0).normal(0, 3, (2, 1 << BUCKET_BITS))
    normalised_bytes = " grüße   an  alle    ".encode()
    ngram_hashes = [
        int.from_bytes(normalised_bytes[start : start + length], "little")
        * 0x9E3779B97F4A7C15
        % 2**64
        for start in range(len(normalised_bytes) - 1)
        if normalised_bytes[start : start + 2] != b"  "
        for length in (2, 3, 4)
    ]
    exp_logits = np.exp(
        embeddings[
            :, [ngram_hash >> 64 - BUCKET_BITS for ngram_hash in ngram_hashes]
        ].mean(axis=1)
    )
    docs_df = make_docs_df(spark, [(1, "Grüße 7 an, ALLE")])
    languages = ["aa", "bb"]
    prediction = collect_predictions(
        docs_df, LanguageModel(languages, embeddings, np.eye(2))
    )[1]
    assert prediction[:2] == (
        languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum()),
    )
    assert collect_predictions(
        docs_df, LanguageModel(languages, 0 * embeddings, np.eye(2))
    )[1] == ("aa", 0.5, False)


def test_language_model_handles_zero_or_one_training_language(spark):
    docs_df = make_docs_df(spark, [(1, "word"), (2, None)])
    for lang, expected in [(None, "und"), ("en", "en")]:
        model = fit_language_model(
            docs_df.withColumn("lang", F.lit(lang).cast("string"))
        )
        assert collect_predictions(docs_df, model)[1].lang == expected
    assert collect_predictions(make_docs_df(spark, []), model) == {}
