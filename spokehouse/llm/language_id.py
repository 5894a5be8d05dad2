"""fastText-style language identification with averaged subword embeddings (Joulin et al., 2016).

A text is represented by the mean embedding of its hashed byte n-grams, and a linear softmax
classifier predicts its language. Probabilities are calibrated by temperature scaling on held-out
texts, with a higher temperature for short texts, so they can be used to reject uncertain predictions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    to_binary_array,
    apply_in_slices,
    read_uint64_windows,
    flatten_to_bytes,
    normalize_texts,
    offsets_to_row_indices,
    segmented_sum,
)
from spokehouse.llm.documents import sample_labelled_docs

UNDETERMINED = "und"
GRAM_LENGTHS, BUCKET_BITS = (2, 3, 4), 18
LETTER_BYTE_MAP = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
EPOCHS, LEARNING_RATE = 4, 0.3
# Every Nth labelled text is held out from training for calibration.
CALIBRATION_STRIDE = 5
# Number of partitions in which the sample is fetched to the driver.
NUM_FETCHES = 8

# A text's distinct buckets, their counts, and its language index.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with ``embeddings`` (one row per dimension) and softmax ``weights``.

    The logits of a text with ``n`` n-grams are multiplied by ``sharpness * n / (n + half_length)``.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0

    def predict(self, text: Column, min_score: float = 0.8) -> Column:
        """Return a struct of the most likely ``lang``, its probability ``score`` and ``accepted``.

        A prediction is accepted if its score is at least ``min_score``. Texts that are null or have
        no letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go
        to the language whose name sorts first. Each task needs memory of about 60 times the size of
        its longest text.
        """
        fallback = F.struct(
            F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            probabilities = self._probabilities(*self._logits(texts))
            has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            top_language = pa.array(self.languages).take(probabilities.argmax(axis=1))
            score = pc.if_else(has_letters, probabilities.max(axis=1), 0.0)
            fields = [
                pc.if_else(has_letters, top_language, UNDETERMINED),
                score,
                pc.greater_equal(score, min_score),
            ]
            return pa.StructArray.from_arrays(fields, ["lang", "score", "accepted"])

        if not self.languages:
            return fallback.withField("accepted", F.lit(False))
        return_type = "struct<lang string, score double, accepted boolean>"
        return F.arrow_udf(
            lambda texts: apply_in_slices(predict_batch, texts), return_type
        )(text)

    def _logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buckets, offsets = hash_subwords(texts)
        counts = np.diff(offsets)
        totals = np.column_stack(
            [segmented_sum(row.take(buckets), offsets) for row in self.embeddings]
        )
        return totals / np.maximum(counts, 1)[:, None] @ self.weights, counts

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(
            _apply_temperature(logits, counts, self.sharpness, self.half_length)
        )


def fit_language_model(
    docs: DataFrame, max_rows: int = 5000, dimensions: int = 16
) -> LanguageModel:
    """Fit a model on the Spark driver from at most ``max_rows`` documents that have a ``lang``.

    Only each text's bucket counts are collected to the driver, so text length does not matter.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    bucket_counts = F.arrow_udf(
        lambda texts: apply_in_slices(_count_buckets, texts), "binary"
    )("text")
    sample = sample_labelled_docs(docs, labels, max_rows).select(
        "doc_id", "label", bucket_counts
    )
    rows = sorted(sample.repartition(NUM_FETCHES, "doc_id").toLocalIterator(True))
    languages, targets = np.unique([label for _, label, _ in rows], return_inverse=True)
    examples = [
        (*np.frombuffer(counts, np.uint32).reshape(-1, 2).T, target)
        for (_, _, counts), target in zip(rows, targets)
    ]
    holdout = examples[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    del examples[CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE]
    embeddings, weights = _train_sgd(examples, len(languages), dimensions)
    if len(languages) < dimensions:
        # The model is linear, so one row per language gives the same logits with less work.
        embeddings = embeddings @ weights
        weights = np.eye(len(languages))
    transposed_embeddings = np.ascontiguousarray(embeddings.T, np.float32)
    return _calibrate(
        LanguageModel(languages.tolist(), transposed_embeddings, weights), holdout
    )


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte n-grams of the lowercased letters in ``texts``, and their offsets."""
    padded = pc.binary_join_element_wise(
        " ", normalize_texts(texts).fill_null(""), "    ", ""
    )
    data, offsets = flatten_to_bytes(padded.cast(pa.string()))
    letters = LETTER_BYTE_MAP[data]
    starts = np.flatnonzero((letters[:-1] != 32) | (letters[1:] != 32))
    windows = read_uint64_windows(letters)[starts]
    buckets = np.empty((len(starts), len(GRAM_LENGTHS)), np.int64)
    for column, length in enumerate(GRAM_LENGTHS):
        ngrams = windows & LOW_BYTE_MASKS[length]
        buckets[:, column] = ngrams * HASH_MULTIPLIER >> np.uint64(64 - BUCKET_BITS)
    return buckets.ravel(), np.searchsorted(starts, offsets) * len(GRAM_LENGTHS)


def _count_buckets(texts: pa.Array) -> pa.Array:
    """Encode each text's distinct buckets and their counts as pairs of 32-bit integers."""
    buckets, offsets = hash_subwords(texts)
    keys, counts = np.unique(
        offsets_to_row_indices(offsets) << BUCKET_BITS | buckets, return_counts=True
    )
    pairs = np.column_stack([keys % (1 << BUCKET_BITS), counts]).astype(np.uint32)
    starts = np.searchsorted(keys >> BUCKET_BITS, np.arange(len(offsets)))
    return to_binary_array(pairs.ravel(), 2 * pairs.itemsize * starts)


def _train_sgd(examples: list[Example], num_languages: int, dimensions: int):
    """Train with SGD, one text at a time, with a learning rate that decays linearly to zero."""
    examples = [example for example in examples if len(example[0])]
    rng = np.random.default_rng(0)
    # Unseen n-grams keep a zero embedding, so an unknown script gets a low-confidence prediction.
    embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, num_languages)).astype(
        np.float32
    )
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])
    for step, example_index in enumerate(order):
        buckets, counts, target = examples[example_index]
        freqs = (counts / counts.sum()).astype(np.float32)
        lr = LEARNING_RATE * (1 - step / len(order))
        vectors = embeddings[buckets]
        hidden = freqs @ vectors
        error = _softmax(hidden @ weights)
        error[target] -= 1
        # Divide by the squared norm so the mean embedding moves equally for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            freqs * (lr / (freqs @ freqs)), weights @ error
        )
        weights -= 0.1 * lr * np.outer(hidden, error)
    return embeddings, weights


def _calibrate(model: LanguageModel, examples: list[Example]) -> LanguageModel:
    """Return the model with the temperature parameters that minimize cross-entropy on ``examples``."""
    if not examples:
        return model
    counts, targets = np.array(
        [(bucket_counts.sum(), target) for _, bucket_counts, target in examples],
        np.int64,
    ).T
    totals = np.array(
        [
            model.embeddings[:, buckets] @ bucket_counts
            for buckets, bucket_counts, _ in examples
        ]
    )
    logits = totals / np.maximum(counts, 1)[:, None] @ model.weights
    # Label smoothing prevents overconfidence when the sample has no misclassifications.
    smoothing = 1 / (len(examples) + 2)
    soft_targets = np.eye(len(model.languages))[targets] * (
        1 - smoothing
    ) + smoothing / len(model.languages)

    def loss(params: tuple[float, float]) -> float:
        return -(
            soft_targets
            * np.log(_softmax(_apply_temperature(logits, counts, *params)) + 1e-12)
        ).sum()

    best_params = min(
        product(np.geomspace(0.1, 10, 21), np.geomspace(1, 1000, 13)), key=loss
    )
    return LanguageModel(
        model.languages, model.embeddings, model.weights, *map(float, best_params)
    )


def _apply_temperature(
    logits: np.ndarray, counts: np.ndarray, sharpness: float, half_length: float
):
    return logits * (sharpness * counts / np.maximum(counts + half_length, 1))[:, None]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
