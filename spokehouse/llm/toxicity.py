"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a short latent vector, and every pair of terms in a text adds the
dot product of their vectors. This captures interactions that a linear model cannot, such as an
insult that only counts when a group is also mentioned. Features are binary (term presence), so
text length does not dilute a term.

A text's terms are its words and their prefixes, so what the model learns about an insult
generalises to its inflections and compounds, including those absent from the training data.

Every hashed term is fitted, with per-term regularisation. Terms that are significantly associated
with the label get a small penalty. The rest get one large enough to stop so many terms from
overfitting noise, which they can do through pairwise interactions even when neither term is
predictive alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    LOW_BYTE_MASKS,
    IS_WORD_BYTE,
    to_binary_array,
    apply_in_slices,
    read_uint64_windows,
    normalize_texts,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    flag_run_starts,
    split_words,
    segmented_sum,
    hash_words,
)
from spokehouse.llm.documents import sample_labelled_docs

PREFIX_LENGTHS = range(3, 9)
STEPS = 250
TEXTS_PER_STEP = 1024
LEARNING_RATE = 0.1
# At these steps, prune the terms that regularisation holds at zero.
SHRINKING_STEPS, NEGLIGIBLE_STRIDES = (16, 48), 3
WEIGHT_PENALTY, FACTOR_PENALTY = 0.02, 0.5
# Fraction of a term's pairwise interactions that its penalty treats as noise.
NOISE_SHARE = 0.2
# Number of partitions the sample is fetched in, and number of parameter rows updated per chunk.
FETCHES, ROWS_AT_ONCE = 16, 1 << 14

# Term hashes, per-text offsets and toxicity labels for a batch of texts.
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of known ``terms``, each with a weight and a row of factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic. Null and empty texts have no terms.

        A task needs about thirty times the size of its longest text in memory.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            features, offsets = _lookup_feature_indices(self.terms, *hash_terms(texts))
            logits, _ = _forward(
                self.bias, self.weights, self.factors, features, offsets
            )
            return pa.array(_sigmoid(logits.astype(np.float64)))

        return F.arrow_udf(
            lambda texts: apply_in_slices(predict_proba, texts), "double"
        )(text)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 16_384, rank: int = 4
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents that ``labels`` marks as ``toxic`` or not.

    Texts with the same terms and label are deduplicated, so copies cannot make their words look
    toxic. Only the hashes of each text's distinct terms are collected to the driver, which fits
    the model. With ``rank`` 0 the model is linear. Without labelled rows, every text scores just
    under 0.5.
    """
    label = (F.col("toxic").cast("int") != 0).alias("label")
    sample = sample_labelled_docs(docs, labels.select("doc_id", label), max_rows)
    return fit_hashed_batches(list(_iter_training_batches(sample)), rank)


def _iter_training_batches(sample: DataFrame) -> Iterator[Batch]:
    """Yield the deduplicated ``sample`` in evenly sized batches, fetching it by partition."""

    def pack_term_hashes(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_terms(texts)
        return to_binary_array(hashes, hashes.itemsize * offsets)

    terms = F.arrow_udf(
        lambda texts: apply_in_slices(pack_term_hashes, texts), "binary"
    )("text")
    hashed = sample.select("doc_id", "label", terms.alias("terms")).repartition(
        FETCHES, "doc_id"
    )
    rows = hashed.select(
        F.xxhash64("terms", "label"), "terms", "label"
    ).toLocalIterator(True)
    examples_by_digest = {
        digest: (packed_terms, label) for digest, packed_terms, label in rows
    }
    # Sorting by digest gives a deterministic shuffle that is independent of partitioning.
    digests = np.array(sorted(examples_by_digest), np.int64)
    for batch_digests in np.array_split(
        digests, max(-(-len(examples_by_digest) // TEXTS_PER_STEP), 1)
    ):
        examples = [examples_by_digest.pop(digest) for digest in batch_digests.tolist()]
        hashes = np.frombuffer(
            bytearray().join(terms for terms, _ in examples), np.uint32
        )
        offsets = lengths_to_offsets(
            [len(terms) // hashes.itemsize for terms, _ in examples]
        )
        yield hashes, offsets, np.array([label for _, label in examples], bool)


def fit_hashed_batches(batches: list[Batch], rank: int) -> ToxicityModel:
    """Minimise the regularised log loss with mini-batch Adam. Modifies the batches in place."""
    terms = np.zeros(0, np.uint32)
    for hashes, _, _ in batches:
        terms = np.sort(np.append(terms, hashes))
        terms = terms[flag_run_starts(terms)]
    for hashes, _, _ in batches:
        hashes[:] = np.searchsorted(terms, hashes)
    labels = np.concatenate([batch_labels for _, _, batch_labels in batches])
    base_rate = (labels.sum() + 0.99) / (len(labels) + 2)
    bias = _AdamParameters(np.log([base_rate / (1 - base_rate)]))
    weights, factors = _init_regularized_parameters(batches, labels, len(terms), rank)
    for step in range(1, STEPS + 1):
        if step in SHRINKING_STEPS:
            has_active_factors = (
                np.abs(factors.values) > NEGLIGIBLE_STRIDES * factors.stride
            ).any(axis=1)
            active = np.flatnonzero((weights.values != 0) | has_active_factors)
            batches = [
                (*_lookup_feature_indices(active, *batch[:2]), batch[2])
                for batch in batches
            ]
            terms = terms[active]
            weights = weights.of_rows(active)
            factors = factors.of_rows(active)
        parameters = bias, weights, factors
        gradients = compute_gradients(
            *(param.values for param in parameters), *batches[step % len(batches)]
        )
        for parameter, gradient in zip(parameters, gradients):
            # Scale the batch gradient to the full dataset so the penalties keep their relative weight.
            parameter.move(step, gradient * len(batches))
    return ToxicityModel(terms, float(bias.values[0]), weights.values, factors.values)


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 32-bit hashes of each text's lower-cased terms, with offsets."""
    words = split_words(normalize_texts(texts), IS_WORD_BYTE)
    shift = np.uint64(32)
    row_bits = offsets_to_row_indices(words.offsets).astype(np.uint64) << shift
    lengths = words.ends - words.starts
    first_bytes = read_uint64_windows(words.data)[words.starts]
    keys = [row_bits | hash_words(words) >> shift]
    for prefix_length in PREFIX_LENGTHS:
        long_enough = lengths >= prefix_length
        keys.append(
            row_bits[long_enough]
            | splitmix64(first_bytes[long_enough] & LOW_BYTE_MASKS[prefix_length])
            >> shift
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[flag_run_starts(keys)]
    counts = np.bincount((keys >> shift).astype(np.int64), minlength=len(texts))
    return keys.astype(np.uint32), lengths_to_offsets(counts)


def _lookup_feature_indices(
    vocabulary: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` indices of each text's known terms, with offsets."""
    indices = np.searchsorted(vocabulary, hashes)
    found = (
        np.flatnonzero(vocabulary.take(indices, mode="clip") == hashes)
        if len(vocabulary)
        else indices[:0]
    )
    return indices[found], np.searchsorted(found, offsets)


def _init_regularized_parameters(
    batches: list[Batch], labels: np.ndarray, n_terms: int, rank: int
) -> tuple[_AdamParameters, _AdamParameters]:
    """Initialise the weights and factors of all terms, with per-term penalties.

    Each term's association with the label is assessed by a G-test, corrected for multiple testing.
    """
    doc_freq, toxic_freq, sum_sq_lengths = np.zeros((3, n_terms))
    for features, offsets, batch_labels in batches:
        row_indices = offsets_to_row_indices(offsets)
        doc_freq += np.bincount(features, minlength=n_terms)
        toxic_freq += np.bincount(features, batch_labels[row_indices], n_terms)
        sum_sq_lengths += np.bincount(
            features, np.diff(offsets)[row_indices] ** 2, n_terms
        )
    n_texts, n_toxic = len(labels), labels.sum()
    alt_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    log_n_tests = np.log(np.count_nonzero(doc_freq > 2) + 1)
    is_significant = (doc_freq > 2) & (
        alt_log_likelihood - _log_likelihood(n_toxic, n_texts) > log_n_tests
    )
    label_std = labels.std() if n_texts else 0.0
    l1_penalty = np.where(
        is_significant, 0, 1 + label_std * np.sqrt(2 * log_n_tests * doc_freq)
    )
    noise_penalty = np.where(
        is_significant,
        0,
        NOISE_SHARE * np.sqrt(sum_sq_lengths * (label_std**2 + 1 / doc_freq)),
    )
    # The many terms of a long text all shift its score at once, so each gets a smaller step size.
    step_size = (
        LEARNING_RATE
        * np.where(is_significant, 1, (sum_sq_lengths / doc_freq) ** -0.25)[:, None]
    )
    initial_factors = np.random.default_rng(0).standard_normal(
        (n_terms, rank), np.float32
    )
    initial_factors *= np.minimum(step_size, 0.01)
    return (
        _AdamParameters(np.zeros(n_terms), l1_penalty, WEIGHT_PENALTY),
        _AdamParameters(
            initial_factors, 0.0, FACTOR_PENALTY + noise_penalty[:, None], step_size
        ),
    )


def _log_likelihood(successes: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Return the log likelihood of ``successes`` in ``total`` trials at the observed rate."""

    def xlogx(count: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1))

    return xlogx(successes) + xlogx(total - successes) - xlogx(total)


def _forward(bias, weights, factors, features: np.ndarray, offsets: np.ndarray):
    """Return each text's logit and factor sum, computing pairwise interactions in linear time."""
    factor_sums = segmented_sum(factors.take(features, axis=0), offsets)
    adjusted_weights = weights - 0.5 * (factors**2).sum(axis=1)
    return (
        bias
        + segmented_sum(adjusted_weights[features], offsets)
        + 0.5 * (factor_sums**2).sum(axis=1),
        factor_sums,
    )


def compute_gradients(
    bias, weights, factors, features, offsets, labels
) -> list[np.ndarray]:
    """Return the gradients of a batch's summed log loss with respect to bias, weights and factors."""
    features = features.astype(np.intp)
    logits, factor_sums = _forward(bias, weights, factors, features, offsets)
    error = _sigmoid(logits) - labels
    row_indices = offsets_to_row_indices(offsets)
    weight_grad = np.bincount(features, error[row_indices], len(weights))
    factor_grad = -weight_grad[:, None].astype(factors.dtype) * factors
    for dim, contribution in enumerate((factor_sums * error[:, None]).T):
        factor_grad[:, dim] += np.bincount(
            features, contribution[row_indices], len(weights)
        )
    return [error.sum(keepdims=True), weight_grad, factor_grad]


@dataclass
class _AdamParameters:
    """Parameter values with their L1/L2 penalties, maximum step size and Adam moment estimates."""

    values: np.ndarray
    l1: np.ndarray | float = 0.0
    l2: np.ndarray | float = 0.0
    stride: np.ndarray | float = LEARNING_RATE
    mean: np.ndarray | None = None
    square: np.ndarray | None = None

    def __post_init__(self) -> None:
        if self.mean is None:
            self.mean, self.square = np.zeros((2, *self.values.shape), np.float32)
        vars(self).update(
            {name: np.asarray(value, np.float32) for name, value in vars(self).items()}
        )

    def of_rows(self, rows: np.ndarray | slice) -> _AdamParameters:
        return _AdamParameters(
            *(value[rows] if np.ndim(value) else value for value in vars(self).values())
        )

    def move(self, step: int, gradient: np.ndarray) -> None:
        """Apply an Adam update, then a proximal step for the penalties that cannot overshoot zero."""
        lr_decay = min(1, 3 * (1 - step / STEPS))
        bias_correction = 1 - 0.9**step
        for start in range(0, len(self.values), ROWS_AT_ONCE):
            rows = slice(start, start + ROWS_AT_ONCE)
            chunk = self.of_rows(rows)
            chunk_grad = gradient[rows].astype(np.float32)
            chunk.mean += 0.1 * (chunk_grad - chunk.mean)
            chunk.square += 0.1 * (chunk_grad**2 - chunk.square)
            rates = (
                chunk.stride
                * lr_decay
                / (np.sqrt(chunk.square / bias_correction) + 1e-8)
            )
            updated = chunk.values - rates * chunk.mean / bias_correction
            l1_threshold = rates * chunk.l1
            chunk.values[:] = (
                updated - np.clip(updated, -l1_threshold, l1_threshold)
            ) / (1 + rates * chunk.l2)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
