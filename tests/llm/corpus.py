"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "doc_order",
    "doc_hash",
    "row",
    "node",
    "size",
    "score",
    "first",
    "shard",
    "words",
)


def generate_words(rng: Random, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate ``length`` random words, some containing a non-ASCII letter."""
    word_ids = (rng.randrange(vocab_size) for _ in range(length))
    return [f"{'é' if word_id % 7 == 0 else 'w'}{word_id}" for word_id in word_ids]


def make_docs_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``vec_id``, ``embedding`` and ``label``, otherwise like ``make_docs_df``."""
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    return embeddings_df.repartition(3).select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_rows(rng: Random) -> list[tuple]:
    """Build rows with null, empty, blank and very long texts, a null ID, and duplicate rows and IDs."""
    duplicate_row = (9006, " ".join(generate_words(rng, 90)))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, " ".join(generate_words(rng, 100_000, 10**9))),
        (None, " ".join(generate_words(rng, 40))),
        duplicate_row,
        duplicate_row,
        (9007, " ".join(generate_words(rng, 30))),
        (9007, " ".join(generate_words(rng, 35))),
    ]


def make_docs_with_duplicates(
    rng: Random, num_docs: int, max_length: int
) -> list[tuple]:
    """Build documents with shared passages, internal repetition, and exact and near duplicates."""
    shared_passage = generate_words(rng, max_length // 2)
    texts = []
    for _ in range(num_docs):
        words = generate_words(rng, rng.randrange(1, max_length))
        variant = rng.randrange(6) if texts else None
        if variant == 0:
            words = list(rng.choice(texts))
        elif variant == 1:
            words = list(rng.choice(texts))
            words[rng.randrange(len(words))] = "edit"
        elif variant in (2, 3):
            words += shared_passage[
                : rng.randrange(len(shared_passage) // 2, len(shared_passage))
            ] + generate_words(rng, 9)
        elif variant == 4:
            words += generate_words(rng, rng.randrange(1, 9)) * rng.randrange(2, 14)
        texts.append(words)
    doc_ids = rng.sample(range(-num_docs, num_docs), num_docs)
    return [(doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts)]


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows of a DataFrame or iterable as tuples, in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
