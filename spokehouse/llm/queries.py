"""Report queries that run each operator on a corpus directory, given ``(spark, data_dir)``.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``),
``labels.parquet`` (``doc_id``, ``toxic``), ``benchmark.parquet`` (``item_id``, ``text``) and
``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). The reports return counts and
digests, which are easy to compare between runs; call the operators directly for texts and spans.
"""

from __future__ import annotations

import logging
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.decontamination import compute_benchmark_overlap
from spokehouse.llm.documents import is_in_fold, read_table, get_tokenizer_path
from spokehouse.llm.embedding_dedup import EmbeddingDedup
from spokehouse.llm.hard_negatives import HardNegativeMiner
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.language_id import fit_language_model
from spokehouse.llm.pseudonyms import PII_TYPES, pseudonymise
from spokehouse.llm.segmentation import sample_segmentations
from spokehouse.llm.source_divergence import compute_source_divergence
from spokehouse.llm.substring_dedup import remove_repeated_words
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from spokehouse.llm.vocabulary import load_vocabulary, load_whole_words

log = logging.getLogger(__name__)

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PSEUDONYM_KEY_SETTING = "spark.spokehouse.pseudonym.secret"
# This key is public, so anyone can reverse its pseudonyms. Use it only with sample data.
SAMPLE_PSEUDONYM_KEY = "sample key"
TOXICITY_TEST_FOLD = (5, 0)
LANGUAGE_TEST_FOLD = (4, 2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the toxicity model on the labels of ``docs``, holding out one fifth for testing."""
    labels = read_table(spark, data_dir, "labels")
    return fit_toxicity_model(docs, labels.filter(~is_in_fold(*TOXICITY_TEST_FOLD)))


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score(F.col("text"))
    scored_df = docs.select(
        "doc_id",
        is_in_fold(*TOXICITY_TEST_FOLD).alias("held_out"),
        score.alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Read ``PSEUDONYM_KEY_SETTING`` from the session config, falling back to the sample key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, SAMPLE_PSEUDONYM_KEY)
    if key == SAMPLE_PSEUDONYM_KEY:
        log.warning(
            "Anyone can undo these pseudonyms: set %s to a key", PSEUDONYM_KEY_SETTING
        )
    return key


def pseudonymise_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text and its replacement count per PII type."""
    pseudonymised_df = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )

    def count_replacements(name: str) -> Column:
        return F.size(F.filter("replaced", lambda x: x["kind"] == name)).cast("long")

    return pseudonymised_df.select(
        "doc_id",
        "text",
        *(count_replacements(t.name).alias(f"n_{t.name}") for t in PII_TYPES),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether the confidence is high enough to accept."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_in_fold(*LANGUAGE_TEST_FOLD)
    prediction = fit_language_model(docs.filter(~held_out)).predict(F.col("text"))
    predictions_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    language = F.col("guess.lang").alias("lang_pred")
    return predictions_df.select(
        "doc_id", "held_out", language, "guess.score", "guess.accepted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's overlapping words and matched benchmark items, using word 13-grams."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return compute_benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeated 20-grams and hash the remaining text."""
    deduplicated_df = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and report each document's counts and remaining text.

    In ``text``, a character split by a removal becomes U+FFFD; the digest uses the exact bytes.
    ``n_repeated`` also counts repeats of 280 bytes or more, since fifty words rarely reach 400.
    """
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), report_from=280
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated",
        "spans",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin().components(read_table(spark, data_dir, "documents"))


def sample_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct encodings per document and check that they decode to its text."""
    vocabulary = load_vocabulary(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    return sample_segmentations(read_table(spark, data_dir, "documents"), vocabulary)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and cluster, at a cosine threshold of 0.93 within its label."""
    return EmbeddingDedup().components(read_table(spark, data_dir, "embeddings"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report distances to other sources and the top 200 distinctive terms per language and source."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the five positives of every fiftieth vector."""
    return HardNegativeMiner().mine(
        read_table(spark, data_dir, "embeddings"), is_anchor()
    )


def is_anchor(stride: int = 50) -> Column:
    """Return whether ``vec_id`` is divisible by ``stride``."""
    return F.col("vec_id") % stride == 0


def statement(name: str) -> str:
    """Load the reference DuckDB SQL for report ``name``, which assumes distinct, non-null ids."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
