"""Helpers for keying, reading and sampling documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Composite key of two non-null longs that identifies a document and defines the corpus sort order.
DOC_KEY = ["doc_order", "doc_hash"]
DOC_KEY_SCHEMA = "doc_order long, doc_hash long"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def doc_key_columns() -> list[Column]:
    """Return the expressions that derive ``DOC_KEY`` from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(-(2**63))).alias("doc_order"),
        F.xxhash64(doc_id, F.isnull("text"), "text").alias("doc_hash"),
    ]


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns along with ``doc_id`` and ``text``."""
    return docs.select(*doc_key_columns(), "doc_id", "text")


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``DOC_KEY`` with ``annotations_df``, which has at most one small row per document.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the document texts.
    """
    return df.join(annotations_df.hint("shuffle_hash"), DOC_KEY, how)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and the original columns, nested in ``row`` to avoid name collisions."""
    return docs.select(*doc_key_columns(), F.struct("*").alias("row"))


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string mod ``num_folds`` is ``fold``; false if null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents, returning ``doc_id``, ``label`` and ``text``.

    The sample is uniform and independent of partitioning. Rows with a null ID or label are
    excluded. Duplicate IDs resolve to the maximum label and the minimum text.
    """
    labelled_df = (
        labels.filter(F.col("label").isNotNull())
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    # Pre-filter by hash so that few rows reach the single task that does the final sort.
    sample_fraction = (2 * max_rows + 100) / max(labelled_df.count(), 1)
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_df = (
        labelled_df.filter(uniform_hash <= sample_fraction)
        .orderBy(uniform_hash, "doc_id")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")
    return texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
