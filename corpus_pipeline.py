"""Five-stage pipeline from raw documents to training token ids, materialized between stages.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing
``labels`` and ``benchmark``. All stages except the last preserve the columns of ``docs``.
Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.llm.decontamination import drop_contaminated
from spokehouse.llm.documents import read_table, get_tokenizer_path
from spokehouse.llm.jaccard_join import JaccardJoin
from spokehouse.llm.pseudonyms import pseudonymise_text
from spokehouse.llm.queries import (
    PIECE_MODEL_FILE,
    get_pseudonym_key,
    train_toxicity_model,
)
from spokehouse.llm.segmentation import sample_segmentations
from spokehouse.llm.vocabulary import load_vocabulary
from spokehouse.sources.scratch import ScratchWorkspace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5. Null text is scored as empty text."""
    return docs.filter(
        train_toxicity_model(spark, docs, sf_dir).score(F.col("text")) < 0.5
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Texts without words are kept, except duplicate rows."""
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with less than 5% benchmark overlap, including those with null or empty text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise ``text`` and recompute ``n_chars`` if present. Null text stays null."""
    docs = docs.withColumn(
        "text", pseudonymise_text(F.col("text"), get_pseudonym_key(spark))["text"]
    )
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two lossless encodings of each row's text. Null text produces no encodings."""
    return sample_segmentations(
        docs, load_vocabulary(get_tokenizer_path(PIECE_MODEL_FILE))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("pseudonyms", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, storing at most two copies at once."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ScratchWorkspace(spark, "corpus") as workspace:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, workspace.keep(stage(spark, docs, sf_dir))
            workspace.free(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), "encodings")
