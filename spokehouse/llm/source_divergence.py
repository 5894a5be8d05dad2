"""Measure how each source's vocabulary diverges from its language and from other sources.

The metric is a chi-square distance between smoothed term frequencies, in exact integer arithmetic.
A term's contribution depends only on two counts, so terms with equal counts are grouped into
*cells* and the formula is evaluated once per cell. Cells with equal scores are merged and ranked
by cumulative term count; only those that reach the top ranks are expanded back into terms.

Texts are scanned once and pre-aggregated within each task. Terms that two sources do not share
need only each source's count histogram, which avoids a cross join of sources and vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    flag_run_starts,
    slice_batches,
    split_words,
)
from spokehouse.sources.scratch import ScratchWorkspace, materialize

SCALE = 10**9
GROUP = ["lang", "source"]
PAIR = ["group", "other_group"]
TERM_CELL_KEY = [*GROUP, "count", "lang_count"]
# Terms consist of ASCII letters and any non-ASCII characters.
IS_TERM_BYTE = np.array([code > 127 or chr(code).isalpha() for code in range(256)])
LOWERCASE_BYTE_MAP = np.frombuffer(bytes(range(256)).lower(), np.uint8)
COUNT_SLICE_BYTES = 1 << 22


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Rank the other sources and the overrepresented terms for each ``lang`` and ``source``.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's
    vocabulary is the V terms that appear in at least ``min_documents`` of its rows. A group or
    language with N occurrences of those terms gives each the smoothed probability
    ``p = 1 + floor(1e9 * (count + 1) / (N + V))``. Against a reference probability ``q``, a term
    scores ``floor((p - q)^2 / q)``.

    The result has columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    ``pair`` rows, the item is another source in the same language and the value is the score
    summed over the vocabulary, or 0 if that is empty. The ``term`` rows list the top ``top_terms``
    terms that occur in the group and are more probable there than in the language. Ties are broken
    by the item's UTF-8 bytes. A null text, language or source is treated as empty, duplicate rows
    count as separate documents, other columns are ignored, and empty input gives an empty result.
    Task memory is about twenty times the size of the longest text.
    """
    filled_df = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text"))
    )
    with ScratchWorkspace(docs.sparkSession, "divergence") as workspace:
        counts_df = workspace.keep(compute_term_counts(filled_df))
        terms_df = workspace.keep(_filter_terms(counts_df, min_documents))
        workspace.free(counts_df)
        cells_df = workspace.keep(
            terms_df.groupBy(*TERM_CELL_KEY).agg(F.count("*").alias("terms"))
        )
        groups_df = workspace.keep(_compute_group_totals(filled_df, terms_df, cells_df))
        ranked_pairs_df = _rank_source_pairs(terms_df, cells_df, groups_df)
        ranked_terms_df = _rank_terms(
            terms_df,
            workspace.keep(_score_cells(cells_df, groups_df)),
            top_terms,
            workspace,
        )
        return materialize(ranked_pairs_df.unionByName(ranked_terms_df), "divergence")


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Compute the occurrence ``count`` and number of ``documents`` for each group and ``term``."""
    schema = "lang string, source string, term string, count long, documents long"
    sums = (F.sum(name).alias(name) for name in ("count", "documents"))
    return docs.mapInArrow(_count_terms, schema).groupBy(*GROUP, "term").agg(*sums)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, COUNT_SLICE_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in GROUP])
        words = split_words(batch["text"], IS_TERM_BYTE)
        if not len(words.starts):
            continue
        term_bytes = LOWERCASE_BYTE_MAP[words.data[IS_TERM_BYTE[words.data]]]
        terms = to_binary_array(
            term_bytes, lengths_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        codes = (batch[name].dictionary_encode().indices.to_numpy() for name in GROUP)
        group_ids = np.cumsum(flag_run_starts(*codes))
        term_doc_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32
            | offsets_to_row_indices(words.offsets)
        )
        term_ids, row_indices = term_doc_keys >> 32, term_doc_keys & 0xFFFFFFFF
        starts = np.flatnonzero(flag_run_starts(term_ids, group_ids[row_indices]))
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices[starts]) for name in GROUP},
                "term": terms.dictionary.take(term_ids[starts]).view(pa.string()),
                "count": np.diff(starts, append=len(term_doc_keys)),
                "documents": np.add.reduceat(
                    flag_run_starts(term_doc_keys), starts, dtype=np.int64
                ),
            }
        )


def _filter_terms(counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Drop rare terms and add ``lang_count``; ``leads`` flags one row per language and term."""
    lang_counts_df = counts_df.groupBy("lang", "term").agg(
        F.sum("count").alias("lang_count"),
        F.sum("documents").alias("lang_documents"),
        F.min(F.xxhash64("source")).alias("leader"),
    )
    frequent_df = lang_counts_df.filter(F.col("lang_documents") >= min_documents)
    is_representative = (F.xxhash64("source") == F.col("leader")).alias("leads")
    return counts_df.join(frequent_df.hint("shuffle_hash"), ["lang", "term"]).select(
        *TERM_CELL_KEY, "term", is_representative
    )


def _compute_group_totals(
    docs: DataFrame, terms_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Return each group's id, ``vocabulary`` size, both denominators and absent-term probability."""
    occurrences = F.sum(F.col("count") * F.col("terms"))
    group_totals_df = cells_df.groupBy(*GROUP).agg(occurrences.alias("in_group"))
    lang_totals_df = (
        terms_df.filter("leads")
        .groupBy("lang")
        .agg(F.count("*").alias("vocabulary"), F.sum("lang_count").alias("in_language"))
    )
    groups_df = docs.select(*GROUP).distinct().join(group_totals_df, GROUP, "left")
    vocab_size = F.col("vocabulary")
    # With an empty vocabulary no term is scored, so any non-zero denominator works.
    totals_df = (
        groups_df.join(lang_totals_df, "lang", "left")
        .fillna(0)
        .select(
            *GROUP,
            vocab_size,
            F.greatest(F.col("in_group") + vocab_size, F.lit(1)).alias("total"),
            (F.col("in_language") + vocab_size).alias("lang_total"),
        )
    )
    p_absent = _smoothed_probability(F.lit(0), "total")
    return totals_df.withColumns(
        {"group": F.monotonically_increasing_id(), "absent": p_absent}
    )


def _smoothed_probability(count: Column, total_col: str) -> Column:
    return 1 + F.call_function(
        "div", (count + 1).cast("decimal(20,0)") * SCALE, F.col(total_col)
    )


def _chi_squared_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _score_cells(cells_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Score the cells whose terms are more probable in their group than in the language."""
    p = _smoothed_probability(F.col("count"), "total")
    q = _smoothed_probability(F.col("lang_count"), "lang_total")
    overrepresented_df = cells_df.join(groups_df, GROUP).filter(p > q)
    return overrepresented_df.select(
        *TERM_CELL_KEY, "terms", _chi_squared_term(p, q).alias("value")
    )


def _rank_terms(
    terms_df: DataFrame, cells_df: DataFrame, top_k: int, workspace: ScratchWorkspace
) -> DataFrame:
    # Spark also applies row_number limits before the shuffle, so no task sorts a whole group.
    score_window = Window.partitionBy(*GROUP).orderBy(F.desc("value"))
    top_scores_df = (
        cells_df.groupBy(*GROUP, "value")
        .agg(F.sum("terms").alias("tied"))
        .withColumn("level", F.row_number().over(score_window))
        .filter(F.col("level") <= top_k)
        .withColumn("before", F.sum("tied").over(score_window) - F.col("tied"))
        .filter(F.col("before") < top_k)
    )
    top_cells_df = workspace.keep(cells_df.join(top_scores_df, [*GROUP, "value"]))
    tiebreak_window = Window.partitionBy(*GROUP, "value").orderBy("term")
    return (
        terms_df.join(top_cells_df, TERM_CELL_KEY)
        .withColumn("place", F.row_number().over(tiebreak_window))
        .filter(F.col("place") <= top_k)
        .select(*_report_columns("term", "term", F.col("before") + F.col("place")))
        .filter(F.col("rank") <= top_k)
    )


def _rank_source_pairs(
    terms_df: DataFrame, cells_df: DataFrame, groups_df: DataFrame
) -> DataFrame:
    """Rank source pairs by their term scores summed over the vocabulary, using inclusion-exclusion.

    The baseline assumes every term is absent from both sources. Each source's histogram then
    corrects for its own terms, and a final correction accounts for the terms they share.
    """
    p, q = (F.col(f"{side}.p") for side in ("own", "other"))
    p_absent, q_absent = (F.col(f"{side}.absent") for side in ("own", "other"))
    baseline = _chi_squared_term(p_absent, q_absent)
    n_terms = F.col("terms")

    def with_probabilities(df: DataFrame, *extra_cols: str) -> DataFrame:
        probability = _smoothed_probability(F.col("count"), "total").alias("p")
        return df.join(groups_df, GROUP).select(
            "lang", "group", "absent", probability, *extra_cols
        )

    def sum_by_pair(
        left_df: DataFrame, right_df: DataFrame, join_keys: list[str], value: Column
    ) -> DataFrame:
        joined_df = left_df.alias("own").join(right_df.alias("other"), join_keys)
        return (
            joined_df.groupBy("own.group", "other.group")
            .agg(F.sum(value))
            .toDF(*PAIR, "value")
        )

    sources_df = groups_df.select("lang", "group", "absent")
    vocab_sizes_df = groups_df.select(
        *sources_df.columns, F.col("vocabulary").alias("terms")
    )
    counts_df = cells_df.groupBy(*GROUP, "count").agg(F.sum(n_terms).alias("terms"))
    histograms_df = with_probabilities(counts_df, "terms")
    term_probs_df = with_probabilities(terms_df, "term")
    shared_correction = (
        _chi_squared_term(p, q)
        - _chi_squared_term(p, q_absent)
        - _chi_squared_term(p_absent, q)
        + baseline
    )
    partial_sums = (
        sum_by_pair(vocab_sizes_df, sources_df, ["lang"], n_terms * baseline),
        sum_by_pair(
            histograms_df,
            sources_df,
            ["lang"],
            n_terms * (_chi_squared_term(p, q_absent) - baseline),
        ),
        sum_by_pair(
            sources_df,
            histograms_df,
            ["lang"],
            n_terms * (_chi_squared_term(p_absent, q) - baseline),
        ),
        sum_by_pair(
            term_probs_df,
            term_probs_df.hint("shuffle_hash"),
            ["lang", "term"],
            shared_correction,
        ),
    )
    distances_df = (
        reduce(DataFrame.union, partial_sums)
        .groupBy(*PAIR)
        .agg(F.sum("value").alias("value"))
    )
    other_sources_df = groups_df.select(
        F.col("group").alias("other_group"), F.col("source").alias("other")
    )
    pairs_df = (
        distances_df.join(groups_df, "group")
        .join(other_sources_df, "other_group")
        .filter("source <> other")
    )
    rank_window = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "other")
    return pairs_df.select(
        *_report_columns("pair", "other", F.row_number().over(rank_window))
    )


def _report_columns(part: str, item_col: str, rank: Column) -> list[Column | str]:
    labels = F.lit(part).alias("part"), F.col(item_col).alias("item")
    return [*GROUP, *labels, "value", rank.cast("int").alias("rank")]
