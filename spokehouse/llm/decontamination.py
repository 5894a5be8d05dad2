"""Detect benchmark contamination in training documents by winnowing, using only the DataFrame API.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every k-gram of words and selects the
minimum of every w consecutive hashes. Two texts that share ``k + w - 1`` consecutive words are
guaranteed to share a fingerprint, although only about ``2 / (w + 1)`` of the hashes are selected.
Documents are joined to the benchmark on these fingerprints; each candidate match is then expanded
to a full window and verified against the benchmark text.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.values import let
from spokehouse.llm.documents import DOC_KEY, join_annotations, with_doc_key, pack_rows
from spokehouse.llm.expressions import indices, coalesce_empty_array
from spokehouse.sources.scratch import ScratchWorkspace, materialize

# Non-alphanumeric ASCII characters. They are listed individually rather than as ranges so that the
# character class compiles to a single table lookup.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
POSITION_MASK = (1 << 31) - 1
# Each fingerprint row holds three numbers, so this many rows take under 100 MB in a hash table.
MAX_BROADCAST_FINGERPRINTS = 1_000_000
# Position of the sentinel row emitted for every document, whether or not it has matches.
WHOLE_DOCUMENT = -1


def tokenize_words(text: Column) -> Column:
    """Split ``text`` into words, preserving case. Null yields an empty array."""
    return coalesce_empty_array(F.array_remove(F.split(text, SEPARATOR_PATTERN), ""))


def to_normalized_phrase(words: Column) -> Column:
    """Join ``words`` with spaces and lowercase ASCII letters, the form used to compare windows."""
    return F.translate(
        F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def hash_words(words: Column) -> Column:
    """Hash each word case-insensitively. Case folding beyond ASCII only adds candidate matches."""
    return F.transform(words, lambda word: F.xxhash64(F.upper(word)))


def _sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values with ``combine``, using doubling steps."""

    def combine_shifted(arr: Column, step: int) -> Column:
        length = F.greatest(F.size(arr) - step, F.lit(0))
        return F.zip_with(
            F.slice(arr, 1, length), F.slice(arr, step + 1, length), combine
        )

    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = let(values, partial(combine_shifted, step=step))
        current_width = current_width + step
    return values


def winnow(hashes: Column, span: int) -> Column:
    """Select one k-gram from each ``span``-word window, as ``position`` and ``fingerprint``."""
    gram_size = (span + 1) // 2

    def select_fingerprints(gram_hashes: Column) -> Column:
        def to_fingerprint(sort_key: Column) -> Column:
            position = sort_key.bitwiseAND(POSITION_MASK).cast("int")
            return F.struct(
                position.alias("position"), gram_hashes[position].alias("fingerprint")
            )

        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        sort_keys = F.transform(
            gram_hashes, lambda x, i: x.bitwiseAND(~POSITION_MASK).bitwiseOR(i)
        )
        min_keys = _sliding_reduce(
            sort_keys, span - gram_size + 1, lambda left, right: F.least(left, right)
        )
        return F.transform(F.array_distinct(min_keys), to_fingerprint)

    return let(
        _sliding_reduce(hashes, gram_size, lambda left, right: F.xxhash64(left, right)),
        select_fingerprints,
    )


def compute_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure how much of each row of ``docs`` overlaps with the benchmark.

    A window is any ``window`` consecutive words of a benchmark item; a shorter item forms a single
    window, and an item without words has none. A document word matches if it falls within an
    occurrence of a window. Null and empty texts have no words.

    The result has ``doc_id``, ``n_words``, ``n_hit`` (the number of matched words), the maximal
    ``spans`` of matched words (zero-based, end-exclusive), the distinct non-null ``item_ids``, and
    ``contaminated``, which is true if at least one word and at least ``min_percent`` percent of
    the words match.

    Texts are scanned once, and a task needs memory of about 50 times the size of its longest text.
    Document fingerprints and their surrounding words are shuffled only if the benchmark is too
    large to broadcast.
    """
    with ScratchWorkspace(docs.sparkSession, "decontamination") as workspace:
        word_counts_df, matches_df = _scan(docs, benchmark, window, workspace)
        overlap_df = materialize(
            join_annotations(word_counts_df, matches_df.drop("n_words"), "left"),
            "overlap",
        )
    return overlap_df.select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        coalesce_empty_array(F.col("spans")).alias("spans"),
        coalesce_empty_array(F.col("item_ids")).alias("item_ids"),
        F.coalesce(_is_contaminated(min_percent), F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows that ``compute_benchmark_overlap`` flags as contaminated, keeping all columns."""
    with ScratchWorkspace(docs.sparkSession, "decontamination") as workspace:
        _, matches_df = _scan(docs, benchmark, window, workspace)
        contaminated_df = materialize(
            matches_df.filter(_is_contaminated(min_percent)).select(*DOC_KEY), "overlap"
        )
    return join_annotations(pack_rows(docs), contaminated_df, "left_anti").select(
        "row.*"
    )


def _is_contaminated(min_percent: int) -> Column:
    return 100 * F.col("n_hit") >= min_percent * F.col("n_words")


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every row, and the matches and item IDs of each matching document."""
    windows_df = workspace.keep(_build_benchmark_windows(benchmark, window))
    spans = sorted(
        row.span for row in windows_df.select("span").distinct().collect()
    ) or [window]
    benchmark_fingerprints_df = workspace.keep(
        _build_benchmark_fingerprints(windows_df, spans)
    )
    if benchmark_fingerprints_df.count() <= MAX_BROADCAST_FINGERPRINTS:
        benchmark_fingerprints_df = F.broadcast(benchmark_fingerprints_df)

    def build_fingerprints(hashes: Column) -> Column:
        sentinel_fields = F.lit(WHOLE_DOCUMENT).alias("position"), F.col(
            "doc_hash"
        ).alias("fingerprint")
        return F.concat(
            F.array(F.struct(*sentinel_fields)),
            *(winnow(hashes, span) for span in spans),
        )

    position = F.col("position")
    start = F.col("position") - F.col("offset")
    # Each fingerprint row carries only the words that a window containing it could cover. They are
    # sliced in the same codegen stage that emits the row, so the full word array is not copied.
    context_start = F.greatest(position - window // 2, F.lit(0))
    doc_fingerprints_df = (
        with_doc_key(docs)
        .select(*DOC_KEY, "doc_id", tokenize_words(F.col("text")).alias("words"))
        .withColumn("kept", let(hash_words(F.col("words")), build_fingerprints))
        .select(*DOC_KEY, "doc_id", "words", F.inline_outer("kept"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("words", F.slice("words", context_start + 1, window // 2 + window))
    )
    candidate_phrase = to_normalized_phrase(
        F.slice("words", start - context_start + 1, F.col("size"))
    )
    candidates_df = workspace.keep(
        doc_fingerprints_df.join(
            benchmark_fingerprints_df,
            (F.col("fingerprint") == F.col("test")) & (start >= 0),
            "left",
        )
        .filter((position == WHOLE_DOCUMENT) | F.col("test").isNotNull())
        .select(
            *DOC_KEY,
            "doc_id",
            "n_words",
            start.alias("start"),
            candidate_phrase.alias("phrase"),
        )
    )
    word_counts_df = candidates_df.filter(F.col("start").isNull()).select(
        *DOC_KEY, "doc_id", "n_words"
    )
    return word_counts_df, _verify_candidates(candidates_df, windows_df)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows, with a winnowing ``span`` that guarantees detection."""

    def sliding_windows(words: Column) -> Column:
        num_windows = F.when(
            F.size(words) > 0, F.greatest(F.size(words) - window + 1, F.lit(1))
        )
        return F.transform(
            indices(num_windows), lambda i: F.slice(words, i + 1, window)
        )

    windows_df = benchmark.select(
        "item_id",
        F.explode(let(tokenize_words(F.col("text")), sliding_windows)).alias("words"),
    ).distinct()
    # Round short items down to a power-of-two span, since each span costs a pass over the words.
    span = F.lit(1)
    for span_size in [
        *(1 << exponent for exponent in range(1, (window - 1).bit_length())),
        window,
    ]:
        span = F.when(F.size("words") >= span_size, span_size).otherwise(span)
    return windows_df.withColumn("span", span)


def _build_benchmark_fingerprints(windows_df: DataFrame, spans: list[int]) -> DataFrame:
    """Return each window's size, plus the fingerprint and offset from its first ``span`` words."""
    first_fingerprint = F.lit(None)
    for span in spans:
        span_fingerprint = winnow(hash_words(F.slice("words", 1, span)), span)[0]
        first_fingerprint = F.when(F.col("span") == span, span_fingerprint).otherwise(
            first_fingerprint
        )
    return (
        windows_df.select(
            first_fingerprint.alias("first"), F.size("words").alias("size")
        )
        .select("first.fingerprint", "first.position", "size")
        .toDF("test", "offset", "size")
        .distinct()
    )


def _verify_candidates(candidates_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    words = F.col("words")
    phrases_df = windows_df.select(
        to_normalized_phrase(words), F.size(words), "item_id"
    )
    positions = F.sequence("start", F.col("start") + F.col("size") - 1)
    matches_df = (
        candidates_df.join(phrases_df.toDF("phrase", "size", "item_id"), "phrase")
        .groupBy(*DOC_KEY, "n_words")
        .agg(
            F.collect_set(positions).alias("hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .withColumn("hit", F.sort_array(F.array_distinct(F.flatten("hit"))))
    )
    matched_positions = F.col("hit")
    span_starts = F.filter(
        matched_positions,
        lambda pos, i: ~F.get(matched_positions, i - 1).eqNullSafe(pos - 1),
    )
    inclusive_ends = F.filter(
        matched_positions,
        lambda pos, i: ~F.get(matched_positions, i + 1).eqNullSafe(pos + 1),
    )
    spans = F.zip_with(
        span_starts,
        inclusive_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
    return matches_df.select(
        *DOC_KEY,
        "n_words",
        F.size(matched_positions).cast("long").alias("n_hit"),
        spans.alias("spans"),
        F.sort_array("item_ids").alias("item_ids"),
    )
