"""Merge parts of a dataset that have few keys in common, without a full shuffle.

Late-arriving data affects only a few keys of a daily partition. The keys of all but the largest
part in each partition are therefore hashed into a fixed-size bitmap (a single-hash Bloom filter).
Only the rows of the largest part that match the bitmap are shuffled and merged with the other
parts. A saturated bitmap produces more false positives but does not change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.session import is_large

# Maximum number of 64-bit words in the bitmap, which is broadcast as a table.
WORDS = 2**19


def merge_overlapping_parts(
    df: DataFrame,
    partition_col: Column,
    part_col: Column,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the equivalent of ``merge_fn(df)``, skipping the shuffle for most non-overlapping rows.

    ``merge_fn`` must reduce each key to one row and leave single-row keys unchanged. ``keys`` must
    be unique within each ``part_col`` value, and equal keys must have the same ``partition_col``.
    ``df`` is scanned several times, so it should be materialized or cached.
    """
    if not is_large(df):
        return merge_fn(df)
    label_cols = [
        F.coalesce(value.cast("string"), F.lit(""))
        for value in (partition_col, part_col)
    ]
    label = F.concat_ws("/", *label_cols)
    part_sizes = df.groupBy(label_cols[0].alias("folder"), label.alias("label")).count()
    largest_parts = (
        part_sizes.groupBy("folder").agg(F.max_by("label", "count")).collect()
    )
    is_largest = label.isin([name for _, name in largest_parts])
    smaller_parts_df = df.filter(~is_largest)

    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, 64).cast("int")
    )
    bitmap = smaller_parts_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.filter(is_largest).join(
        F.broadcast(bitmap), word_index == F.col("_word"), "left"
    )
    may_overlap = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    merged_df = merge_fn(
        probed_df.filter(may_overlap)
        .drop("_word", "_bits")
        .unionByName(smaller_parts_df)
    )
    return merged_df.unionByName(
        probed_df.filter(~may_overlap).select(*merged_df.columns)
    )
