"""Sample and decode SentencePiece encodings of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    HASH_MULTIPLIER,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_batches,
)
from spokehouse.llm.gumbel_search import sample_top_k_paths
from spokehouse.llm.lattice import Lattice
from spokehouse.llm.vocabulary import Vocabulary

# Larger slices allow more reuse of repeated words, but their lattices take more memory.
SLICE_BYTES = 1 << 20
RESULT_SCHEMA = (
    "doc_id long, "
    "segmentations array<struct<ids array<int>, log_prob double, log_inclusion double>>, "
    "round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, k: int = 2, seed: int = 0
) -> DataFrame:
    """Sample ``k`` distinct ``segmentations`` of each row's full text, without replacement.

    Each sample has its piece ``ids``, its ``log_prob`` among all segmentations and its
    ``log_inclusion``. Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased
    estimates of sums over all segmentations. Sampling depends only on ``seed`` and the row's
    ``doc_id`` and text, so task retries are deterministic. ``round_trip`` is true if every sample
    decodes to the text. A text with fewer than ``k`` segmentations returns all of them: empty text
    has one with no ids, and null text has none. Task memory is a few hundred times the size of the
    longest text.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            seeds = batch["seed"].to_numpy().view(np.uint64)
            columns = segment_batch(batch["text"], seeds, vocabulary, k)
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    doc_id = F.col("doc_id").cast("long")
    seeded_df = docs.select(
        doc_id, "text", F.xxhash64(F.lit(seed), doc_id, "text").alias("seed")
    )
    return seeded_df.mapInArrow(encode_batches, RESULT_SCHEMA)


def decode_piece_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ``ids`` to text, returning null for null input.

    Control pieces are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    text = F.arrow_udf(lambda id_lists: vocabulary.decode(id_lists), "binary")(ids)
    return F.make_valid_utf8(text.cast("string"))


def segment_batch(
    texts: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, k: int
) -> dict[str, pa.Array]:
    """Compute the ``segmentations`` and ``round_trip`` columns for a batch of texts."""
    lattice = Lattice(texts, vocabulary)
    draws = [
        lattice.draw(seeds + seed_offset)
        for seed_offset in np.arange(k, dtype=np.uint64) * HASH_MULTIPLIER
    ]
    word_offsets = lattice.word_offsets.tolist()
    samples, counts = [], []
    for row, (seed, is_valid) in enumerate(
        zip(seeds.tolist(), texts.is_valid().to_pylist())
    ):

        def get_path_suffix(draw_index: int, skipped_words: int) -> np.ndarray:
            edges, starts = draws[draw_index]
            return edges[
                starts[word_offsets[row] + skipped_words] : starts[
                    word_offsets[row + 1]
                ]
            ]

        row_samples = (
            sample_top_k_paths(lattice, get_path_suffix, k, Random(seed))
            if is_valid
            else []
        )
        samples += row_samples
        counts.append(len(row_samples))
    paths, log_probs, log_inclusions = zip(*samples) if samples else ((), (), ())
    pieces = lattice.piece[np.concatenate([np.zeros(0, np.int32), *paths])]
    ids = to_list_array(
        pieces, lengths_to_offsets(np.array([len(path) for path in paths], np.int64))
    )
    scores = [pa.array(values, pa.float64()) for values in (log_probs, log_inclusions)]
    structs = pa.StructArray.from_arrays(
        [ids, *scores], ["ids", "log_prob", "log_inclusion"]
    )
    offsets = lengths_to_offsets(np.array(counts, np.int64))
    row_indices = offsets_to_row_indices(offsets)
    is_match = pc.equal(
        vocabulary.decode(ids), texts.cast(pa.binary()).take(row_indices)
    )
    mismatch_counts = np.bincount(
        row_indices, ~is_match.to_numpy(zero_copy_only=False), len(texts)
    )
    return {
        "segmentations": to_list_array(structs, offsets),
        "round_trip": pa.array(mismatch_counts == 0),
    }
