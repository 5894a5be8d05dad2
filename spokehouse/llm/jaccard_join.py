"""Near-duplicate clustering by an exact Jaccard join of word shingles, using signature trees.

No tree holds the whole corpus. Exact filters first select the sets to compare, without false negatives:

1. Identical sets are deduplicated.
2. A similar pair shares several of its lowest-hashed shingles, so a set whose lowest shingles occur
   nowhere else has no match. This prunes most documents using a quarter of their shingles.
3. Prefix filtering: a similar pair shares one of its rarest shingles (Xiao et al., 2008). Those
   shingles are the blocking keys, so frequent boilerplate creates very few blocks.
4. Blocks are split into tiles of bounded weight, and each tile is joined with signature trees. Tiles
   of the same block are then compared only for sets that are not yet connected and could overlap
   enough, so a very large cluster of near duplicates takes linear work.

Aggregates are materialized before they are joined back to their rows, because Spark only splits a
skewed key in a join that reshuffles both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    rebatch_by_key,
    concat_ranges,
    flag_run_starts,
    slice_batches,
    split_words,
    segmented_sum,
    hash_words,
)
from spokehouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_annotations,
    with_doc_key,
    pack_rows,
)
from spokehouse.llm.signature_tree import find_spanning_links
from spokehouse.llm.tiling import Tiling
from spokehouse.operators.graphs import connected_components
from spokehouse.sources.scratch import ScratchWorkspace, materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    A shingle is a 64-bit hash of ``words`` consecutive words, split on ASCII whitespace and
    ASCII-lowercased. A shorter text produces one shingle. A null or blank text has no shingles and
    never matches. Each task joins tiles of about ``tile_shingles`` shingles or ``tile_sets`` texts,
    and needs memory of about twenty times the size of its longest text.
    """

    words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 19
    tile_sets: int = 256

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the smallest non-null id in the row's connected component, including its own.
        """
        grouped_df = self._grouped(docs)
        component_ids = grouped_df.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        return grouped_df.join(
            materialize(component_ids, "components"), "group"
        ).select(
            "doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, with all columns of ``docs``.

        Ties between rows with the same id are broken by a hash of their values, so reruns are deterministic.
        """
        sort_key = F.struct(F.col("doc_id").isNull(), *DOC_KEY)
        canonical_keys = (
            self._grouped(docs).groupBy("group").agg(F.min(sort_key).alias("first"))
        )
        tiebreaker = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
        rows = (
            pack_rows(docs)
            .groupBy(*DOC_KEY)
            .agg(F.min_by("row", tiebreaker).alias("row"))
        )
        return join_annotations(
            rows, canonical_keys.select("first.*").select(*DOC_KEY), "left_semi"
        ).select("row.*")

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``DOC_KEY``, ``doc_id``, ``size`` and ``group`` id."""
        tiling = Tiling(self.percent, self.tile_shingles, self.tile_sets)
        with ScratchWorkspace(docs.sparkSession, "jaccard") as workspace:
            profiles = self._profiles(docs).withColumn(
                "row", F.monotonically_increasing_id()
            )
            profiles = workspace.keep(profiles)
            distinct_sets = workspace.keep(
                profiles.groupBy("digest").agg(F.min("row").alias("node"))
            )
            candidates = workspace.keep(self._suspects(profiles, distinct_sets))
            rows = workspace.keep(
                profiles.join(distinct_sets, "digest").select(
                    *DOC_KEY, "doc_id", "size", "node"
                )
            )
            workspace.free(profiles)
            texts = join_annotations(with_doc_key(docs), candidates).select(
                "node", "size", "text"
            )
            candidates = workspace.keep(texts.dropDuplicates(["node"]))
            members = workspace.keep(self._block_members(candidates, workspace))
            members = workspace.keep(tiling.with_tile_counts(members, workspace))
            intra_tile_edges = workspace.keep(
                self._links(tiling.single_tiles(members), candidates)
            )
            classes = connected_components(intra_tile_edges)
            cross_tile_edges = workspace.keep(
                self._links(tiling.tile_pairs(members, classes, workspace), candidates)
            )
            rows = rows.withColumnRenamed("node", "group")
            for component_map in (classes, connected_components(cross_tile_edges)):
                rows = rows.join(
                    component_map.withColumnRenamed("node", "group"), "group", "left"
                )
                rows = rows.select(
                    *DOC_KEY,
                    "doc_id",
                    "size",
                    F.coalesce("component", "group").alias("group"),
                )
            return materialize(rows, "near-duplicates")

    def _profiles(self, docs: DataFrame) -> DataFrame:
        """Compute each row's set ``digest``, its ``lowest`` shingles and how many may be unique to it."""
        shingle_width, percent = self.words, self.percent

        def prefix_margin(size: np.ndarray) -> np.ndarray:
            return 4 + size // 25

        def compute_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                tokens, offsets = build_shingle_sets(batch["text"], shingle_width)
                size = np.diff(offsets)
                min_overlap = -(-percent * size // 100)
                prefix_length = np.minimum(
                    size, size - min_overlap + prefix_margin(size)
                )
                prefix_tokens = tokens[concat_ranges(offsets[:-1], prefix_length)].view(
                    np.int64
                )
                digests = np.column_stack(
                    [
                        segmented_sum(tokens, offsets),
                        segmented_sum(splitmix64(tokens), offsets),
                    ]
                )
                # Empty sets must not match each other, so use the document key as their digest.
                keys = np.column_stack(
                    [batch[name].to_numpy() for name in DOC_KEY]
                ).view(np.uint64)
                digests[size == 0] = keys[size == 0]
                yield pa.record_batch(
                    {
                        **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
                        "size": size.astype(np.int32),
                        "digest": to_binary_array(
                            digests.ravel(), 16 * np.arange(len(offsets))
                        ),
                        "lowest": to_list_array(
                            prefix_tokens, lengths_to_offsets(prefix_length)
                        ),
                        "may_be_private": prefix_length
                        - np.minimum(prefix_margin(min_overlap), min_overlap),
                    }
                )

        schema = (
            f"{DOC_KEY_SCHEMA}, doc_id long, size int, digest binary, lowest array<long>, "
            "may_be_private long"
        )
        keyed_df = with_doc_key(docs).withColumn("doc_id", F.col("doc_id").cast("long"))
        return keyed_df.mapInArrow(compute_profiles, schema)

    def _suspects(self, profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Return the distinct sets that may have a match, as ``node``, ``size`` and one ``DOC_KEY``."""
        distinct_df = profiles.withColumnRenamed("row", "node").filter(
            F.col("size") > 0
        )
        distinct_df = distinct_df.join(
            distinct_sets.hint("shuffle_hash"), "node", "left_semi"
        )
        unique_token_counts = (
            distinct_df.select("node", F.explode("lowest").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("times"), F.min("node").alias("node"))
            .filter(F.col("times") == 1)
            .groupBy("node")
            .count()
        )
        return (
            distinct_df.join(unique_token_counts, "node", "left")
            .filter(F.coalesce("count", F.lit(0)) <= F.col("may_be_private"))
            .select(*DOC_KEY, "node", "size")
        )

    def _block_members(
        self, candidates: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Assign sets to blocks, with ``reach`` bounding their overlap with any set in that ``block``.

        A shingle's block id is the smallest node that contains it, so the many shingles shared by
        two near duplicates collapse into a single block.
        """
        shingle_width = self.words

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                tokens, offsets = build_shingle_sets(batch["text"], shingle_width)
                token_lists = to_list_array(tokens.view(np.int64), offsets)
                yield batch.select(["node", "size"]).append_column(
                    "tokens", token_lists
                )

        shingle_sets = candidates.mapInArrow(
            tokenize, "node long, size int, tokens array<long>"
        )
        tokens = shingle_sets.select("node", "size", F.explode("tokens").alias("token"))
        shared_tokens = workspace.keep(
            tokens.groupBy("token")
            .agg(F.count("*").alias("times"), F.min("node").alias("block"))
            .filter(F.col("times") > 1)
        )
        frequency_window = Window.partitionBy("node").orderBy(F.desc("times"), "token")
        rank = F.col("rank")
        size = F.col("size").cast("long")
        return (
            tokens.join(shared_tokens.hint("shuffle_hash"), "token")
            .withColumn("rank", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * rank >= self.percent * size)
            .groupBy("node", size.alias("size"), "block")
            .agg(F.max("rank").alias("reach"))
        )

    def _links(self, cells: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join each cell with signature trees and return edges between classes, in both directions."""
        shingle_width, percent = self.words, self.percent

        def join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "cell", 1 << 19):
                tokens, offsets = build_shingle_sets(batch["text"], shingle_width)
                cell_ids, classes, is_left, is_right = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("cell", "class", "left", "right")
                )
                bounds = np.append(
                    np.flatnonzero(flag_run_starts(cell_ids)), len(cell_ids)
                )
                links = []
                for start, end in zip(bounds, bounds[1:]):
                    cell_offsets = offsets[start : end + 1]
                    sides = np.flatnonzero(is_left[start:end]), np.flatnonzero(
                        is_right[start:end]
                    )
                    cell_links = find_spanning_links(
                        tokens[cell_offsets[0] : cell_offsets[-1]],
                        cell_offsets - cell_offsets[0],
                        sides,
                        classes[start:end],
                        percent,
                    )
                    links += [(start + src, start + dst) for src, dst in cell_links]
                edges = classes[np.array(links, np.int64).reshape(-1, 2)]
                yield pa.record_batch(
                    {"node": edges.ravel(), "neighbour": edges[:, ::-1].ravel()}
                )

        cell_texts = (
            candidates.select("node", "text")
            .join(cells.hint("shuffle_hash"), "node")
            .drop("node")
        )
        partitioned_df = cell_texts.repartition("cell").sortWithinPartitions("cell")
        return partitioned_df.mapInArrow(join_cells, "node long, neighbour long")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and their offsets."""
    words = split_words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    # Zero-pad each text so that a short one still produces a full-width shingle.
    hashes = np.insert(hash_words(words), np.repeat(words.offsets[1:], width), 0)
    shingles = hashes[: len(hashes) - width + 1]
    for step in range(1, width):
        shingles = splitmix64(shingles) + hashes[step : step + len(shingles)]
    starts = words.offsets[:-1] + width * np.arange(len(counts))
    counts = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    tokens = splitmix64(shingles[concat_ranges(starts, counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    is_first = flag_run_starts(tokens)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return tokens[distinct_indices], np.searchsorted(distinct_indices, offsets)
