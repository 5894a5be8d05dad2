"""Near-duplicate embedding detection using p-stable LSH, verified by exact cosine similarity.

Each LSH key combines an outer and an inner hash, with one hash table per combination. Spark
shuffles on the outer hash, which defines a *cell*, and each task buckets its cell by all the inner
hashes. Vectors are therefore shuffled once per outer hash rather than once per hash table.

Outer hashes get longer as the largest label grows, so a typical cell fits in one task, and their
number increases to maintain recall. Exact duplicates are collapsed first. Oversized cells are
split into blocks, and each pair of blocks (a *tile*) is processed by one task. Tasks return link
counts and a spanning forest rather than the pairs; a pair is counted only in its first shared cell.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.arrays import to_list_array, flag_run_starts
from spokehouse.llm.stable_hashing import HashFamily
from spokehouse.llm.vectors import to_matrix, is_finite, normalize_rows
from spokehouse.operators.graphs import connected_components
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.scratch import ScratchWorkspace, materialize

NODE_SCHEMA = "struct<high long, low long>"
# Minimum target number of cells per label, regardless of its vector count.
MIN_CELLS = 4
# To reduce skew, a cell holding several partitions' worth of rows is split into at most
# MOST_SHARES blocks, even if it fits in one task.
MOST_SHARES, MIN_BLOCK = 8, 128
# Buckets above this size are compared by matrix multiplication instead of pair by pair.
SMALL_BUCKET_SIZE = 48
BLOCK_ENTRIES = 1 << 20


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links vectors with the same label whose cosine similarity is at least ``threshold``.

    At any table size, a pair exactly at the threshold is found with probability at least
    ``recall``. More similar pairs are almost always found, and pairs below the threshold are never
    linked. Each task holds about two blocks of ``block_rows`` vectors, and each shuffle holds
    ``copies_per_pass`` copies of the table.
    """

    threshold: float = 0.93
    recall: float = 0.99
    block_rows: int = 16_384
    copies_per_pass: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")

    def components(self, vectors_df: DataFrame) -> DataFrame:
        """Return the link count and connected component of each input row.

        The input needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. The
        result has ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
        smallest id in the component) and ``kept`` (whether the row has that id).

        A row has no links if its label is null or its vector is null, empty, all zeros or contains
        non-finite values. Vectors of different dimensions are never linked. Duplicate rows count
        as separate vectors and link to each other. A null id is used as ``component_id`` only if
        the component has no other id. Empty input produces an empty result.
        """
        keyed_df = _with_node_ids(vectors_df)
        with ScratchWorkspace(vectors_df.sparkSession, "embedding-dedup") as workspace:
            nodes_df = workspace.keep(
                keyed_df.filter("usable")
                .groupBy("node", "scope")
                .agg(
                    F.first("embedding").alias("embedding"),
                    F.count("*").alias("copies"),
                    F.min("vec_id").alias("first_id"),
                )
            )
            components_df = materialize(
                _assign_components(
                    nodes_df, self._findings(nodes_df, workspace), workspace
                ),
                "linked",
            )
        component_id = F.coalesce("component_id", "vec_id")
        return keyed_df.join(components_df.hint("shuffle_hash"), "node", "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def families(self, max_label_size: int) -> tuple[HashFamily, HashFamily]:
        """Return the outer and inner hash families, splitting the allowed miss rate evenly."""
        miss_rate = (1 - self.recall) / 2
        num_cells = max(2 * max_label_size / self.block_rows, MIN_CELLS)
        return (
            HashFamily.tuned(self.threshold, num_cells, miss_rate, 2 * self.seed),
            HashFamily.tuned(
                self.threshold,
                max(self.block_rows / 8, 2),
                miss_rate,
                2 * self.seed + 1,
            ),
        )

    def _findings(self, nodes_df: DataFrame, workspace: ScratchWorkspace) -> DataFrame:
        """Return the ``links`` count and union-find ``root`` of each linked ``node`` per tile."""
        max_scope_size, total_nodes = (
            nodes_df.groupBy("scope")
            .count()
            .agg(F.max("count"), F.sum("count"))
            .first()
        )
        (outer, inner), threshold = self.families(max_scope_size or 0), self.threshold
        rows_per_partition = (
            (total_nodes or 0)
            * self.copies_per_pass
            // get_shuffle_partitions(nodes_df.sparkSession)
        )

        @F.arrow_udf("array<long>")
        def compute_outer_keys(vectors: pa.Array) -> pa.Array:
            keys = outer.keys(normalize_rows(to_matrix(vectors)))
            return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * outer.size)

        def search_tile(tile: pa.Table) -> pa.Table:
            return _Tile(tile, outer, inner, threshold).findings()

        hashed_df = nodes_df.select(
            "*",
            F.posexplode_outer(compute_outer_keys("embedding")).alias("turn", "key"),
        )
        hashed_df = hashed_df.withColumn("cell", F.xxhash64("scope", "key")).drop(
            "scope", "key"
        )
        blocks_for_skew = F.least(
            F.floor(F.count("*") / max(rows_per_partition, MIN_BLOCK)),
            F.lit(MOST_SHARES),
        )
        blocks_for_memory = F.ceil(F.count("*") / self.block_rows)
        num_blocks = (
            F.greatest(blocks_for_memory, blocks_for_skew).cast("int").alias("blocks")
        )
        oversized_cells_df = workspace.keep(
            hashed_df.groupBy("cell").agg(num_blocks).filter(F.col("blocks") > 1)
        )
        pass_results = []
        for start in range(0, outer.size, self.copies_per_pass):
            pass_df = hashed_df.filter(
                F.col("turn").between(start, start + self.copies_per_pass - 1)
            )
            tiles = _assign_tiles(pass_df, oversized_cells_df).groupBy(
                "turn", "cell", "tile"
            )
            pass_results.append(
                workspace.keep(
                    tiles.applyInArrow(
                        search_tile,
                        f"node {NODE_SCHEMA}, root {NODE_SCHEMA}, links long",
                    )
                )
            )
        return reduce(DataFrame.unionByName, pass_results)


def _with_node_ids(vectors_df: DataFrame) -> DataFrame:
    """Add a 128-bit ``node`` hash, shared by identical valid vectors with the same label."""
    vector = F.col("embedding")
    vec_id = F.col("vec_id").cast("long")
    is_nonzero = F.coalesce(
        (F.array_min(vector) != 0) | (F.array_max(vector) != 0), F.lit(False)
    )
    is_valid = F.col("label").isNotNull() & is_finite(vector) & is_nonzero
    flagged_df = vectors_df.select(
        vec_id.alias("vec_id"), "label", "embedding", is_valid.alias("usable")
    )
    # Salt invalid rows with their id to avoid skew in the final join.
    hash_columns = [
        "usable",
        F.when(~F.col("usable"), F.col("vec_id")),
        "label",
        "embedding",
    ]
    hash_parts = (
        F.xxhash64(F.lit(name), *hash_columns).alias(name) for name in ("high", "low")
    )
    return flagged_df.withColumns(
        {
            "node": F.struct(*hash_parts),
            "scope": F.xxhash64("label", F.size("embedding")),
        }
    )


def _assign_tiles(hashed_df: DataFrame, oversized_cells_df: DataFrame) -> DataFrame:
    """Replicate each vector once per block in its cell; ``side`` is 0 for within-block tiles."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    own_block = F.pmod("node.low", num_blocks)
    other_block = F.col("other")
    replicated_df = hashed_df.join(oversized_cells_df, "cell", "left").withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile_id = F.least(own_block, other_block) * num_blocks + F.greatest(
        own_block, other_block
    )
    side = F.signum(own_block - other_block).cast("byte")
    return replicated_df.select(
        "turn",
        "cell",
        tile_id.alias("tile"),
        side.alias("side"),
        "node",
        "copies",
        "embedding",
    )


def _assign_components(
    nodes_df: DataFrame, tile_links_df: DataFrame, workspace: ScratchWorkspace
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``node`` that has duplicates or links."""
    directions = [("node", "root"), ("root", "node")]
    edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in directions
    ]
    components_df = connected_components(
        tile_links_df.select(F.inline(F.array(*edges)))
    )
    link_counts_df = (
        tile_links_df.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components_df, "node")
    )
    linked_df = workspace.keep(
        nodes_df.join(link_counts_df.hint("shuffle_hash"), "node", "left")
        .select(
            "node",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    # Materialize before the join so Spark can split the skewed partition of a very large component.
    min_ids_df = workspace.keep(
        linked_df.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    return linked_df.join(min_ids_df, "component").select(
        "node", "n_links", "component_id"
    )


def unite(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of ``left[i]`` and ``right[i]`` in a fully path-compressed union-find."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


class _Tile:
    """Similarity search within one block of a cell, or between two of its blocks."""

    def __init__(
        self, rows: pa.Table, outer: HashFamily, inner: HashFamily, threshold: float
    ):
        self.nodes = rows["node"]
        self.threshold = threshold
        self.copies, self.side = (rows[name].to_numpy() for name in ("copies", "side"))
        self.units = normalize_rows(to_matrix(rows["embedding"]))
        self.earlier_cells = outer.keys(self.units).T[: rows["turn"][0].as_py()].copy()
        self.buckets = inner.keys(self.units)
        self.links = np.zeros(len(rows), np.int64)
        self.roots = np.arange(len(rows))

    def findings(self) -> pa.Table:
        """Verify candidate pairs that share a bucket and return the nodes that have links."""
        order = np.argsort(self.buckets, axis=None)
        members = order // self.buckets.shape[1]
        starts = np.flatnonzero(flag_run_starts(self.buckets.ravel()[order]))
        sizes = np.diff(starts, append=len(order))
        # Near-duplicates form largely the same buckets in every hash table, so merge overlapping
        # large buckets into clusters and check each cluster once.
        in_large_bucket = np.repeat(sizes > SMALL_BUCKET_SIZE, sizes)
        cluster_ids = np.arange(len(self.units))
        unite(
            cluster_ids,
            members[in_large_bucket],
            members[np.repeat(starts, sizes)[in_large_bucket]],
        )
        for cluster_id in np.unique(cluster_ids[members[in_large_bucket]]):
            self._check_crowd(np.flatnonzero(cluster_ids == cluster_id))
        remaining_in_bucket = (
            np.repeat(starts + sizes, sizes) - np.arange(len(order)) - 1
        )
        self._check_small_buckets(
            members, np.where(in_large_bucket, 0, remaining_in_bucket), cluster_ids
        )
        linked = np.flatnonzero(self.links)
        node, root = (
            self.nodes.take(indices) for indices in (linked, self.roots[linked])
        )
        return pa.table({"node": node, "root": root, "links": self.links[linked]})

    def _is_ours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        belongs_to_tile = self.side[left] == -self.side[right]
        for cells in self.earlier_cells:
            belongs_to_tile &= cells[left] != cells[right]
        return belongs_to_tile

    def _check_small_buckets(
        self,
        members: np.ndarray,
        remaining_in_bucket: np.ndarray,
        cluster_ids: np.ndarray,
    ) -> None:
        num_vectors = len(self.units)
        encoded_pairs = [np.zeros(0, np.int64)]
        positions = np.flatnonzero(remaining_in_bucket)
        offset = 1
        while len(positions):
            left = members[positions]
            right = members[positions + offset]
            is_candidate = self._is_ours(left, right) & (
                cluster_ids[left] != cluster_ids[right]
            )
            encoded_pairs.append(
                (np.minimum(left, right) * num_vectors + np.maximum(left, right))[
                    is_candidate
                ]
            )
            positions = positions[remaining_in_bucket[positions] > offset]
            offset = offset + 1
        pairs = np.sort(np.concatenate(encoded_pairs))
        pairs = pairs[flag_run_starts(pairs)]
        batch_size = max(BLOCK_ENTRIES // self.units.shape[1], 1)
        for start in range(0, len(pairs), batch_size):
            left, right = np.divmod(pairs[start : start + batch_size], num_vectors)
            is_match = (
                np.einsum("ij,ij->i", self.units[left], self.units[right])
                >= self.threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(self.links, left, self.copies[right])
            np.add.at(self.links, right, self.copies[left])
            unite(self.roots, left, right)

    def _check_crowd(self, members: np.ndarray) -> None:
        unit_vectors = self.units[members]
        batch_size = min(max(BLOCK_ENTRIES // len(members), 1), 64)
        for start in range(0, len(members), batch_size):
            left = members[start : start + batch_size]
            right = members[start:]
            is_match = (
                unit_vectors[start : start + batch_size] @ unit_vectors[start:].T
                >= self.threshold
            )
            is_match &= self._is_ours(left[:, None], right) & (left[:, None] < right)
            self.links[left] += is_match @ self.copies[right]
            self.links[right] += self.copies[left] @ is_match
            rows, columns = np.nonzero(
                is_match & (self.roots[left, None] != self.roots[right])
            )
            unite(self.roots, left[rows], right[columns])
