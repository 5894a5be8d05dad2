"""Exact hard negative mining for contrastive training, using an inverted multi-index.

A hard negative has a different label from its anchor and scores nearly as high as one of the
anchor's positives. Rows that score even higher are excluded, as they are often mislabelled positives.

Rows are hash-partitioned evenly across shards, which avoids skew from a hot label, cell or group of
duplicates. All shards use the same two codebooks. Each task indexes one shard and streams the anchors
through it as queries, and the per-shard results are merged. Anchors are processed in passes of about
one shard's row count, which bounds each shuffle at twice the table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.llm.arrays import flag_run_starts
from spokehouse.llm.multi_index import (
    HIGHEST,
    LOWEST,
    Codebooks,
    MultiIndex,
    fit_codebooks,
)
from spokehouse.llm.vectors import to_matrix, is_finite
from spokehouse.sources.scratch import ScratchWorkspace, materialize

RESULT_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)
MIN_SHARDS = 16
ROWS_PER_CELL = 64
ANCHOR_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines up to ``negatives`` hard negatives for each of an anchor's top ``positives`` positives.

    Components are quantized to ``floor(scale * x)`` and scores are inner products with the anchor,
    so all comparisons are exact. A negative scores between ``low_percent`` and ``high_percent`` of
    its positive's score. The codebooks are fitted on at most ``sample_rows`` rows and only affect
    how early a search can terminate. Each task holds a shard of up to about ``shard_rows`` vectors.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    sample_rows: int = 4096
    shard_rows: int = 131_072

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine training triples from rows with ``vec_id``, ``embedding`` and an integer ``label``.

        Anchors are the rows matching ``is_anchor``, and their positives are the top-scoring other
        rows with the same label. Candidates are ranked by descending score, with ties broken by the
        smaller id. The result has ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
        ``negative_id`` and both scores. Anchor-positive pairs without negatives are omitted.

        A row is dropped if its id, label or vector is null, a component is null or not finite, or
        its score with itself would overflow 62 bits. Shorter vectors are zero-padded. Rows are not
        deduplicated, so duplicates are positives of each other. Other columns are ignored, and
        empty input produces an empty result.
        """
        spark = vectors.sparkSession
        with ScratchWorkspace(spark, "hard-negatives") as workspace:
            valid_df = workspace.keep(self._usable(vectors, is_anchor))
            row_count, anchor_count, width = valid_df.agg(
                F.count("*"), F.count_if("is_anchor"), F.max("width")
            ).first()
            if not anchor_count:
                return spark.createDataFrame([], RESULT_SCHEMA)
            index = self._index(valid_df, row_count, width)
            num_passes = math.ceil(anchor_count / self.shard_rows)
            pass_id = F.pmod(F.xxhash64("row"), num_passes)
            triples = [
                self._triples(
                    index,
                    valid_df.filter(F.col("is_anchor") & (pass_id == i)),
                    workspace,
                )
                for i in range(num_passes)
            ]
        return reduce(DataFrame.unionByName, triples)

    def _usable(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        vector = F.col("embedding")
        max_squared_norm = 2.0**62 / self.scale**2
        max_abs = F.greatest(F.array_max(vector), -F.array_min(vector), F.lit(0.0))
        squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        in_range = (F.pow(max_abs, 2) * F.size(vector) < max_squared_norm) | (
            squared_norm < max_squared_norm
        )
        has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        return vectors.filter(has_id_and_label & is_finite(vector) & in_range).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            "embedding",
            F.size(vector).alias("width"),
            is_anchor.alias("is_anchor"),
        )

    def _index(self, df: DataFrame, row_count: int, width: int) -> ShardedIndex:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(row_count / self.shard_rows), parallelism, MIN_SHARDS
        )
        uniform_hash = F.xxhash64("row") / 2.0**64 + 0.5
        sample = df.filter(uniform_hash <= self.sample_rows / row_count).limit(
            self.sample_rows
        )
        points = _quantize(
            sample.select("embedding").toArrow()["embedding"], self.scale, width
        )
        num_codewords = max(round(math.sqrt(row_count / num_shards / ROWS_PER_CELL)), 2)
        codebooks = fit_codebooks(
            points if len(points) else np.zeros((1, width)), num_codewords
        )
        return ShardedIndex(df, num_shards, _ShardSearch(codebooks, self.scale, width))

    def _triples(
        self, index: ShardedIndex, anchors: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        full_range = F.array(_score_range(F.lit(int(LOWEST)), F.lit(int(HIGHEST))))
        positives = workspace.keep(
            index.best(
                anchors.withColumn("windows", full_range),
                self.positives,
                same_label=True,
            )
        ).select(
            "row",
            "anchor_id",
            (F.col("rank") - 1).alias("window"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        exact_score = F.col("positive_score").cast("decimal(20,0)")
        low = F.ceil(exact_score * self.low_percent / 100)
        high = F.floor(exact_score * self.high_percent / 100)
        window_list = F.collect_list(
            F.struct("window", _score_range(low, high).alias("ends"))
        )
        windows = positives.groupBy("row").agg(
            F.sort_array(window_list)["ends"].alias("windows")
        )
        queries = anchors.join(windows.hint("shuffle_hash"), "row")
        negatives = index.best(queries, self.negatives, same_label=False).drop(
            "anchor_id"
        )
        triples = negatives.join(
            positives.hint("shuffle_hash"), ["row", "window"]
        ).select(
            "anchor_id",
            "positive_id",
            "rank",
            F.col("vec_id").alias("negative_id"),
            "positive_score",
            F.col("score").alias("negative_score"),
        )
        return materialize(triples, "triples")


def _score_range(low: Column, high: Column) -> Column:
    return F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _quantize(vectors: pa.Array, scale: int, width: int) -> np.ndarray:
    return np.floor(to_matrix(vectors, width) * scale).astype(np.int64)


@dataclass(frozen=True)
class ShardedIndex:
    """Splits ``rows`` by row id into ``shards`` partitions, each indexed by the task searching it."""

    rows: DataFrame
    shards: int
    search: _ShardSearch

    def best(self, anchors: DataFrame, limit: int, same_label: bool) -> DataFrame:
        """Return the top ``limit`` other rows, with their ``rank``, per anchor and score window."""
        columns = ["row", "vec_id", "label", "embedding"]
        search = self.search
        candidates = self.rows.select(
            F.pmod(F.hash("row"), self.shards).alias("shard"), *columns
        )
        all_shards = F.explode(F.sequence(F.lit(0), F.lit(self.shards - 1))).alias(
            "shard"
        )
        queries = anchors.select(all_shards, *columns, "windows")
        hits = (
            candidates.unionByName(queries, allowMissingColumns=True)
            .withColumn("asks", F.col("windows").isNotNull())
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("shard", "asks")
            .mapInArrow(
                lambda batches: search.run(batches, limit, same_label),
                "row long, anchor_id long, window int, vec_id long, score long",
            )
        )
        rank_window = Window.partitionBy("row", "window").orderBy(
            F.desc("score"), "vec_id"
        )
        return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= limit
        )


@dataclass(frozen=True)
class _ShardSearch:
    """Indexes and searches shards in a task. Each shard's candidates must precede its anchors."""

    codebooks: Codebooks
    scale: int
    width: int

    def run(
        self, batches: Iterator[pa.RecordBatch], limit: int, same_label: bool
    ) -> Iterator[pa.RecordBatch]:
        indexed_shard = None
        for (shard, is_query), blocks in groupby(
            _split_into_blocks(batches), _get_block_key
        ):
            if not is_query:
                candidates = pa.Table.from_batches(blocks).sort_by("vec_id")
                indexed_shard = shard
                index = MultiIndex(self._vectors(candidates), self.codebooks)
                candidate_cols = {
                    name: candidates[name].to_numpy()
                    for name in ("row", "vec_id", "label")
                }
            elif shard == indexed_shard:
                for anchors in blocks:
                    yield self._answer(
                        index, candidate_cols, anchors, limit, same_label
                    )

    def _vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return _quantize(rows["embedding"], self.scale, self.width)

    def _answer(
        self,
        index: MultiIndex,
        candidate_cols: dict[str, np.ndarray],
        anchors: pa.RecordBatch,
        limit: int,
        same_label: bool,
    ) -> pa.RecordBatch:
        anchor_cols = {name: anchors[name].to_numpy() for name in candidate_cols}

        def is_eligible(anchor: np.ndarray, candidate: np.ndarray) -> np.ndarray:
            labels_match = (
                anchor_cols["label"][anchor] == candidate_cols["label"][candidate]
            )
            return (labels_match == same_label) & (
                anchor_cols["row"][anchor] != candidate_cols["row"][candidate]
            )

        counts = anchors["windows"].value_lengths().to_numpy()
        bounds = anchors["windows"].flatten()
        has_window = np.arange(counts.max()) < counts[:, None]
        lows = np.full(has_window.shape, HIGHEST)
        highs = np.full(has_window.shape, LOWEST)
        lows[has_window], highs[has_window] = (
            bounds.field(name).to_numpy() for name in ("low", "high")
        )
        hits = index.search(self._vectors(anchors), lows, highs, limit, is_eligible)
        return pa.record_batch(
            {
                "row": anchor_cols["row"][hits.query],
                "anchor_id": anchor_cols["vec_id"][hits.query],
                "window": hits.window.astype(np.int32),
                "vec_id": candidate_cols["vec_id"][hits.row],
                "score": hits.score,
            }
        )


def _get_block_key(block: pa.RecordBatch) -> tuple[int, bool]:
    return block["shard"][0].as_py(), block["asks"][0].as_py()


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into bounded blocks, each with only candidates or only anchors of one shard."""
    for batch in batches:
        keys = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("shard", "asks")
        )
        is_block_start = flag_run_starts(*keys)
        is_block_start[::ANCHOR_BLOCK_SIZE] = True
        starts = np.flatnonzero(is_block_start)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)
