"""Content-based sharding of a corpus, so that per-shard indexes find every repeated window.

Comparing each document with each shard would be quadratic. Instead, every window has an anchor:
its n-gram with the lowest hash (a minimizer), which equal windows share. Windows whose anchor
occurs once are unique and are dropped. The rest are routed to a shard by their anchor alone:

- A rare anchor is assigned to a shard derived from one of its documents. Adjacent anchors usually
  pick the same one, so a near-duplicate is shuffled as a few long passages.
- A frequent anchor gets its own shard, whose identical passages are deduplicated before the shuffle.
- If a shard's distinct passages are still too large for one task, they are resharded the same way,
  using longer anchors that fewer windows share. The longest possible anchor is the whole window.

The final shards are indexed and searched regardless of size. Anchor hashes only affect routing, so
a collision adds work but does not change the result. Aggregates are materialized before being
joined back to their rows, which lets Spark split a skewed key in that join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.values import let
from spokehouse.llm.arrays import (
    HASH_MULTIPLIER,
    splitmix64,
    flag_run_starts,
    slice_batches,
    sliding_reduce,
    find_true_runs,
)
from spokehouse.llm.disk_queue import build_spillable_table
from spokehouse.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_annotations,
    with_doc_key,
)
from spokehouse.llm.expressions import coalesce_empty_array
from spokehouse.sources.scratch import ScratchWorkspace, materialize

RARE_ANCHOR_MAX_COUNT = 32
# Each block of this many window lengths in a document maps to one shard.
SHARD_LOCALITY_SPAN = 128
# Each resharding level reduces the number of candidate anchors per window by this factor.
NARROWING_FACTOR = 16
# Key columns for the start of a run of windows in its document, and of the segment being sharded.
PLACE = [*DOC_KEY, "first"]
PIECE = [*DOC_KEY, "base"]


class WindowConfig(NamedTuple):
    """Defines a window of ``length`` units, with anchors of ``gram`` consecutive units.

    ``values`` encodes a batch of texts as one number per unit, plus text offsets. ``units`` splits a
    text into units, ``measure`` counts them, and ``cut`` slices out a passage by zero-based start
    and length. A passage includes up to ``tail`` extra units, so the same search also finds repeats
    of windows of ``length + tail`` units.
    """

    length: int
    gram: int
    values: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    units: Callable[[Column], Column]
    measure: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]
    tail: int = 0

    @property
    def sizes(self) -> list[int]:
        """The window lengths for which repeats are detected."""
        return sorted({self.length, self.length + self.tail})

    def with_longer_anchors(self) -> WindowConfig:
        """Return a copy with longer anchors for the next sharding level."""
        return self._replace(
            gram=self.length - (self.length - self.gram) // (NARROWING_FACTOR + 1)
        )


# Takes passages in corpus order, with their ``text`` and window ``count``. Returns the size of the
# longest repeated window starting at each unit (zero if none), and the passage offsets.
RepeatFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def with_repeats(
    docs: DataFrame,
    config: WindowConfig,
    find_repeats: RepeatFinder,
    keep_first: bool,
    index_bytes: int,
    max_shard_bytes: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``repeats`` (possibly overlapping unit spans) for each row.

    Each span is covered by repeated windows of one ``size``. With ``keep_first``, a window's first
    occurrence does not count as a repeat, and ``find_repeats`` must follow the same rule. It receives
    whole shards, about ``index_bytes`` at a time; much larger inputs are spilled to a memory-mapped
    file. Shards above ``max_shard_bytes`` are split until the anchors cannot get any longer.
    """
    full_range = {"base": F.lit(0), "count": F.lit(2**31 - 1)}
    segments = with_doc_key(docs).select(*DOC_KEY, "text").withColumns(full_range)
    run_dfs = []
    with ScratchWorkspace(docs.sparkSession, "passages") as workspace:
        while segments is not None:
            passages, distinct_passages = _shard_passages(segments, config, workspace)
            is_known_repeat = (F.col("copied") & F.lit(not keep_first)).alias("known")
            originals, segments = (
                distinct_passages.select(
                    "shard", "origin.*", "count", "text", is_known_repeat
                ),
                None,
            )
            shard_sizes = originals.groupBy("shard").agg(
                F.sum(F.octet_length("text")).alias("bytes")
            )
            oversized_shards = workspace.keep(
                shard_sizes.filter(F.col("bytes") > max_shard_bytes)
            )
            if config.gram < config.length and not oversized_shards.isEmpty():
                to_reshard = originals.join(oversized_shards, "shard", "left_semi")
                segments = to_reshard.withColumnRenamed("first", "base").repartition(
                    *PIECE
                )
                originals = originals.join(oversized_shards, "shard", "left_anti")
                config = config.with_longer_anchors()
            run_dfs.append(
                _search_shards(originals, config.sizes, find_repeats, index_bytes)
            )
            run_dfs.append(
                _find_duplicate_passages(
                    passages, distinct_passages, config.sizes, keep_first
                )
            )
        runs = reduce(DataFrame.unionByName, run_dfs)
        end = F.col("first") + F.col("count") + F.col("size") - 1
        span = F.struct(F.col("first").alias("start"), end.alias("end"), "size")
        repeats = materialize(
            runs.groupBy(*DOC_KEY).agg(F.collect_set(span).alias("repeats")), "repeats"
        )
    annotated_docs = join_annotations(with_doc_key(docs), repeats, "left")
    return annotated_docs.select(
        F.col("doc_id").cast("long"),
        "text",
        coalesce_empty_array(F.col("repeats")).alias("repeats"),
    )


def compute_repeat_coverage(
    repeats: pa.Array, size: int, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the batch's units covered by ``repeats`` of ``size``, and the merged spans."""
    size_mask = repeats.flatten().field("size").to_numpy() == size
    spans = repeats.flatten().filter(size_mask)
    text_idx = np.repeat(np.arange(len(repeats)), repeats.value_lengths().to_numpy())[
        size_mask
    ]
    # Pad each text by one unit so that spans of adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        padded_offsets[text_idx] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    order = np.argsort(starts)
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > max_ends[:-1]
    starts, ends, text_idx = (
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
        text_idx[order][is_span_start],
    )
    boundaries = np.column_stack([starts - text_idx, ends - text_idx]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=offsets[-1])
    is_covered = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
    span_bounds = [
        pa.array(bound - padded_offsets[text_idx], pa.int32())
        for bound in (starts, ends)
    ]
    list_offsets = pa.array(
        np.searchsorted(text_idx, np.arange(len(offsets))), pa.int32()
    )
    return is_covered, pa.ListArray.from_arrays(
        list_offsets, pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    )


def _shard_passages(
    segments: DataFrame, config: WindowConfig, workspace: ScratchWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return the passages of ``segments`` that may repeat, and the distinct ones with their ``origin``."""
    anchors = workspace.keep(_extract_anchors(segments, config))
    routes = workspace.keep(
        _build_shard_routes(anchors, workspace.keep(_assign_shards(anchors, config)))
    )
    workspace.free(anchors)
    passages = workspace.keep(_extract_passages(segments, routes, config))
    position = F.struct(*PLACE)
    distinct_passages = passages.groupBy("shard", "digest", "count").agg(
        F.first("text").alias("text"),
        F.min(position).alias("origin"),
        F.max(position).alias("last"),
    )
    return passages, workspace.keep(
        distinct_passages.withColumn("copied", F.col("origin") != F.col("last"))
    )


def _extract_anchors(segments: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the runs of windows sharing an ``anchor``; ``twice`` is set if it recurs within the run."""
    window_length = config.length
    gram_length = config.gram
    encode = config.values
    index_mask = np.uint64(0xFFFFFFFF)

    def find_anchor_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 1 << 17):
            unit_values, offsets = encode(batch["text"])
            if len(unit_values) < window_length:
                continue
            gram_hashes = splitmix64(
                sliding_reduce(
                    unit_values,
                    gram_length,
                    lambda a, b: (a ^ a >> np.uint64(29)) * HASH_MULTIPLIER + b,
                )
            )
            sort_keys = gram_hashes & ~index_mask | np.arange(
                len(gram_hashes), dtype=np.uint64
            )
            minimizers = sliding_reduce(
                sort_keys, window_length - gram_length + 1, np.minimum
            )
            # Split runs where the minimizer changes, and where a text's windows begin and end.
            is_run_start = flag_run_starts(minimizers)
            ends = np.minimum(
                offsets[1:] - window_length + 1,
                offsets[:-1] + batch["count"].to_numpy(),
            )
            for bounds in (offsets, ends):
                is_run_start[bounds[(bounds >= 0) & (bounds < len(is_run_start))]] = (
                    True
                )
            starts = np.flatnonzero(is_run_start)
            counts = np.diff(starts, append=len(is_run_start))
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts < ends[text_idx]
            starts, counts, text_idx = (
                starts[in_bounds],
                counts[in_bounds],
                text_idx[in_bounds],
            )
            anchors = gram_hashes[minimizers[starts] & index_mask].view(np.int64)
            group_starts = np.flatnonzero(flag_run_starts(anchors, text_idx))
            doc_positions = (
                starts - offsets[text_idx] + batch["base"].to_numpy()[text_idx]
            )
            if len(group_starts):
                yield pa.record_batch(
                    {
                        **{
                            name: batch[name].take(text_idx[group_starts])
                            for name in PIECE
                        },
                        "first": doc_positions[group_starts].astype(np.int32),
                        "count": np.add.reduceat(counts, group_starts).astype(np.int32),
                        "anchor": anchors[group_starts],
                        "twice": np.diff(group_starts, append=len(starts)) > 1,
                    }
                )

    schema = (
        f"{DOC_KEY_SCHEMA}, base int, first int, count int, anchor long, twice boolean"
    )
    return segments.select(*PIECE, "count", "text").mapInArrow(find_anchor_runs, schema)


def _assign_shards(anchors: DataFrame, config: WindowConfig) -> DataFrame:
    """Assign a ``shard`` to each anchor that occurs more than once."""
    block_idx = F.floor(F.col("first") / (SHARD_LOCALITY_SPAN * config.length))
    doc_shard = F.col("doc_hash").bitwiseAND(~0xFFFF) + block_idx % 0x10000
    shard = F.when(F.col("times") <= RARE_ANCHOR_MAX_COUNT, F.col("home")).otherwise(
        F.col("anchor")
    )
    return (
        anchors.groupBy("anchor")
        .agg(
            F.sum(F.col("twice").cast("int") + 1).alias("times"),
            F.min(doc_shard).alias("home"),
        )
        .filter(F.col("times") > 1)
        .select("anchor", shard.alias("shard"))
    )


def _build_shard_routes(anchors: DataFrame, shards: DataFrame) -> DataFrame:
    """Return, for each segment, the maximal ``runs`` of windows routed to the same shard."""
    run_struct = F.struct(
        "first", (F.col("first") + F.col("count")).alias("end"), "shard"
    )
    routed = (
        anchors.join(shards.hint("shuffle_hash"), "anchor")
        .groupBy(*PIECE)
        .agg(F.sort_array(F.collect_set(run_struct)).alias("runs"))
    )
    runs = F.col("runs")

    def can_merge(left: Column, right: Column) -> Column:
        is_mergeable = (left["end"] == right["first"]) & (
            left["shard"] == right["shard"]
        )
        return F.coalesce(is_mergeable, F.lit(False))

    def merge_runs(first_run: Column, last_run: Column) -> Column:
        return first_run.withField("end", last_run["end"])

    first_runs = F.filter(runs, lambda run, i: ~can_merge(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: ~can_merge(run, F.get(runs, i + 1)))
    return routed.select(
        *PIECE, F.zip_with(first_runs, last_runs, merge_runs).alias("runs")
    )


def _extract_passages(
    segments: DataFrame, routes: DataFrame, config: WindowConfig
) -> DataFrame:
    def slice_passages(units: Column) -> Column:
        def build_passage(run: Column) -> Column:
            start = run["first"] - F.col("base")
            count = run["end"] - run["first"]
            length = F.least(
                count + (config.sizes[-1] - 1), config.measure(units) - start
            )
            fields = {"shard": run["shard"], "first": run["first"], "count": count}
            fields |= {"length": length, "text": config.cut(units, start, length)}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        return F.transform("runs", build_passage)

    routed = segments.join(routes.hint("shuffle_hash"), PIECE)
    passages = routed.select(
        *DOC_KEY, F.inline(let(config.units(F.col("text")), slice_passages))
    )
    return passages.withColumn("digest", _digest(F.col("text")))


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _batch_by_shard(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (group ID, batch) pairs, where each group is about ``target_bytes`` of whole shards."""
    group_id, group_bytes, last_shard = 0, 0, None
    for batch in slice_batches(batches, max(target_bytes // 4, 1)):
        shards = batch["shard"].to_numpy()
        carryover_rows = int(np.count_nonzero(shards == last_shard))
        if group_bytes >= target_bytes and carryover_rows < len(batch):
            if carryover_rows:
                yield group_id, batch.slice(0, carryover_rows)
            group_id = group_id + 1
            group_bytes = 0
            batch = batch.slice(carryover_rows)
        yield group_id, batch
        group_bytes = group_bytes + batch["text"].nbytes
        last_shard = shards[-1]


def _search_shards(
    passages: DataFrame, sizes: list[int], find_repeats: RepeatFinder, index_bytes: int
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_batch_by_shard(batches, index_bytes), itemgetter(0)):
            table = build_spillable_table(map(itemgetter(1), group), 2 * index_bytes)
            (repeat_lengths, offsets), row_offset = find_repeats(table), 0
            for batch in table.to_batches():
                batch_offsets = offsets[row_offset : row_offset + len(batch) + 1]
                row_offset = row_offset + len(batch)
                for size in sizes:
                    yield _build_runs_batch(
                        batch,
                        repeat_lengths[batch_offsets[0] : batch_offsets[-1]] >= size,
                        batch_offsets - batch_offsets[0],
                        size,
                    )

    # Skip shards where every passage is already known to repeat in full; a search would add nothing.
    all_known = F.bool_and("known").over(Window.partitionBy("shard"))
    unresolved = (
        passages.repartition("shard").withColumn("known", all_known).filter("NOT known")
    )
    sorted_passages = unresolved.sortWithinPartitions("shard", *PLACE)
    return sorted_passages.mapInArrow(
        search_partition, f"{DOC_KEY_SCHEMA}, first int, count int, size int"
    )


def _build_runs_batch(
    passages: pa.RecordBatch, is_repeated: np.ndarray, offsets: np.ndarray, size: int
) -> pa.RecordBatch:
    starts, ends = find_true_runs(is_repeated)
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    doc_positions = (
        passages["first"].to_numpy()[passage_idx] + starts - offsets[passage_idx]
    )
    run_columns = {
        "first": doc_positions,
        "count": ends - starts,
        "size": np.full_like(doc_positions, size),
    }
    return pa.record_batch(
        {name: passages[name].take(passage_idx) for name in DOC_KEY}
        | {name: values.astype(np.int32) for name, values in run_columns.items()}
    )


def _find_duplicate_passages(
    passages: DataFrame,
    distinct_passages: DataFrame,
    sizes: list[int],
    keep_first: bool,
) -> DataFrame:
    duplicates = distinct_passages.filter("copied").select("digest", "count", "origin")
    occurrences = passages.join(duplicates.hint("shuffle_hash"), ["digest", "count"])
    if keep_first:
        occurrences = occurrences.filter(F.struct(*PLACE) != F.col("origin"))
    window_count = F.least("count", F.col("length") - F.col("size") + 1).alias("count")
    occurrences_by_size = occurrences.withColumn("size", F.explode(F.lit(sizes)))
    return occurrences_by_size.select(*PLACE, window_count, "size").filter(
        F.col("count") > 0
    )
