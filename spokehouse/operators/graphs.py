"""Connected components and greedy matching, implemented as iterative joins on an edge table.

Each iteration is checkpointed to shared storage, which truncates the lineage and limits the cost
of a lost executor to the current iteration. A checkpoint is deleted once the next one is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from spokehouse.sources.scratch import ScratchWorkspace, materialize

# Maximum number of candidates that a single task matches in memory.
MAX_CANDIDATES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a ``neighbour`` other than itself.

    Edges must be given in both directions. Uses randomised contraction (Boegeholz, Brand and
    Todor, 2020): each node is mapped to the node with the lowest hash among itself and its
    neighbours. This removes a constant fraction of the nodes on average, so even a long chain
    converges in a logarithmic number of iterations.
    """
    with ScratchWorkspace(edges.sparkSession, "components") as workspace:
        mappings: list[DataFrame] = []
        edges = workspace.keep(_simplify_edges(edges))
        while not edges.isEmpty():
            hashed_endpoints = [
                F.struct(
                    F.xxhash64(F.lit(len(mappings)), endpoint).alias("hash"),
                    F.col(endpoint).alias("node"),
                )
                for endpoint in ("node", "neighbour")
            ]
            mapping = edges.groupBy("node").agg(
                F.min(F.least(*hashed_endpoints))["node"].alias("component")
            )
            mappings.append(workspace.keep(mapping))
            contracted = _remap_nodes(
                _remap_nodes(edges, "node", mappings[-1]), "neighbour", mappings[-1]
            )
            previous_edges, edges = edges, workspace.keep(_simplify_edges(contracted))
            workspace.free(previous_edges)
        if not mappings:
            return edges.select("node", F.col("node").alias("component")).limit(0)
        # Compose the mappings in reverse so that each join is bounded by the size of its iteration.
        components = reduce(
            lambda acc, mapping: _remap_nodes(mapping, "component", acc),
            reversed(mappings),
        )
        return materialize(components, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("node") != F.col("neighbour"))
        .select("node", "neighbour")
        .distinct()
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_moved")
    )
    remapped = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("_moved", column)
    )
    return remapped.select(*df.columns)


def greedy_matching(
    candidates: DataFrame,
    group_col: str,
    left_col: str,
    right_col: str,
    cost_col: str,
    max_per_task: int = MAX_CANDIDATES_PER_TASK,
) -> DataFrame:
    """Greedily match the candidate pairs of each group in ascending order of cost.

    Ties are broken by ``left_col`` and then ``right_col``. A candidate is accepted unless one of
    its endpoints is already matched. Groups with at most ``max_per_task`` candidates are matched
    directly in a single task, and larger groups are split into connected components. Components
    that are still too large are pruned until they fit: mutual best pairs, which greedy matching
    always selects, are accepted and all candidates sharing an endpoint with them are removed.
    """
    columns = candidates.columns
    order_by = [cost_col, left_col, right_col]
    accepted_dfs, is_split = [], False
    with ScratchWorkspace(candidates.sparkSession, "matching") as workspace:
        candidates = workspace.keep(
            candidates.withColumn("_part", F.xxhash64(group_col))
        )
        while True:
            sizes = candidates.groupBy("_part").count()
            oversized = workspace.keep(
                sizes.where(F.col("count") > max_per_task).select("_part")
            )
            matched = _match_within_components(
                candidates.join(oversized, "_part", "left_anti"), group_col, order_by
            )
            if oversized.isEmpty():
                all_matches = reduce(DataFrame.unionByName, accepted_dfs, matched)
                return materialize(all_matches.select(*columns), "matching")
            accepted_dfs.append(workspace.keep(matched))
            remaining = candidates.join(oversized, "_part", "left_semi")
            if is_split:
                accepted_dfs.append(
                    workspace.keep(
                        _find_mutual_best_pairs(remaining, group_col, order_by)
                    )
                )
                for endpoint in (left_col, right_col):
                    remaining = remaining.join(
                        accepted_dfs[-1].select(group_col, endpoint),
                        [group_col, endpoint],
                        "left_anti",
                    )
            else:
                remaining, is_split = (
                    _assign_components(remaining, group_col, left_col, right_col),
                    True,
                )
            previous_candidates, candidates = candidates, workspace.keep(remaining)
            workspace.free(previous_candidates)


def _assign_components(
    candidates: DataFrame, group_col: str, left_col: str, right_col: str
) -> DataFrame:
    # Hash collisions are harmless: they only merge two components, which are then matched together.
    left_node, right_node = (
        F.xxhash64(F.lit(endpoint), group_col, endpoint)
        for endpoint in (left_col, right_col)
    )
    directed_edges = [
        F.struct(src.alias("node"), dst.alias("neighbour"))
        for src, dst in ((left_node, right_node), (right_node, left_node))
    ]
    components = connected_components(
        candidates.select(F.inline(F.array(*directed_edges)))
    )
    return _remap_nodes(candidates.withColumn("_part", left_node), "_part", components)


def _find_mutual_best_pairs(
    candidates: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    mutual_best = candidates
    for endpoint in order_by[1:]:
        best = candidates.groupBy(group_col, endpoint).agg(
            F.min(F.struct(*order_by)).alias("best")
        )
        mutual_best = mutual_best.join(
            best.select(group_col, "best.*"), [group_col, *order_by], "left_semi"
        )
    return mutual_best


def _match_within_components(
    candidates: DataFrame, group_col: str, order_by: Sequence[str]
) -> DataFrame:
    _, left_col, right_col = order_by
    # Timestamps arrive in the session time zone but must be returned in UTC.
    result_schema = to_arrow_schema(candidates.schema)

    def match_group(table):
        table = table.sort_by([(name, "ascending") for name in order_by])
        matched_left = set()
        matched_right = set()
        accepted_indices = []
        for index, (left_id, right_id) in enumerate(
            zip(table[left_col].to_pylist(), table[right_col].to_pylist())
        ):
            if left_id not in matched_left and right_id not in matched_right:
                matched_left.add(left_id)
                matched_right.add(right_id)
                accepted_indices.append(index)
        return table.take(accepted_indices).cast(result_schema)

    return candidates.groupBy("_part", group_col).applyInArrow(
        match_group, candidates.schema
    )
