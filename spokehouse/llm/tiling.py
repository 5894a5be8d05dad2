"""Partition blocks of sets into cells, the units of work of a set similarity join.

Block members are rows of ``block``, ``node``, ``size`` and ``reach``. ``reach`` is an upper bound
on the set's overlap with any candidate whose rarest shared token belongs to the block.

Each tile is first self-joined. Tile pairs are then generated only for sets that are still outside
their block's largest class (connected component). These tiles are range-partitioned by set size
and act as the top level of the signature trees: the overlap bound prunes tile pairs, and then
individual sets against the opposite tile, before any text is fetched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.sources.scratch import ScratchWorkspace

# One in this many sets is replicated to the next tile of its block, to connect adjacent tiles.
BRIDGE_STRIDE = 16
# Each band spans a relative size range of about 1/64, so a side has fewer than 1,400 bands.
BANDS_PER_E = 64
# Each set is replicated once per opposite tile, so when both sides are large, tiles hold up to
# this many times as many rows.
MAX_TILE_WIDTH = 16
GRID_KEYS = ["block", "grid"]
SIDE_KEYS = [*GRID_KEYS, "left"]
TILE_KEYS = [*SIDE_KEYS, "tile"]


@dataclass(frozen=True)
class Tiling:
    """Builds tiles of about ``tokens`` tokens or ``sets`` sets for similarity threshold ``percent``.

    Cells are rows of ``cell``, ``node``, the node's current ``class``, and ``left`` and ``right``
    flags that mark which sides of the cell's join it is on.
    """

    percent: int
    tokens: int
    sets: int

    def with_tile_counts(
        self, members: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Filter to blocks that may contain a match and add each block's number of ``tiles``."""
        total_weight = F.sum(
            F.greatest(self._weight(), F.lit(self.tokens // self.sets))
        )
        blocks = members.groupBy("block").agg(
            ((F.count("*") > 1) & F.bool_or(self._may_be_smaller())).alias("promising"),
            F.ceil(total_weight / self.tokens).alias("tiles"),
        )
        return members.join(
            workspace.keep(blocks.filter("promising").drop("promising")), "block"
        )

    def single_tiles(self, members: DataFrame) -> DataFrame:
        """Build one cell per tile. Sets are hash-partitioned, so each tile samples its block."""
        primary_tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
        is_bridge = (F.col("tiles") > 1) & (
            F.xxhash64("node", "block") % BRIDGE_STRIDE == 0
        )
        tiles = F.when(
            is_bridge, F.array(primary_tile, (primary_tile + 1) % F.col("tiles"))
        ).otherwise(F.array(primary_tile))
        return members.select("*", F.explode(tiles).alias("tile")).select(
            F.xxhash64("block", "tile").alias("cell"),
            "node",
            F.col("node").alias("class"),
            self._may_be_smaller().alias("left"),
            F.lit(True).alias("right"),
        )

    def tile_pairs(
        self, members: DataFrame, components: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Build cells covering all matches between ``components`` that the self-joins may miss."""
        tiled_members = workspace.keep(
            self._dealt_by_size(
                self._open_sides(members, components, workspace), workspace
            )
        )
        bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        tiles = tiled_members.groupBy(*TILE_KEYS).agg(*bounds)
        tile_bounds = F.struct("tile", "size", "reach").alias("facing")
        opposite_tiles = tiles.select(
            *GRID_KEYS, (~F.col("left")).alias("left"), tile_bounds
        )
        candidate_pairs = (
            tiles.join(opposite_tiles, SIDE_KEYS)
            .filter(self._may_link())
            .select(*TILE_KEYS, "facing")
        )
        is_left = F.col("left")
        tile_ids = F.array("tile", "facing.tile")
        pair_key = F.when(is_left, tile_ids).otherwise(F.reverse(tile_ids))
        cell = F.xxhash64(*GRID_KEYS, pair_key).alias("cell")
        cell_members = tiled_members.join(
            candidate_pairs.hint("shuffle_hash"), TILE_KEYS
        ).filter(self._may_link())
        return cell_members.select(
            cell, "node", "class", is_left, (~is_left).alias("right")
        )

    def _open_sides(
        self, members: DataFrame, components: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Assign the sets of each multi-tile block to the join sides of two grids.

        Together, the grids cover every candidate pair with a set outside the largest class.
        """
        split_members = members.filter(F.col("tiles") > 1).join(
            components, "node", "left"
        )
        split_members = split_members.withColumn(
            "class", F.coalesce("component", "node")
        )
        largest_classes = workspace.keep(
            split_members.groupBy("block", "class")
            .count()
            .groupBy("block")
            .agg(F.max(F.struct("count", "class"))["class"].alias("largest"))
        )
        outside_largest = F.col("class") != F.col("largest")
        may_be_smaller = self._may_be_smaller()
        grid_conditions = [
            (outside_largest & may_be_smaller, F.lit(True)),
            (outside_largest & ~may_be_smaller, may_be_smaller & ~outside_largest),
        ]
        sides = [
            F.when(
                condition,
                F.struct(F.lit(grid).alias("grid"), F.lit(is_left).alias("left")),
            )
            for grid, side_conditions in enumerate(grid_conditions)
            for is_left, condition in zip((True, False), side_conditions)
        ]
        assigned_sides = F.inline(F.array_compact(F.array(*sides)))
        return split_members.join(largest_classes, "block").select(
            "block", "node", "size", "reach", "class", assigned_sides
        )

    def _dealt_by_size(
        self, sides: DataFrame, workspace: ScratchWorkspace
    ) -> DataFrame:
        """Assign each set a ``tile`` on its side by size band. Oversized bands span several tiles."""
        sides = sides.withColumn("band", F.floor(BANDS_PER_E * F.log("size")))
        grid_window = Window.partitionBy(*GRID_KEYS)
        side_window = Window.partitionBy(*SIDE_KEYS)
        opposite_count = F.sum("sets").over(grid_window) - F.sum("sets").over(
            side_window
        )
        sets_per_tile = F.least(
            F.greatest("faced", F.lit(self.sets)), F.lit(MAX_TILE_WIDTH * self.sets)
        )
        weight = F.greatest(
            "tokens", F.ceil(F.col("sets") * self.tokens / sets_per_tile)
        )
        bands = workspace.keep(
            sides.groupBy(*SIDE_KEYS, "band")
            .agg(F.count("*").alias("sets"), F.sum(self._weight()).alias("tokens"))
            .withColumn("faced", opposite_count)
            .filter(F.col("faced") > 0)
            .select(*SIDE_KEYS, "band", weight.alias("weight"))
            .withColumn(
                "start",
                F.sum("weight").over(side_window.orderBy("band")) - F.col("weight"),
            )
        )
        position = F.col("start") + F.pmod(F.xxhash64("node"), F.col("weight"))
        tile = F.floor(position / self.tokens).alias("tile")
        banded_members = sides.join(bands, [*SIDE_KEYS, "band"])
        return banded_members.select(*SIDE_KEYS, tile, "node", "size", "reach", "class")

    def _weight(self) -> Column:
        # Cap the weight so that an oversized set counts as a single tile.
        return F.least("size", F.lit(self.tokens))

    def _may_be_smaller(self) -> Column:
        """Return whether a set's overlap bound allows a match with a set at least as large."""
        return (100 + self.percent) * F.col("reach") >= 2 * self.percent * F.col("size")

    def _may_link(self) -> Column:
        """Return whether minimum ``size`` and maximum ``reach`` allow a match in tile ``facing``."""
        size = F.col("size")
        opposite_size = F.col("facing.size")
        max_overlap = F.least("reach", "facing.reach")
        return 100 * max_overlap >= self.percent * F.greatest(
            size, opposite_size, size + opposite_size - max_overlap
        )
