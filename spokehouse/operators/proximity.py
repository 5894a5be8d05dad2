"""Grid-based spatial joins and radius searches that avoid a cross join.

Inputs are *sites*: distinct positions in a ``site`` column. Stations that share a position, such
as placeholder coordinates, are searched as a single row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import geo
from spokehouse.session import get_shuffle_partitions
from spokehouse.sources.scratch import materialize

# Tolerance added to the true distance. This is safe because the grid only generates candidates.
MARGIN_M = 0.01
SITES_PER_SHARE = 64
SITES_IN_FIRST_RING = 128
RING_GROWTH, MOST_RINGS = 4, 8


def join_sites_within_radius(
    sites: DataFrame,
    radius_m: float,
    others: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``sites`` to the rows of ``others`` whose ``other_site`` is within ``radius_m``.

    ``by`` lists additional equi-join keys. If ``others`` is omitted, this is a self-join that
    includes self-pairs. Rows are only compared within neighbouring grid cubes, and dense cubes are
    salted by hash to spread their comparisons across tasks.

    Sort the result by ``micrometres``, which is rounded so that distances differing only by
    floating-point error compare equal.
    """
    others = (
        sites.select(F.col("site").alias("other_site")) if others is None else others
    )
    cube_side = _cube_side(radius_m)
    # Compute the salted join keys (slots) once per distinct site, then join them back to the rows.
    point, other_point = (
        geo.to_cartesian(F.col(name)) for name in ("site", "other_site")
    )
    target_cubes = (
        others.select("other_site")
        .distinct()
        .withColumn("cube", geo.to_grid_cell(other_point, cube_side))
    )
    salt_counts = target_cubes.groupBy("cube").agg(
        F.ceil(F.count("*") / SITES_PER_SHARE).alias("shares")
    )
    salt = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    probe_slots = (
        sites.select("site")
        .distinct()
        .withColumn("cube", F.explode(geo.get_neighbouring_cells(point, cube_side)))
        .join(salt_counts, "cube")
        .withColumn("share", salt)
        .select("site", F.xxhash64("cube", "share").alias("slot"))
    )
    slot = F.xxhash64("cube", F.pmod(F.xxhash64("other_site"), "shares")).alias("slot")
    target_slots = target_cubes.join(salt_counts, "cube").select("other_site", slot)
    slots = materialize(
        probe_slots.unionByName(
            target_slots.join(probe_slots, "slot", "left_semi"),
            allowMissingColumns=True,
        ),
        "slots",
    )
    probes = sites.join(slots.select("site", "slot").dropna(), "site")
    targets = others.join(slots.select("other_site", "slot").dropna(), "other_site")
    # Repartition explicitly: the join's input is far smaller than its output, so AQE would
    # otherwise coalesce its partitions.
    join_keys = [*by, "slot"]
    num_partitions = get_shuffle_partitions(sites.sparkSession)
    return (
        probes.repartition(num_partitions, *join_keys)
        .join(targets.repartition(num_partitions, *join_keys), join_keys)
        .drop("slot")
        .withColumn(
            "distance_m", geo.haversine_distance_m(F.col("site"), F.col("other_site"))
        )
        .filter(F.col("distance_m") <= radius_m)
        .withColumn("micrometres", F.rint(F.col("distance_m") * 1e6))
    )


class SearchRing(NamedTuple):
    """A step of an expanding search: its radius and the distance up to which it is complete."""

    radius_m: float
    max_micrometres: float

    def links(
        self, sites: DataFrame, others: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Return the site pairs within this ring. Pairs tied on distance are never split up."""
        pairs = join_sites_within_radius(sites, self.radius_m, others, by)
        return pairs.filter(F.col("micrometres") <= self.max_micrometres)


def build_search_rings(sites: DataFrame, radius_m: float) -> list[SearchRing]:
    """Build rings of increasing radius up to ``radius_m``, for searches that usually match nearby.

    The first ring is the widest at which no grid cube has more than ``SITES_IN_FIRST_RING`` sites.
    """
    radii = [radius_m / RING_GROWTH**step for step in range(MOST_RINGS)]
    point = geo.to_cartesian(F.col("site"))
    cubes = F.posexplode(
        F.array(*(geo.to_grid_cell(point, _cube_side(radius)) for radius in radii))
    )
    counts = sites.select(cubes.alias("step", "cube")).groupBy("step", "cube").count()
    (max_dense_step,) = (
        counts.filter(F.col("count") > SITES_IN_FIRST_RING).agg(F.max("step")).first()
    )
    inner_radii = [] if max_dense_step is None else radii[1 : max_dense_step + 2]
    return [
        *(SearchRing(r, r * 1e6 - 1) for r in reversed(inner_radii)),
        SearchRing(radius_m, math.inf),
    ]


def _cube_side(radius_m: float) -> float:
    return 2 * (geo.arc_to_chord_m(radius_m) + MARGIN_M)


def get_grid_cell(site: Column, radius_m: float) -> Column:
    """Return the site's grid cell, sized so that any two points in it are within ``radius_m``."""
    return geo.to_grid_cell(geo.to_cartesian(site), _cell_side(radius_m))


def _cell_side(radius_m: float) -> float:
    return (geo.arc_to_chord_m(radius_m) - 2 * MARGIN_M) / math.sqrt(3)


def sum_weight_within_radius(sites: DataFrame, radius_m: float) -> DataFrame:
    """Sum the ``weight`` of the sites within ``radius_m``, per ``site`` and nearby ``cell``.

    Cells entirely inside the radius, which always include the site's own, use a pre-aggregated
    weight, and cells entirely outside it are pruned. Only boundary cells are expanded into
    individual sites, so the row count for a dense cluster is linear rather than quadratic.
    """
    chord_m = geo.arc_to_chord_m(radius_m)
    # Each cell is indexed by the cube of its minimum corner, which is within chord_m of its sites.
    cube_side = 4 * (chord_m + MARGIN_M)
    point = F.col("point")
    indexed_sites = sites.withColumns(
        {
            "point": geo.to_cartesian(F.col("site")),
            "cell": get_grid_cell(F.col("site"), radius_m),
        }
    )
    bounding_boxes = indexed_sites.groupBy("cell").agg(
        F.struct(*(F.min(point[axis]).alias(axis) for axis in geo.AXES)).alias("low"),
        F.struct(*(F.max(point[axis]).alias(axis) for axis in geo.AXES)).alias("high"),
        F.sum("weight").alias("weight"),
    )
    low, high = F.col("low"), F.col("high")
    probes = indexed_sites.select(
        "site",
        "point",
        F.explode(geo.get_neighbouring_cells(point, cube_side)).alias("cube"),
    )
    candidates = probes.join(
        bounding_boxes.withColumn("cube", geo.to_grid_cell(low, cube_side)), "cube"
    )

    # Signed distance of the point below and above the bounding box per axis; positive is outside.
    offsets = [(low[axis] - point[axis], point[axis] - high[axis]) for axis in geo.AXES]
    min_distance = _euclidean_norm(
        [F.greatest(below, above, F.lit(0.0)) for below, above in offsets]
    )
    max_distance = _euclidean_norm([F.least(below, above) for below, above in offsets])
    is_contained = max_distance <= chord_m - MARGIN_M

    cell_sites = indexed_sites.select(
        "cell", F.col("site").alias("other_site"), "weight"
    )
    boundary_weights = (
        candidates.filter(~is_contained & (min_distance <= chord_m + MARGIN_M))
        .select("site", "cell")
        .join(cell_sites, "cell")
        .filter(
            geo.haversine_distance_m(F.col("site"), F.col("other_site")) <= radius_m
        )
        .groupBy("site", "cell")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        candidates.filter(is_contained)
        .select("site", "cell", "weight")
        .unionByName(boundary_weights)
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
