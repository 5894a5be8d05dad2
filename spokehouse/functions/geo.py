"""Great-circle distances and a spatial grid index for proximity searches.

A position is a struct of ``lat`` and ``lon`` in degrees. The grid divides Earth-centred 3D space
into cubic cells, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def haversine_distance_m(origin: Column, destination: Column) -> Column:
    """Return the great-circle distance in metres between two positions (haversine formula)."""
    sin_half_dlat = F.sin(F.radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(destination["lon"] - origin["lon"]) / 2)
    cos_lat_product = F.cos(F.radians(origin["lat"])) * F.cos(
        F.radians(destination["lat"])
    )
    haversine = sin_half_dlat * sin_half_dlat + cos_lat_product * (
        sin_half_dlon * sin_half_dlon
    )
    clamped = F.greatest(F.least(haversine, F.lit(1.0)), F.lit(0.0))
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(clamped))


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def to_cartesian(position: Column) -> Column:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    lat = F.radians(position["lat"])
    lon = F.radians(position["lon"])
    return F.struct(
        (EARTH_RADIUS_M * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_M * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_M * F.sin(lat)).alias("z"),
    )


def to_grid_cell(point: Column, cell_size_m: float) -> Column:
    """Return the cubic grid cell, with edge length ``cell_size_m``, that contains ``point``."""
    return F.struct(*(F.floor(point[axis] / cell_size_m).alias(axis) for axis in AXES))


def get_neighbouring_cells(point: Column, cell_size_m: float) -> Column:
    """Return the eight grid cells that cover everything within ``cell_size_m / 2`` of ``point``."""
    x, y, z = (F.floor(point[axis] / cell_size_m - 0.5) for axis in AXES)
    return F.array(
        *(
            F.struct((x + dx).alias("x"), (y + dy).alias("y"), (z + dz).alias("z"))
            for dx in (0, 1)
            for dy in (0, 1)
            for dz in (0, 1)
        )
    )
