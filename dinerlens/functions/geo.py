"""Places on the globe: distances, and grid cells that bring near places together in an equi-join."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def on_the_globe(lat: Column, lng: Column) -> Column:
    """Both coordinates are known and inside their ranges; NaN is outside."""
    return F.coalesce(lat.between(-90, 90) & lng.between(-180, 180), F.lit(False))


def great_circle_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(F.radians(lng2 - lng1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _space(lat: Column, lng: Column) -> list[Column]:
    """The place as a point in space, in metres. Poles and the date line are nothing special there."""
    phi, theta = F.radians(lat), F.radians(lng)
    return [c * F.lit(EARTH_RADIUS_M) for c in (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))]


def _side(radius_m: float) -> float:
    """Cells a little wider than the circle, so that it touches two along each axis at most."""
    return 2.01 * radius_m + 0.02


def _cell(axes: list[Column]) -> Column:
    return F.struct(*[axis.cast("long").alias(name) for axis, name in zip(axes, "xyz", strict=True)])


def cell_of(lat: Column, lng: Column, radius_m: float) -> Column:
    """The one grid cell that holds the place."""
    return _cell([F.floor(axis / _side(radius_m)) for axis in _space(lat, lng)])


def cells_around(lat: Column, lng: Column, radius_m: float) -> Column:
    """All cells, eight at most, that hold places up to ``radius_m`` away.

    A straight line is never longer than the way along the surface, so no near place is missed.
    """
    reach, side = 1.001 * radius_m + 0.01, _side(radius_m)
    axes = _space(lat, lng)
    corners = [[F.floor((axis + step) / side) for axis, step in zip(axes, steps, strict=True)]
               for steps in product((-reach, reach), repeat=3)]
    return F.array_distinct(F.array(*[_cell(corner) for corner in corners]))
