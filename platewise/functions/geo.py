"""Geospatial distance and grid indexing helpers. A point is ``struct<lon, lat>`` in degrees.

Spatial searches index points on the unit sphere with a cubic grid. Chord length increases monotonically
with great-circle distance, and the grid has no discontinuity at the antimeridian or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions.numbers import ColumnOrName, to_column

EARTH_RADIUS_M = 6_371_008.8
AXES = ("x", "y", "z")

_COORDINATE = r"([-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?)"
_POINT_TEXT = rf"(?i)^\s*POINT\s*\(\s*{_COORDINATE}\s+{_COORDINATE}\s*\)\s*$"


def has_valid_coordinates(point: ColumnOrName) -> Column:
    """Check whether both coordinates are non-null and finite. Never returns null."""
    point = to_column(point)
    return F.coalesce(
        (F.abs(point.lon) < math.inf) & (F.abs(point.lat) < math.inf), F.lit(False)
    )


def distance_m(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    start, end = to_column(start), to_column(end)
    lat_term = F.sin(F.radians(end.lat - start.lat) / 2)
    lon_term = F.sin(F.radians(end.lon - start.lon) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat)) * lon_term * lon_term
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))))
    )


def parse_wkt_point(wkt: ColumnOrName) -> Column:
    """Parse a WKT ``POINT(lon lat)`` string. Malformed input yields null coordinates."""
    lon, lat = (
        F.regexp_extract(wkt, _POINT_TEXT, group).try_cast("double") for group in (1, 2)
    )
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def unit_vector(point: ColumnOrName) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y`` and ``z`` columns on the unit sphere."""
    lon = F.radians(to_column(point).lon)
    lat = F.radians(to_column(point).lat)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def grid_cell(cell_size: float | Column) -> Column:
    """Return the grid cell with edge length ``cell_size`` that contains the row's ``x``, ``y`` and ``z``."""
    return F.struct(*(F.floor(F.col(axis) / cell_size).alias(axis) for axis in AXES))
