"""Geospatial functions on a spherical earth model.

Spatial searches use earth-centred Cartesian coordinates in km. Chord distance increases monotonically
with great-circle distance, and neither the poles nor the antimeridian need special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from venuelake.functions.nested import struct_with

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def is_valid_position(latitude: Column | str, longitude: Column | str) -> Column:
    """Check that coordinates are in range and not the (0, 0) placeholder for an unknown location. Never null."""
    abs_lat = F.abs(latitude)
    abs_lon = F.abs(longitude)
    return F.coalesce(
        (abs_lat <= 90) & (abs_lon <= 180) & (abs_lat + abs_lon > 0), F.lit(False)
    )


def to_cartesian(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a struct of x, y and z in km."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return struct_with(
        x=xy_radius * F.cos(lon_rad),
        y=xy_radius * F.sin(lon_rad),
        z=F.sin(lat_rad) * EARTH_RADIUS_KM,
    )


def vector_norm(x: Column, y: Column, z: Column) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    return vector_norm(*(a[axis] - b[axis] for axis in AXES))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord distance to a great-circle distance."""
    sin_half_angle = chord_km / (2 * EARTH_RADIUS_KM)
    return F.asin(F.when(sin_half_angle > 1, 1.0).otherwise(sin_half_angle)) * (
        2 * EARTH_RADIUS_KM
    )


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))


def grid_index(coordinate: Column, cell_size_km: Column | float) -> Column:
    """Return a coordinate's cell index. The grid is offset so that a large enough first cell covers the earth."""
    return F.floor((coordinate + EARTH_RADIUS_KM) / cell_size_km)


def grid_cell(
    point: Column, cell_size_km: Column | float, shift: Column | float = 0.0
) -> Column:
    """Return the cubic cell containing a point, in a grid offset diagonally by ``shift`` times the cell size."""
    return F.struct(
        *(
            grid_index(point[axis] + shift * cell_size_km, cell_size_km).alias(axis)
            for axis in AXES
        )
    )
