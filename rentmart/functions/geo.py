"""Geospatial expressions using a spherical Earth model.

Distances are computed in 3D Cartesian coordinates, so the poles and the antimeridian need no
special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, conv, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_METRES = 6_371_000


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y and z columns in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_METRES * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_METRES * sin(lat_rad),
    }


def euclidean_distance_metres(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """Return the Euclidean distance between two (x, y, z) points."""
    dx, dy, dz = (p - q for p, q in zip(a, b, strict=True))
    return sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_great_circle_metres(chord_length: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_METRES
    return floor(diameter * asin(least(chord_length / diameter, lit(1.0))) + 0.5)


def z_order(latitude: Column, longitude: Column) -> Column:
    """Return the Z-order (Morton) code, a sort key that largely preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 interleaves the bits with zeros.
        quantised = floor((degrees + 180) / 360 * (2**30 - 1))
        return conv(F.bin(quantised), 4, 10).cast("long")

    return 2 * spread_bits(latitude) + spread_bits(longitude)
