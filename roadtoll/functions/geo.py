"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def is_located(lat: Column, lon: Column) -> Column:
    """Check that the coordinates are in range and are not the (0, 0) placeholder for an unknown location."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0))


def great_circle_metres(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.sqrt(F.least(lat_term + lon_term, F.lit(1.0))))
    )


def to_ecef(lat: Column, lon: Column) -> list[Column]:
    """Return Earth-centred x, y, z columns in metres. Gridding on these avoids pole and antimeridian edge cases."""
    axis_distance = EARTH_RADIUS_METRES * F.cos(F.radians(lat))
    return [
        (axis_distance * F.cos(F.radians(lon))).alias("x"),
        (axis_distance * F.sin(F.radians(lon))).alias("y"),
        (EARTH_RADIUS_METRES * F.sin(F.radians(lat))).alias("z"),
    ]


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
