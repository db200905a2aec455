"""Geospatial distance functions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points given in degrees; null on null input."""
    sin_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_dlat * sin_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_dlng * sin_dlng
    )
    # Rounding can push antipodal points just past 1. Avoid `least`, which would turn null into 1.
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))


def unit_vector(lat: str, lng: str) -> dict[str, Column]:
    """Convert a point to unit-sphere `x`, `y`, `z`, avoiding pole and antimeridian edge cases."""
    phi, theta = radians(lat), radians(lng)
    return {"x": cos(phi) * cos(theta), "y": cos(phi) * sin(theta), "z": sin(phi)}


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
