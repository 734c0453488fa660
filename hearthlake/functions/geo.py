"""Geospatial helpers. All coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000


def is_usable_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null, in range, and not the placeholder (0, 0). Never returns null."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def exact_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    # Square by multiplication: `pow` would cost more than the rest of the expression combined.
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_M)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance, rounded half up to whole metres."""
    return floor(exact_distance_m(lat_a, lon_a, lat_b, lon_b) + 0.5)
