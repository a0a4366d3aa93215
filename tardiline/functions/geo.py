"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardiline.functions.numbers import clip

EARTH_RADIUS_KM = 6371.0088


def great_circle_km(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    cos_lat_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    hav_central_angle = _haversine(to_lat - from_lat) + cos_lat_product * _haversine(
        to_lon - from_lon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clip(hav_central_angle, (0.0, 1.0))))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
