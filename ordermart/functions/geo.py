"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance between two points in degrees; null if a coordinate is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(sin(radians(col(end) - col(start)) / 2), 2)

    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    hav_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    # For antipodal points, floating-point error can push the haversine slightly above 1.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(F.abs(1 - hav_angle)))
