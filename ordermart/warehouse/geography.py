"""Zip prefix geolocation and seller-to-customer shipping distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermart.functions.geo import great_circle_km
from ordermart.operators.ranks import get_order_statistics
from ordermart.session import scratch_table

# Geocoders return (0, 0) on failure. NaN sorts above every number, so the range check excludes it.
_VALID_POINT_CONDITION = """
    zip_code_prefix IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND NOT (lat = 0 AND lng = 0)
"""


def compute_zip_locations(points: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of each zip prefix's distinct valid points.

    The median is robust to outliers from swapped or sign-flipped coordinates, unlike the mean.
    """
    valid_points = (
        points.where(_VALID_POINT_CONDITION)
        .select("zip_code_prefix", "lat", "lng")
        .distinct()
    )
    median_bounds = get_order_statistics(
        valid_points.unpivot("zip_code_prefix", ["lat", "lng"], "axis", "degrees"),
        ["zip_code_prefix", "axis"],
        "degrees",
        lower=lambda size: size / 2,
        upper=lambda size: (size + 1) / 2,
    )
    medians = (
        expr(f"max((lower + upper) / 2) FILTER (WHERE axis = '{axis}') AS {axis}")
        for axis in ("lat", "lng")
    )
    return median_bounds.groupBy("zip_code_prefix").agg(
        F.max("size").alias("point_count"), *medians
    )


def with_distance(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``distance_km`` between the seller's and the customer's zip prefix; null if unknown."""
    locations = scratch_table(locations, "locations")
    joined = df
    for party in ("seller", "customer"):
        join_key = f"{party}_zip_code_prefix"
        coordinates = locations.selectExpr(
            f"zip_code_prefix AS {join_key}",
            f"lat AS {party}_lat",
            f"lng AS {party}_lng",
        )
        joined = joined.join(coordinates, join_key, "left")
    distance = great_circle_km(
        "seller_lat", "seller_lng", "customer_lat", "customer_lng"
    )
    return joined.select(*df.columns, distance.alias("distance_km"))
