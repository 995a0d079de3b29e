"""Geospatial features. All are null unless both ``latitude`` and ``longitude`` are finite."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gablecast.functions.arithmetic import Combination
from gablecast.functions.numeric import double_sql

Point = tuple[float, float]

EARTH_RADIUS_KM = 6371.0
# Landmarks whose proximity affects prices, as (latitude, longitude) in degrees.
LANDMARKS: Mapping[str, Point] = {
    "city_center": (51.5074, -0.1278),
    "canary_wharf": (51.5055, -0.0195),
    "westminster": (51.4994, -0.1244),
    "heathrow": (51.4700, -0.4543),
}
CITY_CENTER = LANDMARKS["city_center"]


def distance_km(point: Point) -> Column:
    """Return the great-circle (haversine) distance from the home to ``point``, in kilometres."""
    latitude, longitude = point
    lat_term = f"pow(sin(radians(latitude - {double_sql(latitude)}) / 2), 2)"
    lon_term = f"pow(sin(radians(longitude - {double_sql(longitude)}) / 2), 2)"
    cos_product = (
        f"cos(radians(latitude)) * {double_sql(math.cos(math.radians(latitude)))}"
    )
    central_angle = f"2 * asin(sqrt(abs({lat_term} + {cos_product} * {lon_term})))"
    return F.expr(f"nanvl({double_sql(EARTH_RADIUS_KM)} * {central_angle}, NULL)")


def coordinate_interactions() -> dict[str, Column]:
    """Return the ratio and product of latitude and longitude."""
    return {
        "lat_lon_ratio": Combination("latitude", "longitude", "/").column(),
        "lat_lon_product": Combination("latitude", "longitude", "*").column(),
    }


def location_features(landmarks: Mapping[str, Point] = LANDMARKS) -> dict[str, Column]:
    """Return the coordinate interactions and one ``dist_to_<name>`` column per landmark."""
    distances = {
        f"dist_to_{name}": distance_km(point) for name, point in landmarks.items()
    }
    return {**coordinate_interactions(), **distances}
