"""Distances on the globe."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km between two points in degrees on a sphere (haversine formula)."""
    north = F.sin(F.radians(lat2 - lat1) / 2)
    east = F.sin(F.radians(lon2 - lon1) / 2)
    h = north * north + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * east * east
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * F.lit(2 * EARTH_RADIUS_KM)


def on_globe(lat: Column, lon: Column) -> Column:
    """Whether a latitude and longitude in degrees name a point at all."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
