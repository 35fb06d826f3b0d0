"""Geospatial column expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that the latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(origin: Column, dest: Column) -> Column:
    """Return the haversine distance between two `latitude`/`longitude` structs given in degrees."""
    sin_half_dlat = sin(radians(dest["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(dest["longitude"] - origin["longitude"]) / 2)
    cos_product = cos(radians(origin["latitude"])) * cos(radians(dest["latitude"]))
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(least(half_chord, lit(1.0)))


def cartesian_km(point: Column) -> dict[str, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the date line and the poles."""
    latitude = radians(point["latitude"])
    longitude = radians(point["longitude"])
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }
