"""Positions and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance between two points, in metres."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    )
    # For antipodal points, rounding error can push the asin argument above 1.
    return (
        2
        * EARTH_RADIUS_M
        * F.nanvl(F.asin(F.sqrt(F.abs(lat_term + lon_term))), F.lit(math.pi / 2))
    )


def bearing(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the initial great-circle bearing from a to b, in degrees east of north."""
    lat_a = F.radians(lat_a)
    lat_b = F.radians(lat_b)
    delta_lon = F.radians(lon_b - lon_a)
    north = F.cos(lat_a) * F.sin(lat_b) - F.sin(lat_a) * F.cos(lat_b) * F.cos(delta_lon)
    return F.degrees(F.atan2(F.cos(lat_b) * F.sin(delta_lon), north))


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z in metres, avoiding special cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    axis_distance = EARTH_RADIUS_M * F.cos(lat)
    return {
        "x": axis_distance * F.cos(lon),
        "y": axis_distance * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def to_geographic(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert an Earth-centred vector of any length to latitude and longitude. Inverse of ``to_cartesian_m``."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))


def chord_m(distance_m: float) -> float:
    """Return the chord length between two points that are ``distance_m`` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(min(distance_m / EARTH_RADIUS_M, math.pi) / 2)
