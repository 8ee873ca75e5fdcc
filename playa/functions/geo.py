"""Geospatial helpers using a spherical Earth model. Angles are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0
DISTANCE_DECIMALS = 6

_MIN_RESULTANT_LENGTH = 1e-6


def is_valid_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return whether the coordinates are in range. NaN is greater than every number in Spark, so it is invalid."""
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def position_km(lat: ColumnOrName, lon: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (ECEF) x, y and z, avoiding the antimeridian discontinuity and polar singularities."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return (
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        F.sin(lat_rad) * EARTH_RADIUS_KM,
    )


def great_circle_km(chord_km: Column) -> Column:
    """Convert a chord length to a great-circle distance in kilometres, rounded to the nearest millimetre."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.round(
        F.asin(F.least(chord_km / diameter, F.lit(1.0))) * diameter, DISTANCE_DECIMALS
    )


def mean_bearing(direction_col: str) -> Column:
    """Aggregate directions into their circular mean, so that 350 and 10 average to 0 rather than 180.

    Directions outside 0 to 360 are ignored. The result is null where the directions cancel out.
    """
    angle = F.when(F.col(direction_col).between(0, 360), F.radians(direction_col))
    mean_sin = F.avg(F.sin(angle))
    mean_cos = F.avg(F.cos(angle))
    bearing = F.round(F.pmod(F.degrees(F.atan2(mean_sin, mean_cos)), 360), 3) % 360
    return F.when(F.hypot(mean_sin, mean_cos) >= _MIN_RESULTANT_LENGTH, bearing)
