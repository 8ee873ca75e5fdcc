"""Potential evapotranspiration formulas from Allen et al., FAO Irrigation and Drainage Paper 56."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName
from playa.functions.statistics import clamp

# The solar constant in MJ per square metre per minute, and the equivalent evaporation of one MJ per square metre.
SOLAR_CONSTANT = 0.0820
MILLIMETRES_PER_MEGAJOULE = 0.408

_MINUTES_PER_DAY = 24 * 60


def extraterrestrial_radiation(lat: ColumnOrName, day: ColumnOrName) -> Column:
    """Compute top-of-atmosphere solar radiation on ``day``, in MJ per square metre (equation 21)."""
    lat_rad = F.radians(lat)
    day_angle = F.dayofyear(day) * (2 * math.pi / 365)
    inverse_sun_distance = 1 + 0.033 * F.cos(day_angle)
    decl = 0.409 * F.sin(day_angle - 1.39)
    # Clamp to the domain of acos to handle polar day and polar night, when the sun does not set or rise.
    sunset_angle = F.acos(clamp(-F.tan(lat_rad) * F.tan(decl), -1.0, 1.0))
    geometry_factor = sunset_angle * F.sin(lat_rad) * F.sin(decl) + F.cos(
        lat_rad
    ) * F.cos(decl) * F.sin(sunset_angle)
    return (
        _MINUTES_PER_DAY
        / math.pi
        * SOLAR_CONSTANT
        * inverse_sun_distance
        * geometry_factor
    )


def hargreaves_millimetres(
    tmin_celsius: Column, tmax_celsius: Column, radiation: Column
) -> Column:
    """Estimate daily potential evapotranspiration from min and max temperature (equation 52). Never negative."""
    temperature_term = clamp((tmin_celsius + tmax_celsius) / 2 + 17.8, 0.0, math.inf)
    return (
        0.0023
        * temperature_term
        * F.sqrt(tmax_celsius - tmin_celsius)
        * radiation
        * MILLIMETRES_PER_MEGAJOULE
    )
