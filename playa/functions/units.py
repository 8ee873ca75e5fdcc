"""Conversions between the stations' metric units and silver's imperial units. Results are not rounded."""

from collections.abc import Callable

from pyspark.sql import Column

MILLIMETRES_PER_INCH = 25.4
MILES_PER_KILOMETRE = 0.621371


def celsius_to_fahrenheit(degrees: Column) -> Column:
    return degrees * 9 / 5 + 32


def fahrenheit_to_celsius(degrees: Column) -> Column:
    return (degrees - 32) * 5 / 9


def millimetres_to_inches(depth: Column) -> Column:
    return depth / MILLIMETRES_PER_INCH


def kmh_to_mph(speed: Column) -> Column:
    return speed * MILES_PER_KILOMETRE


# Wind direction, pressure and sunshine have the same unit in both systems.
TO_IMPERIAL: dict[str, Callable[[Column], Column]] = {
    "temperature_average": celsius_to_fahrenheit,
    "temperature_min": celsius_to_fahrenheit,
    "temperature_max": celsius_to_fahrenheit,
    "precipitation": millimetres_to_inches,
    "wind_speed": kmh_to_mph,
    "peak_wind_gust": kmh_to_mph,
}
