"""Range checks for sensor readings. Silver retains all values; these checks are for downstream consumers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds in silver's units, set at the limits of the measurement scale or slightly beyond world records.
PLAUSIBLE_RANGES = {
    "temperature_average": (-130, 140),
    "temperature_min": (-130, 140),
    "temperature_max": (-130, 140),
    "precipitation": (0, 75),
    "snow": (0, 500),
    "wind_direction": (0, 360),
    "wind_speed": (0, 130),
    "peak_wind_gust": (0, 260),
    "pressure": (850, 1090),
    "daily_sun_minutes": (0, 1440),
}


def is_plausible(measure: str) -> Column:
    """Return whether the silver column ``measure`` is within its plausible range, or null if the value is null."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def null_if_implausible(measure: str) -> Column:
    """Replace out-of-range values in the silver column ``measure`` with null."""
    return F.when(is_plausible(measure), F.col(measure))
