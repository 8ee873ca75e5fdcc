"""Aggregate expressions that return null for undefined statistics instead of returning NaN or raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName

MIN_CORRELATION_PAIRS = 3

# Means of identical readings can differ by rounding error; treat values within this relative tolerance as constant.
_NOISE_TOLERANCE = 1e-14


def has_variance(values: ColumnOrName) -> Column:
    """Return whether a group's non-null ``values`` differ by more than floating-point noise."""
    max_value = F.max(values)
    return max_value - F.min(values) > F.abs(max_value) * _NOISE_TOLERANCE


def pearson(x: str, y: str) -> Column:
    """Aggregate non-null pairs into a Pearson correlation. Return null for too few pairs or a constant column."""
    paired_x = F.when(F.isnotnull(y), F.col(x))
    paired_y = F.when(F.isnotnull(x), F.col(y))
    is_defined = (
        (F.count(paired_x) >= MIN_CORRELATION_PAIRS)
        & has_variance(paired_x)
        & has_variance(paired_y)
    )
    return F.when(
        is_defined,
        correlation_from_covariance(
            F.covar_pop(x, y), F.var_pop(paired_x), F.var_pop(paired_y)
        ),
    )


def correlation_from_covariance(
    covariance: Column, variance_x: Column, variance_y: Column
) -> Column:
    correlation = F.try_divide(covariance, F.sqrt(variance_x) * F.sqrt(variance_y))
    return clamp(F.nanvl(correlation, F.lit(None)), -1.0, 1.0)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
