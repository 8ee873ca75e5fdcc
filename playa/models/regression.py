"""Regression of next week's index change on this week's weather, fitted for all states in one aggregation."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.functions.statistics import has_variance
from playa.operators.series import value_at_offset

MIN_EXAMPLES = 30

# Predictor column -> output column for its coefficient.
COEFFICIENTS = {
    "precipitation": "per_inch",
    "temperature": "per_degree",
    "dsci": "per_dsci",
}

_PREDICTORS = list(COEFFICIENTS)
_VARIABLES = [*_PREDICTORS, "change"]

# Predictors are treated as collinear if the determinant of their correlation matrix is below this value.
_SINGULARITY_THRESHOLD = 1e-12


def fit_weather_regression(
    panel_df: DataFrame, min_examples: int = MIN_EXAMPLES
) -> DataFrame:
    """Fit a least-squares regression of next week's index change on this week's predictors for each state.

    Only complete weeks are used. Examples are partially aggregated to means and covariances before the shuffle,
    and the normal equations are solved with Cramer's rule. Results are null where the fit is underdetermined.
    """
    examples_df = (
        panel_df.withColumn(
            "change",
            value_at_offset("dsci", "fips", "map_date", DAYS_PER_WEEK) - F.col("dsci"),
        )
        .filter(F.col("day_count") == DAYS_PER_WEEK)
        .dropna(subset=_VARIABLES)
    )
    fits_df = _with_standardised_slopes(_compute_moments(examples_df), min_examples)

    slopes = {
        name: F.col(f"beta_{name}") * F.col("sd_change") / F.col(f"sd_{name}")
        for name in _PREDICTORS
    }
    intercept = F.col("mean_change") - sum(
        slopes[name] * F.col(f"mean_{name}") for name in _PREDICTORS
    )
    r_squared = sum(
        F.col(f"beta_{name}") * _correlation(name, "change") for name in _PREDICTORS
    )
    return fits_df.select(
        "state",
        "example_count",
        intercept.alias("intercept"),
        *(
            slopes[name].alias(coefficient)
            for name, coefficient in COEFFICIENTS.items()
        ),
        r_squared.alias("r_squared"),
    )


def _compute_moments(examples_df: DataFrame) -> DataFrame:
    """Compute each state's means, covariances and standard deviations (null for a constant variable)."""
    return examples_df.groupBy("state").agg(
        F.count("*").alias("example_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in _VARIABLES),
        *(
            F.when(has_variance(name), F.stddev_pop(name)).alias(f"sd_{name}")
            for name in _VARIABLES
        ),
        *(
            F.covar_pop(a, b).alias(f"cov_{a}_{b}")
            for a, b in combinations(sorted(_VARIABLES), 2)
        ),
    )


def _with_standardised_slopes(moments_df: DataFrame, min_examples: int) -> DataFrame:
    determinant = F.nanvl(_determinant(_PREDICTORS), F.lit(None))
    is_solvable = (F.col("example_count") >= min_examples) & (
        F.col("determinant") >= _SINGULARITY_THRESHOLD
    )

    def compute_slope(predictor: str) -> Column:
        numerator_cols = [
            "change" if name == predictor else name for name in _PREDICTORS
        ]
        return F.when(is_solvable, _determinant(numerator_cols) / F.col("determinant"))

    return moments_df.withColumn("determinant", determinant).withColumns(
        {f"beta_{name}": compute_slope(name) for name in _PREDICTORS}
    )


def _determinant(columns: list[str]) -> Column:
    """Return the determinant of the correlation matrix between the three predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [_correlation(row, column) for column in columns] for row in _PREDICTORS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def _correlation(a: str, b: str) -> Column:
    if a == b:
        return F.lit(1.0)
    return F.col(f"cov_{min(a, b)}_{max(a, b)}") / F.col(f"sd_{a}") / F.col(f"sd_{b}")
