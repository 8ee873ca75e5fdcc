"""Point-in-time county features as of the end of each panel week. No feature uses data from later weeks."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.operators.series import date_range_window, value_at_offset
from playa.plans.drought import MAX_DSCI
from playa.scratch import materialize

# Trailing averages: feature name -> (weekly signal, window length in weeks).
_MOMENTUM_FEATURES = {f"step_{weeks}w": ("step", weeks) for weeks in (1, 2, 4, 8)}
_WEATHER_FEATURES = {
    f"{signal}_{weeks}w": (signal, weeks)
    for signal in ("wetness", "warmth")
    for weeks in (1, 4, 13)
}

_MAX_PLAUSIBLE_VALUE = 1e6


def build_examples(panel_df: DataFrame, horizon_weeks: int) -> DataFrame:
    """Build each panel week's ``features`` vector and ``later_dsci`` target, null if the target week is missing.

    Features cover the index level and momentum, seasonality, and the county's recent precipitation and
    temperature anomalies. Drought is regional, so state averages are included too, and are also used to
    impute missing county weather. Missing or implausible feature values are set to zero.
    """
    county_df = materialize(_compute_county_signals(panel_df, horizon_weeks))
    state_df = county_df.groupBy("state", "map_date").agg(
        *(
            F.avg(name).alias(f"state_{name}")
            for name in ("dsci", *_MOMENTUM_FEATURES, *_WEATHER_FEATURES)
        )
    )
    features = [*_index_features(), *_season_features(), *_weather_features()]
    clean_features = [
        F.when(F.abs(value) < _MAX_PLAUSIBLE_VALUE, value).otherwise(0.0)
        for value in features
    ]
    return county_df.join(state_df, ["state", "map_date"]).select(
        "fips",
        "map_date",
        "dsci",
        "later_dsci",
        array_to_vector(F.array(*clean_features)).alias("features"),
    )


def _index_features() -> list[Column]:
    dsci = F.col("dsci")
    return [
        *(
            F.col(f"{prefix}{name}")
            for prefix in ("", "state_")
            for name in ("dsci", *_MOMENTUM_FEATURES)
        ),
        dsci - F.col("usual_dsci"),
        # How far the index can move: the geometric mean of the distances to its bounds.
        F.sqrt(dsci * (MAX_DSCI - dsci)),
        (dsci == 0).cast("int"),
        (dsci > 0.9 * MAX_DSCI).cast("int"),
    ]


def _season_features() -> list[Column]:
    angle = F.dayofyear("map_date") * (2 * math.pi / 365.25)
    return [F.sin(angle), F.cos(angle), F.col("last_years_step")]


def _weather_features() -> list[Column]:
    """Return the weather features, set to null at the index's bounds, where it barely responds to weather."""
    is_unsaturated = ~F.col("dsci").isin(0, MAX_DSCI)
    return [
        F.when(is_unsaturated, F.coalesce(name, f"state_{name}"))
        for name in _WEATHER_FEATURES
    ]


def _compute_county_signals(panel_df: DataFrame, horizon_weeks: int) -> DataFrame:
    history_window = Window.partitionBy("fips").orderBy(F.unix_date("map_date"))

    def compute_anomaly(value: Column) -> Column:
        return value - F.avg(value).over(history_window)

    def rolling_mean(signal: str, start_week: int, end_week: int) -> Column:
        window = date_range_window(
            "fips", "map_date", DAYS_PER_WEEK * start_week, DAYS_PER_WEEK * end_week
        )
        return F.avg(signal).over(window)

    precipitation = F.col("precipitation")
    weeks_elapsed = (
        F.datediff("map_date", F.lag("map_date").over(history_window)) / DAYS_PER_WEEK
    )
    signals_df = panel_df.withColumns(
        {
            "step": (F.col("dsci") - F.lag("dsci").over(history_window))
            / weeks_elapsed,
            "wetness": compute_anomaly(
                F.sqrt(F.when(precipitation < 0, 0).otherwise(precipitation))
            ),
            "warmth": compute_anomaly(F.col("temperature")),
        }
    )
    return signals_df.select(
        "fips",
        "map_date",
        "state",
        "dsci",
        value_at_offset(
            "dsci", "fips", "map_date", DAYS_PER_WEEK * horizon_weeks
        ).alias("later_dsci"),
        F.avg("dsci").over(history_window).alias("usual_dsci"),
        rolling_mean("step", -52, -49).alias("last_years_step"),
        *(
            rolling_mean(signal, 1 - weeks, 0).alias(name)
            for name, (signal, weeks) in (
                _MOMENTUM_FEATURES | _WEATHER_FEATURES
            ).items()
        ),
    )
