"""Standardized precipitation index (SPI): a county's precipitation as a z-score against its own baseline climate.

A gamma distribution is fitted to precipitation for the same months in the baseline years using Thom's estimator, with
zero totals modelled separately as a point mass. SPI is the standard normal score with the same cumulative probability.
"""

import math
from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.operators.ranking import latest_per_key
from playa.schemas import DOUBLE
from playa.tables.specs import WEATHER
from playa.tasks import TASK_COLUMN, deal_to_tasks

SCALES_IN_MONTHS = (1, 3, 6, 12)
BASELINE_YEARS = (1991, 2020)
MIN_DAYS_PER_MONTH = 25
FEWEST_YEARS, FEWEST_WET_YEARS = 20, 10
MAX_ABS_SPI = 3.09

_MIN_SKEW = 1e-6
_FETCHES_PER_TASK = 2_000_000


def monthly_precipitation(archive: DataFrame, recent: DataFrame) -> DataFrame:
    """Compute total precipitation for each county-month with enough readings, extrapolated to the full month.

    Both inputs contain county-day fetches. Where they overlap, ``recent`` takes precedence even if its value is null.

    Deduplication and aggregation share a single unsorted shuffle by county-month.
    """
    month_keys = ["county_name", "month_start"]
    columns = [
        "county_name",
        F.trunc("date", "month").alias("month_start"),
        *WEATHER.version,
        "precipitation",
    ]
    fetches = archive.select(*columns, F.lit(0).alias("feed")).union(
        recent.select(*columns, F.lit(1))
    )
    shuffled = deal_to_tasks(
        fetches,
        F.lit(0),
        month_keys,
        _FETCHES_PER_TASK,
        partial(_get_latest_fetches, month=month_keys),
    )
    return (
        _get_latest_fetches(shuffled, [TASK_COLUMN, *month_keys])
        .where("precipitation >= 0 AND precipitation < double('inf')")
        .groupBy(TASK_COLUMN, *month_keys)
        .agg(F.avg("precipitation").alias("daily"), F.count("*").alias("days"))
        .where(F.col("days") >= MIN_DAYS_PER_MONTH)
        .selectExpr(
            "county_name", "month_start", "daily * day(last_day(month_start)) AS total"
        )
    )


def precipitation_index(
    monthly_totals: DataFrame, scales: Sequence[int] = SCALES_IN_MONTHS
) -> DataFrame:
    """Compute ``spi`` for each complete rolling window of ``scale_months``, or null if the baseline is insufficient."""
    rain = F.col("precipitation")
    baseline = F.when(F.year("month_start").between(*BASELINE_YEARS), rain)
    nonzero_baseline = F.when(baseline > 0, rain)
    fit_window = Window.partitionBy(
        "county_name", "scale_months", F.month("month_start")
    )
    fit_stats = {
        "baseline_years": F.count(baseline).over(fit_window).cast("int"),
        "wet_years": F.count(nonzero_baseline).over(fit_window),
        "mean": F.avg(nonzero_baseline).over(fit_window),
        "skew": F.ln(F.avg(nonzero_baseline).over(fit_window))
        - F.avg(F.ln(nonzero_baseline)).over(fit_window),
    }
    years = F.col("baseline_years")
    wet_years = F.col("wet_years")
    skew = F.col("skew")
    can_fit = (
        (years >= FEWEST_YEARS) & (wet_years >= FEWEST_WET_YEARS) & (skew >= _MIN_SKEW)
    )
    shape = F.when(can_fit, (1 + F.sqrt(1 + 4 * skew / 3)) / (4 * skew))
    score = _normal_score(
        shape, shape * F.try_divide(rain, "mean"), F.try_divide(wet_years, years)
    )
    return (
        monthly_totals.withColumn("runs", F.array(*map(_rolling_total, scales)))
        .select("county_name", "month_start", F.inline(F.array_compact("runs")))
        .withColumns(fit_stats)
        .select(
            "county_name",
            "month_start",
            "scale_months",
            rain,
            years,
            score.alias("spi"),
        )
    )


def gamma_cdf(shape: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Evaluate the CDF of the unit-scale gamma distribution using its power series."""
    # Cap the input: above this bound the CDF is effectively 1 and the series would overflow.
    value = np.minimum(value, shape + 10 * np.sqrt(shape) + 30)
    term = np.ones(len(shape))
    total = np.ones(len(shape))
    unconverged = np.arange(len(shape))
    step = 0
    while len(unconverged):
        step += 1
        term[unconverged] *= value[unconverged] / (shape[unconverged] + step)
        total[unconverged] += term[unconverged]
        unconverged = unconverged[term[unconverged] > 1e-17 * total[unconverged]]
    with np.errstate(divide="ignore"):
        return total * np.exp(
            shape * np.log(value)
            - value
            - np.fromiter(map(math.lgamma, shape + 1), float)
        )


def _get_latest_fetches(fetches: DataFrame, month: Sequence[str]) -> DataFrame:
    dated_fetches = fetches.withColumn("date", F.to_date("obs_time"))
    return latest_per_key(
        dated_fetches, [*month, "date"], ["feed", *WEATHER.version]
    ).drop("date")


def _rolling_total(scale: int) -> Column:
    month_index = 12 * F.year("month_start") + F.month("month_start")
    window = (
        Window.partitionBy("county_name")
        .orderBy(month_index)
        .rangeBetween(1 - scale, 0)
    )
    window_total = F.struct(
        F.lit(scale).alias("scale_months"),
        F.sum("total").over(window).alias("precipitation"),
    )
    return F.when(F.count("total").over(window) == scale, window_total)


@F.pandas_udf(DOUBLE)
def _normal_score(
    shape: pd.Series, value: pd.Series, wet_share: pd.Series
) -> pd.Series:
    is_valid = shape.notna() & value.notna()
    probability = 1 - wet_share[is_valid] * (
        1 - gamma_cdf(shape[is_valid].to_numpy(), value[is_valid].to_numpy())
    )
    scores = probability.clip(1e-9, 1 - 1e-9).map(NormalDist().inv_cdf)
    return scores.clip(-MAX_ABS_SPI, MAX_ABS_SPI).reindex(shape.index)
