"""Approximate aggregations across all counties, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.schemas import MAIN_MEASURES

# Quantiles have a relative rank error of 1 / 1000. HyperLogLog uses 2 ** 14 registers for a 0.8% standard error.
QUANTILE_ACCURACY = 1_000
HLL_REGISTER_BITS = 14

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_quantiles(
    weather: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily values per month. Each estimate is an observed value."""
    return (
        weather.withColumn("month_start", F.trunc("date", "month"))
        .unpivot("month_start", list(MAIN_MEASURES), "measure", "value")
        .filter("value IS NOT NULL")
        .groupBy("month_start", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", list(_QUANTILES.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def reporting_coverage(weather: DataFrame) -> DataFrame:
    """Count rows and estimate distinct counties and county-days per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    monthly_sketches = (
        weather.filter("county_name IS NOT NULL")
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("county_name"), HLL_REGISTER_BITS).alias(
                "counties"
            ),
            F.hll_sketch_agg(
                F.xxhash64("county_name", "date"), HLL_REGISTER_BITS
            ).alias("county_days"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("counties")).alias("approx_counties"),
            F.hll_sketch_estimate(F.hll_union_agg("county_days")).alias(
                "approx_county_days"
            ),
        )
    )
