"""Correlations between the drought index (DSCI) and weather. All functions take the county-week panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.functions.statistics import (
    MIN_CORRELATION_PAIRS,
    correlation_from_covariance,
    pearson,
)
from playa.operators.ordered import histogram_median, with_cumulative_counts
from playa.operators.series import date_range_window
from playa.plans.drought import dsci_band
from playa.plans.gold import WEEKLY_AGGREGATES
from playa.scratch import materialize

MAX_LAG_WEEKS = 12


def county_correlations(panel: DataFrame) -> DataFrame:
    """Compute the per-county Pearson correlation between DSCI and each of the four weekly weather measures."""
    return (
        _unpivot_measures(panel)
        .groupBy("fips", "measure")
        .agg(
            F.count("value").alias("week_count"),
            pearson("dsci", "value").alias("correlation"),
        )
    )


def lagged_rain_correlations(
    panel: DataFrame, max_lag_weeks: int = MAX_LAG_WEEKS
) -> DataFrame:
    """Compute the per-county correlation between DSCI and precipitation lagged by 0 to ``max_lag_weeks`` weeks.

    Precipitation lowers DSCI, so the strongest lag is the one with the lowest correlation.
    """
    lookback_window = date_range_window(
        "fips", "map_date", -DAYS_PER_WEEK * max_lag_weeks, 0
    )
    rain_by_week = F.map_from_entries(
        F.collect_list(F.struct("map_date", "precipitation")).over(lookback_window)
    )
    correlations = (
        panel.withColumn("rain_by_week", rain_by_week)
        .withColumn("lag_weeks", F.expr(f"explode(sequence(0, {max_lag_weeks}))"))
        .withColumn(
            "rain",
            F.expr(f"rain_by_week[date_sub(map_date, {DAYS_PER_WEEK} * lag_weeks)]"),
        )
        .groupBy("fips", "lag_weeks")
        .agg(
            F.count("rain").alias("pair_count"),
            pearson("dsci", "rain").alias("correlation"),
        )
    )
    rank_window = Window.partitionBy("fips").orderBy(
        F.round("correlation", 9).asc_nulls_last(), "lag_weeks"
    )
    is_strongest = (F.row_number().over(rank_window) == 1) & F.isnotnull("correlation")
    return correlations.withColumn("is_strongest", is_strongest)


def rank_correlations(panel: DataFrame) -> DataFrame:
    """Compute the Spearman correlation between DSCI and each weekly measure across all counties and weeks.

    Identical value pairs are pre-aggregated and ranks are derived from histograms, which avoids a single-task sort
    of the panel and a hot key from the many zero-precipitation weeks. Measures are rounded to six decimal places.
    """
    pairs = materialize(
        _unpivot_measures(panel)
        .filter("value IS NOT NULL")
        .groupBy(
            "measure",
            F.round("value", 6).alias("figure"),
            F.col("dsci").cast("double").alias("dsci"),
        )
        .count()
    )
    variables = ["figure", "dsci"]
    histograms = (
        pairs.unpivot(["measure", "count"], variables, "side", "value")
        .groupBy("measure", "side", "value")
        .agg(F.sum("count").alias("count"))
    )
    cumulative_counts = with_cumulative_counts(histograms, ["measure", "side"], "value")
    for variable in variables:
        # Assign tied values their average rank, centred on the overall mean rank.
        ranks = cumulative_counts.filter(F.col("side") == variable).selectExpr(
            "measure",
            f"value AS {variable}",
            f"below + (count - total) / 2 AS {variable}_rank",
        )
        pairs = pairs.join(ranks, ["measure", variable])
    correlation = correlation_from_covariance(
        F.expr("sum(count * figure_rank * dsci_rank)"),
        F.expr("sum(count * figure_rank * figure_rank)"),
        F.expr("sum(count * dsci_rank * dsci_rank)"),
    )
    measures = panel.sparkSession.tvf.explode(F.lit(list(WEEKLY_AGGREGATES)))
    return (
        pairs.unionByName(
            measures.selectExpr("col AS measure", "0L AS count"),
            allowMissingColumns=True,
        )
        .groupBy("measure")
        .agg(
            F.sum("count").alias("week_count"),
            F.when(F.sum("count") >= MIN_CORRELATION_PAIRS, correlation).alias(
                "rank_correlation"
            ),
        )
    )


def weather_by_band(panel: DataFrame) -> DataFrame:
    """Aggregate weather for complete weeks by calendar month and 100-point DSCI band."""
    group_keys = ["month_no", "dsci_band"]
    rain_histogram = (
        panel.filter(F.col("day_count") == DAYS_PER_WEEK)
        .withColumns({"month_no": F.month("map_date"), "dsci_band": dsci_band()})
        .groupBy(*group_keys, "precipitation")
        .agg(
            F.count("*").alias("weeks"),
            F.count("precipitation").alias("count"),
            F.sum("temperature").alias("temperature_sum"),
            F.count("temperature").alias("temperature_count"),
        )
    )
    return (
        with_cumulative_counts(rain_histogram, group_keys, "precipitation")
        .groupBy(*group_keys)
        .agg(
            F.sum("weeks").alias("county_weeks"),
            F.expr(
                "try_divide(sum(precipitation * count), sum(count)) AS mean_precipitation"
            ),
            histogram_median("precipitation").alias("median_precipitation"),
            F.expr(
                "try_divide(sum(temperature_sum), sum(temperature_count)) AS mean_temperature"
            ),
        )
    )


def _unpivot_measures(panel: DataFrame) -> DataFrame:
    return panel.unpivot(["fips", "dsci"], list(WEEKLY_AGGREGATES), "measure", "value")
