"""Analytics query entry points. Each reads from a directory of raw feeds or a persisted lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from playa.analytics import (
    climate,
    correlation,
    neighbours,
    severity,
    sketches,
    spi,
    water,
)
from playa.plans.dataset import Source, open_dataset
from playa.plans.drought import filter_valid_weeks
from playa.plans.weather import get_fetches_with_county


def drought_weather_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate DSCI with weekly precipitation, temperature, wind and pressure for each county."""
    return correlation.county_correlations(open_dataset(spark, source).panel)


def lagged_precipitation_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Correlate DSCI with lagged weekly precipitation for each county and flag the strongest lag."""
    return correlation.lagged_rain_correlations(open_dataset(spark, source).panel)


def drought_weather_rank_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the overall Spearman rank correlation between DSCI and each weekly weather measure."""
    return correlation.rank_correlations(open_dataset(spark, source).panel)


def weather_by_drought_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weekly weather by DSCI band and calendar month."""
    return correlation.weather_by_band(open_dataset(spark, source).panel)


def state_area_weighted_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each state's weekly DSCI, weighted by county land area."""
    data = open_dataset(spark, source)
    return severity.state_index(data.drought, data.counties)


def state_area_by_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of land area in each DSCI band per state and week."""
    data = open_dataset(spark, source)
    return severity.area_by_band(data.drought, data.counties)


def fastest_worsening_counties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten counties with the largest four-week DSCI increase for each week."""
    return severity.fastest_worsening(open_dataset(spark, source).drought)


def drought_episodes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each county's severe drought episodes with duration, peak DSCI and total precipitation."""
    return severity.severe_episodes(open_dataset(spark, source).panel)


def drought_duration_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate survival curves for severe drought episodes by onset quarter, accounting for right-censoring."""
    return severity.episode_survival_curve(
        severity.episodes_with_observed_onset(
            filter_valid_weeks(open_dataset(spark, source).drought)
        )
    )


def drought_band_transitions(
    spark: SparkSession, source: Source, horizon_weeks: int = 4
) -> DataFrame:
    """Compute per-state transition probabilities between DSCI bands over ``horizon_weeks`` weeks."""
    return severity.band_transitions(open_dataset(spark, source).drought, horizon_weeks)


def weekly_water_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute precipitation minus potential evapotranspiration per county-week, with a water-year running total."""
    data = open_dataset(spark, source)
    return water.weekly_balance(data.weather, data.counties)


def heat_waves(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of three or more days above the county's 95th percentile of maximum temperature."""
    return climate.find_hot_spells(open_dataset(spark, source).weather)


def dry_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find runs of 14 or more days with negligible precipitation in each county."""
    return climate.find_dry_spells(open_dataset(spark, source).weather)


def rolling_precipitation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each county's rolling 30-day and 90-day precipitation and its running total since 1 October."""
    return climate.trailing_rain(open_dataset(spark, source).weather)


def weather_gap_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Return each county's daily temperature series with no missing dates, interpolating gaps of up to a week."""
    return climate.interpolate_daily_temperature(open_dataset(spark, source).weather)


def monthly_climate_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each county's temperature and precipitation anomalies relative to the same month in other years."""
    return climate.monthly_anomalies(open_dataset(spark, source).weather)


def standardized_precipitation_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each county's 1-, 3-, 6- and 12-month SPI against its 1991-2020 baseline."""
    data = open_dataset(spark, source)
    archive, recent = (
        get_fetches_with_county(data[feed])
        for feed in ("county_rain_history", "county_weather")
    )
    return spi.precipitation_index(spi.monthly_precipitation(archive, recent))


def approx_weather_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly quantiles of precipitation, temperature, wind and pressure across all counties."""
    return sketches.monthly_quantiles(open_dataset(spark, source).weather)


def approx_reporting_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct counties and county-days in the weather feed."""
    return sketches.reporting_coverage(open_dataset(spark, source).appended_weather)


def drought_regions(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected regions of counties in severe drought for each week."""
    data = open_dataset(spark, source)
    return neighbours.severe_regions(data.drought, data.counties)


def weekly_temperature_infill(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly temperatures for all counties, imputing missing values from neighbouring counties."""
    data = open_dataset(spark, source)
    return neighbours.infill_temperature(data.weather, data.counties)
