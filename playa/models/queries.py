"""Entry points that fit the models on a directory of raw feeds or a persisted lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playa.models.climate_types import cluster_climates, compute_climate_features
from playa.models.outlook import forecast_index, predict_worsening_risk
from playa.models.regression import fit_weather_regression
from playa.plans.dataset import Source, open_dataset

TEST_FROM = date(2025, 10, 1)


def dsci_weather_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each state's change in next week's index per inch of precipitation and per degree of temperature."""
    return fit_weather_regression(open_dataset(spark, source).panel)


def dsci_forecast(
    spark: SparkSession, source: Source, test_from: date = TEST_FROM
) -> DataFrame:
    """Forecast each county's index two weeks ahead over the test period."""
    return forecast_index(open_dataset(spark, source).panel, test_from)


def drought_worsening_classifier(
    spark: SparkSession, source: Source, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each county's probability of a rise of at least 50 points in four weeks over the test period."""
    return predict_worsening_risk(open_dataset(spark, source).panel, test_from)


def county_climate_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the climate features and cluster (one of four) of each county with enough observations."""
    return cluster_climates(
        compute_climate_features(open_dataset(spark, source).weather)
    )
