"""Data quality queries that run against a folder of raw feeds or a stored lakehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playa.plans.dataset import Source, open_dataset
from playa.plans.gold import build_weekly_gold
from playa.plans.runs import get_successful_runs
from playa.plans.stations import clean_station_days, rank_stations
from playa.plans.weather import deduplicate_county_days, get_fetches_with_county
from playa.quality import completeness, history, names, sensors
from playa.scratch import materialize


def silver_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest weather date and the latest map date in silver."""
    dataset = open_dataset(spark, source)
    return completeness.compute_freshness(
        dataset.loaded_weather, dataset.loaded_drought
    )


def weather_daily_counts(
    spark: SparkSession, source: Source, since: date = date(2026, 4, 14)
) -> DataFrame:
    """Count weather rows per recent date to detect missed or duplicate loads."""
    return completeness.count_rows_by_date(
        open_dataset(spark, source).loaded_weather, since
    )


def layer_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw rows of each feed that were rejected, superseded and kept."""
    dataset = open_dataset(spark, source)
    feeds = (
        dataset["drought_records"],
        dataset["county_weather"],
        dataset["county_attributes"],
    )
    return completeness.reconcile_layers(*feeds)


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in append-only silver and count their distinct versions."""
    dataset = open_dataset(spark, source)
    return completeness.find_duplicate_keys(
        dataset.appended_drought, dataset.appended_weather
    )


def partial_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Find county weeks whose gold precipitation total is based on fewer than seven values."""
    dataset = open_dataset(spark, source)
    return completeness.find_incomplete_weeks(dataset.drought, dataset.weather)


def missing_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find the date ranges to backfill in the weather and drought series."""
    dataset = open_dataset(spark, source)
    return completeness.find_series_gaps(dataset.weather, dataset.drought)


def weather_measure_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the missing values and range of each raw measure to detect absent or faulty sensors."""
    return completeness.profile_measures(open_dataset(spark, source)["county_weather"])


def weather_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report the arrival lag of county days and how many arrive too late for the daily load."""
    return completeness.compute_arrival_lag(
        open_dataset(spark, source)["county_weather"]
    )


def unmatched_counties(spark: SparkSession, source: Source) -> DataFrame:
    """Find county names missing from at least one of the three silver tables."""
    dataset = open_dataset(spark, source)
    return names.find_unmatched_names(
        dataset.drought, dataset.weather, dataset.counties
    )


def county_name_suggestions(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the most likely county for each unmatched name in the drought feed."""
    dataset = open_dataset(spark, source)
    return names.suggest_names(dataset.drought, dataset.counties)


def drought_revision_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return every published version of each weekly index with its validity period."""
    return history.build_index_history(open_dataset(spark, source).drought_versions)


def county_snapshot_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the changes that each monthly snapshot made to the county table."""
    return history.diff_snapshots(open_dataset(spark, source)["county_attributes"])


def gold_repeat_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Find the rows that change when a report migrates from append-only gold to keyed gold."""
    dataset = open_dataset(spark, source)
    appended_gold = build_weekly_gold(
        dataset.appended_drought, dataset.appended_weather
    )
    return history.find_duplicate_impact(
        appended_gold, build_weekly_gold(dataset.drought, dataset.weather)
    )


def weather_missed_days(spark: SparkSession, source: Source) -> DataFrame:
    """Find dates to backfill: those with station readings that no successful daily run covered."""
    dataset = open_dataset(spark, source)
    return completeness.find_days_missed_by_runs(
        dataset["station_days"], get_successful_runs(dataset["load_runs"], "weather")
    )


def implausible_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Find physically implausible values in silver weather."""
    return sensors.find_invalid_readings(open_dataset(spark, source).weather)


def station_reliability(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each station's reporting days, gaps and number of dependent counties."""
    dataset = open_dataset(spark, source)
    ranked_stations = rank_stations(dataset.counties, dataset["stations"])
    return sensors.compute_station_reliability(
        dataset["stations"],
        ranked_stations,
        clean_station_days(dataset["station_days"]),
    )


def station_substitution_error(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the error from substituting station readings for a county's fetched weather, by distance."""
    dataset = open_dataset(spark, source)
    ranked_stations = materialize(rank_stations(dataset.counties, dataset["stations"]))
    # Use the raw feed: stored silver may contain station readings, which would be compared with themselves.
    county_weather = deduplicate_county_days(
        get_fetches_with_county(dataset["county_weather"])
    )
    return sensors.compute_substitution_errors(
        ranked_stations, clean_station_days(dataset["station_days"]), county_weather
    )
