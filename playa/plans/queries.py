"""Silver views and gold variants, computed from a folder of raw feeds or a stored lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from playa.plans import dashboard, gold, runs, stations, weather
from playa.plans.dataset import Source, open_dataset
from playa.schemas import MEASURE_NAMES, STATION_MEASURES
from playa.scratch import materialize
from playa.tables.specs import WEATHER_COLUMNS


def drought_run_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Return each drought run's request, its landed file and the record count for that map date."""
    data = open_dataset(spark, source)
    return runs.build_drought_slices(
        runs.get_job_runs(data["load_runs"], "drought"), data.appended_drought
    )


def weather_run_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return each weather run's lookback window and its observation counts."""
    data = open_dataset(spark, source)
    return runs.summarise_run_windows(
        runs.get_job_runs(data["load_runs"], "weather"), data["county_weather"]
    )


def nearest_stations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the four nearest stations within 35 km of each county's centre point."""
    data = open_dataset(spark, source)
    return stations.rank_stations(data.counties, data["stations"])


def station_days_imperial(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest reading for each station and date, in imperial units."""
    station_days = stations.clean_station_days(
        open_dataset(spark, source)["station_days"]
    )
    return station_days.select("station_id", "date", *STATION_MEASURES)


def county_weather_interpolated(spark: SparkSession, source: Source) -> DataFrame:
    """Interpolate daily weather at each county's centre point from its nearest stations."""
    data = open_dataset(spark, source)
    ranked = materialize(stations.rank_stations(data.counties, data["stations"]))
    return stations.interpolate_county_days(
        ranked, stations.clean_station_days(data["station_days"])
    )


def weather_union_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Union the county and station feeds, labelling each row with its units."""
    data = open_dataset(spark, source)
    unioned = weather.union_feeds(
        {"imperial": data["county_weather"], "metric": data["station_days"]}
    )
    return unioned.select(
        "obs_time", *MEASURE_NAMES, "county_name", "station_id", "fetched_at", "units"
    )


def weather_preview(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the most recent silver weather rows in a deterministic order."""
    return weather.get_most_recent_days(
        open_dataset(spark, source).weather_versions, count
    ).select(*WEATHER_COLUMNS)


def weather_weekly_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly extremes, totals and prevailing wind for each county."""
    return weather.compute_weekly_rollup(open_dataset(spark, source).weather)


def gold_preceding_week(
    spark: SparkSession, source: Source, offset_weeks: int = 1
) -> DataFrame:
    """Join each DSCI value to the weather before its map date rather than after it."""
    data = open_dataset(spark, source)
    return gold.build_weekly_gold(data.drought, data.weather, offset_weeks)


def gold_recovered_by_code(spark: SparkSession, source: Source) -> DataFrame:
    """Use FIPS codes to recover the weeks dropped from gold because of a misspelt county name."""
    data = open_dataset(spark, source)
    return gold.recover_weeks_by_fips(data.drought, data.weather, data.counties)


def county_week_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return the base panel for analyses: one row per FIPS code and week, including weeks without weather."""
    return open_dataset(spark, source).panel


def daily_weather_with_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily county weather with the latest DSCI as of each date and its age in days."""
    data = open_dataset(spark, source)
    return gold.join_index_as_of(data.weather, data.drought)


def dashboard_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate drought and weather by year, state and county, with subtotals."""
    return dashboard.compute_rollup_totals(open_dataset(spark, source).panel)


def county_current_conditions(spark: SparkSession, source: Source) -> DataFrame:
    """Return map data per county: latest DSCI, its historical percentile, and four-week change and precipitation."""
    data = open_dataset(spark, source)
    return dashboard.get_latest_conditions(data.panel, data.county_rows)
