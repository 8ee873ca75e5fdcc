"""Request parameters and time windows of scheduled runs. Run times come from the data, never the system clock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import days, map_tuesday
from playa.functions.object_keys import file_name_at
from playa.operators.sizing import BROADCAST_ROWS, broadcast_if_small
from playa.plans.weather import filter_observed_between

# Weather data arrives several days late, so each run loads the window from ten to nine days before it started.
LOOK_BACK_DAYS = 10
WINDOW_DAYS = 1

# Date format required in requests to the drought service.
REQUEST_DATE_FORMAT = "MM/dd/yyyy"

_WINDOW_COLUMNS = ["window_start", "window_end"]


def get_job_runs(load_runs: DataFrame, job_name: str) -> DataFrame:
    return load_runs.filter(F.col("job_name") == job_name)


def get_successful_runs(load_runs: DataFrame, job_name: str) -> DataFrame:
    return get_job_runs(load_runs, job_name).filter(F.col("outcome") == "success")


def build_drought_slices(runs: DataFrame, clean_drought: DataFrame) -> DataFrame:
    """Return each drought run's request date (the previous day), file name, and map record and county counts."""
    request_date = F.date_sub(F.to_date("started_at"), 1)
    requests = runs.select(
        "run_id",
        F.date_format(request_date, REQUEST_DATE_FORMAT).alias("request_date"),
        file_name_at("started_at", "json").alias("file_name"),
        map_tuesday(request_date).alias("map_date"),
    )
    map_counts = clean_drought.groupBy("map_date").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("fips").alias("county_count"),
    )
    count_cols = ["record_count", "county_count"]
    return (
        requests.join(map_counts, "map_date", "left")
        .select(*requests.columns, *count_cols)
        .fillna(0, count_cols)
    )


def with_windows(runs: DataFrame) -> DataFrame:
    """Add each weather run's window. Both bounds are inclusive and keep the run's time of day."""
    start = F.col("started_at") - days(LOOK_BACK_DAYS)
    return runs.withColumns(
        {"window_start": start, "window_end": start + days(WINDOW_DAYS)}
    )


def filter_covered_by_runs(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the observations that fall within at least one run's window.

    A window lasts 24 hours, so it covers the end of one date and the start of the next. All runs therefore
    reduce to two bounds per date, and overlapping runs cause no join fan-out. The overall time range is
    pushed down to the scan so that a single daily run does not read the full history.
    """
    start, end = (
        with_windows(runs).agg(F.min("window_start"), F.max("window_end")).first()
    )
    if start is None:
        return observations.limit(0)
    bounds = _daily_coverage_bounds(runs)
    bounds = F.broadcast(bounds) if (end - start).days < BROADCAST_ROWS else bounds
    return filter_observed_between(observations, start, end).join(
        bounds, _is_covered(), "left_semi"
    )


def filter_missed_by_runs(observations: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the observations that :func:`filter_covered_by_runs` excludes."""
    return observations.join(
        broadcast_if_small(_daily_coverage_bounds(runs)), _is_covered(), "left_anti"
    )


def summarise_run_windows(runs: DataFrame, observations: DataFrame) -> DataFrame:
    """Count the rows, counties and dates in each weather run's window.

    Duplicate fetches are pre-aggregated before an equi-join on date; the time range is only a residual condition.
    """
    obs_counts = observations.groupBy("obs_time", "county_name").count()
    in_window = F.expr(
        "to_date(obs_time) = obs_date AND obs_time BETWEEN window_start AND window_end"
    )
    window_counts = (
        obs_counts.join(
            _explode_window_dates(
                with_windows(runs).select(*_WINDOW_COLUMNS).distinct()
            ),
            in_window,
        )
        .groupBy(*_WINDOW_COLUMNS)
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("county_name").alias("county_count"),
            F.expr("datediff(max(obs_date), min(obs_date)) + 1L AS date_count"),
        )
    )
    count_cols = ["row_count", "county_count", "date_count"]
    run_counts = with_windows(runs).join(window_counts, _WINDOW_COLUMNS, "left")
    return run_counts.select("run_id", *_WINDOW_COLUMNS, *count_cols).fillna(
        0, count_cols
    )


def _daily_coverage_bounds(runs: DataFrame) -> DataFrame:
    """Return the earliest window start (``since``) and latest window end (``until``) on each date."""
    start, end = (
        F.when(F.to_date(bound) == F.col("obs_date"), F.col(bound))
        for bound in _WINDOW_COLUMNS
    )
    windows_by_date = _explode_window_dates(with_windows(runs)).groupBy("obs_date")
    return windows_by_date.agg(F.min(start).alias("since"), F.max(end).alias("until"))


def _is_covered() -> Column:
    return F.expr(
        "to_date(obs_time) = obs_date AND (obs_time <= until OR obs_time >= since)"
    )


def _explode_window_dates(windows: DataFrame) -> DataFrame:
    """Explode each window into one row for its start date and one for its end date."""
    return windows.withColumn(
        "obs_date", F.explode(F.array(*map(F.to_date, _WINDOW_COLUMNS)))
    )
