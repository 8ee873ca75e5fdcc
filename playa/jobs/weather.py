"""Jobs that load daily weather from the county feed and from station readings."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.functions.dates import instant
from playa.jobs.findings import report
from playa.operators.columns import cast_numeric_to_double, union_with_label
from playa.plans.runs import filter_covered_by_runs
from playa.plans.stations import (
    select_nearest_station_days,
    clean_station_days,
    rank_stations,
)
from playa.plans.weather import (
    normalize_county_fetches,
    get_fetches_with_county,
    filter_observed_between,
)
from playa.scratch import materialize, temporary_scratch
from playa.tables import Lakehouse, Table, TableSpec
from playa.tables.specs import (
    COUNTIES,
    SKIPPED_BY_DAILY_LOAD,
    SKIPPED_BY_LOOKUP,
    WEATHER,
    WEATHER_APPENDED,
)


def append_fetches(lake: Lakehouse, fetches: DataFrame) -> None:
    """Append all fetched rows to the append-only silver table. Not idempotent: reruns create duplicates."""
    daily_df = normalize_county_fetches(fetches).drop(*WEATHER.version)
    table = lake.table(WEATHER_APPENDED)
    if not daily_df.isEmpty():
        table.append(daily_df)


def upsert_fetches(lake: Lakehouse, fetches: DataFrame) -> None:
    """Upsert fetched rows into the keyed silver table, overwriting station estimates but never a newer fetch."""
    lake.table(WEATHER).merge(get_fetches_with_county(fetches))


def look_up_counties(
    lake: Lakehouse, fetches: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each stored county's fetched rows from ``start`` to ``end``, with its centre point.

    Counties with no matching rows are reported. Reading counties from a stored table gives Spark the size statistics
    to choose a broadcast join; if they are too large to broadcast, it can split skewed county partitions instead.
    """
    counties = lake.read(COUNTIES)
    observed_df = cast_numeric_to_double(filter_observed_between(fetches, start, end))
    report_skipped(counties, observed_df, lake.table(SKIPPED_BY_LOOKUP))
    return counties.select("county_name", "lat", "lon").join(observed_df, "county_name")


def load_run_windows(
    lake: Lakehouse,
    run_times: datetime | Iterable[datetime] | DataFrame,
    stations: DataFrame,
    station_days: DataFrame,
    county_table: TableSpec = COUNTIES,
) -> int:
    """Run the daily load: insert each county's days within the run windows from its nearest reporting station.

    ``run_times`` is a datetime, an iterable of datetimes, or a DataFrame with a ``started_at`` column. Existing
    silver rows are left unchanged. Returns the number of counties skipped for lack of data.
    """
    counties = lake.table(county_table).read()
    table = lake.table(WEATHER)
    with _county_days(
        counties,
        stations,
        lambda: filter_covered_by_runs(station_days, _run_times_to_df(lake, run_times)),
    ) as daily_df:
        _, skipped_count = run_concurrently(
            lake.spark,
            lambda: daily_df.isEmpty() or table.append_new(daily_df),
            lambda: report_skipped(
                counties, daily_df, lake.table(SKIPPED_BY_DAILY_LOAD)
            ),
        )
    return skipped_count


def backfill(
    lake: Lakehouse,
    start: date,
    end: date,
    stations: DataFrame,
    station_days: DataFrame,
    county_table: TableSpec = COUNTIES,
) -> None:
    """Insert the county days missing from silver between ``start`` and ``end``, inclusive.

    Most days in the range usually exist already, so an anti join on keys removes them before measures are joined.
    """
    start_ts = datetime.combine(start, time.min)
    end_ts = datetime.combine(end, time.max)
    counties = lake.table(county_table).read()
    table = lake.table(WEATHER)
    existing_df = table.read(range(start.year, end.year + 1)).filter(
        F.col("date").between(start, end)
    )

    def exclude_existing(candidates_df: DataFrame) -> DataFrame:
        return candidates_df.join(existing_df, list(WEATHER.key), "left_anti")

    with _county_days(
        counties,
        stations,
        lambda: filter_observed_between(station_days, start_ts, end_ts),
        exclude_existing,
    ) as daily_df:
        table.append_new(daily_df)


def report_skipped(counties: DataFrame, observed_df: DataFrame, table: Table) -> int:
    """Write the names of counties missing from ``observed_df`` to ``table`` and return their count."""
    names_df = union_with_label(
        "side",
        listed=counties.select("county_name"),
        seen=observed_df.select("county_name"),
    )
    flagged_df = (
        names_df.dropna()
        .groupBy("county_name")
        .agg(F.every(F.col("side") == "listed").alias("unseen"))
    )
    skipped_df = flagged_df.filter("unseen").select("county_name")
    return report(skipped_df, "counties without weather", table)


@contextmanager
def _county_days(
    counties: DataFrame,
    stations: DataFrame,
    readings: Callable[[], DataFrame],
    among: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Iterator[DataFrame]:
    """Yield each county's daily weather from its nearest reporting station.

    Stations are ranked and readings cleaned concurrently. Each step is materialized because the next reads it twice.
    """
    with temporary_scratch(counties.sparkSession):
        ranked_df, readings_df = run_concurrently(
            counties.sparkSession,
            lambda: materialize(rank_stations(counties, stations)),
            lambda: materialize(clean_station_days(readings())),
        )
        yield materialize(select_nearest_station_days(ranked_df, readings_df, among))


def _run_times_to_df(
    lake: Lakehouse, run_times: datetime | Iterable[datetime] | DataFrame
) -> DataFrame:
    if isinstance(run_times, DataFrame):
        return run_times
    timestamps = [run_times] if isinstance(run_times, datetime) else run_times
    timestamp_array = F.array(*map(instant, timestamps)).cast("array<timestamp_ntz>")
    return lake.spark.tvf.explode(timestamp_array).toDF("started_at")
