"""Serve the gold layer as a view, a single-year extract or an incrementally refreshed table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.functions.dates import DAYS_PER_WEEK
from playa.operators.columns import union_by_name
from playa.operators.sizing import BROADCAST_ROWS
from playa.plans.drought import clean_records
from playa.plans.gold import build_gold_sql, build_weekly_gold
from playa.plans.weather import get_fetches_with_county
from playa.scratch import cached
from playa.tables import Lakehouse, Table
from playa.tables.specs import (
    DROUGHT,
    DROUGHT_APPENDED,
    DROUGHT_VERSIONS,
    GOLD,
    STALE_WEEKS,
    WEATHER,
    WEATHER_APPENDED,
)

GOLD_VIEW = "gold_weekly"
APPENDED_GOLD_VIEW = "gold_as_appended"

# Silver source tables for each gold view.
VIEW_SOURCES = {
    GOLD_VIEW: (DROUGHT, WEATHER),
    APPENDED_GOLD_VIEW: (DROUGHT_APPENDED, WEATHER_APPENDED),
}


def publish_view(lake: Lakehouse, view_name: str = GOLD_VIEW) -> None:
    """Create a gold view over its source tables in the catalog. It reflects later loads without a rebuild."""
    drought_name, weather_name = (
        lake.table(spec).name for spec in VIEW_SOURCES[view_name]
    )
    lake.create_view(view_name, build_gold_sql(drought_name, weather_name))


def extract_year(lake: Lakehouse, year: int) -> DataFrame:
    """Return the gold rows for ``year``, reading silver partitions only for the years those weeks span."""
    year_end = date(year, 12, 31)
    last_week_end = year_end + timedelta(days=-year_end.weekday() % DAYS_PER_WEEK)
    weather_df = lake.table(WEATHER).read({year, last_week_end.year})
    in_year = F.col("map_date").between(date(year, 1, 1), year_end)
    return build_weekly_gold(
        lake.table(DROUGHT).read([year]), weather_df.filter(in_year)
    )


def rebuild(lake: Lakehouse) -> None:
    """Fully rebuild the gold table from the keyed silver tables."""
    lake.table(GOLD).replace(
        _with_year(
            build_weekly_gold(lake.table(DROUGHT).read(), lake.table(WEATHER).read())
        )
    )


def load_and_refresh(lake: Lakehouse, records: DataFrame, fetches: DataFrame) -> None:
    """Merge raw drought records and weather fetches into silver, then incrementally refresh the gold table.

    Affected county weeks are marked stale before silver changes. A revision may change a county's spelling,
    and after the merge there would be no way to identify the gold row with the old name.
    """
    drought = lake.table(DROUGHT)
    weather = lake.table(WEATHER)
    days = get_fetches_with_county(fetches)
    with cached(clean_records(records)) as valid_df:
        lake.table(STALE_WEEKS).append(_get_affected_weeks(drought, valid_df, days))
        run_concurrently(
            lake.spark,
            lambda: drought.merge(valid_df),
            lambda: lake.table(DROUGHT_VERSIONS).merge(valid_df),
            lambda: weather.merge(days),
        )
    refresh(lake)


def refresh(lake: Lakehouse) -> None:
    """Recompute the county weeks marked stale. The markers are cleared last, so a failed run is safe to retry."""
    stale_table = lake.table(STALE_WEEKS)
    stale_df = stale_table.read()
    year_by_week = dict(
        stale_df.select(F.col("map_date").cast("string"), "year").distinct().collect()
    )
    if not year_by_week:
        return
    # Push the date filter down to the scans so the joins shuffle only stale weeks. A week may end in the next year.
    years = set(year_by_week.values())
    in_weeks = F.col("map_date").isin(
        [F.lit(week).cast("date") for week in year_by_week]
    )
    drought_df = (
        lake.table(DROUGHT)
        .read(years)
        .filter(in_weeks)
        .join(stale_df, ["map_date", "county"], "left_semi")
    )
    weather_df = (
        lake.table(WEATHER).read(years | {year + 1 for year in years}).filter(in_weeks)
    )
    # With too many stale keys to broadcast, this semi join would shuffle the daily rows. In that case, let the
    # gold join filter the weekly aggregates instead.
    if stale_df.count() <= BROADCAST_ROWS:
        broadcast_keys = F.broadcast(
            stale_df.withColumnRenamed("county", "county_name")
        )
        weather_df = weather_df.join(
            broadcast_keys, ["map_date", "county_name"], "left_semi"
        )
    lake.table(GOLD).replace_groups(
        stale_df, _with_year(build_weekly_gold(drought_df, weather_df))
    )
    stale_table.truncate()


def _get_affected_weeks(
    drought: Table, indexes: DataFrame, days: DataFrame
) -> DataFrame:
    """Return the county weeks of incoming rows and of the existing drought rows they may overwrite."""
    join_keys = list(DROUGHT.key)
    matched_df = drought.read_near(indexes).join(
        indexes.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    affected_dfs = [
        indexes,
        matched_df,
        days.withColumnRenamed("county_name", "county"),
    ]
    return _with_year(
        union_by_name(
            [df.select("county", "map_date") for df in affected_dfs]
        ).distinct()
    )


def _with_year(weeks: DataFrame) -> DataFrame:
    return weeks.withColumn("year", F.year("map_date"))
