"""Transform raw daily weather into the silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import instant, map_tuesday
from playa.functions.geo import mean_bearing
from playa.operators.columns import (
    SchemaMismatchError,
    cast_numeric_to_double,
    quoted,
    require_columns,
    union_by_name,
)
from playa.operators.ranking import latest_per_key
from playa.schemas import MEASURE_NAMES
from playa.tables.specs import WEATHER


def normalize_readings(raw: DataFrame, location_col: str) -> DataFrame:
    """Rename a feed's measures to their silver names, cast them to double and replace NaN with null.

    The feed's first column, regardless of name, is the observation time. ``location_col`` identifies the
    location and is followed by the tie-breakers ``fetched_at`` (if present) and ``obs_time``. Unknown columns come
    last, unchanged except for NaN to null, so that a table can reject them instead of silently dropping them.
    """
    require_columns(raw, [location_col])
    obs_time_col = quoted(raw.columns[0])
    unknown_cols = {
        name: dtype
        for name, dtype in raw.dtypes[1:]
        if name not in (*MEASURE_NAMES, location_col, "fetched_at")
    }
    for name in unknown_cols:
        if name.lower() in WEATHER.schema.names:
            raise SchemaMismatchError(
                name, "is unknown in this feed, but has the name of a column of silver"
            )
    renamed = raw.selectExpr(
        f"CAST({obs_time_col} AS date) AS date",
        *(
            f"{code} AS {name}"
            for code, name in MEASURE_NAMES.items()
            if code in raw.columns
        ),
        *(name for name in (location_col, "fetched_at") if name in raw.columns),
        f"CAST({obs_time_col} AS timestamp_ntz) AS obs_time",
        *map(quoted, unknown_cols),
    )
    passthrough_cols = [
        name for name, dtype in unknown_cols.items() if dtype not in ("float", "double")
    ]
    return cast_numeric_to_double(renamed, keep=[location_col, *passthrough_cols])


def with_week_and_year(df: DataFrame) -> DataFrame:
    """Add the drought week and the ``year`` partition column. ``year`` follows ``date``, so a week may span two."""
    return df.withColumns({"map_date": map_tuesday("date"), "year": F.year("date")})


def normalize_county_fetches(raw: DataFrame) -> DataFrame:
    """Map fetched county days to the silver columns, keeping duplicates and rows with a null county name."""
    county_days = with_week_and_year(normalize_readings(raw, "county_name"))
    column_order = dict.fromkeys([*WEATHER.schema.names, *county_days.columns])
    return county_days.selectExpr(
        *(quoted(name) for name in column_order if name in county_days.columns)
    )


def get_fetches_with_county(raw: DataFrame) -> DataFrame:
    """Return the normalized fetches with a non-null county name, which the table key requires."""
    return normalize_county_fetches(raw).filter("county_name IS NOT NULL")


def deduplicate_county_days(county_days: DataFrame) -> DataFrame:
    """Keep the latest fetch per county and date. Its nulls are not filled from older fetches."""
    return latest_per_key(county_days, WEATHER.key, WEATHER.version)


def get_most_recent_days(county_days: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recent rows of :func:`deduplicate_county_days`, deduplicating only those keys."""
    sort_order = [F.desc("date"), "county_name"]
    recent_keys = (
        county_days.select(*WEATHER.key).distinct().orderBy(*sort_order).limit(limit)
    )
    fetches = county_days.join(recent_keys, [*WEATHER.key], "left_semi")
    return (
        deduplicate_county_days(fetches)
        .select(*county_days.columns)
        .orderBy(*sort_order)
        .limit(limit)
    )


def compute_weekly_rollup(weather: DataFrame) -> DataFrame:
    """Aggregate extremes, totals and mean wind direction per county and week."""
    return weather.groupBy("county_name", "map_date").agg(
        F.count("*").cast("int").alias("day_count"),
        F.min("temperature_min").alias("temperature_min"),
        F.max("temperature_max").alias("temperature_max"),
        F.max("peak_wind_gust").alias("peak_wind_gust"),
        F.sum("precipitation").alias("precipitation"),
        F.sum("snow").alias("snow"),
        F.sum("daily_sun_minutes").alias("sun_minutes"),
        mean_bearing("wind_direction").alias("wind_direction"),
    )


def filter_observed_between(
    raw: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the raw rows observed between ``start`` and ``end``, inclusive."""
    return raw.filter(F.col("obs_time").between(instant(start), instant(end)))


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Union raw feeds, keyed by their ``units`` label, without converting between units."""
    return union_by_name(
        [
            cast_numeric_to_double(feed, keep=["station_id"]).withColumn(
                "units", F.lit(units)
            )
            for units, feed in feeds.items()
        ]
    )
