"""Completeness, uniqueness and timeliness checks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK, is_tuesday
from playa.operators.columns import union_by_name, union_with_label
from playa.operators.series import gaps
from playa.plans.counties import (
    get_accepted_snapshots,
    get_current_counties,
    get_snapshot_rows,
)
from playa.plans.drought import clean_records
from playa.plans.runs import LOOK_BACK_DAYS, filter_missed_by_runs
from playa.plans.weather import get_fetches_with_county
from playa.schemas import MEASURE_NAMES, MEASURES
from playa.tables.specs import DROUGHT, WEATHER


def compute_freshness(weather: DataFrame, drought: DataFrame) -> DataFrame:
    """Return one row with the latest date in each silver table, or null for an empty table."""
    dates = union_by_name([weather.select("date"), drought.select("map_date")])
    return dates.agg(
        F.max("date").alias("latest_weather_date"),
        F.max("map_date").alias("latest_map_date"),
    )


def count_rows_by_date(weather: DataFrame, since: date) -> DataFrame:
    """Count rows per date on or after ``since``. The ``year`` filter enables partition pruning."""
    recent = weather.filter((F.col("date") >= since) & (F.col("year") >= since.year))
    return recent.groupBy("date").agg(F.count("*").alias("row_count")).orderBy("date")


def reconcile_layers(
    drought_records: DataFrame, weather_fetches: DataFrame, county_attributes: DataFrame
) -> DataFrame:
    """Reconcile each feed's raw row count into rejected, superseded and silver rows."""
    county_rows = get_snapshot_rows(
        county_attributes, get_accepted_snapshots(county_attributes)
    )
    return union_with_label(
        "source",
        drought=_reconcile_counts(
            drought_records,
            _count_rows_and_keys(clean_records(drought_records), DROUGHT.key),
        ),
        weather=_reconcile_counts(
            weather_fetches,
            _count_rows_and_keys(get_fetches_with_county(weather_fetches), WEATHER.key),
        ),
        counties=_reconcile_counts(
            county_attributes,
            county_rows.selectExpr("count(county_name) AS accepted"),
            get_current_counties(county_attributes).selectExpr("count(*) AS kept"),
        ),
    )


def find_duplicate_keys(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Find duplicate keys in append-only silver. A ``version_count`` of 1 means the values are identical."""
    return union_with_label(
        "source",
        drought=_count_duplicates(
            drought, "fips", "map_date", ["county", "state", "dsci"]
        ),
        weather=_count_duplicates(
            weather.filter("county_name IS NOT NULL"), "county_name", "date", MEASURES
        ),
    )


def find_incomplete_weeks(drought: DataFrame, weather: DataFrame) -> DataFrame:
    """Find gold county weeks with fewer than seven precipitation values and list their missing dates."""
    incomplete_weeks = (
        weather.groupBy(F.col("county_name").alias("county"), "map_date")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.count("precipitation").cast("int").alias("precipitation_days"),
            F.expr(
                "bit_or(shiftleft(int(precipitation IS NOT NULL), datediff(date, map_date))) AS seen"
            ),
        )
        .filter(F.col("precipitation_days") < DAYS_PER_WEEK)
    )
    missing_dates = F.expr(
        "filter(sequence(map_date, date_add(map_date, 6)), (day, i) -> getbit(seen, i) = 0)"
    )
    return (
        incomplete_weeks.join(
            drought.select("county", "map_date").distinct(),
            ["county", "map_date"],
            "left_semi",
        )
        .withColumn("missing_dates", missing_dates)
        .drop("seen")
    )


def find_series_gaps(weather: DataFrame, drought: DataFrame) -> DataFrame:
    """Find missing date ranges within each county's daily weather and weekly drought series."""
    weather_days = weather.selectExpr("county_name AS place", "date")
    drought_weeks = drought.filter(is_tuesday("map_date")).selectExpr(
        "fips AS place", "map_date"
    )
    return union_with_label(
        "source",
        weather=gaps(weather_days, "place", "date", 1),
        drought=gaps(drought_weeks, "place", "map_date", DAYS_PER_WEEK),
    )


def find_days_missed_by_runs(station_days: DataFrame, runs: DataFrame) -> DataFrame:
    """Return reading and station counts per date for the readings that no run's window covers."""
    return (
        filter_missed_by_runs(station_days, runs)
        .groupBy(F.to_date("obs_time").alias("date"))
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("station_id").alias("station_count"),
        )
    )


def profile_measures(fetches: DataFrame) -> DataFrame:
    """Profile the null count, NaN count and value range of every raw measure, per county and year.

    All measures are aggregated in a single pass; only the small aggregated result is unpivoted.
    """

    def build_profile(code: str) -> Column:
        value = F.nanvl(F.col(code).cast("double"), F.lit(None))
        return F.struct(
            F.lit(code).alias("measure"),
            (F.count("*") - F.count(code)).alias("null_count"),
            (F.count(code) - F.count(value)).alias("nan_count"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        fetches.groupBy("county_name", F.year("obs_time").alias("year"))
        .agg(F.array(*map(build_profile, MEASURE_NAMES)).alias("profiles"))
        .select("county_name", "year", F.inline("profiles"))
    )


def compute_arrival_lag(
    fetches: DataFrame, allowed_lag_days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Summarise the lag in days between each county day and its first fetch, per observation month.

    Exact quantiles are computed from a histogram with one bin per day of lag, so its size is bounded by the date range.
    """
    month_window = Window.partitionBy("month_start")
    histogram = (
        get_fetches_with_county(fetches)
        .groupBy(*WEATHER.key)
        .agg(F.expr("datediff(to_date(min(fetched_at)), date) AS lag"))
        .groupBy(F.trunc("date", "month").alias("month_start"), "lag")
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(month_window.orderBy("lag")),
                "total": F.sum("count").over(month_window),
            }
        )
    )
    return histogram.groupBy("month_start").agg(
        F.sum("count").alias("county_days"),
        F.expr(f"sum(if(lag > {allowed_lag_days}, count, 0)) AS late_days"),
        F.expr("min(lag) FILTER (WHERE 100 * so_far >= 50 * total) AS median_lag"),
        F.expr("min(lag) FILTER (WHERE 100 * so_far >= 99 * total) AS p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def _count_rows_and_keys(accepted: DataFrame, key: Sequence[str]) -> DataFrame:
    return (
        accepted.groupBy(*key)
        .count()
        .selectExpr("nvl(sum(count), 0) AS accepted", "count(*) AS kept")
    )


def _reconcile_counts(raw: DataFrame, *counts: DataFrame) -> DataFrame:
    return union_by_name([raw.selectExpr("count(*) AS raw"), *counts]).selectExpr(
        "sum(raw) AS raw_rows",
        "sum(raw) - sum(accepted) AS rejected_rows",
        "sum(accepted) - sum(kept) AS superseded_rows",
        "sum(kept) AS silver_rows",
    )


def _count_duplicates(
    df: DataFrame, location_col: str, date_col: str, value_cols: Sequence[str]
) -> DataFrame:
    versions = df.groupBy(
        F.col(location_col).alias("place"),
        F.col(date_col).alias("key_date"),
        *value_cols,
    ).count()
    return (
        versions.groupBy("place", "key_date")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter("row_count > 1")
    )
