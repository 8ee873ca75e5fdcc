"""Incrementally update the station estimates in the silver weather table so that they match a full rebuild.

Data fetched directly for a county always takes precedence. Other county days use the highest-ranked station with a
reading. Readings and rankings are persisted so that each run can detect changes and recompute only the affected rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.jobs.weather import report_skipped
from playa.operators.columns import conform_to_schema
from playa.plans.stations import (
    select_nearest_station_days,
    convert_to_imperial,
    rank_stations,
    join_station_days,
)
from playa.plans.weather import normalize_readings, with_week_and_year
from playa.scratch import materialize, materialize_concurrently, temporary_scratch
from playa.tables import Lakehouse, Table, TableSpec
from playa.tables.specs import (
    COUNTIES,
    COUNTIES_WITHOUT_WEATHER,
    COUNTY_STATIONS,
    STATION_DAYS,
    WEATHER,
)

_COUNTY_DAY = list(WEATHER.key)


def merge_station_days(
    lake: Lakehouse,
    stations: DataFrame,
    station_days: DataFrame,
    county_table: TableSpec = COUNTIES,
) -> int:
    """Merge new or redelivered station readings and handle added, removed or relocated counties and stations.

    Readings and rankings are written last so that a retry after a failure detects the same changes. Returns the
    number of counties with no weather data.
    """
    weather, readings, ranking = map(
        lake.table, (WEATHER, STATION_DAYS, COUNTY_STATIONS)
    )
    counties = lake.table(county_table).read()
    incoming_df = with_week_and_year(
        convert_to_imperial(normalize_readings(station_days, "station_id"))
    )
    with temporary_scratch(lake.spark):
        ranked, updates = run_concurrently(
            lake.spark,
            lambda: materialize(
                rank_stations(counties, stations).select(*COUNTY_STATIONS.schema.names)
            ),
            lambda: materialize(readings.changes(incoming_df)),
        )
        if weather.partitions():
            _recompute_estimates(
                weather, readings, ranked, _reranked(ranking.read(), ranked), updates
            )
        else:
            readings_df = _latest(readings.read(), updates)
            weather.replace(select_nearest_station_days(ranked, readings_df))
        *_, skipped_count = run_concurrently(
            lake.spark,
            lambda: readings.store_changes(updates),
            lambda: ranking.replace(ranked),
            lambda: report_skipped(
                counties, weather.read(), lake.table(COUNTIES_WITHOUT_WEATHER)
            ),
        )
    return skipped_count


def _reranked(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the counties whose station ranking has changed."""
    return (
        old_df.union(new_df)
        .groupBy(*new_df.columns)
        .count()
        .filter("count = 1")
        .select("county_name")
        .distinct()
    )


def _latest(existing_df: DataFrame, updates: DataFrame) -> DataFrame:
    return existing_df.join(updates, list(STATION_DAYS.key), "left_anti").unionByName(
        updates
    )


def _recompute_estimates(
    weather: Table,
    readings: Table,
    ranked: DataFrame,
    reranked: DataFrame,
    updates: DataFrame,
) -> None:
    """Recompute all days for reranked counties, and only days with new or changed readings for other counties.

    For directly fetched county data, only the keys are read, and only for months that have readings.
    """
    updated_keys = (
        join_station_days(ranked, updates.select("station_id", "date", "year"))
        .select(*_COUNTY_DAY, "year")
        .distinct()
    )
    reranked, updated_keys = materialize_concurrently(reranked, updated_keys)
    if reranked.isEmpty():
        readings_df = readings.read_near(updates)
        existing_df = weather.read_near(updates)
        pruned_weather_df = existing_df
    else:
        readings_df = readings.read()
        existing_df = weather.read()
        pruned_weather_df = weather.read(
            {*readings.partitions(), *readings.partitions_of(updates)}
        )
    fetched_keys = pruned_weather_df.filter("station_id IS NULL").selectExpr(
        *_COUNTY_DAY, "true AS _own"
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.join(
                reranked.withColumn("_reranked", F.lit(True)), "county_name", "left"
            )
            .join(
                updated_keys.selectExpr(*_COUNTY_DAY, "true AS _touched"),
                _COUNTY_DAY,
                "left",
            )
            .filter("_reranked OR _touched")
            .drop("_reranked", "_touched")
        )

    def filter_days_to_estimate(df: DataFrame) -> DataFrame:
        # Avoid an anti join: Spark would push it below the other joins, adding a shuffle.
        return (
            filter_affected(df)
            .join(fetched_keys, _COUNTY_DAY, "left")
            .filter("_own IS NULL")
        )

    estimates_df = select_nearest_station_days(
        ranked, _latest(readings_df, updates), among=filter_days_to_estimate
    )
    changes_df = materialize(
        _find_changed_estimates(
            filter_affected(existing_df.filter("station_id IS NOT NULL")),
            estimates_df,
            weather.spec,
        )
    )
    upserts_df = changes_df.filter("estimate IS NOT NULL").select("estimate.*")
    weather.replace_groups(with_week_and_year(changes_df), upserts_df, on=_COUNTY_DAY)


def _find_changed_estimates(
    existing_df: DataFrame, estimates_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the county days whose new ``estimate`` (null if there is none) differs from the stored one."""

    def to_struct(df: DataFrame, alias: str) -> DataFrame:
        return conform_to_schema(df, spec.schema, spec.optional).select(
            *_COUNTY_DAY, F.struct("*").alias(alias)
        )

    joined_df = to_struct(existing_df, "stored").join(
        to_struct(estimates_df, "estimate"), _COUNTY_DAY, "full"
    )
    return joined_df.filter(~F.col("stored").eqNullSafe(F.col("estimate"))).drop(
        "stored"
    )
