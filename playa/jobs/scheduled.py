"""Scheduled job that incrementally loads all feeds up to a cutoff time."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.config import Config
from playa.jobs import full_run, gold
from playa.jobs.arrivals import ArrivalLedger
from playa.operators.ranking import latest_per_key
from playa.scratch import temporary_scratch
from playa.tables import Lakehouse
from playa.tables.specs import COUNTIES, WEATHER

SCHEDULED_STEPS = (
    "land_drought",
    "land_counties",
    "load_snapshots",
    "update_counties",
    "load_records",
    "load_drought",
    "load_fetches",
    "load_weather",
    "publish_gold",
)


def catch_up(spark: SparkSession, config: Config, cutoff: datetime) -> Lakehouse:
    """Load all data that arrived at or before ``cutoff``. The first run performs the historical load.

    Runs are idempotent: rows that are already loaded have no effect, and feeds with no new data are allowed.
    """
    ledger = ArrivalLedger(config.open_lakehouse(spark))
    with temporary_scratch(spark):
        lake = full_run.run(
            spark,
            replace(
                config,
                steps=SCHEDULED_STEPS,
                arrived_by=cutoff,
                unloaded=ledger.unloaded,
            ),
        )
        ledger.commit()
    return lake


def county_status(lake: Lakehouse) -> DataFrame:
    """Return each county's total and estimated weather days, latest weather date and gold totals."""
    weather_stats = (
        lake.read(WEATHER)
        .groupBy("county_name")
        .agg(
            F.count("*").alias("weather_days"),
            F.count("station_id").alias("estimated_days"),
            F.max("date").alias("latest_weather_date"),
        )
    )
    gold_stats = (
        lake.view(gold.GOLD_VIEW)
        .groupBy(F.col("county").alias("county_name"))
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("weekly_percipitation").alias("gold_precipitation"),
        )
    )
    counties = lake.read(COUNTIES).select("county_name", "geoid", "aland")
    status_df = counties.join(weather_stats, "county_name", "left").join(
        gold_stats, "county_name", "left"
    )
    return status_df.fillna(0, ["weather_days", "estimated_days", "gold_rows"])


def with_latest_index(status_df: DataFrame, drought_df: DataFrame) -> DataFrame:
    """Add each county's ``latest_map_date`` and corresponding ``dsci``, joined on FIPS code."""
    latest_df = latest_per_key(drought_df, ["fips"], ["map_date"])
    index_df = latest_df.selectExpr(
        "fips AS geoid", "map_date AS latest_map_date", "dsci"
    )
    return status_df.join(index_df, "geoid", "left").select(
        *status_df.columns, "latest_map_date", "dsci"
    )
