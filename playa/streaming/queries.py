"""Queries that replay raw feeds through each streaming job and return its output table.

The job stops after each replayed batch and resumes from its checkpoint for the next.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from playa.schemas import COUNTY_WEATHER, DROUGHT_RECORDS
from playa.sources.raw import read_raw
from playa.streaming import alerts, silver, weeks
from playa.streaming.replay import replay_objects, replay_rows
from playa.tables import Lakehouse, specs


def stream_drought_ingest(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest each drought file exactly once and return the append-only silver drought table."""
    lake = Lakehouse.scratch(spark)
    for object_stream in replay_objects(
        read_raw(spark, data_dir, "drought_objects"), "json", batches
    ):
        silver.ingest_drought_objects(lake, object_stream)
    return (
        lake.table(specs.DROUGHT_APPENDED)
        .read()
        .select(*specs.DROUGHT_COLUMNS, "object_key")
    )


def stream_county_snapshots(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Ingest all boundary archives and return the current county records with their source archive keys."""
    lake = Lakehouse.scratch(spark)
    for archive_stream in replay_objects(
        read_raw(spark, data_dir, "county_archives"), "zip", batches
    ):
        silver.ingest_county_archives(lake, archive_stream)
    return (
        lake.table(specs.COUNTY_RECORDS)
        .read()
        .select("county_name", "lat", "lon", "object_key")
    )


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert the stream of weather fetches and return the keyed silver weather table."""
    lake = Lakehouse.scratch(spark)
    for fetches_df in _replay_fetches(spark, data_dir, batches):
        silver.upsert_weather(lake, fetches_df)
    return lake.table(specs.WEATHER).read().select(*specs.WEATHER_COLUMNS, "fetched_at")


def stream_weather_weekly(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return running weekly aggregates per county, including incomplete weeks."""
    lake = Lakehouse.scratch(spark)
    for fetches_df in _replay_fetches(spark, data_dir, batches):
        weeks.maintain_running_weeks(lake, fetches_df)
    return lake.table(specs.RUNNING_WEEKS).read().drop("year")


def stream_closed_weeks(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return final weekly aggregates per county, published after a two-week grace period for late data."""
    lake = Lakehouse.scratch(spark)
    for fetches_df in _replay_fetches(spark, data_dir, batches):
        weeks.publish_closed_weeks(lake, fetches_df)
    return lake.table(specs.CLOSED_WEEKS).read().drop("batch_id", "year")


def stream_gold_weekly(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Incrementally refresh the materialized gold table from the drought and weather streams and return it."""
    lake = Lakehouse.scratch(spark)
    feeds = _replay_records(spark, data_dir, batches), _replay_fetches(
        spark, data_dir, batches
    )
    for records_df, fetches_df in zip(*feeds, strict=True):
        silver.maintain_gold(lake, records_df, fetches_df)
    return lake.table(specs.GOLD).read().drop("year")


def stream_drought_alerts(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return all alerts for counties entering or leaving severe drought."""
    lake = Lakehouse.scratch(spark)
    for records_df in _replay_records(spark, data_dir, batches):
        alerts.raise_alerts(lake, records_df)
    return lake.table(specs.DROUGHT_ALERTS).read().drop("year")


def _replay_records(
    spark: SparkSession, data_dir: str, batches: int
) -> Iterator[DataFrame]:
    return replay_rows(
        read_raw(spark, data_dir, "drought_records"),
        DROUGHT_RECORDS,
        "landed_at",
        batches,
    )


def _replay_fetches(
    spark: SparkSession, data_dir: str, batches: int
) -> Iterator[DataFrame]:
    return replay_rows(
        read_raw(spark, data_dir, "county_weather"),
        COUNTY_WEATHER,
        "fetched_at",
        batches,
    )
