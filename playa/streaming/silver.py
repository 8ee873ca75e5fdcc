"""Streaming loads for the silver tables and the materialized gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.jobs import counties, drought, gold, weather
from playa.jobs.overlapping import SharedSilver
from playa.operators.columns import union_with_label
from playa.scratch import cached
from playa.sources.landing import ObjectStream
from playa.streaming.runner import process_available_batches
from playa.tables import Lakehouse


def ingest_drought_objects(lake: Lakehouse, objects: ObjectStream) -> None:
    """Append the records of each new drought file exactly once. Corrupt and empty files are quarantined."""
    process_available_batches(
        lake,
        "drought_objects",
        objects.arrivals,
        lambda df, _: drought.append_objects(lake, df),
    )
    if not objects.empty.isEmpty():
        drought.append_objects(lake, objects.empty)


def ingest_county_archives(lake: Lakehouse, archives: ObjectStream) -> None:
    """Replace a folder's county records whenever a newer valid archive arrives for it."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            counties.apply_archives(lake, batch_df)

    process_available_batches(lake, "county_archives", archives.arrivals, write_batch)
    if not archives.empty.isEmpty():
        counties.apply_archives(lake, archives.empty)


def upsert_weather(lake: Lakehouse, fetches: DataFrame) -> None:
    """Upsert fetches into the keyed silver table. The table is the only state, so there is no lateness limit."""
    process_available_batches(
        lake, "weather_upsert", fetches, lambda df, _: weather.upsert_fetches(lake, df)
    )


def submit_weather(lake: Lakehouse, fetches: DataFrame) -> None:
    """Like :func:`upsert_weather`, but staged in the inbox, so cost scales with batch size rather than table size."""
    shared_silver = SharedSilver(lake)
    process_available_batches(
        lake, "weather_inbox", fetches, lambda df, _: shared_silver.load_weather(df)
    )


def maintain_gold(lake: Lakehouse, records: DataFrame, fetches: DataFrame) -> None:
    """Update the keyed silver tables and the materialized gold table from both feeds, even if one lags.

    Both feeds are sources of a single query, so gold has one writer. They are joined through silver because
    a stream-stream join could neither retract a revised row nor wait indefinitely for late data.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        gold.load_and_refresh(
            lake,
            batch_df.filter(F.col("feed") == "drought").select(*records.columns),
            batch_df.filter(F.col("feed") == "weather").select(*fetches.columns),
        )

    process_available_batches(
        lake,
        "gold",
        union_with_label("feed", drought=records, weather=fetches),
        write_batch,
    )
