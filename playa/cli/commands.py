"""CLI command implementations."""

import argparse
import inspect
from collections.abc import Iterable
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from playa.config import Config
from playa.jobs import counties, drought, full_run, gold, scheduled, weather
from playa.jobs.catalog import CatalogSilver, CatalogTarget
from playa.jobs.overlapping import SharedSilver
from playa.operators.columns import quoted
from playa.plans.counties import get_current_counties
from playa.registry import Query, get_all_queries, get_reports, get_query_summary
from playa.schemas import COUNTY_WEATHER, DROUGHT_RECORDS
from playa.session import build_session
from playa.sources.landing import stream_objects
from playa.sources.raw import stream_raw
from playa.streaming import alerts, silver, weeks
from playa.tables import Lakehouse, Table, specs
from playa.tables.export import export_partitions, export_table

# Maps each streaming job name to its function and input names.
STREAMS = {
    "drought": (silver.ingest_drought_objects, ["drought_objects"]),
    "counties": (silver.ingest_county_archives, ["county_archives"]),
    "weather": (silver.upsert_weather, ["county_weather"]),
    "weather-inbox": (silver.submit_weather, ["county_weather"]),
    "gold": (silver.maintain_gold, ["drought_records", "county_weather"]),
    "running-weeks": (weeks.maintain_running_weeks, ["county_weather"]),
    "closed-weeks": (weeks.publish_closed_weeks, ["county_weather"]),
    "alerts": (alerts.raise_alerts, ["drought_records"]),
}
_STREAM_READERS = {
    "drought_objects": (stream_objects, "json"),
    "county_archives": (stream_objects, "zip"),
    "drought_records": (stream_raw, DROUGHT_RECORDS),
    "county_weather": (stream_raw, COUNTY_WEATHER),
}

_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


class Commands:
    """CLI command handlers. Each method's docstring is used as its help text."""

    def __init__(self, options: argparse.Namespace):
        self.options = options

    def run(self) -> None:
        """Run the configured pipeline steps, from source files to the gold view."""
        config = replace(self._config, steps=self.options.steps or self._config.steps)
        full_run.run(self._spark, config)

    def catch_up(self) -> None:
        """Incrementally load all feeds up to the given arrival time, and publish gold."""
        scheduled.catch_up(self._spark, self._config, self.options.moment)

    def load_history(self) -> None:
        """Load the county snapshots, the drought history and the fetched weather into keyed silver."""
        records = self._feed("drought_records")
        counties.load_attributes(self._lake, self._feed("county_attributes"))
        drought.quarantine_records(self._lake, records)
        gold.load_and_refresh(self._lake, records, self._feed("county_weather"))

    def append_history(self) -> None:
        """Append the drought history and the fetched weather to append-only silver without deduplicating."""
        drought.append_history(self._lake, self._feed("drought_records"))
        weather.append_fetches(self._lake, self._feed("county_weather"))

    def load_catalog(self) -> None:
        """Append the drought history and the fetched weather to the configured catalog, and publish gold there."""
        target = CatalogSilver(self._spark, CatalogTarget(**self._config.catalog))
        target.append_drought(self._feed("drought_records"))
        target.append_weather(self._feed("county_weather"))
        target.replace_counties(get_current_counties(self._feed("county_attributes")))
        target.publish_gold()

    def append_newest(self) -> None:
        """Append the latest bronze drought file for each state to append-only silver."""
        print(
            drought.load_latest_objects(
                self._lake, self._lake.table(specs.BRONZE_DROUGHT).read()
            )
        )

    def weather_daily(self) -> None:
        """Load station weather for the window of ten to nine days before each given run time."""
        weather.load_run_windows(
            self._lake, self.options.run_at, *self._station_inputs()
        )

    def weather_backfill(self) -> None:
        """Backfill station weather missing from silver for a date range."""
        weather.backfill(
            self._lake, self.options.start, self.options.end, *self._station_inputs()
        )

    def submit(self) -> None:
        """Stage raw rows in the keyed silver inbox. Safe to run concurrently."""
        shared_silver = SharedSilver(self._lake)
        load = (
            shared_silver.load_drought
            if self.options.feed == "drought_records"
            else shared_silver.load_weather
        )
        load(self._spark.read.parquet(self.options.path))

    def merge_inbox(self) -> None:
        """Merge pending inbox batches into keyed silver."""
        SharedSilver(self._lake).merge_pending()

    def store_gold(self) -> None:
        """Run a full refresh of the materialized gold table from keyed silver."""
        gold.rebuild(self._lake)

    def stream(self) -> None:
        """Run a streaming job over the files that arrived since its last run."""
        job, input_names = STREAMS[self.options.job]
        job(self._lake, *map(self._stream, input_names))

    def compact(self) -> None:
        """Compact a table's small files."""
        self._table().compact(self.options.years)

    def delete(self) -> None:
        """Delete the rows of a table that match a SQL predicate, and print the deleted row count."""
        print(self._table().delete_where(self.options.where))

    def truncate(self) -> None:
        """Delete all rows of a table."""
        self._table().truncate()

    def add_column(self) -> None:
        """Evolve a table's schema to accept a new column from its feed."""
        self._table().add_column(
            self.options.column, DataType.fromDDL(self.options.type)
        )

    def expire_history(self) -> None:
        """Delete drought versions superseded before the given time, and print the deleted row count."""
        print(drought.expire_versions(self._lake, self.options.moment))

    def superseded(self) -> None:
        """List the folders that a table no longer references."""
        for folder in self._table().superseded_folders():
            print(folder)

    def export(self) -> None:
        """Export a table to another catalog, such as an Iceberg catalog."""
        if self.options.years:
            export_partitions(self._table(), self.options.target, self.options.years)
        else:
            export_table(self._table(), self.options.target, self.options.using)

    def sql(self) -> None:
        """Run a SQL statement against the lakehouse's tables and gold views."""
        self._restore_catalog()
        session = self._spark.newSession()
        session.sql(f"USE {quoted(self._lake.database)}")
        self._emit(session.sql(self.options.statement))

    def as_of(self) -> None:
        """Read the drought index as of the given timestamp."""
        self._emit(drought.read_as_of(self._lake, self.options.moment))

    def report(self) -> None:
        """Run a named check, analysis or model over the stored silver tables."""
        report = get_reports()[self.options.name]
        self._emit(
            report(
                self._spark,
                self._config,
                **_parse_settings(report, self.options.settings),
            )
        )

    def query(self) -> None:
        """Run any named query over a folder of raw feeds without modifying the lakehouse."""
        query = get_all_queries()[self.options.name]
        self._emit(
            query(
                self._spark,
                self.options.data_dir,
                **_parse_settings(query, self.options.settings),
            )
        )

    def queries(self) -> None:
        """List the named queries and what they return."""
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:34} {get_query_summary(query)}")

    @cached_property
    def _spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def _config(self) -> Config:
        return Config.from_file(self.options.config)

    @cached_property
    def _lake(self) -> Lakehouse:
        return self._config.open_lakehouse(self._spark)

    def _table(self) -> Table:
        return self._lake.table(specs.SPECS_BY_SOURCE[self.options.table])

    def _feed(self, name: str) -> DataFrame:
        return self._config.feed(self._spark, name)

    def _station_inputs(self) -> tuple[DataFrame, DataFrame, specs.TableSpec]:
        return (
            self._feed("stations"),
            self._feed("station_days"),
            specs.SPECS_BY_SOURCE[self._config.county_points],
        )

    def _stream(self, name: str) -> DataFrame:
        reader, schema_or_extension = _STREAM_READERS[name]
        return reader(
            self._spark,
            self._config.path_of(name),
            schema_or_extension,
            self._config.stream_batch_bytes,
        )

    def _restore_catalog(self) -> None:
        """Re-register stored tables and their views. Without a metastore, each process starts with an empty catalog."""
        stored_sources = self._lake.stored_sources()
        for source in stored_sources & specs.SPECS_BY_SOURCE.keys():
            self._lake.table(specs.SPECS_BY_SOURCE[source])
        for view in gold.VIEW_SOURCES:
            if not self._spark.catalog.tableExists(self._lake.name_of(view)):
                gold.publish_view(self._lake, view)
        if any(source.endswith("_inbox") for source in stored_sources):
            SharedSilver(self._lake)

    def _emit(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.format(self.options.format).option("header", True).save(
                self.options.output
            )
        else:
            df.show(self.options.rows, truncate=False)


def _parse_settings(query: Query, settings: Iterable[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into typed keyword arguments for the query's optional parameters."""
    parsers = {
        name: _PARSERS[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty and parameter.annotation in _PARSERS
    }
    kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in parsers:
            raise ValueError(
                f"{query.__name__} has no setting {name!r}; it has {', '.join(parsers) or 'none'}"
            )
        kwargs[name] = parsers[name](raw_value)
    return kwargs
