"""Lakehouse configuration: storage location, input paths and pipeline steps."""

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playa.functions.dates import instant
from playa.sources.landing import Extension, read_objects
from playa.sources.raw import read_feed
from playa.tables import Lakehouse
from playa.tables.specs import COUNTIES

ALL_STEPS = (
    "land_drought",
    "load_drought",
    "land_counties",
    "load_counties",
    "load_weather",
    "publish_gold",
)

# The arrival timestamp column for each feed.
ARRIVAL_COLUMNS = {
    "county_archives": "last_modified",
    "county_attributes": "snapshot_at",
    "county_weather": "fetched_at",
    "drought_objects": "last_modified",
    "drought_records": "landed_at",
    "station_days": "fetched_at",
}


@dataclass(frozen=True)
class Config:
    """See ``config/lakehouse.toml`` for an annotated example."""

    database: str
    location: str
    inputs: Mapping[str, str]
    steps: Sequence[str] = ALL_STEPS
    table_names: Mapping[str, str] = field(default_factory=dict)
    stream_batch_bytes: int | None = None
    county_points: str = COUNTIES.source
    catalog: Mapping[str, str] = field(default_factory=dict)
    arrived_by: datetime | None = None
    unloaded: Callable[[str, DataFrame], DataFrame] | None = None

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def open_lakehouse(self, spark: SparkSession) -> Lakehouse:
        return Lakehouse(spark, self.database, self.location, self.table_names)

    def path_of(self, name: str) -> str:
        if name not in self.inputs:
            raise ValueError(
                f"the configuration does not say where the input {name!r} lies"
            )
        return self.inputs[name]

    def feed(self, spark: SparkSession, name: str) -> DataFrame:
        df = self._arrived(name, read_feed(spark, self.path_of(name)))
        return self.unloaded(name, df) if self.unloaded else df

    def objects(
        self, spark: SparkSession, name: str, extension: Extension
    ) -> DataFrame:
        """Read source files from a folder, or from a Parquet table with one row per file."""
        if self.path_of(name).endswith(".parquet"):
            return self.feed(spark, name)
        return self._arrived(name, read_objects(spark, self.path_of(name), extension))

    def _arrived(self, name: str, df: DataFrame) -> DataFrame:
        if self.arrived_by is None or name not in ARRIVAL_COLUMNS:
            return df
        return df.filter(df[ARRIVAL_COLUMNS[name]] <= instant(self.arrived_by))
