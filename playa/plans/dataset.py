"""Report inputs: the raw feeds and the silver tables, either stored or derived on the fly."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playa.config import Config
from playa.plans.counties import (
    get_current_counties,
    get_latest_snapshot_rows,
    get_active_county_rows,
)
from playa.plans.drought import clean_records, get_current_index
from playa.plans.gold import build_weekly_panel
from playa.plans.weather import (
    deduplicate_county_days,
    normalize_county_fetches,
    get_fetches_with_county,
)
from playa.sources.raw import read_raw
from playa.tables import TableSpec, specs

# A folder of raw feeds, or the configuration of a stored lakehouse.
Source = str | Config


class Dataset:
    """Lazy DataFrames with the rows the load jobs would write. ``dataset["stations"]`` returns a raw feed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._feeds: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._feeds:
            self._feeds[name] = self._read_feed(name)
        return self._feeds[name]

    @cached_property
    def appended_drought(self) -> DataFrame:
        return clean_records(self["drought_records"])

    @cached_property
    def appended_weather(self) -> DataFrame:
        return normalize_county_fetches(self["county_weather"])

    @property
    def loaded_weather(self) -> DataFrame:
        """Input to the load checks: all ingested versions here, or the scheduled jobs' output in a lakehouse."""
        return self.appended_weather

    @property
    def loaded_drought(self) -> DataFrame:
        return self.appended_drought

    @cached_property
    def drought_versions(self) -> DataFrame:
        return self.appended_drought

    @cached_property
    def drought(self) -> DataFrame:
        return get_current_index(self.appended_drought)

    @cached_property
    def weather_versions(self) -> DataFrame:
        """A superset of the ``weather`` rows, for callers that need only a few and deduplicate them themselves."""
        return get_fetches_with_county(self["county_weather"])

    @cached_property
    def weather(self) -> DataFrame:
        return deduplicate_county_days(self.weather_versions)

    @cached_property
    def counties(self) -> DataFrame:
        return get_current_counties(self["county_attributes"])

    @cached_property
    def county_rows(self) -> DataFrame:
        """All active counties, including those ``counties`` drops for sharing a name with one in another state."""
        return get_latest_snapshot_rows(self["county_attributes"])

    @cached_property
    def panel(self) -> DataFrame:
        return build_weekly_panel(self.drought, self.weather)

    def _read_feed(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)


def _table_property(spec: TableSpec) -> cached_property:
    return cached_property(lambda dataset: dataset.lake.read(spec))


class StoredDataset(Dataset):
    """A dataset backed by lakehouse silver tables, so reports can skip cleaning and deduplication.

    Each property always maps to the same table. A report fails if that table has never been loaded.
    """

    appended_drought = _table_property(specs.DROUGHT_APPENDED)
    appended_weather = _table_property(specs.WEATHER_APPENDED)
    loaded_drought = _table_property(specs.DROUGHT)
    loaded_weather = _table_property(specs.WEATHER)
    drought_versions = _table_property(specs.DROUGHT_VERSIONS)
    weather_versions = _table_property(specs.WEATHER)
    drought = _table_property(specs.DROUGHT)
    weather = _table_property(specs.WEATHER)
    counties = _table_property(specs.COUNTIES)

    def __init__(self, spark: SparkSession, config: Config):
        super().__init__(spark, config.location)
        self.config = config
        self.lake = config.open_lakehouse(spark)

    @cached_property
    def county_rows(self) -> DataFrame:
        self.lake.require(specs.COUNTIES)
        snapshots, archives = map(
            self.lake.table, (specs.COUNTY_SNAPSHOTS, specs.COUNTY_ARCHIVES)
        )
        return get_active_county_rows(snapshots.read(), archives.read())

    def _read_feed(self, name: str) -> DataFrame:
        return self.config.feed(self.spark, name)


def open_dataset(spark: SparkSession, source: Source) -> Dataset:
    return (
        StoredDataset(spark, source)
        if isinstance(source, Config)
        else Dataset(spark, source)
    )
