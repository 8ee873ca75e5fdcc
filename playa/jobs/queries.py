"""Entry points that run each batch job from a directory of raw feeds into a new lakehouse and return the result."""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.config import ARRIVAL_COLUMNS, Config
from playa.jobs import counties, drought, estimates, full_run, gold, scheduled, weather
from playa.jobs.bronze import land_objects
from playa.jobs.catalog import CatalogSilver, CatalogTarget
from playa.jobs.overlapping import SharedSilver
from playa.operators.batches import split_by_arrival, split_at_boundaries
from playa.operators.columns import union_by_name, union_with_label
from playa.plans.counties import (
    explode_archive_records,
    get_active_archives,
    validate_archives,
)
from playa.plans.dataset import Dataset
from playa.plans.runs import get_successful_runs
from playa.quality.storage import compare_layouts, summarise_table
from playa.schemas import DROUGHT_FIELDS
from playa.scratch import materialize, new_folder
from playa.sources.landing import describe_objects, flag_consecutive_duplicates
from playa.tables import Lakehouse, specs
from playa.tables.specs import DROUGHT_COLUMNS, WEATHER_COLUMNS

IMPLAUSIBLE_WEATHER = "precipitation < 0 OR temperature_min > temperature_max"

_STATION_DAY_COLUMNS = [name for name in WEATHER_COLUMNS if name != "snow"]


def drought_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the drought files into bronze and list the stored objects."""
    data = Dataset(spark, data_dir)
    bronze = Lakehouse.scratch(spark).table(specs.BRONZE_DROUGHT)
    land_objects(bronze, data["drought_objects"])
    return describe_objects(bronze.read(), "json").drop("last_modified")


def county_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the boundary archives into bronze and list them, flagging consecutive duplicate downloads."""
    data = Dataset(spark, data_dir)
    bronze = Lakehouse.scratch(spark).table(specs.BRONZE_COUNTIES)
    land_objects(bronze, data["county_archives"])
    return flag_consecutive_duplicates(describe_objects(bronze.read(), "zip")).drop(
        "last_modified"
    )


def drought_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the append-only silver drought table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.append_history(lake, data["drought_records"])
    return lake.table(specs.DROUGHT_APPENDED).read().select(*DROUGHT_COLUMNS)


def drought_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one weekly load of each state's latest file and return the append-only silver drought table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.load_latest_objects(lake, data["drought_objects"])
    return lake.table(specs.DROUGHT_APPENDED).read().select(*DROUGHT_COLUMNS)


def drought_silver_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the historical records in batches and return the keyed silver drought table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    for batch_df in split_by_arrival(data["drought_records"], "landed_at", num_batches):
        drought.upsert_records(lake, batch_df)
    return lake.table(specs.DROUGHT).read()


def drought_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all weekly files into the historical data and return the silver drought rows with their merge results."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.upsert_records(lake, data["drought_records"])
    before_df = lake.table(specs.DROUGHT).read()
    drought.merge_objects(lake, data["drought_objects"])
    after_df = lake.table(specs.DROUGHT).read()
    return drought.classify_merge_results(before_df, after_df).select(
        *DROUGHT_COLUMNS, "merge_result"
    )


def drought_time_travel(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = (
        date(2025, 1, 1),
        date(2026, 1, 1),
        date(2026, 4, 17),
    ),
) -> DataFrame:
    """Return snapshots of the silver drought table at the start of each date in ``as_of_dates``."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.keep_versions(lake, data["drought_records"])
    snapshots = [
        drought.read_as_of(lake, datetime.combine(as_of_date, time.min)).withColumn(
            "as_of", F.lit(as_of_date)
        )
        for as_of_date in as_of_dates
    ]
    return union_by_name(snapshots).select(
        "as_of", "fips", "map_date", "county", "state", "dsci"
    )


def drought_history_expiry(
    spark: SparkSession, data_dir: str, horizon: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Expire drought index versions superseded at or before ``horizon`` and return the remaining versions."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.keep_versions(lake, data["drought_records"])
    drought.expire_versions(lake, horizon)
    return lake.read(specs.DROUGHT_VERSIONS).select(
        "fips", "map_date", "landed_at", "county", "state", "dsci"
    )


def drought_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records quarantined by the initial load, each with the field that failed validation."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    drought.quarantine_records(lake, data["drought_records"])
    rejected_df = lake.table(specs.DROUGHT_REJECTS).read()
    return rejected_df.select(*DROUGHT_FIELDS, "landed_at", "bad_field", "problem")


def counties_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly attribute snapshots and return the keyed county table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    counties.load_attributes(lake, data["county_attributes"])
    return lake.read(specs.COUNTIES).drop("object_key")


def counties_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed county table after the monthly archives replace their states' snapshots."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    counties.load_attributes(lake, data["county_attributes"])
    counties.apply_archives(lake, data["county_archives"])
    return lake.read(specs.COUNTIES)


def counties_monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county names and centre points from each state's latest valid archive."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    counties.load_archives(lake, data["county_archives"])
    return lake.table(specs.COUNTY_RECORDS).read().select("county_name", "lat", "lon")


def weather_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all fetches and return the append-only silver weather table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    weather.append_fetches(lake, data["county_weather"])
    return lake.table(specs.WEATHER_APPENDED).read()


def weather_silver_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Upsert the fetches in batches and return the keyed silver weather table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    for batch_df in split_by_arrival(data["county_weather"], "fetched_at", num_batches):
        weather.upsert_fetches(lake, batch_df)
    return lake.table(specs.WEATHER).read().select(*WEATHER_COLUMNS, "fetched_at")


def weather_source_merge(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2026, 3, 1)
) -> DataFrame:
    """Return silver weather after two loads of county and station data, with boundary archives applied in between."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    fetches, readings = (
        split_at_boundaries(data[feed], "fetched_at", split_at)
        for feed in ("county_weather", "station_days")
    )
    county_loaders = [
        partial(counties.load_attributes, lake, data["county_attributes"]),
        partial(counties.apply_archives, lake, data["county_archives"]),
    ]
    for load_counties, fetch_batch, reading_batch in zip(
        county_loaders, fetches, readings, strict=True
    ):
        run_concurrently(
            spark, load_counties, partial(weather.upsert_fetches, lake, fetch_batch)
        )
        estimates.merge_station_days(lake, data["stations"], reading_batch)
    return lake.read(specs.WEATHER).select(*WEATHER_COLUMNS, "station_id")


def county_weather_lookup(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2026, 4, 14),
) -> DataFrame:
    """Return each current county's fetched weather from ``start`` to ``end``, with its centre point."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    counties.load_attributes(lake, data["county_attributes"])
    matched_df = weather.look_up_counties(lake, data["county_weather"], start, end)
    return matched_df.select(
        "county_name",
        "lat",
        "lon",
        "obs_time",
        "fetched_at",
        "tavg",
        "prcp",
        "wspd",
        "pres",
    )


def weather_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load station readings for the windows of all successful daily runs and return the silver weather table."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    counties.load_attributes(lake, data["county_attributes"])
    runs_df = get_successful_runs(data["load_runs"], "weather")
    weather.load_run_windows(lake, runs_df, data["stations"], data["station_days"])
    return lake.table(specs.WEATHER).read().select(*_STATION_DAY_COLUMNS)


def weather_backfill(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 4, 30),
) -> DataFrame:
    """Backfill gaps in the fetched weather from station readings and return the added county days."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: counties.load_attributes(lake, data["county_attributes"]),
        lambda: weather.upsert_fetches(lake, data["county_weather"]),
    )
    weather.backfill(lake, start, end, data["stations"], data["station_days"])
    weather_df = lake.table(specs.WEATHER).read(range(start.year, end.year + 1))
    return weather_df.filter("station_id IS NOT NULL").select(
        *_STATION_DAY_COLUMNS, "station_id"
    )


def weather_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather table's size after an append with duplicates, a truncate and a deduplicated reload."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    table = lake.table(specs.WEATHER_APPENDED)
    weather.append_fetches(lake, data["county_weather"])
    appended = summarise_table(table.read())
    table.truncate()
    truncated = summarise_table(table.read())
    table.append(specs.WEATHER.winners(data.weather_versions).select(*WEATHER_COLUMNS))
    return union_with_label(
        "stage",
        appended=appended,
        emptied=truncated,
        reloaded=summarise_table(table.read()),
    )


def weather_delete_where(
    spark: SparkSession, data_dir: str, condition: str = IMPLAUSIBLE_WEATHER
) -> DataFrame:
    """Return the keyed silver weather table after deleting the rows that match ``condition``."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    weather.upsert_fetches(lake, data["county_weather"])
    lake.table(specs.WEATHER).delete_where(condition)
    return lake.table(specs.WEATHER).read().select(*WEATHER_COLUMNS)


def weather_compaction(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Compare the contents and file layout for each county and year before and after compaction."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    table = lake.table(specs.WEATHER_APPENDED)
    for batch_df in split_by_arrival(data["county_weather"], "fetched_at", num_batches):
        weather.append_fetches(lake, batch_df)
    before_df = table.read()
    table.compact()
    return compare_layouts(before_df, table.read())


def gold_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main output: each county's weekly drought index with precipitation, temperature, wind and pressure."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    _load_keyed_silver(lake, data["drought_records"], data["county_weather"])
    gold.publish_view(lake)
    return lake.view(gold.GOLD_VIEW).orderBy("map_date")


def gold_as_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold view over append-only silver, including duplicates. The view is published before loading."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    gold.publish_view(lake, gold.APPENDED_GOLD_VIEW)
    run_concurrently(
        spark,
        lambda: drought.append_history(lake, data["drought_records"]),
        lambda: weather.append_fetches(lake, data["county_weather"]),
    )
    return lake.view(gold.APPENDED_GOLD_VIEW)


def gold_year_extract(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return one year of gold data, including the full week that spans the year end."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    _load_keyed_silver(lake, data["drought_records"], data["county_weather"])
    return gold.extract_year(lake, year)


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, split_at: datetime = datetime(2026, 1, 1)
) -> DataFrame:
    """Build gold as of ``split_at``, then refresh it with later data. ``was_stored`` flags pre-existing keys."""
    data = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    initial_records, new_records = split_at_boundaries(
        data["drought_records"], "landed_at", split_at
    )
    initial_fetches, new_fetches = split_at_boundaries(
        data["county_weather"], "fetched_at", split_at
    )
    _load_keyed_silver(lake, initial_records, initial_fetches)
    gold.rebuild(lake)
    join_keys = ["county", "map_date", "dsci"]
    existing_df = (
        lake.table(specs.GOLD).read().selectExpr(*join_keys, "true AS was_stored")
    )
    gold.load_and_refresh(lake, new_records, new_fetches)
    return (
        lake.table(specs.GOLD)
        .read()
        .drop("year")
        .join(existing_df, join_keys, "left")
        .fillna({"was_stored": False})
    )


def overlapping_silver_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after running a scheduled incremental load, a manual full reload and a reader concurrently."""
    data = Dataset(spark, data_dir)
    silver = SharedSilver(Lakehouse.scratch(spark))
    records = data["drought_records"]
    fetches = data["county_weather"]
    run_concurrently(
        spark,
        lambda: silver.load_drought(split_by_arrival(records, "landed_at", 2)[-1]),
        lambda: silver.load_weather(split_by_arrival(fetches, "fetched_at", 2)[-1]),
        lambda: silver.load_drought(records),
        lambda: silver.load_weather(fetches),
        lambda: silver.gold().count(),
    )
    return silver.gold()


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw files and station readings and return the gold view."""
    config = replace(
        _scratch_config(spark, data_dir), county_points=specs.COUNTY_RECORDS.source
    )
    return full_run.run(spark, config).view(gold.GOLD_VIEW)


def lakehouse_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = (
        datetime(2026, 1, 1),
        datetime(2026, 4, 17),
        datetime.max,
    ),
) -> DataFrame:
    """Return each county's weather and gold metrics and latest drought index after each run on the same lakehouse."""
    config = _scratch_config(spark, data_dir)
    statuses = []
    for cutoff in cutoffs:
        lake = scheduled.catch_up(spark, config, cutoff)
        statuses.append(materialize(scheduled.county_status(lake)))
    reports = [
        scheduled.with_latest_index(
            status.select(F.lit(run_no).alias("run_no"), "*"),
            drought.read_as_of(lake, cutoff),
        )
        for run_no, (status, cutoff) in enumerate(
            zip(statuses, cutoffs, strict=True), 1
        )
    ]
    return union_by_name(reports)


def catalog_silver_load(
    spark: SparkSession,
    data_dir: str,
    catalog: str = "spark_catalog",
    table_format: str = "parquet",
    split_at: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Load two batches directly into catalog tables and return a per-year inventory of what SQL users can query."""
    data = Dataset(spark, data_dir)
    target = CatalogTarget(
        f"playa_{uuid.uuid4().hex}", catalog, table_format, new_folder(spark, "catalog")
    )
    silver = CatalogSilver(spark, target)
    records = split_at_boundaries(data["drought_records"], "landed_at", split_at)
    fetches = split_at_boundaries(data["county_weather"], "fetched_at", split_at)
    county_points = data.counties, explode_archive_records(
        get_active_archives(validate_archives(data["county_archives"]))
    )

    def load_batch(batch_index: int) -> None:
        run_concurrently(
            spark,
            lambda: silver.append_drought(records[batch_index]),
            lambda: silver.append_weather(fetches[batch_index]),
            lambda: silver.replace_counties(county_points[batch_index]),
        )

    load_batch(0)
    silver.publish_gold()
    load_batch(1)
    return silver.inventory()


def _scratch_config(spark: SparkSession, data_dir: str) -> Config:
    inputs = {
        name: f"{data_dir}/{name}.parquet" for name in (*ARRIVAL_COLUMNS, "stations")
    }
    return Config(f"playa_{uuid.uuid4().hex}", new_folder(spark, "lakehouse"), inputs)


def _load_keyed_silver(lake: Lakehouse, records: DataFrame, fetches: DataFrame) -> None:
    run_concurrently(
        lake.spark,
        lambda: drought.upsert_records(lake, records),
        lambda: weather.upsert_fetches(lake, fetches),
    )
