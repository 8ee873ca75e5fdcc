"""Queries that scan the landed files in a raw data directory."""

from pyspark.sql import DataFrame, SparkSession

from playa.operators.columns import union_with_label
from playa.schemas import DROUGHT_FIELDS
from playa.scratch import materialize
from playa.sources.county_zip import scan_county_archives
from playa.sources.drought_json import scan_drought_objects
from playa.sources.landing import summarise_folders
from playa.sources.raw import read_raw
from playa.tables import Lakehouse
from playa.tables.specs import CORRUPT_OBJECTS


def newest_bronze_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest object, object count and total size for each bronze folder."""
    return union_with_label(
        "source",
        drought=summarise_folders(read_raw(spark, data_dir, "drought_objects")),
        counties=summarise_folders(read_raw(spark, data_dir, "county_archives")),
    )


def drought_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all untyped drought records plus a flagged row per corrupt file, and quarantine the corrupt text."""
    records_df = materialize(
        scan_drought_objects(read_raw(spark, data_dir, "drought_objects"))
    )
    corrupt_df = records_df.filter("corrupt").select(*CORRUPT_OBJECTS.schema.names)
    Lakehouse.scratch(spark).table(CORRUPT_OBJECTS).append_new(corrupt_df)
    return records_df.select("object_key", "corrupt", *DROUGHT_FIELDS)


def county_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attribute records of all zipped shapefiles, plus a flagged row per unreadable archive."""
    return scan_county_archives(read_raw(spark, data_dir, "county_archives"))
