"""Build the county table from monthly boundary snapshots.

A single malformed coordinate rejects the entire snapshot, and the previous snapshot stays active. This
applies whether snapshots arrive as attribute rows or as zipped shapefiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.geo import is_valid_point
from playa.functions.object_keys import folder_of
from playa.functions.parsing import is_malformed_decimal, parse_decimal, parse_long
from playa.operators.columns import require_columns, union_by_name
from playa.operators.ranking import first_per_key, latest_per_key
from playa.sources.county_zip import decode_archives
from playa.sources.landing import OBJECT_ORDER, get_latest_objects
from playa.tables.specs import COUNTY_SNAPSHOTS

SNAPSHOT_KEY = ["state", "snapshot_at"]

_REQUIRED_COLUMNS = (
    *SNAPSHOT_KEY,
    "geoid",
    "namelsad",
    "aland",
    "intptlat",
    "intptlon",
)


def validate_snapshots(attributes: DataFrame) -> DataFrame:
    """Count each snapshot's rows with malformed coordinates as ``bad_rows``; a non-zero count rejects it."""
    require_columns(attributes, _REQUIRED_COLUMNS)
    has_malformed_coordinate = is_malformed_decimal("intptlat") | is_malformed_decimal(
        "intptlon"
    )
    return attributes.groupBy(*SNAPSHOT_KEY).agg(
        F.count_if(has_malformed_coordinate).alias("bad_rows")
    )


def get_rejected_snapshots(attributes: DataFrame) -> DataFrame:
    return validate_snapshots(attributes).filter("bad_rows > 0")


def get_accepted_snapshots(attributes: DataFrame) -> DataFrame:
    return validate_snapshots(attributes).filter("bad_rows = 0").select(*SNAPSHOT_KEY)


def get_snapshot_rows(attributes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the parsed rows of the given snapshots, including the columns of ``snapshots``."""
    return attributes.join(snapshots, SNAPSHOT_KEY).select(
        *snapshots.columns,
        F.col("namelsad").alias("county_name"),
        "geoid",
        parse_decimal("intptlat").alias("lat"),
        parse_decimal("intptlon").alias("lon"),
        "aland",
    )


def get_latest_snapshot_rows(attributes: DataFrame) -> DataFrame:
    """Return the rows of each state's latest accepted snapshot."""
    latest = (
        get_accepted_snapshots(attributes)
        .groupBy("state")
        .agg(F.max("snapshot_at").alias("snapshot_at"))
    )
    return get_snapshot_rows(attributes, latest).select(*COUNTY_SNAPSHOTS.schema.names)


def get_current_counties(attributes: DataFrame) -> DataFrame:
    """Return one row per county name, using each state's latest accepted snapshot."""
    return _deduplicate_by_name(get_latest_snapshot_rows(attributes))


def get_active_county_rows(
    snapshots: DataFrame, validated_archives: DataFrame
) -> DataFrame:
    """Return each state's counties from its latest accepted archive, or from its snapshot if no archive was accepted.

    An archive's state is the last segment of its folder path.
    """
    state = F.substring_index(folder_of("object_key"), "/", -1)
    latest_archives = latest_per_key(
        validated_archives.filter("refusal IS NULL").withColumn("state", state),
        ["state"],
        OBJECT_ORDER,
    )
    archive_rows = latest_archives.select("state", "object_key", F.inline("counties"))
    return union_by_name(
        [snapshots.join(latest_archives, "state", "left_anti"), archive_rows]
    )


def merge_counties(snapshots: DataFrame, validated_archives: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`get_active_county_rows` by county name."""
    return _deduplicate_by_name(get_active_county_rows(snapshots, validated_archives))


def _deduplicate_by_name(df: DataFrame) -> DataFrame:
    sort_order = [
        F.asc_nulls_last(name) for name in ("state", "geoid", "lat", "lon", "aland")
    ]
    return first_per_key(
        df.filter("county_name IS NOT NULL"), ["county_name"], sort_order
    )


def county_points(counties: DataFrame) -> DataFrame:
    """Return one valid centre point per county name, preferring the southernmost, then the westernmost."""
    valid_counties = counties.filter(
        F.isnotnull("county_name") & is_valid_point("lat", "lon")
    )
    return first_per_key(
        valid_counties.select("county_name", "lat", "lon"),
        ["county_name"],
        ["lat", "lon"],
    )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return one row per zipped shapefile, with either its parsed ``counties`` or a rejection reason in ``refusal``."""

    def has_malformed_coordinate(record: Column) -> Column:
        return is_malformed_decimal(record.intptlat) | is_malformed_decimal(
            record.intptlon
        )

    def parse_record(record: Column) -> Column:
        return F.struct(
            record.namelsad.alias("county_name"),
            parse_decimal(record.intptlat).alias("lat"),
            parse_decimal(record.intptlon).alias("lon"),
            record.geoid.alias("geoid"),
            parse_long(record.aland).alias("aland"),
        )

    coordinate_error = F.when(
        F.exists("records", has_malformed_coordinate),
        "a coordinate is not a decimal number",
    )
    return (
        decode_archives(archives)
        .withColumn("refusal", F.coalesce("problem", coordinate_error))
        .withColumn(
            "counties",
            F.when(F.isnull("refusal"), F.transform("records", parse_record)),
        )
        .drop("problem", "records")
    )


def get_active_archives(validated_archives: DataFrame) -> DataFrame:
    """Return the latest accepted archive in each folder, even if it contains no counties."""
    return get_latest_objects(validated_archives.filter("refusal IS NULL"))


def explode_archive_records(active_archives: DataFrame) -> DataFrame:
    """Return the name and coordinates of every archive record, including duplicates and unnamed records."""
    return active_archives.select(F.inline("counties"), "object_key", "folder").drop(
        "geoid", "aland"
    )
