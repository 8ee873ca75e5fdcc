"""Specs for every physical table in the lakehouse.

Large tables are partitioned by year. Those that receive updates are also partitioned by month, so an update
rewrites only the affected month. Rows are clustered by county through sort order, since partitioning by county
would produce thousands of small files on each daily load.
"""

from dataclasses import replace

from pyspark.sql.types import ArrayType, StructType

from playa.schemas import (
    BIGINT,
    BINARY,
    DATE,
    DOUBLE,
    DROUGHT_FIELDS,
    INT,
    MEASURES,
    STRING,
    TIMESTAMP,
    struct_of,
)
from playa.tables.table import TableSpec

# Published gold column names. Downstream reports depend on these exact spellings.
GOLD_MEASURES = (
    "weekly_percipitation",
    "weekly_avg_temperature",
    "weekly_avg_winspeed",
    "weekly_avg_pressure",
)

DROUGHT_COLUMNS = dict(
    county=STRING, state=STRING, fips=STRING, dsci=INT, map_date=DATE, year=INT
)
WEATHER_COLUMNS = dict(
    date=DATE,
    **dict.fromkeys(MEASURES, DOUBLE),
    county_name=STRING,
    map_date=DATE,
    year=INT,
)
_OBJECT_COLUMNS = dict(object_key=STRING, last_modified=TIMESTAMP)
_POINT_COLUMNS = dict(county_name=STRING, lat=DOUBLE, lon=DOUBLE)
_COUNTY_COLUMNS = dict(
    county_name=STRING, state=STRING, geoid=STRING, lat=DOUBLE, lon=DOUBLE, aland=BIGINT
)
_FETCH_COLUMNS = dict(fetched_at=TIMESTAMP, obs_time=TIMESTAMP)
_GOLD_COLUMNS = dict.fromkeys(GOLD_MEASURES, DOUBLE)

# Bronze: all raw source files, plus a log of the drought files already merged into keyed silver.
BRONZE_DROUGHT = TableSpec(
    "bronze_drought",
    struct_of(**_OBJECT_COLUMNS, ingest_date=DATE, payload=STRING),
    key=("object_key",),
)
BRONZE_COUNTIES = TableSpec(
    "bronze_counties",
    struct_of(**_OBJECT_COLUMNS, ingest_date=DATE, payload=BINARY),
    key=("object_key",),
)
MERGED_OBJECTS = TableSpec(
    "bronze_drought_merged", struct_of(object_key=STRING), key=("object_key",)
)

# Load checkpoint: arrivals per day and the state of silver as of the end of the last scheduled run.
LOADED_ARRIVALS = TableSpec(
    "state_loaded_arrivals",
    struct_of(feed=STRING, day=INT, row_count=BIGINT, checksum=STRING, silver=STRING),
)

# Keyed silver: the current version of each row.
DROUGHT = TableSpec(
    "silver_drought",
    struct_of(**DROUGHT_COLUMNS, landed_at=TIMESTAMP),
    partition_by="year",
    month_of="map_date",
    sort_by=("fips", "map_date"),
    key=("map_date", "fips"),
    version=("landed_at", "dsci", "county", "state"),
)
WEATHER = TableSpec(
    "silver_weather",
    struct_of(**WEATHER_COLUMNS, **_FETCH_COLUMNS, station_id=BIGINT),
    partition_by="year",
    month_of="date",
    sort_by=("county_name", "date"),
    key=("date", "county_name"),
    precedence=("station_id IS NULL",),
    version=("fetched_at", "obs_time"),
    optional=("snow", "station_id"),
)
COUNTIES = TableSpec("silver_counties", struct_of(**_COUNTY_COLUMNS, object_key=STRING))

# Drought index version history for point-in-time reads, and the retention cutoff before which versions have expired.
DROUGHT_VERSIONS = replace(
    DROUGHT,
    source="silver_drought_versions",
    key=(*DROUGHT.key, "landed_at"),
    version=DROUGHT.version[1:],
)
DROUGHT_HORIZON = TableSpec("silver_drought_horizon", struct_of(horizon=TIMESTAMP))

# Inputs to the station-based estimates in silver weather.
STATION_DAYS = TableSpec(
    "silver_station_days",
    StructType([field for field in WEATHER.schema if field.name != "county_name"]),
    partition_by="year",
    month_of="date",
    sort_by=("station_id", "date"),
    key=("date", "station_id"),
    version=WEATHER.version,
    optional=("snow",),
)
COUNTY_STATIONS = TableSpec(
    "silver_county_stations",
    struct_of(county_name=STRING, station_rank=INT, station_id=BIGINT),
)

# Append-only silver: every parseable row as delivered, including duplicates.
DROUGHT_APPENDED = TableSpec(
    "silver_drought_appended",
    struct_of(**DROUGHT_COLUMNS, landed_at=TIMESTAMP, object_key=STRING, record_no=INT),
    partition_by="year",
    sort_by=("fips", "map_date"),
    key=("object_key", "record_no"),
    optional=("landed_at", "object_key", "record_no"),
)
WEATHER_APPENDED = TableSpec(
    "silver_weather_appended",
    struct_of(**WEATHER_COLUMNS),
    partition_by="year",
    sort_by=("county_name", "date"),
    optional=("snow",),
)

# The latest accepted snapshot per state, boundary archives (each extracted once), and the active archives' records.
COUNTY_SNAPSHOTS = TableSpec("silver_county_snapshots", struct_of(**_COUNTY_COLUMNS))
COUNTY_ARCHIVES = TableSpec(
    "silver_county_archives",
    struct_of(
        **_OBJECT_COLUMNS,
        refusal=STRING,
        counties=ArrayType(struct_of(**_POINT_COLUMNS, geoid=STRING, aland=BIGINT)),
    ),
    key=("object_key",),
)
COUNTY_RECORDS = TableSpec(
    "silver_county_records",
    struct_of(**_POINT_COLUMNS, object_key=STRING, folder=STRING, folder_bucket=INT),
    partition_by="folder_bucket",
)

# Quarantine: input rejected by the load jobs.
DROUGHT_REJECTS = TableSpec(
    "quarantine_drought_records",
    struct_of(
        **dict.fromkeys(DROUGHT_FIELDS, STRING),
        landed_at=TIMESTAMP,
        bad_field=STRING,
        problem=STRING,
        object_key=STRING,
        record_no=INT,
        fingerprint=STRING,
    ),
    sort_by=("fingerprint",),
    key=("fingerprint",),
    optional=("object_key", "record_no"),
)
CORRUPT_OBJECTS = TableSpec(
    "quarantine_drought_objects",
    struct_of(object_key=STRING, landed_at=TIMESTAMP, raw_text=STRING),
    key=("object_key",),
)
LATE_WEATHER = TableSpec(
    "quarantine_late_weather",
    struct_of(**WEATHER_COLUMNS, **_FETCH_COLUMNS, batch_id=BIGINT),
    partition_by="year",
    key=("batch_id", "county_name", "obs_time", "fetched_at"),
    optional=("snow",),
)
EXPIRED_WEEK_DAYS = replace(LATE_WEATHER, source="quarantine_forgotten_weeks")

# Data quality findings from each job's latest run.
REJECTED_SNAPSHOTS = TableSpec(
    "findings_refused_snapshots",
    struct_of(state=STRING, snapshot_at=TIMESTAMP, bad_rows=BIGINT),
)
SKIPPED_BY_LOOKUP = TableSpec(
    "findings_skipped_by_lookup", struct_of(county_name=STRING)
)
SKIPPED_BY_DAILY_LOAD = replace(
    SKIPPED_BY_LOOKUP, source="findings_skipped_by_daily_load"
)
COUNTIES_WITHOUT_WEATHER = replace(
    SKIPPED_BY_LOOKUP, source="findings_counties_without_weather"
)

# Materialized gold, and the county weeks that are stale relative to silver.
GOLD = TableSpec(
    "gold_weekly_stored",
    struct_of(county=STRING, map_date=DATE, dsci=INT, **_GOLD_COLUMNS, year=INT),
    partition_by="year",
    month_of="map_date",
    sort_by=("county", "map_date"),
)
STALE_WEEKS = TableSpec(
    "gold_stale_weeks", struct_of(county=STRING, map_date=DATE, year=INT)
)

# Streaming outputs, and daily records buffered until their weekly window closes.
RUNNING_WEEKS = TableSpec(
    "gold_running_weeks",
    struct_of(
        county_name=STRING, map_date=DATE, row_count=BIGINT, **_GOLD_COLUMNS, year=INT
    ),
    partition_by="year",
    month_of="map_date",
    sort_by=("county_name", "map_date"),
    key=("map_date", "county_name"),
    version=("row_count",),
)
CLOSED_WEEKS = TableSpec(
    "gold_closed_weeks",
    struct_of(
        county_name=STRING,
        map_date=DATE,
        day_count=INT,
        **_GOLD_COLUMNS,
        batch_id=BIGINT,
        year=INT,
    ),
    partition_by="year",
    sort_by=("map_date", "county_name"),
    key=("map_date", "county_name"),
)
OPEN_DAYS = TableSpec(
    "state_open_weather_days",
    struct_of(**WEATHER_COLUMNS, **_FETCH_COLUMNS),
    optional=("snow",),
)
DROUGHT_ALERTS = TableSpec(
    "gold_drought_alerts",
    struct_of(
        fips=STRING,
        map_date=DATE,
        alert=STRING,
        dsci=INT,
        landed_at=TIMESTAMP,
        year=INT,
    ),
    partition_by="year",
    key=("map_date", "fips"),
)

SPECS_BY_SOURCE = {
    spec.source: spec
    for spec in list(globals().values())
    if isinstance(spec, TableSpec)
}
