"""Builders for raw test input. All data, including the corrupt files, is synthetic."""

import io
import json
import struct
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playa.schemas import (
    BIGINT,
    BINARY,
    COUNTY_WEATHER,
    DOUBLE,
    DROUGHT_RECORDS,
    INT,
    STRING,
    TIMESTAMP,
    struct_of,
)

DROUGHT_OBJECTS_SCHEMA = struct_of(
    object_key=STRING, last_modified=TIMESTAMP, payload=STRING
)
COUNTY_ARCHIVES_SCHEMA = struct_of(
    object_key=STRING, last_modified=TIMESTAMP, payload=BINARY
)
COUNTY_ATTRIBUTES_SCHEMA = struct_of(
    **dict.fromkeys(["geoid", "state", "namelsad"], STRING),
    **dict.fromkeys(["aland", "awater"], BIGINT),
    **dict.fromkeys(["intptlat", "intptlon"], STRING),
    snapshot_at=TIMESTAMP,
)
STATIONS_SCHEMA = struct_of(
    station_id=BIGINT,
    station_name=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=DOUBLE,
)
STATION_DAYS_SCHEMA = struct_of(
    obs_time=TIMESTAMP,
    station_id=BIGINT,
    **dict.fromkeys(["tavg", "tmin", "tmax", "prcp"], DOUBLE),
    wdir=INT,
    **dict.fromkeys(["wspd", "wpgt", "pres"], DOUBLE),
    tsun=INT,
    fetched_at=TIMESTAMP,
)
LOAD_RUNS_SCHEMA = struct_of(
    run_id=BIGINT, job_name=STRING, started_at=TIMESTAMP, attempt=INT, outcome=STRING
)

FEED_SCHEMAS = {
    "county_archives": COUNTY_ARCHIVES_SCHEMA,
    "county_attributes": COUNTY_ATTRIBUTES_SCHEMA,
    "county_rain_history": struct_of(
        obs_time=TIMESTAMP, prcp=DOUBLE, county_name=STRING, fetched_at=TIMESTAMP
    ),
    "county_weather": COUNTY_WEATHER,
    "drought_objects": DROUGHT_OBJECTS_SCHEMA,
    "drought_records": DROUGHT_RECORDS,
    "load_runs": LOAD_RUNS_SCHEMA,
    "station_days": STATION_DAYS_SCHEMA,
    "stations": STATIONS_SCHEMA,
}

ATTRIBUTE_FIELDS = ("GEOID", "NAMELSAD", "INTPTLAT", "INTPTLON")

at = datetime.fromisoformat


def to_arrow_table(rows: Sequence, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def write_feeds(folder: Path, **rows: Sequence) -> str:
    """Write all raw feeds to ``folder`` as Parquet; omitted feeds are written as empty tables."""
    for name, schema in FEED_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def record(
    mapdate: str | None, dsci: object, landed: str = "2026-05-01", **fields: str | None
) -> dict:
    """Build a drought history row."""
    defaults = {
        "state": "AA",
        "county": "Ash County",
        "fips": "01001",
        "statisticstype": "1",
    }
    dsci_text = None if dsci is None else str(dsci)
    return {
        **defaults,
        "mapdate": mapdate,
        "dsci": dsci_text,
        "landed_at": at(landed),
        **fields,
    }


def fetch(
    observed: str,
    fetched: str = "2026-05-01",
    county: str | None = "Ash County",
    **measures,
) -> dict:
    """Build a county weather feed row."""
    return {
        "obs_time": at(observed),
        "fetched_at": at(fetched),
        "county_name": county,
        **measures,
    }


def make_station_reading(
    station_id: int, observed: str, fetched: str = "2026-05-01", **measures
) -> dict:
    """Build a station feed row."""
    return {
        "obs_time": at(observed),
        "fetched_at": at(fetched),
        "station_id": station_id,
        **measures,
    }


def make_drought_file(*records: dict) -> str:
    """Serialize rows built by :func:`record` as the JSON content of a weekly drought file."""
    json_keys = {"mapdate": "mapDate", "statisticstype": "statisticsType"}
    return json.dumps(
        [
            {json_keys.get(k, k): value for k, value in row.items() if k != "landed_at"}
            for row in records
        ]
    )


def make_dbase_table(
    records: Sequence[Sequence[str]],
    fields: Sequence[str] = ATTRIBUTE_FIELDS,
    encoding: str = "utf-8",
    deleted: Sequence[int] = (),
) -> bytes:
    """Build a dBASE III table of text fields, each two bytes wider than its longest value."""
    encoded = [[value.encode(encoding) for value in row] for row in records]
    widths = [
        max((len(row[i]) for row in encoded), default=0) + 2 for i in range(len(fields))
    ]
    table = struct.pack(
        "<4BIHH20x", 3, 126, 1, 1, len(records), 32 * len(fields) + 33, sum(widths) + 1
    )
    for name, width in zip(fields, widths, strict=True):
        table += struct.pack("<11sc4xB15x", name.encode(), b"C", width)
    table += b"\r"
    for row_index, row in enumerate(encoded):
        table += b"*" if row_index in deleted else b" "
        table += b"".join(
            value.ljust(width) for value, width in zip(row, widths, strict=True)
        )
    return table + b"\x1a"


def make_zip(members: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_county_zip(*counties: tuple[str, str, str]) -> bytes:
    """Build a zipped shapefile from (name, latitude, longitude) records."""
    records = [(f"{geoid:05d}", *county) for geoid, county in enumerate(counties)]
    return make_zip({"counties.shp": b"", "counties.dbf": make_dbase_table(records)})


def make_county_zip_with_geoids(*counties: tuple[str, str, str, str, str]) -> bytes:
    """Build a zipped shapefile from (GEOID, name, latitude, longitude, land area) records."""
    return make_zip(
        {
            "counties.shp": b"",
            "counties.dbf": make_dbase_table(counties, (*ATTRIBUTE_FIELDS, "ALAND")),
        }
    )


def county(
    geoid: str,
    name: str,
    lat: object,
    lon: object,
    state: str = "AA",
    aland: int = 1,
    snapshot_date: str = "2025-12-01",
):
    """Build a monthly county attribute snapshot row."""
    return geoid, state, name, aland, 0, str(lat), str(lon), at(snapshot_date)
