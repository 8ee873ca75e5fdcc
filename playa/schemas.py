"""Column names and schemas of the raw feeds. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# Maps the weather feed's measure codes to silver column names.
MEASURE_NAMES = {
    "tavg": "temperature_average",
    "tmin": "temperature_min",
    "tmax": "temperature_max",
    "prcp": "precipitation",
    "snow": "snow",
    "wdir": "wind_direction",
    "wspd": "wind_speed",
    "wpgt": "peak_wind_gust",
    "pres": "pressure",
    "tsun": "daily_sun_minutes",
}
MEASURES = tuple(MEASURE_NAMES.values())
STATION_MEASURES = tuple(name for name in MEASURES if name != "snow")
# Measures reported in the gold layer.
MAIN_MEASURES = ("temperature_average", "precipitation", "wind_speed", "pressure")

# Maps the drought service's JSON fields to raw column names.
DROUGHT_JSON_FIELD_MAP = {
    "mapDate": "mapdate",
    "state": "state",
    "county": "county",
    "fips": "fips",
    "dsci": "dsci",
    "statisticsType": "statisticstype",
}
DROUGHT_FIELDS = tuple(DROUGHT_JSON_FIELD_MAP.values())


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


DROUGHT_RECORDS = struct_of(
    **dict.fromkeys(DROUGHT_FIELDS, STRING), landed_at=TIMESTAMP
)

COUNTY_WEATHER = struct_of(
    obs_time=TIMESTAMP,
    **dict.fromkeys(MEASURE_NAMES, DOUBLE),
    county_name=STRING,
    fetched_at=TIMESTAMP
)
