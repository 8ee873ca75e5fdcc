"""Date and time helpers for the drought index, independent of the session time zone and the system clock."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName

DAYS_PER_WEEK = 7

_SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1)


def map_tuesday(day: ColumnOrName) -> Column:
    """Return the Tuesday on or before ``day``, which is the date of the drought map in effect on that day."""
    return F.next_day(F.date_sub(day, DAYS_PER_WEEK), "Tue")


def map_week(timestamp: ColumnOrName) -> Column:
    """Return the weekly tumbling window that starts on :func:`map_tuesday`.

    Windows are aligned to the Unix epoch, a Thursday, so the start is offset by five days.
    """
    return F.window(timestamp, "7 days", startTime="5 days")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return midnight UTC on ``day`` as a time-zone-aware timestamp, which watermarks require."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * _SECONDS_PER_DAY)


def is_tuesday(day: ColumnOrName) -> Column:
    return F.weekday(day) == 1


def water_year(day: ColumnOrName) -> Column:
    """Return the water year (1 October to 30 September), identified by the calendar year in which it ends."""
    return F.year(F.add_months(day, 3))


def instant(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. ``lit`` would shift a datetime by the system time zone."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def to_micros(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` column to epoch microseconds. ``unix_micros`` would apply the session time zone."""
    seconds = (F.col(timestamp_col) - instant(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    return instant(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def days(num_days: int) -> Column:
    """Build an interval of whole days. Adding it to a timestamp preserves the time of day."""
    return F.make_dt_interval(F.lit(num_days))
