"""Parse and build object keys for landed files: ``<folder>/<yyyyMMdd_HHmmss>_data.<extension>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName


def folder_of(object_key: ColumnOrName) -> Column:
    """Return the key prefix before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(object_key, r"(?s)\A(.*)/", 1)


def file_time(object_key: ColumnOrName, extension: str) -> Column:
    """Parse the timestamp from the file name. Return null for a non-matching name or an invalid timestamp."""
    file_name = F.substring_index(object_key, "/", -1)
    pattern = rf"\A(?!0000)(\d{{4}})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)_data\.{extension}\z"
    timestamp_str = F.when(
        file_name.rlike(pattern),
        F.regexp_replace(file_name, pattern, "$1-$2-$3 $4:$5:$6"),
    )
    return timestamp_str.try_cast("timestamp_ntz")


def file_name_at(timestamp: ColumnOrName, extension: str) -> Column:
    """Build the name of a file landed at ``timestamp``.

    ``date_format`` would apply the session time zone and shift times that fall in a daylight-saving gap.
    """
    extractors = (F.year, F.month, F.dayofmonth, F.hour, F.minute, F.second)
    return F.format_string(
        f"%04d%02d%02d_%02d%02d%02d_data.{extension}",
        *(fn(timestamp) for fn in extractors),
    )
