"""Strict parsers for feed strings. Each returns null for malformed input, even in ANSI mode.

Spark's casts accept values that are invalid in the feeds, such as ``2026-4``, ``1e2`` or a trailing line break,
so each value is validated with a regex before casting. Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from playa.functions import ColumnOrName

_DATE = r"\A *+(?!0000)\d{4}-\d\d-\d\d(?:[T ]|\z)"
_WHOLE = r"\A *+[+-]?\d++ *+\z"
_DECIMAL = r"\A *+[+-]?\d++(?:\.\d++)? *+\z"


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date. Any trailing time or offset is ignored, so it cannot shift the date."""
    date_str = F.substring(F.ltrim(text), 1, len("yyyy-MM-dd"))
    return F.when(_matches(text, _DATE), date_str.try_cast("date"))


def parse_truncated_int(text: ColumnOrName) -> Column:
    """Parse a decimal number and truncate it toward zero. Return null on 32-bit overflow."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(_matches(text, _DECIMAL), integer_part.try_cast("int"))


def parse_long(text: ColumnOrName) -> Column:
    """Parse an integer. Return null on 64-bit overflow."""
    return F.when(_matches(text, _WHOLE), F.trim(text).try_cast("long"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number like ``+35.41`` as a double. Return null for exponents, ``NaN``, decimal commas and units."""
    return F.when(_matches(text, _DECIMAL), F.trim(text).try_cast("double"))


def is_malformed_decimal(text: ColumnOrName) -> Column:
    """Return whether ``text`` is non-null and cannot be parsed by :func:`parse_decimal`."""
    return F.isnotnull(text) & ~_matches(text, _DECIMAL)


def _matches(text: ColumnOrName, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))
