"""Parse the drought service's JSON files into untyped records.

A file is valid only if it contains exactly one complete array of objects. Every value is preserved as
its source text. ``from_json`` is more lenient: it accepts a top-level object and trailing text, and
reformats numbers such as ``1e2``. It is therefore only used on a *simple* subset of JSON that it parses
losslessly. The few remaining files are first validated with Python's strict decoder and normalized to that subset.
"""

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playa.schemas import DROUGHT_JSON_FIELD_MAP, STRING, struct_of

# Read every field as a string to preserve leading zeros in county codes.
FILE_SCHEMA = ArrayType(struct_of(**dict.fromkeys(DROUGHT_JSON_FIELD_MAP, STRING)))

# Simple JSON: an array of flat objects whose numbers are integers or have one decimal place.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]{0,6})\.[0-9]|0|-?[1-9][0-9]{0,17}"
_NAME = rf"{_STRING}{_SPACE}:{_SPACE}"
_KEY_VALUE_PAIR = rf"{_NAME}(?:{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_RECORD = rf'\{{{_SPACE}(?:{_KEY_VALUE_PAIR}(?:,{_SPACE}(?=")|(?=\}})))*+\}}{_SPACE}'
_SIMPLE_JSON_PATTERN = (
    rf"\A{_SPACE}\[{_SPACE}(?:{_RECORD}(?:,{_SPACE}(?=\{{)|(?=\])))*+\]{_SPACE}\z"
)


def scan_drought_objects(objects_df: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 1 within its file and tagged with the file's arrival time.

    An unreadable file yields a single row with ``corrupt`` set, null fields and its ``raw_text``.
    """
    # Invalid UTF-8 leaves is_plain null, so those payloads never reach the Python UDF, which cannot decode them.
    is_simple_json = F.when(
        F.is_valid_utf8("payload"), F.col("payload").rlike(_SIMPLE_JSON_PATTERN)
    )
    fallback_payload = F.when(~F.col("is_plain"), F.col("payload"))
    normalized_json = F.when(F.col("is_plain"), F.col("payload")).otherwise(
        _normalize_payloads(fallback_payload)
    )
    records = F.coalesce(F.from_json("plain_text", FILE_SCHEMA), F.array(F.lit(None)))
    return (
        objects_df.withColumn("is_plain", is_simple_json)
        .withColumn("plain_text", normalized_json)
        .withColumn(
            "raw_text", F.when(F.isnull("plain_text"), F.make_valid_utf8("payload"))
        )
        .select(
            "object_key",
            "last_modified",
            "raw_text",
            F.posexplode(records).alias("position", "record"),
        )
        .selectExpr(
            "object_key",
            "position + 1 AS record_no",
            "record IS NULL AS corrupt",
            *(
                f"record.{field} AS {column}"
                for field, column in DROUGHT_JSON_FIELD_MAP.items()
            ),
            "last_modified AS landed_at",
            "raw_text",
        )
    )


@F.pandas_udf(STRING)
def _normalize_payloads(payloads: pd.Series) -> pd.Series:
    return payloads.map(_stringify_values, na_action="ignore")


def _stringify_values(payload: str) -> str | None:
    """Convert every non-null field value to a string. Return None if ``payload`` is not a JSON array of objects."""
    # Keep numbers as strings; ``int`` rejects NaN and Infinity, which are not valid JSON.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    try:
        records = decoder.decode(payload)
    except (ValueError, RecursionError):
        return None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    parts = []
    offset = 0
    find_next_key = re.compile(_NAME).search
    while key_match := find_next_key(payload, offset):
        _, end = decoder.raw_decode(payload, key_match.end())
        raw_value = payload[key_match.end() : end]
        parts.append(payload[offset : key_match.end()])
        parts.append(
            raw_value if raw_value.startswith(('"', "null")) else json.dumps(raw_value)
        )
        offset = end
    return "".join(parts) + payload[offset:]
