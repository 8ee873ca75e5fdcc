"""Transform raw drought records into silver.

The index is a county's drought severity and coverage index (DSCI), published for every Tuesday.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.dates import instant, is_tuesday
from playa.functions.parsing import parse_date, parse_truncated_int
from playa.operators.columns import with_columns_no_pushdown, require_columns
from playa.operators.ranking import latest_per_key
from playa.schemas import DROUGHT_FIELDS
from playa.tables.specs import DROUGHT

MAX_DSCI = 500
SEVERE_DSCI = 300
BAND_WIDTH = 100

# Record lineage columns, passed through when present in the input.
_PROVENANCE_COLUMNS = ("landed_at", "object_key", "record_no")


def clean_records(records: DataFrame) -> DataFrame:
    """Parse records, keeping those with all six fields present and parseable. String fields are left unchanged."""
    require_columns(records, DROUGHT_FIELDS)
    parsed_records = with_columns_no_pushdown(
        records, mapdate=parse_date("mapdate"), dsci=parse_truncated_int("dsci")
    )
    return parsed_records.dropna(subset=DROUGHT_FIELDS).select(
        "county",
        "state",
        "fips",
        "dsci",
        F.col("mapdate").alias("map_date"),
        F.year("mapdate").alias("year"),
        *_get_provenance_columns(records),
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that :func:`clean_records` drops, with the first ``bad_field`` and its ``problem``."""
    require_columns(records, DROUGHT_FIELDS)
    field_errors = [
        F.when(
            value.isNull(),
            F.struct(
                F.lit(name).alias("bad_field"), _rejection_reason(name).alias("problem")
            ),
        )
        for name, value in _typed_fields().items()
    ]
    validated_records = with_columns_no_pushdown(
        records, fault=F.coalesce(*field_errors)
    )
    return validated_records.filter("fault IS NOT NULL").select(
        *DROUGHT_FIELDS, *_get_provenance_columns(records), "fault.*"
    )


def get_current_index(cleaned_records: DataFrame) -> DataFrame:
    """Return the latest record for each FIPS code and map date."""
    return latest_per_key(cleaned_records, DROUGHT.key, DROUGHT.version).select(
        *DROUGHT.schema.names
    )


def get_index_as_of(cleaned_records: DataFrame, as_of: datetime) -> DataFrame:
    """Return the result of :func:`get_current_index` at ``as_of``, ignoring records that landed later."""
    return get_current_index(
        cleaned_records.filter(F.col("landed_at") <= instant(as_of))
    )


def dsci_in_range() -> Column:
    return F.col("dsci").between(0, MAX_DSCI)


def dsci_band() -> Column:
    """Bucket the DSCI into 100-point severity bands, numbered 0 to 5."""
    return F.floor(F.col("dsci") / BAND_WIDTH).cast("int")


def filter_valid_weeks(drought: DataFrame) -> DataFrame:
    """Keep rows that are valid for weekly analysis: dated on a Tuesday, with the DSCI in range."""
    return drought.filter(is_tuesday("map_date") & dsci_in_range())


def _typed_fields() -> dict[str, Column]:
    """Return each field's parsed value, in the order validation errors are reported."""
    string_fields = {
        name: F.col(name) for name in ("state", "county", "fips", "statisticstype")
    }
    return {
        "mapdate": parse_date("mapdate"),
        "dsci": parse_truncated_int("dsci"),
        **string_fields,
    }


def _rejection_reason(field: str) -> Column:
    return F.when(F.isnull(field), "missing").otherwise("unreadable")


def _get_provenance_columns(records: DataFrame) -> list[str]:
    return [name for name in _PROVENANCE_COLUMNS if name in records.columns]
