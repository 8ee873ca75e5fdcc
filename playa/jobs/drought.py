"""Jobs that load the drought index into silver."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.functions.dates import instant
from playa.operators.columns import union_with_label
from playa.plans.drought import clean_records, get_index_as_of, get_rejected_records
from playa.scratch import cached, materialize, temporary_scratch
from playa.sources.drought_json import scan_drought_objects
from playa.sources.landing import (
    filter_listed_objects,
    get_latest_objects,
    require_objects,
)
from playa.tables import Lakehouse
from playa.tables.specs import (
    CORRUPT_OBJECTS,
    DROUGHT,
    DROUGHT_APPENDED,
    DROUGHT_HORIZON,
    DROUGHT_REJECTS,
    DROUGHT_VERSIONS,
)

logger = logging.getLogger(__name__)


class HistoryExpiredError(ValueError):
    """Raised when a time travel read requests a timestamp before the retention horizon."""


@dataclass(frozen=True)
class ScanReport:
    """Counts of valid records, rejected records and corrupt objects in a load."""

    kept_records: int = 0
    dropped_records: int = 0
    corrupt_objects: int = 0


def append_history(lake: Lakehouse, records: DataFrame) -> None:
    """Append valid records to the append-only silver table. Not idempotent: reruns create duplicates."""
    lake.table(DROUGHT_APPENDED).append(clean_records(records))


def upsert_records(lake: Lakehouse, records: DataFrame) -> None:
    """Upsert valid records into the keyed silver table. Invalid revisions never overwrite existing rows."""
    lake.table(DROUGHT).merge(clean_records(records).select(*DROUGHT.schema.names))


def keep_versions(lake: Lakehouse, records: DataFrame) -> None:
    """Merge valid records into the history used by :func:`read_as_of`, one per county week and arrival time."""
    lake.table(DROUGHT_VERSIONS).merge(
        clean_records(records).select(*DROUGHT.schema.names)
    )


def load_records(lake: Lakehouse, records: DataFrame) -> None:
    """Load raw records into the keyed silver table and its version history, and quarantine invalid ones."""
    loaders = upsert_records, keep_versions, quarantine_records
    run_concurrently(
        lake.spark, *(partial(loader, lake, records) for loader in loaders)
    )


def quarantine_records(lake: Lakehouse, records: DataFrame) -> None:
    """Append rejected records to the quarantine table, skipping any that are already there."""
    rejected_df = get_rejected_records(records)
    row_json = F.to_json(
        F.struct(
            *(F.col(name).cast("string").alias(name) for name in rejected_df.columns)
        )
    )
    lake.table(DROUGHT_REJECTS).append_new(
        rejected_df.withColumn("fingerprint", F.sha2(row_json, 256))
    )


def read_as_of(lake: Lakehouse, as_of: datetime) -> DataFrame:
    """Return the keyed silver snapshot at ``as_of``, which must not precede the retention horizon."""
    horizons_df = (
        lake.table(DROUGHT_HORIZON).read().filter(F.col("horizon") > instant(as_of))
    )
    if row := horizons_df.select(F.col("horizon").cast("string")).head():
        raise HistoryExpiredError(
            f"versions before {row.horizon} have expired, so {as_of} cannot be reproduced"
        )
    return get_index_as_of(lake.read(DROUGHT_VERSIONS), as_of)


def expire_versions(lake: Lakehouse, horizon: datetime) -> int:
    """Delete versions superseded at or before ``horizon`` and return the number deleted.

    The horizon is recorded first so that readers never see a partially expired history. Storage is reclaimed
    immediately for folders written in this run, and for older ones when the table's superseded folders expire.
    """
    lake.table(DROUGHT_HORIZON).append(
        lake.spark.range(1, numPartitions=1).select(instant(horizon).alias("horizon"))
    )
    versions_table = lake.table(DROUGHT_VERSIONS)
    key_cols = list(DROUGHT.key)
    old_df = (
        versions_table.read()
        .filter(F.col("landed_at") <= instant(horizon))
        .select(*key_cols, "landed_at", "year")
    )
    with temporary_scratch(lake.spark):
        retained_df = materialize(
            old_df.groupBy(*key_cols).agg(F.max("landed_at").alias("landed_at"))
        )
        expired_df = materialize(
            old_df.join(retained_df, retained_df.columns, "left_anti")
        )
        versions_table.replace_groups(expired_df, versions_table.read([]))
        expired_count = expired_df.count()
    versions_table.release_superseded()
    logger.info("expired %d drought versions from before %s", expired_count, horizon)
    return expired_count


def load_latest_objects(lake: Lakehouse, bronze_df: DataFrame) -> ScanReport:
    """Run the weekly load: append each folder's latest object, with no fallback to an older one if it is invalid."""
    require_objects(bronze_df, "drought")
    return append_objects(
        lake,
        filter_listed_objects(bronze_df, get_latest_objects(bronze_df.drop("payload"))),
    )


def append_objects(lake: Lakehouse, objects_df: DataFrame) -> ScanReport:
    """Append the objects' records to the append-only silver table, at most once per object and record."""
    return _load_objects(lake, objects_df, lake.table(DROUGHT_APPENDED).append_new)


def merge_objects(lake: Lakehouse, objects_df: DataFrame) -> ScanReport:
    """Merge the objects' records into the keyed silver table and its history, versioned by object arrival time."""
    return _load_objects(
        lake, objects_df, lambda valid_df: _merge_clean(lake, valid_df)
    )


def classify_merge_results(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Add a ``merge_result`` column to ``after_df``: inserted, updated or unchanged relative to ``before_df``."""
    values = F.struct("dsci", "county", "state")
    previous_df = before_df.select(*DROUGHT.key, values.alias("former"))
    result = (
        F.when(F.isnull("former"), "inserted")
        .when(F.col("former") != values, "updated")
        .otherwise("unchanged")
    )
    return after_df.join(previous_df, [*DROUGHT.key], "left").select(
        *after_df.columns, result.alias("merge_result")
    )


def _merge_clean(lake: Lakehouse, valid_df: DataFrame) -> None:
    df = valid_df.select(*DROUGHT.schema.names)
    run_concurrently(
        lake.spark,
        *(partial(lake.table(spec).merge, df) for spec in (DROUGHT, DROUGHT_VERSIONS)),
    )


def _load_objects(
    lake: Lakehouse, objects_df: DataFrame, write_valid: Callable[[DataFrame], None]
) -> ScanReport:
    """Parse the objects once, pass valid records to ``write_valid``, and quarantine rejects and corrupt objects."""
    with cached(scan_drought_objects(objects_df)) as scanned_df:
        records = scanned_df.filter("NOT corrupt")
        valid_df = clean_records(records)
        corrupt_df = scanned_df.filter("corrupt").select(*CORRUPT_OBJECTS.schema.names)
        union_df = union_with_label(
            "kind",
            read=records.select(),
            kept=valid_df.select(),
            corrupt=corrupt_df.select(),
        )
        counts = dict.fromkeys(["read", "kept", "corrupt"], 0) | dict(
            union_df.groupBy("kind").count().collect()
        )
        report = ScanReport(
            counts["kept"], counts["read"] - counts["kept"], counts["corrupt"]
        )
        writes = [
            (report.kept_records, lambda: write_valid(valid_df)),
            (report.dropped_records, lambda: quarantine_records(lake, records)),
            (
                report.corrupt_objects,
                lambda: lake.table(CORRUPT_OBJECTS).append_new(corrupt_df),
            ),
        ]
        run_concurrently(
            lake.spark, *(write for row_count, write in writes if row_count)
        )
    logger.info("drought objects: %s", report)
    return report
