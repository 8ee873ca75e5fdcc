"""Load jobs for the county tables. Each also refreshes the keyed county table that all other jobs read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.concurrency import run_concurrently
from playa.jobs.bronze import new_objects
from playa.jobs.findings import log_findings, report
from playa.plans.counties import (
    explode_archive_records,
    get_active_archives,
    validate_archives,
    get_latest_snapshot_rows,
    merge_counties,
    get_rejected_snapshots,
)
from playa.sources.landing import require_objects
from playa.tables import Lakehouse
from playa.tables.specs import (
    COUNTIES,
    COUNTY_ARCHIVES,
    COUNTY_RECORDS,
    COUNTY_SNAPSHOTS,
    REJECTED_SNAPSHOTS,
)

# Hash folders into a fixed number of buckets to bound the partition count in the catalog.
_FOLDER_BUCKETS = 8


def load_attributes(lake: Lakehouse, attributes: DataFrame) -> int:
    """Load the latest valid snapshot for each state. A state's archive, if any, takes precedence.

    Returns the number of rejected snapshots.
    """

    def write_snapshots() -> None:
        lake.table(COUNTY_SNAPSHOTS).replace(get_latest_snapshot_rows(attributes))
        _update_keyed_table(lake, lake.table(COUNTY_ARCHIVES).read())

    _, rejected_count = run_concurrently(
        lake.spark,
        write_snapshots,
        lambda: report(
            get_rejected_snapshots(attributes),
            "refused county snapshots",
            lake.table(REJECTED_SNAPSHOTS),
        ),
    )
    return rejected_count


def load_archives(lake: Lakehouse, bronze_df: DataFrame) -> int:
    """Run the monthly load: overwrite the county records with each folder's latest valid archive.

    Returns the number of rejected archives.
    """
    require_objects(bronze_df, "county")
    validated = _validate_new_archives(lake, bronze_df)
    *_, rejected_count = run_concurrently(
        lake.spark,
        lambda: lake.table(COUNTY_RECORDS).replace(
            _with_folder_bucket(explode_archive_records(get_active_archives(validated)))
        ),
        lambda: _update_keyed_table(lake, validated),
        lambda: _report_rejected_archives(lake, validated),
    )
    return rejected_count


def apply_archives(lake: Lakehouse, archives: DataFrame) -> int:
    """Replace the records only for folders whose active archive is in ``archives``, which may be empty.

    Returns the number of rejected archives in this batch.
    """
    validated = _validate_new_archives(lake, archives)
    batch_keys = archives.select("object_key")
    active = get_active_archives(validated).join(batch_keys, "object_key", "left_semi")
    folders = _with_folder_bucket(active.select("folder"))
    records = _with_folder_bucket(explode_archive_records(active))
    *_, rejected_count = run_concurrently(
        lake.spark,
        lambda: lake.table(COUNTY_RECORDS).replace_groups(folders, records),
        lambda: _update_keyed_table(lake, validated),
        lambda: _report_rejected_archives(
            lake, validated.join(batch_keys, "object_key", "left_semi")
        ),
    )
    return rejected_count


def _validate_new_archives(lake: Lakehouse, archives: DataFrame) -> DataFrame:
    """Extract, validate and store unprocessed archives, then return the validation results for all archives."""
    table = lake.table(COUNTY_ARCHIVES)
    table.append(validate_archives(new_objects(archives, table)))
    return table.read()


def _update_keyed_table(lake: Lakehouse, validated: DataFrame) -> None:
    lake.table(COUNTIES).replace(
        merge_counties(lake.table(COUNTY_SNAPSHOTS).read(), validated)
    )


def _report_rejected_archives(lake: Lakehouse, validated: DataFrame) -> int:
    rejected_count = validated.filter("refusal IS NOT NULL").count()
    return log_findings(
        rejected_count, "refused county archives", lake.table(COUNTY_ARCHIVES)
    )


def _with_folder_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("folder_bucket", F.pmod(F.hash("folder"), _FOLDER_BUCKETS))
