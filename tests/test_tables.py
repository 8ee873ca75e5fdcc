"""Tests for table writes: schema validation, partition isolation and crash recovery."""

import itertools
from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from playa import folders
from playa.jobs.weather import upsert_fetches
from playa.operators.columns import SchemaMismatchError
from playa.schemas import COUNTY_WEATHER, INT, STRING, struct_of
from playa.scratch import get_checkpoint_dir
from playa.tables import Lakehouse, Table, TableSpec, specs
from playa.tables.export import export_table
from playa.tables.partitions import (
    COMPLETE_MARKER,
    ConcurrentWriteError,
    PartitionFolders,
)
from tests.builders import fetch
from tests.support import Stop, assert_same_rows, get_input_files, get_query_plan, stop

NOTES_SPEC = TableSpec(
    "notes",
    struct_of(place=STRING, year=INT, revision=INT, text=STRING),
    partition_by="year",
    sort_by=("place",),
    key=("place", "year"),
    version=("revision",),
    optional=("text",),
)
UNPARTITIONED_NOTES_SPEC = replace(NOTES_SPEC, partition_by=None)

STORED_ROWS = [("a", 2024, 1, "old"), ("a", 2025, 2, "old"), ("b", 2025, 1, None)]
BATCH_ROWS = [
    ("a", 2025, 1, "stale"),
    ("b", 2025, 2, "new"),
    ("b", 2025, 2, "new"),
    ("c", 2026, 1, "new"),
]
MERGED_ROWS = [*STORED_ROWS[:2], *BATCH_ROWS[2:]]


@pytest.fixture
def notes(frame):
    return lambda rows: frame(rows, NOTES_SPEC.schema)


@pytest.fixture
def table(lake, notes):
    lake.table(NOTES_SPEC).append(notes(STORED_ROWS))
    return lake.table(NOTES_SPEC)


def assert_table_rows(table, expected_rows):
    """Assert that both ``Table.read`` and the catalog table return exactly ``expected_rows``."""
    assert_same_rows(table.read(), expected_rows)
    assert_same_rows(
        table.spark.table(table.name).select(*table.spec.schema.names), expected_rows
    )


def reopen_table(table):
    return Table(table.spark, table.spec, table.name, table.location)


def test_append_matches_columns_by_name(table, frame):
    table.append(frame([(7, 2024, "z")], "revision int, year int, place string"))
    assert_table_rows(table, [*STORED_ROWS, ("z", 2024, 7, None)])


def test_schema_mismatch_rejects_batch_and_reports_column(table, notes):
    batch_df = notes(BATCH_ROWS)
    invalid_dfs = {
        "revision": batch_df.withColumn("revision", F.col("revision").cast("string")),
        "extra": batch_df.withColumn("extra", F.lit(1)),
        "place": batch_df.drop("place"),
        "text": batch_df.select("*", "text"),
    }
    for (column, df), write in itertools.product(
        invalid_dfs.items(), [table.append, table.merge, table.replace]
    ):
        with pytest.raises(SchemaMismatchError) as exc_info:
            write(df)
        assert exc_info.value.column == column
    assert_table_rows(table, STORED_ROWS)


def test_append_rejects_null_partition_values(table, notes):
    with pytest.raises(PySparkException, match="year is null"):
        table.append(notes([("a", None, 1, None)]))
    assert_table_rows(table, STORED_ROWS)


def test_opening_table_with_mismatched_schema_fails(table):
    mismatched_spec = replace(NOTES_SPEC, schema=struct_of(place=INT, year=INT))
    with pytest.raises(SchemaMismatchError):
        Table(table.spark, mismatched_spec, table.name, table.location)


def test_append_new_inserts_only_new_keys(table, notes):
    for _ in range(2):
        table.append_new(notes(BATCH_ROWS))
    assert_table_rows(table, [*STORED_ROWS, BATCH_ROWS[-1]])


@pytest.mark.parametrize(
    "spec", [NOTES_SPEC, UNPARTITIONED_NOTES_SPEC], ids=["partitioned", "flat"]
)
def test_merge_is_idempotent_and_order_independent(lake, notes, spec):
    for batch in (BATCH_ROWS, [], STORED_ROWS, BATCH_ROWS):
        lake.table(spec).merge(notes(batch))
    assert_table_rows(lake.table(spec), MERGED_ROWS)


def test_merge_preserves_other_partitions_and_earlier_snapshots(table, notes):
    files_2024 = get_input_files(table, 2024)
    snapshot_df = table.read()
    table.merge(notes(BATCH_ROWS))
    assert_table_rows(table, MERGED_ROWS)
    assert get_input_files(table, 2024) == files_2024
    assert_same_rows(snapshot_df, STORED_ROWS)


def test_merge_rewrites_only_changed_partitions(table, notes):
    stale_row = ("a", 2024, 0, "stale")
    files_2024 = get_input_files(table, 2024)
    table.merge(notes([*BATCH_ROWS, stale_row]))
    assert_table_rows(table, MERGED_ROWS)
    assert get_input_files(table, 2024) == files_2024

    files_before = get_input_files(table)
    table.merge(notes([*STORED_ROWS, *BATCH_ROWS]))
    assert get_input_files(table) == files_before


def test_upserting_revised_day_rewrites_only_its_month(lake, frame):
    days = ["2025-04-10", "2026-03-31", "2026-04-09", "2026-04-10", "2026-05-01"]
    upsert_fetches(lake, frame([fetch(day, prcp=1.0) for day in days], COUNTY_WEATHER))
    table = lake.table(specs.WEATHER)
    other_files = get_input_files(table, 2025, (2026, 3), (2026, 5))
    april_files = get_input_files(table, (2026, 4))
    upsert_fetches(
        lake, frame([fetch("2026-04-10", "2026-06-01", prcp=2.0)], COUNTY_WEATHER)
    )
    assert (
        get_input_files(table) - get_input_files(table, (2026, 4)) == other_files
        and len(other_files) == 3
    )
    assert not get_input_files(table) & april_files
    catalog_df = lake.view(specs.WEATHER.source).selectExpr(
        "string(date)", "precipitation"
    )
    assert_same_rows(catalog_df, zip(days, [1.0, 1.0, 1.0, 2.0, 1.0], strict=True))


@pytest.mark.parametrize("batches", [["ab"], ["ba"], ["a", "b"], ["b", "a"]], ids=str)
def test_merge_breaks_version_ties_deterministically(lake, notes, batches):
    for texts in batches:
        lake.table(NOTES_SPEC).merge(
            notes([("place", 2025, 1, text) for text in texts])
        )
    assert_table_rows(lake.table(NOTES_SPEC), [("place", 2025, 1, "b")])


def test_commit_lists_only_its_own_generation(table, monkeypatch):
    find, listed_paths = folders.find, []

    def count_paths_listed_by_commit():
        listed_paths.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                folders,
                "find",
                lambda *args: listed_paths.extend(find(*args)) or find(*args),
            )
            table.truncate()
        return len(
            [path for path in listed_paths if "/" in path.partition("generation=")[2]]
        )

    baseline_count = count_paths_listed_by_commit()
    for generation in range(2, 400):
        generation_dir = Path(urlparse(table.location).path, f"generation={generation}")
        (generation_dir / "year=2025").mkdir(parents=True)
        (generation_dir / COMPLETE_MARKER).touch()
    table.truncate()
    assert count_paths_listed_by_commit() == baseline_count


def test_merge_cleans_up_staging_directories(spark, table, notes):
    dirs_before = set(folders.find(spark, f"{get_checkpoint_dir(spark)}/stage-*"))
    table.merge(notes(BATCH_ROWS))
    assert (
        set(folders.find(spark, f"{get_checkpoint_dir(spark)}/stage-*")) == dirs_before
    )


def test_release_superseded_deletes_only_folders_from_same_run(table, notes):
    reopened_table = reopen_table(table)
    reopened_table.merge(notes(BATCH_ROWS))
    reopened_table.compact()
    reopened_table.release_superseded()
    assert table.superseded_folders() == [
        f"{table.location}/generation=0/year={year}" for year in (2024, 2025)
    ]
    table.release_superseded()
    assert table.superseded_folders() == []
    assert_table_rows(table, MERGED_ROWS)


def test_added_column_needs_no_rewrite_and_is_visible_in_new_catalog(
    spark, lake, table, notes
):
    files_before = get_input_files(table)
    table.add_column("odd.name", INT)
    table.append(notes(BATCH_ROWS[-1:]).withColumn("odd.name", F.lit(7)))
    assert files_before < get_input_files(table)
    new_catalog_table = Lakehouse(spark, f"{lake.database}_2", lake.location).table(
        NOTES_SPEC
    )
    new_catalog_table.merge(notes(BATCH_ROWS))
    assert_same_rows(
        new_catalog_table.read(),
        [(*row, None) for row in MERGED_ROWS[:-1]] + [(*MERGED_ROWS[-1], 7)],
    )
    with pytest.raises(SchemaMismatchError, match="already"):
        table.add_column("Text", INT)


def test_crash_before_partition_swap_leaves_table_unchanged(table, notes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "touch", stop)
        table.merge(notes(BATCH_ROWS))
    table = reopen_table(table)
    assert_table_rows(table, STORED_ROWS)
    table.merge(notes(BATCH_ROWS))
    assert_table_rows(table, MERGED_ROWS)


def test_interrupted_partition_swap_completes_on_reopen(table, notes, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(PartitionFolders, "update_catalog", stop)
        table.merge(notes(BATCH_ROWS))
    assert table.spark.table(table.name).count() == len(STORED_ROWS)
    assert_table_rows(reopen_table(table), MERGED_ROWS)


def test_opening_table_does_not_revert_concurrent_partition_swap(
    table, notes, monkeypatch
):
    original_register = PartitionFolders._register

    def merge_then_register(partition_folders, current_folders):
        monkeypatch.undo()
        table.merge(notes(BATCH_ROWS))
        original_register(partition_folders, current_folders)

    monkeypatch.setattr(PartitionFolders, "_register", merge_then_register)
    reopen_table(table)
    assert_table_rows(table, MERGED_ROWS)


@pytest.fixture
def after_next_write(monkeypatch):
    """Simulate a concurrent job that runs right after the next call to a given ``DataFrameWriter`` method."""

    def install_hook(method_name, concurrent_job):
        original_write = getattr(DataFrameWriter, method_name)

        def write_then_run_job(*args):
            monkeypatch.undo()
            original_write(*args)
            concurrent_job()

        monkeypatch.setattr(DataFrameWriter, method_name, write_then_run_job)

    return install_hook


@pytest.mark.parametrize("write", [Table.append, Table.merge])
def test_compaction_fails_on_concurrent_write_without_data_loss(
    table, notes, after_next_write, write
):
    concurrent_rows = [("z", 2025, 1, None)]
    after_next_write(
        "parquet", lambda: write(reopen_table(table), notes(concurrent_rows))
    )
    with pytest.raises(ConcurrentWriteError):
        table.compact()
    assert_table_rows(table, STORED_ROWS + concurrent_rows)


def test_append_fails_on_concurrent_partition_swap_and_can_be_retried(
    table, notes, after_next_write
):
    after_next_write("insertInto", reopen_table(table).compact)
    with pytest.raises(ConcurrentWriteError):
        table.append_new(notes(BATCH_ROWS))
    table.append_new(notes(BATCH_ROWS))
    assert_table_rows(table, [*STORED_ROWS, BATCH_ROWS[-1]])


def test_failed_replace_leaves_table_readable(table):
    with pytest.raises(PySparkException, match="lost input"):
        table.replace(
            table.read().withColumn("text", F.raise_error("lost input").cast("string"))
        )
    assert_table_rows(table, STORED_ROWS)


def test_replace_rejects_rows_outside_target_partitions(table, notes):
    with pytest.raises(ValueError, match="2025"):
        table.replace(notes(BATCH_ROWS), [2024])
    assert_table_rows(table, STORED_ROWS)


def test_catalog_registers_correct_locations_for_many_partitions(lake, notes):
    rows = [("a", year, year, None) for year in range(1990, 2020)]
    lake.table(NOTES_SPEC).merge(notes(rows))
    lake.table(NOTES_SPEC).append(notes(rows))
    assert_table_rows(lake.table(NOTES_SPEC), rows * 2)


def test_new_catalog_discovers_existing_data(spark, lake, table, notes):
    table.merge(notes(BATCH_ROWS))
    table.append(notes([("d", 2025, 1, None)]))
    assert_table_rows(
        Lakehouse(spark, f"{lake.database}_2", lake.location).table(NOTES_SPEC),
        [*MERGED_ROWS, ("d", 2025, 1, None)],
    )


def test_delete_preserves_null_predicate_rows_and_other_partitions(table):
    files_2024 = get_input_files(table, 2024)
    assert table.delete_where("text = 'old' AND year > 2024") == 1
    assert table.delete_where(F.col("revision") == 2) == 0
    assert get_input_files(table, 2024) == files_2024
    assert_table_rows(table, [STORED_ROWS[0], STORED_ROWS[2]])
    assert table.delete_where("1 = 1") == 2
    assert_table_rows(table, [])


@pytest.mark.parametrize(
    "spec", [NOTES_SPEC, UNPARTITIONED_NOTES_SPEC], ids=["partitioned", "flat"]
)
def test_truncate_preserves_table_definition(spark, lake, notes, spec):
    table = lake.table(spec)
    table.append(notes(STORED_ROWS))
    columns_before = spark.catalog.listColumns(table.name)
    table.truncate()
    assert_table_rows(table, [])
    assert spark.catalog.listColumns(table.name) == columns_before
    table.append(notes(BATCH_ROWS))
    assert table.delete_where("place = 'a'") == 1
    assert_table_rows(reopen_table(table), BATCH_ROWS[1:])


def test_compaction_writes_one_sorted_file_per_partition(table, notes):
    extra_rows = [(place, 2025, 1, None) for place in "zmc"]
    for row in extra_rows:
        table.append(notes([row]))
    table.compact()
    (file_uri,) = get_input_files(table, 2025)
    assert pq.ParquetFile(urlparse(file_uri).path).read()["place"].to_pylist() == list(
        "abcmz"
    )
    assert_table_rows(table, STORED_ROWS + extra_rows)
    assert table.superseded_folders() == [
        f"{table.location}/generation=0/year={year}" for year in (2024, 2025)
    ]


def test_year_filter_prunes_partitions(table):
    for df in (table.read(), table.spark.table(table.name)):
        assert "PartitionFilters: [isnotnull(year" in get_query_plan(
            df.filter("year = 2024")
        )


def test_source_names_resolve_to_configured_names(spark, notes, tmp_path):
    lake = Lakehouse(
        spark, "renamed", str(tmp_path / "it's a lake"), {"notes": "remarks"}
    )
    lake.table(NOTES_SPEC).merge(notes(STORED_ROWS))
    lake.table(NOTES_SPEC).append(notes(BATCH_ROWS))
    assert spark.sql("SELECT * FROM renamed.remarks").count() == len(
        STORED_ROWS + BATCH_ROWS
    )
    assert_table_rows(lake.table(NOTES_SPEC), STORED_ROWS + BATCH_ROWS)


def test_export_preserves_rows_and_partitions(spark, lake, table):
    export_table(table, lake.name_of("exported"), "parquet")
    assert_same_rows(
        lake.view("exported").select(*NOTES_SPEC.schema.names), STORED_ROWS
    )
    assert_same_rows(
        spark.sql(f"SHOW PARTITIONS {lake.name_of('exported')}"),
        [("year=2024",), ("year=2025",)],
    )
