"""Tests for streaming jobs with restarts, replayed batches and out-of-order data.

All payloads, including the corrupt ones, are synthetic.
"""

import os
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playa.jobs import drought
from playa.jobs.overlapping import SharedSilver
from playa.schemas import COUNTY_WEATHER, DROUGHT_RECORDS
from playa.sources.landing import stream_objects
from playa.sources.queries import drought_json_scan
from playa.sources.raw import read_raw, stream_raw
from playa.streaming import alerts, queries, replay, silver, weeks
from playa.streaming.runner import process_available_batches
from playa.tables import Lakehouse, specs
from tests.awkward_feeds import COUNTIES
from tests.builders import (
    to_arrow_table,
    make_county_zip,
    make_drought_file,
    fetch,
    record,
)
from tests.support import Stop, assert_same_rows, get_input_files, collect_rows


@pytest.fixture
def deliver_rows(spark, tmp_path):
    """Provide a helper that writes rows to a new file in a feed's directory and returns that directory's stream."""

    def write_rows(schema, *rows):
        feed_dir = tmp_path / schema.names[0]
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            to_arrow_table(rows, schema), feed_dir / f"{uuid.uuid4()}.parquet"
        )
        return stream_raw(spark, str(feed_dir), schema)

    return write_rows


@pytest.fixture
def deliver_file(spark, tmp_path):
    """Provide a helper that writes a file with an mtime given in epoch days and returns the landing zone stream."""

    def write_file(key, epoch_day, payload):
        path = tmp_path / key
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(payload)
        os.utime(path, (0, epoch_day * 86_400))
        return stream_objects(spark, str(tmp_path), path.suffix[1:])

    return write_file


@pytest.fixture
def with_replay(monkeypatch):
    """Provide a helper that fails a job right after a table write, then reruns it so Spark replays the batch."""

    def run_with_replay(job, table, method_name):
        original_write = getattr(table, method_name)

        def write_then_fail(*args):
            original_write(*args)
            raise Stop

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            patch.setattr(table, method_name, write_then_fail)
            job()
        job()

    return run_with_replay


def test_drought_files_are_ingested_exactly_once_regardless_of_age(
    lake, deliver_file, with_replay
):
    table = lake.table(specs.DROUGHT_APPENDED)
    duplicates = [record("2026-01-06", 1)] * 2
    deliver_file("AA/bad.json", 20_000, b"[{")
    object_stream = deliver_file(
        "AA/new.json", 20_000, make_drought_file(*duplicates).encode()
    )
    with_replay(
        lambda: silver.ingest_drought_objects(lake, object_stream), table, "append_new"
    )
    silver.ingest_drought_objects(
        lake, deliver_file("BB/old.json", 1, make_drought_file(duplicates[0]).encode())
    )
    silver.ingest_drought_objects(lake, object_stream)
    assert_same_rows(
        table.read().select("object_key"),
        [("AA/new.json",), ("AA/new.json",), ("BB/old.json",)],
    )
    assert collect_rows(
        lake.table(specs.CORRUPT_OBJECTS).read().select("raw_text")
    ) == [("[{",)]


def test_empty_files_are_quarantined_once(lake, deliver_file):
    for _ in range(2):
        silver.ingest_drought_objects(lake, deliver_file("AA/empty.json", 1, b""))
        silver.ingest_county_archives(lake, deliver_file("AA/empty.zip", 1, b""))
    assert collect_rows(
        lake.read(specs.CORRUPT_OBJECTS).select("object_key", "raw_text")
    ) == [("AA/empty.json", "")]
    rejected_df = lake.read(specs.COUNTY_ARCHIVES).filter("refusal IS NOT NULL")
    assert collect_rows(rejected_df.select("object_key")) == [("AA/empty.zip",)]


@pytest.mark.parametrize("query", [queries.stream_drought_ingest, drought_json_scan])
def test_stream_and_scan_quarantine_same_files_as_batch_load(
    spark, lake, sample_dir, monkeypatch, query
):
    drought.append_objects(lake, read_raw(spark, sample_dir, "drought_objects"))
    query_lake = Lakehouse.scratch(spark)
    monkeypatch.setattr(Lakehouse, "scratch", lambda _: query_lake)
    query(spark, sample_dir)
    expected = collect_rows(lake.read(specs.CORRUPT_OBJECTS))
    assert "" in [raw_text for *_, raw_text in expected]
    assert_same_rows(query_lake.read(specs.CORRUPT_OBJECTS), expected)


def test_only_newer_accepted_archive_replaces_folder_records(lake, deliver_file):
    table = lake.table(specs.COUNTY_RECORDS)
    deliver_file("AA/1.zip", 10, make_county_zip(("Ash", "1", "1")))
    silver.ingest_county_archives(
        lake, deliver_file("BB/1.zip", 10, make_county_zip(("Birch", "2", "2")))
    )
    silver.ingest_county_archives(
        lake, deliver_file("BB/emptied.zip", 30, make_county_zip())
    )
    files_before = get_input_files(table)
    deliver_file("AA/refused.zip", 20, make_county_zip(("Elm", "unknown", "1")))
    silver.ingest_county_archives(
        lake, deliver_file("BB/older.zip", 20, make_county_zip(("Yew", "3", "3")))
    )
    assert collect_rows(table.read().select("county_name", "object_key")) == [
        ("Ash", "AA/1.zip")
    ]
    assert get_input_files(table) == files_before


@pytest.mark.parametrize("store", ["file", "unknown to Arrow"])
def test_replay_keeps_latest_accepted_archive_per_folder(
    spark, awkward_dir, monkeypatch, store
):
    if store != "file":
        monkeypatch.setattr(
            replay, "qualified", lambda _, path: f"viewfs://cluster{path}"
        )
    latest_archives = {
        "AA": "counties/AA/20260301_030000_data.zip",
        "BB": "counties/BB/copy.zip",
    }
    latest_archives[""] = "20260101_030000_data.zip"
    expected = [
        (name or None, float(lat), float(lon), latest_archives[state])
        for _, state, name, lat, lon in COUNTIES
        if state in latest_archives
    ]
    assert_same_rows(queries.stream_county_snapshots(spark, awkward_dir), expected)


def test_upsert_ignores_late_arriving_stale_fetch(lake, deliver_rows):
    for fetched_at, tavg in [("2026-02-01", 2.0), ("2026-01-15", 1.0)]:
        silver.upsert_weather(
            lake,
            deliver_rows(COUNTY_WEATHER, fetch("2026-01-06", fetched_at, tavg=tavg)),
        )
    assert collect_rows(
        lake.table(specs.WEATHER).read().select("temperature_average")
    ) == [(2.0,)]


def test_streaming_to_inbox_defers_table_write_until_merge(lake, deliver_rows):
    table = lake.table(specs.WEATHER)
    for fetched_at, tavg in [("2026-02-01", 2.0), ("2026-01-15", 1.0)]:
        silver.submit_weather(
            lake,
            deliver_rows(COUNTY_WEATHER, fetch("2026-01-06", fetched_at, tavg=tavg)),
        )
    assert collect_rows(
        lake.view("silver_weather_live").select("temperature_average")
    ) == [(2.0,)]
    assert table.partitions() == []
    SharedSilver(lake).merge_pending()
    assert collect_rows(table.read().select("temperature_average")) == [(2.0,)]


def test_running_weekly_totals_count_replayed_batch_once(
    lake, deliver_rows, with_replay
):
    table = lake.table(specs.RUNNING_WEEKS)
    daily_fetch = fetch("2026-01-01", prcp=1.0)

    def read_totals():
        return collect_rows(
            table.read().select("map_date", "row_count", "weekly_percipitation")
        )

    weeks.maintain_running_weeks(lake, deliver_rows(COUNTY_WEATHER, daily_fetch))
    assert read_totals() == [(date(2025, 12, 30), 1, 1.0)]
    weather_stream = deliver_rows(
        COUNTY_WEATHER, daily_fetch, fetch("2025-12-30", "2026-01-08", prcp=0.5)
    )
    with_replay(
        lambda: weeks.maintain_running_weeks(lake, weather_stream), table, "merge"
    )
    assert read_totals() == [(date(2025, 12, 30), 3, 2.5)]


def test_running_weekly_totals_stop_updating_expired_weeks(lake, deliver_rows):
    for days in (
        ["2026-01-05", "2026-01-06", "2026-01-26"],
        ["2026-01-05", "2026-01-12"],
    ):
        weeks.maintain_running_weeks(
            lake, deliver_rows(COUNTY_WEATHER, *map(fetch, days)), forget_after_days=14
        )
    counts_df = lake.table(specs.RUNNING_WEEKS).read().select("map_date", "row_count")
    assert_same_rows(
        counts_df,
        [(date(2025, 12, 30), 1), (date(2026, 1, 6), 2), (date(2026, 1, 20), 1)],
    )
    assert collect_rows(lake.read(specs.EXPIRED_WEEK_DAYS).select("date")) == [
        (date(2026, 1, 5),)
    ]


def test_backlog_of_old_files_is_processed_in_batches(spark, lake, tmp_path):
    batch_sizes = []
    for epoch_days in ([20_000], [2, 1]):
        for day in epoch_days:
            pq.write_table(
                to_arrow_table([fetch("2026-01-06")] * day, COUNTY_WEATHER),
                tmp_path / f"{day}.parquet",
            )
            os.utime(tmp_path / f"{day}.parquet", (0, day * 86_400))
        weather_stream = stream_raw(spark, str(tmp_path), COUNTY_WEATHER, batch_bytes=1)
        process_available_batches(
            lake,
            "sizes",
            weather_stream,
            lambda batch, _: batch_sizes.append(batch.count()),
        )
    assert batch_sizes == [20_000, 1, 2]


def test_week_closes_at_midnight_and_is_immutable(lake, deliver_rows, with_replay):
    closed_weeks_table = lake.table(specs.CLOSED_WEEKS)
    open_days_table = lake.table(specs.OPEN_DAYS)
    first_batch = [
        fetch("2026-01-06", "2026-01-15", prcp=8.0),
        fetch("2026-01-07", "2026-01-16", prcp=2.0),
    ]
    weeks.publish_closed_weeks(lake, deliver_rows(COUNTY_WEATHER, *first_batch))
    assert closed_weeks_table.read().isEmpty()

    weather_stream = deliver_rows(
        COUNTY_WEATHER,
        fetch("2026-01-06", "2026-01-26 23:59:59.999999", prcp=1.0),
        fetch("2026-01-08", "2026-01-27", prcp=16.0),
        fetch("2026-01-13", "2026-01-27"),
    )
    with_replay(
        lambda: weeks.publish_closed_weeks(lake, weather_stream),
        open_days_table,
        "replace",
    )
    out_of_order = fetch("2026-01-09", "2026-01-18", prcp=32.0)
    weeks.publish_closed_weeks(lake, deliver_rows(COUNTY_WEATHER, out_of_order))

    published_df = closed_weeks_table.read().select(
        "map_date", "day_count", "weekly_percipitation"
    )
    assert collect_rows(published_df) == [(date(2026, 1, 6), 2, 3.0)]
    assert_same_rows(
        lake.table(specs.LATE_WEATHER).read().select("precipitation"),
        [(16.0,), (32.0,)],
    )
    assert collect_rows(open_days_table.read().select("date")) == [(date(2026, 1, 13),)]


def test_gold_handles_weather_before_drought_index_and_upserts_revisions(
    lake, deliver_rows
):
    def update_and_read_gold(records, fetches):
        silver.maintain_gold(
            lake,
            deliver_rows(DROUGHT_RECORDS, *records),
            deliver_rows(COUNTY_WEATHER, *fetches),
        )
        return collect_rows(
            lake.table(specs.GOLD).read().select("dsci", "weekly_percipitation")
        )

    assert update_and_read_gold([], [fetch("2026-01-01", prcp=1.0)]) == []
    assert update_and_read_gold([record("2025-12-30", 100, "2026-01-02")], []) == [
        (100, 1.0)
    ]
    assert update_and_read_gold(
        [record("2025-12-30", 90, "2026-03-01")], [fetch("2025-12-30", prcp=2.0)]
    ) == [(90, 3.0)]


def test_alert_state_survives_restarts(lake, deliver_rows, with_replay):
    table = lake.table(specs.DROUGHT_ALERTS)
    alerts.raise_alerts(
        lake, deliver_rows(DROUGHT_RECORDS, record("2026-01-13", 300, "2026-01-16"))
    )
    drought_stream = deliver_rows(
        DROUGHT_RECORDS,
        record("2026-01-13", 0, "2026-01-17"),
        record("2026-01-06", 0, "2026-01-18"),
        record("2026-01-20", 200, "2026-01-23"),
        record("2026-01-27", 999, "2026-01-29"),
        record("2026-01-27", 199, "2026-03-08 02:30"),
    )
    with_replay(lambda: alerts.raise_alerts(lake, drought_stream), table, "append_new")
    expected = [
        ("enter", 300, "2026-01-16 00:00:00"),
        ("leave", 199, "2026-03-08 02:30:00"),
    ]
    assert_same_rows(
        table.read().selectExpr("alert", "dsci", "string(landed_at)"), expected
    )


def test_alerts_preserve_min_and_max_timestamps(lake, deliver_rows):
    timestamps = ["0001-01-01 00:00:00", "9999-12-31 23:59:59.999999"]
    records = record("2026-01-06", 300, timestamps[0]), record(
        "2026-01-13", 0, timestamps[1]
    )
    alerts.raise_alerts(lake, deliver_rows(DROUGHT_RECORDS, *records))
    alerts_df = (
        lake.table(specs.DROUGHT_ALERTS).read().selectExpr("alert", "string(landed_at)")
    )
    assert_same_rows(alerts_df, zip(["enter", "leave"], timestamps, strict=True))


def test_small_files_are_packed_into_few_partitions(spark, lake, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "1m")
    max_partitions = max(spark.sparkContext.defaultParallelism, 8)
    sizes = []
    for i in range(3 * max_partitions):
        (tmp_path / f"{i}.json").write_text("[]")

    def record_partition_sizes(batch, _):
        sizes.extend(
            size
            for _, size in batch.selectExpr("spark_partition_id() AS id")
            .groupBy("id")
            .count()
            .collect()
        )

    process_available_batches(
        lake,
        "sizes",
        stream_objects(spark, str(tmp_path), "json").arrivals,
        record_partition_sizes,
    )
    assert len(sizes) <= max_partitions and sum(sizes) == 3 * max_partitions
