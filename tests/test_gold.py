"""Tests for the gold layer: views, extracts, refreshes and concurrent loads."""

import itertools
import threading
from datetime import date
from functools import partial

import pytest

from playa import folders
from playa.concurrency import run_concurrently
from playa.jobs import drought, gold, queries, weather
from playa.jobs.overlapping import LIVE_GOLD_VIEW, SharedSilver
from playa.plans.drought import clean_records
from playa.plans.gold import build_weekly_gold
from playa.plans.weather import get_fetches_with_county
from playa.schemas import COUNTY_WEATHER, DROUGHT_RECORDS
from playa.scratch import cached
from playa.tables import Lakehouse, specs
from tests.builders import fetch, record
from tests.support import (
    Stop,
    assert_same_rows,
    get_input_files,
    get_query_plan,
    collect_rows,
    stop,
)

NEW_YEAR_WEEK = date(2025, 12, 30)
RECORDS = [record("2023-06-06", 1), record("2025-12-30", 100)]
FETCHES = [
    fetch("2023-06-06", prcp=8.0),
    fetch("2025-12-31", prcp=1.0),
    fetch("2026-01-05", prcp=2.0),
]


@pytest.fixture
def records(frame):
    return lambda *rows: frame(rows, DROUGHT_RECORDS)


@pytest.fixture
def fetches(frame):
    return lambda *rows: frame(rows, COUNTY_WEATHER)


def rain(df):
    return collect_rows(df.select("county", "map_date", "dsci", "weekly_percipitation"))


def test_view_reflects_later_appends_including_duplicates(
    spark, lake, records, fetches
):
    gold.publish_view(lake, gold.APPENDED_GOLD_VIEW)
    query = f"SELECT * FROM {lake.database}.gold_as_appended"
    weather.append_fetches(lake, fetches(*FETCHES))
    assert rain(spark.sql(query)) == []
    for total in (3.0, 6.0):
        drought.append_history(lake, records(RECORDS[1]))
        assert rain(spark.sql(query)) == [("Ash County", NEW_YEAR_WEEK, 100, total)]


def test_gold_is_sorted_by_map_date(spark, awkward_dir):
    map_dates = [
        row.map_date for row in queries.gold_weekly(spark, awkward_dir).collect()
    ]
    assert map_dates == sorted(map_dates)


def test_gold_does_not_unpersist_cached_inputs(records, fetches):
    with cached(clean_records(records(*RECORDS))) as drought_df, cached(
        get_fetches_with_county(fetches(*FETCHES))
    ) as weather_df:
        assert build_weekly_gold(drought_df, weather_df).count() == 2
        assert drought_df.storageLevel.useMemory and weather_df.storageLevel.useMemory


def test_extract_prunes_year_partitions(lake, records, fetches):
    drought.upsert_records(lake, records(*RECORDS))
    weather.upsert_fetches(
        lake, fetches(*FETCHES, fetch("2018-12-31"), fetch("2019-01-01"))
    )

    def get_scanned_years(df):
        return {file.split("year=")[1][:4] for file in df.inputFiles()}

    extract_df = gold.extract_year(lake, 2025)
    assert rain(extract_df) == [("Ash County", NEW_YEAR_WEEK, 100, 3.0)]
    assert get_scanned_years(extract_df) == {"2025", "2026"}
    # The last week of 2018 ends on 31 December.
    assert "2019" not in get_scanned_years(gold.extract_year(lake, 2018))


def test_retry_after_interrupted_refresh_replaces_renamed_county(
    lake, records, fetches, monkeypatch
):
    gold.load_and_refresh(lake, records(*RECORDS), fetches(*FETCHES))
    gold_table = lake.table(specs.GOLD)
    original_files = get_input_files(gold_table, 2023)
    revision_df = records(record("2025-12-30", 150, "2026-06-01", county="Elm County"))
    late_weather_df = fetches(fetch("2026-01-01", county="Elm County", prcp=4.0))

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(gold, "refresh", stop)
        gold.load_and_refresh(lake, revision_df, late_weather_df)
    assert rain(gold_table.read([2025])) == [("Ash County", NEW_YEAR_WEEK, 100, 3.0)]

    gold.load_and_refresh(lake, revision_df, late_weather_df)
    assert rain(gold_table.read([2025])) == [("Elm County", NEW_YEAR_WEEK, 150, 4.0)]
    assert get_input_files(gold_table, 2023) == original_files
    assert lake.table(specs.STALE_WEEKS).read().isEmpty()


def test_refresh_handles_pre_gregorian_dates(lake, records, fetches):
    tuesdays = ["0001-01-09", "1582-10-12"]
    for dsci in (100, 200):
        gold.load_and_refresh(
            lake,
            records(*(record(day, dsci) for day in tuesdays)),
            fetches(*map(fetch, tuesdays)),
        )
    stored_df = lake.table(specs.GOLD).read().selectExpr("string(map_date)", "dsci")
    assert_same_rows(stored_df, [(day, 200) for day in tuesdays])


def test_concurrent_loads_are_atomic(spark, lake, records, fetches):
    """Each batch adds a distinct precipitation amount to weeks in three years, so partial writes are detectable."""
    tuesdays = ["2023-06-06", "2024-06-04", "2025-06-03"]
    reader = SharedSilver(lake)
    writes_done = threading.Event()
    observed_totals = []
    reader.load_drought(records(*(record(day, 1) for day in tuesdays)))

    def load_batch(batch_id):
        days = [f"{day[:-2]}{int(day[-2:]) + batch_id:02d}" for day in tuesdays]
        SharedSilver(lake).load_weather(
            fetches(*(fetch(day, prcp=2.0**batch_id) for day in days))
        )

    def write_batches():
        try:
            run_concurrently(
                spark,
                partial(load_batch, 0),
                partial(load_batch, 1),
                partial(load_batch, 0),
            )
            run_concurrently(
                spark,
                reader.merge_pending,
                partial(load_batch, 2),
                partial(load_batch, 3),
            )
        finally:
            writes_done.set()

    def poll_gold():
        while not writes_done.is_set():
            for read_gold in (reader.gold, partial(lake.view, LIVE_GOLD_VIEW)):
                observed_totals.append([row[-1] for row in rain(read_gold())])

    run_concurrently(spark, write_batches, poll_gold)
    assert all(totals == totals[:1] * 3 for totals in observed_totals)
    batch_masks = [int(sum(totals[:1])) for totals in observed_totals]
    assert all(
        earlier & later == earlier for earlier, later in itertools.pairwise(batch_masks)
    )

    for _ in range(2):
        assert [row[-1] for row in rain(reader.gold())] == [15.0] * 3
        reader.merge_pending()
    assert spark.table(reader.weather.name).isEmpty()
    assert lake.table(specs.WEATHER).read().count() == 12


def test_new_catalog_exposes_only_committed_loads(
    spark, lake, records, fetches, monkeypatch
):
    silver = SharedSilver(lake)
    silver.load_drought(records(RECORDS[1]))
    silver.load_weather(fetches(FETCHES[1]))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "touch", stop)
        silver.load_weather(fetches(FETCHES[2]))
    restarted_silver = SharedSilver(
        Lakehouse(spark, f"{lake.database}_2", lake.location)
    )
    assert_same_rows(
        rain(restarted_silver.gold()), [("Ash County", NEW_YEAR_WEEK, 100, 1.0)]
    )


def test_read_avoids_shuffle_when_no_batches_are_pending(lake, fetches):
    silver = SharedSilver(lake)
    silver.load_weather(fetches(*FETCHES))
    silver.merge_pending()
    assert "Exchange" not in get_query_plan(silver.weather.read())
    silver.load_weather(fetches(fetch("2026-01-05", "2026-06-01", prcp=4.0)))
    assert_same_rows(
        silver.weather.read().select("precipitation"), [(8.0,), (1.0,), (4.0,)]
    )
