"""Test that silver weather built from county fetches and station readings is independent of load order."""

import itertools

import pytest
from pyspark.sql import functions as F

from playa.jobs import counties, weather
from playa.jobs.estimates import merge_station_days
from playa.plans.stations import join_station_days
from playa.schemas import COUNTY_WEATHER
from playa.tables import specs
from tests.builders import (
    COUNTY_ATTRIBUTES_SCHEMA,
    STATION_DAYS_SCHEMA,
    STATIONS_SCHEMA,
    county,
    fetch,
    make_station_reading,
)
from tests.support import Stop, assert_same_rows, get_input_files, collect_rows, stop

NEAR, FAR, ELSEWHERE = 1, 2, 3
STATION_ROWS = [
    (NEAR, None, 35.0, -117.0, None),
    (FAR, None, 35.1, -117.0, None),
    (ELSEWHERE, None, 40.0, -100.0, None),
]


@pytest.fixture
def place(lake, frame):
    return lambda *points: counties.load_attributes(
        lake, frame([county("1", *point) for point in points], COUNTY_ATTRIBUTES_SCHEMA)
    )


@pytest.fixture
def load(lake, frame):
    return lambda *readings: merge_station_days(
        lake, frame(STATION_ROWS, STATIONS_SCHEMA), frame(readings, STATION_DAYS_SCHEMA)
    )


def sources(lake):
    return lake.read(specs.WEATHER).selectExpr(
        "county_name", "string(date)", "station_id"
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)], ids=str)
def test_prefers_county_fetch_then_nearest_station_regardless_of_age(
    lake, frame, place, load, order
):
    place(("Ash County", 35, -117))
    days = ["2026-01-01", "2026-01-02", "2026-02-03"]
    load_steps = [
        lambda: weather.upsert_fetches(
            lake, frame([fetch(days[0], "2026-01-10")], COUNTY_WEATHER)
        ),
        lambda: load(
            *(make_station_reading(NEAR, day, "2026-02-01") for day in days[:2])
        ),
        lambda: load(*(make_station_reading(FAR, day, "2026-03-01") for day in days)),
    ]
    for index in order:
        load_steps[index]()
    assert_same_rows(
        sources(lake), zip(itertools.repeat("Ash County"), days, [None, NEAR, FAR])
    )


def test_removes_stale_estimates_for_moved_or_deleted_counties(lake, place, load):
    place(("Moved", 35, -117), ("Gone", 35, -117), ("Stays", 35, -117))
    assert (
        load(
            make_station_reading(NEAR, "2025-06-01"),
            make_station_reading(ELSEWHERE, "2026-01-02"),
        )
        == 0
    )
    place(("Moved", 40, -100), ("New", 35, -117), ("Stays", 35, -117), ("Remote", 0, 0))
    assert load() == 1
    expected = [
        ("Moved", "2026-01-02", ELSEWHERE),
        ("New", "2025-06-01", NEAR),
        ("Stays", "2025-06-01", NEAR),
    ]
    assert_same_rows(sources(lake), expected)
    assert collect_rows(lake.read(specs.COUNTIES_WITHOUT_WEATHER)) == [("Remote",)]


def test_rewrites_only_changed_partitions_and_recovers_from_interruption(
    lake, place, load, monkeypatch
):
    place(("Ash County", 35, -117))
    history = [
        make_station_reading(NEAR, day, tavg=0.0)
        for day in ("2026-01-01", "2026-02-01")
    ]
    table = lake.table(specs.WEATHER)
    load(*history)
    initial_files = get_input_files(table)
    load(*history, make_station_reading(FAR, "2026-01-01"))
    assert get_input_files(table) == initial_files

    revised_reading = make_station_reading(NEAR, "2026-02-01", "2026-06-01", tavg=100.0)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(table, "replace_groups", stop)
        load(revised_reading)
    load(*history, revised_reading)
    assert_same_rows(table.read().select("temperature_average"), [(32.0,), (212.0,)])
    assert get_input_files(table, (2026, 1)) < initial_files


def test_skewed_station_join_key_is_spread_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_stations_df = spark.range(6000).selectExpr(
        "string(id) AS county_name", "if(id % 3 = 0, 0, id) AS station_id"
    )
    station_days_df = spark.range(30_000).selectExpr(
        "id % 6000 AS station_id", "id DIV 6000 AS day"
    )
    partition_sizes = [
        count
        for _, count in join_station_days(ranked_stations_df, station_days_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6000
