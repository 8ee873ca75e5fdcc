"""Tests for the number of full-row weather shuffles in each load and the number of rows per task."""

import re
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playa import tasks
from playa.plans.weather import get_fetches_with_county
from playa.registry import get_all_queries
from playa.schemas import COUNTY_WEATHER
from playa.scratch import materialize
from playa.streaming.replay import replay_rows
from playa.tables import specs
from tests.builders import (
    to_arrow_table,
    county,
    fetch,
    make_station_reading,
    record,
    write_feeds,
)
from tests.support import assert_same_rows, get_query_plan

QUERIES = get_all_queries()


@pytest.fixture
def feeds(tmp_path):
    fetches = [
        fetch("2025-12-30", "2025-12-31", prcp=-1.0),
        fetch("2025-12-31", "2026-04-01", prcp=3.0),
    ]
    return write_feeds(
        tmp_path,
        county_weather=fetches,
        drought_records=[record("2025-12-30", 100, "2025-12-31")],
    )


@pytest.fixture
def counted(spark, monkeypatch):
    """Capture the row count of each shuffle stage in the DataFrames collected during the test."""
    row_counts = []
    explain_lock = Lock()
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        result = original_collect(df)
        with explain_lock:
            row_counts.extend(
                map(
                    float,
                    re.findall(
                        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_query_plan(df)
                    ),
                )
            )
        return result

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    return row_counts


def count_shuffles_with_column(column, *plans):
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "".join(plans)))


def get_max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_county_exceeding_task_row_limit_is_deduplicated_first(frame, monkeypatch):
    monkeypatch.setattr("playa.tables.table._ROWS_PER_MERGE_TASK", 5)
    duplicates = [
        fetch("2026-01-01", f"2026-01-{day}", prcp=float(day)) for day in range(10, 30)
    ]
    other_fetches = [
        fetch("2026-01-01", prcp=1.0) | {"county_name": name} for name in "abcdefgh"
    ]
    deduplicated_df = specs.WEATHER.winners(
        get_fetches_with_county(frame(duplicates + other_fetches, COUNTY_WEATHER))
    )
    assert (
        count_shuffles_with_column("precipitation", get_query_plan(deduplicated_df))
        == 2
    )
    expected = [("Ash County", 29.0), *((name, 1.0) for name in "abcdefgh")]
    assert_same_rows(deduplicated_df.select("county_name", "precipitation"), expected)


def test_small_groups_sharing_bucket_with_skewed_key_are_not_deduplicated(
    frame, monkeypatch
):
    monkeypatch.setattr(tasks, "_COUNTED_BUCKETS", 1)
    df = frame(list(zip("aaaaaabbbbbc")), "name string")
    partitioned_df = tasks.deal_to_tasks(
        df, F.lit(0), ["name"], 5, lambda skewed_df: skewed_df.distinct()
    )
    assert_same_rows(partitioned_df.select("name"), zip("abbbbbc"))


@pytest.mark.parametrize(
    "name",
    [
        "weather_backfill",
        "gold_weekly",
        "gold_year_extract",
        "stream_weather_upsert",
        "weather_silver_upsert",
    ],
)
def test_merge_sizing_does_not_shuffle_per_county_counts(
    spark, tmp_path, counted, name
):
    counties = [str(i) for i in range(10_000)]
    fetches = [
        fetch(day, day, county_id)
        for day in ("2025-12-30", "2025-12-31")
        for county_id in counties
    ]
    records = [
        record("2025-12-30", 100, county=county_id, fips=county_id)
        for county_id in counties
    ]
    QUERIES[name](
        spark, write_feeds(tmp_path, county_weather=fetches, drought_records=records)
    )
    assert 0 < max(counted) < len(counties) / 3


def test_backfill_computes_measurements_only_for_missing_days(
    spark, tmp_path, monkeypatch
):
    materialized_counts = []

    def materialize_spy(df):
        if {"county_name", "precipitation"} <= set(df.columns):
            materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr("playa.jobs.weather.materialize", materialize_spy)
    days = ["2026-01-01", "2026-01-02", "2026-04-30"]
    feeds = write_feeds(
        tmp_path,
        county_weather=[
            fetch(days[0]),
            fetch(days[1], county="Elm County"),
            fetch(days[2]),
        ],
        county_attributes=[county("01001", "Ash County", 35, -120)],
        stations=[{"station_id": 7, "latitude": 35.0, "longitude": -120.0}],
        station_days=[make_station_reading(7, day, tavg=0.0) for day in days],
    )
    added_df = QUERIES["weather_backfill"](spark, feeds).selectExpr(
        "string(date)", "station_id", "temperature_average"
    )
    assert_same_rows(added_df, [(days[1], 7, 32.0)])
    assert materialized_counts == [1]


@pytest.fixture
def late_batch(lake, frame, setting, monkeypatch):
    """Return a batch that updates two stored January days and more stored February days than can be broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("playa.tables.table.BROADCAST_ROWS", 3, raising=False)
    january, february = (
        [f"2026-{month}-{day}" for day in range(10, 20)] for month in ("01", "02")
    )
    existing = [fetch(day, "2026-03-01", prcp=1.0) for day in january + february]
    lake.table(specs.WEATHER).merge(
        get_fetches_with_county(frame(existing, COUNTY_WEATHER))
    )
    updates = [
        fetch(day, "2026-03-02", prcp=2.0)
        for day in (january[0], january[-1], *february[:4])
    ]
    stale_fetch = fetch(january[1], "2026-02-01", prcp=9.0)
    return get_fetches_with_county(frame([*updates, stale_fetch], COUNTY_WEATHER))


def test_small_late_update_is_ranked_only_against_matching_stored_rows(
    lake, late_batch, monkeypatch
):
    stored_row_counts = []

    def repartition_spy(df, *args):
        stored_row_counts.append(df.filter("NOT _is_new AND month(date) = 1").count())
        return tasks.deal_to_tasks(df, *args)

    monkeypatch.setattr("playa.tables.table.deal_to_tasks", repartition_spy)
    assert_same_rows(
        lake.table(specs.WEATHER).changes(late_batch).select("precipitation"),
        [(2.0,)] * 6,
    )
    assert stored_row_counts == [3]


def test_merge_shuffles_only_months_with_many_changes(lake, late_batch, written):
    table = lake.table(specs.WEATHER)
    table.merge(late_batch)
    assert re.findall(r"(\w+Join) LeftAnti", written[-1]) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    monthly_df = (
        table.read().groupBy(F.month("date")).agg(F.count("*"), F.sum("precipitation"))
    )
    assert_same_rows(monthly_df, [(1, 10, 12.0), (2, 10, 14.0)])


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("overlapping_silver_loads", 0),
        ("stream_gold_weekly", 2),
        ("gold_incremental_refresh", 2),
        ("weather_delete_where", 1),
        ("weather_backfill", 1),
        ("gold_weekly", 1),
        ("gold_year_extract", 1),
        ("stream_weather_upsert", 2),
        ("weather_silver_upsert", 2),
    ],
)
def test_weather_batch_is_shuffled_at_most_once(spark, feeds, written, name, shuffles):
    QUERIES[name](spark, feeds)
    assert written and count_shuffles_with_column("snow", *written) == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "gold_incremental_refresh",
        "stream_weather_upsert",
        "weather_silver_upsert",
    ],
)
def test_late_arriving_day_does_not_shuffle_stored_month(
    spark, feeds, written, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    QUERIES[name](spark, feeds)
    assert count_shuffles_with_column("snow", *written) == 2


def test_daily_precipitation_is_shuffled_once_without_presorting(spark, feeds):
    plan = get_query_plan(QUERIES["standardized_precipitation_index"](spark, feeds))
    assert plan.index(") Exchange") < plan.index(") Sort")
    assert plan.count(") Exchange") <= 3


def test_estimates_are_compared_with_stored_estimates_only(spark, awkward_dir, written):
    QUERIES["weather_source_merge"](spark, awkward_dir)
    plan_nodes = [
        node for plan in written if "FullOuter" in plan for node in plan.split("\n\n")
    ]
    scans = [
        node
        for node in plan_nodes
        if re.search("ReadSchema: .*snow.*county_name", node)
    ]
    assert scans and all("IsNotNull(station_id)" in scan for scan in scans)


def test_refreshing_many_stale_weeks_does_not_shuffle_daily_rows(
    spark, feeds, written, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("playa.jobs.gold.BROADCAST_ROWS", 0)
    assert_same_rows(
        QUERIES["stream_gold_weekly"](spark, feeds).select(
            "dsci", "weekly_percipitation"
        ),
        [(100, 2.0)],
    )
    refresh_plans = [plan for plan in written if "avg(wind_speed" in plan]
    assert (
        refresh_plans and count_shuffles_with_column("wind_speed", *refresh_plans) == 0
    )


@pytest.mark.parametrize(
    "name",
    [
        "weather_truncate_reload",
        "stream_closed_weeks",
        "implausible_readings",
        "weather_run_windows",
        "approx_weather_quantiles",
        "layer_row_counts",
        "weather_arrival_lag",
    ],
)
def test_large_feed_is_partitioned_by_row_count(spark, feeds, monkeypatch, name):
    monkeypatch.setattr(tasks, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 1000)
    fetches = [fetch("2026-01-01") | {"county_name": str(i)} for i in range(10_000)]
    path = f"{feeds}/county_weather.parquet"
    session = spark.newSession()
    pq.write_table(to_arrow_table(fetches, COUNTY_WEATHER), path, row_group_size=500)
    # Otherwise Spark coalesces any shuffle under 1 MB into a single partition.
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    QUERIES[name](session, feeds).collect()
    scanned_df = session.read.parquet(path)
    assert get_max_partition_rows(scanned_df) <= 2000
    assert get_max_partition_rows(scanned_df.repartition("county_name")) <= 2000


def test_replay_size_stays_close_to_compressed_feed_with_many_counties(
    spark, tmp_path, monkeypatch
):
    feed_path = tmp_path / "feed.parquet"
    replay_dir = tmp_path / "replayed"
    monkeypatch.setattr("playa.streaming.replay.new_folder", lambda *_: str(replay_dir))
    base_fetch = fetch("2026-01-01", "2026-01-02")
    fetches = [
        base_fetch | {"county_name": f"Upper Ash {i} County"} for i in range(60_000)
    ]
    pq.write_table(
        to_arrow_table(fetches, COUNTY_WEATHER), feed_path, compression="zstd"
    )
    list(
        replay_rows(spark.read.parquet(str(feed_path)), COUNTY_WEATHER, "fetched_at", 1)
    )
    assert spark.read.parquet(str(replay_dir)).count() == len(fetches)
    assert (
        sum(file.stat().st_size for file in replay_dir.glob("*.parquet"))
        < 1.2 * feed_path.stat().st_size
    )
