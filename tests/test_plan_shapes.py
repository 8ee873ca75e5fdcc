"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from playa.operators.sizing import broadcast_if_small
from playa.plans.dataset import Dataset
from playa.plans.gold import build_weekly_gold
from playa.plans.runs import filter_covered_by_runs
from playa.registry import get_all_queries
from tests.builders import at
from tests.support import get_query_plan

QUERIES = get_all_queries()


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_duplicate_fetches_are_dropped_before_single_shuffle(spark, sample_dir):
    operators = get_plan_operators(Dataset(spark, sample_dir).weather)
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_gold_prunes_columns_and_aggregates_before_join(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    gold_df = build_weekly_gold(dataset.appended_drought, dataset.appended_weather)
    operators = get_plan_operators(gold_df)
    (join_index,) = [
        index for index, operator in enumerate(operators) if operator.endswith("Join")
    ]
    assert "HashAggregate" not in operators[join_index:]
    columns = "obs_time:timestamp_ntz,tavg:double,prcp:double,wspd:double,pres:double,county_name:string"
    assert f"ReadSchema: struct<{columns}>" in get_query_plan(gold_df)


def test_time_range_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(QUERIES["county_weather_lookup"](spark, sample_dir))
    assert (
        "GreaterThanOrEqual(obs_time,2025-01-01T00:00), LessThanOrEqual(obs_time,2026-04-14T00:00)"
        in plan
    )
    assert "GreaterThanOrEqual(obs_time,2026-04-14" in get_query_plan(
        QUERIES["weather_daily_counts"](spark, sample_dir)
    )


def test_single_run_window_filter_is_pushed_down(spark, sample_dir, frame):
    run_df = frame([(at("2026-04-17 05:00"),)], "started_at timestamp_ntz")
    plan = get_query_plan(
        filter_covered_by_runs(Dataset(spark, sample_dir)["station_days"], run_df)
    )
    assert (
        "GreaterThanOrEqual(obs_time,2026-04-07T05:00), LessThanOrEqual(obs_time,2026-04-08T05:00)"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["dry_spells", "heat_waves", "rolling_precipitation", "weather_gap_fill"]
)
def test_time_series_queries_shuffle_silver_once(spark, sample_dir, name):
    assert get_plan_operators(QUERIES[name](spark, sample_dir)).count("Exchange") <= 2


@pytest.mark.parametrize(
    "name",
    [
        "county_name_suggestions",
        "daily_weather_with_index",
        "nearest_stations",
        "weather_run_windows",
    ],
)
def test_inexact_matches_use_equi_joins_without_forced_broadcasts(
    spark, sample_dir, setting, name
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition",
        get_query_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("most_rows", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_broadcast_respects_row_limit(spark, setting, most_rows, join):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert join in get_plan_operators(
        spark.range(100).join(broadcast_if_small(spark.range(5), most_rows), "id")
    )
