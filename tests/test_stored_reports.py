"""Test that reports return the same rows from a loaded lakehouse as from the raw feeds."""

from dataclasses import replace

import pytest

from playa.concurrency import run_concurrently
from playa.config import Config
from playa.jobs import counties, drought, weather
from playa.registry import get_reports
from playa.sql_definitions import load_sql
from playa.tables import Lakehouse
from playa.tables.lakehouse import MissingTableError
from tests.builders import FEED_SCHEMAS
from tests.support import assert_matches_sql, connect_duckdb, get_query_plan


@pytest.fixture(scope="module")
def config(spark, awkward_dir):
    lake = Lakehouse.scratch(spark)
    config = Config(
        lake.database,
        lake.location,
        {name: f"{awkward_dir}/{name}.parquet" for name in FEED_SCHEMAS},
    )
    drought_df = config.feed(spark, "drought_records")
    weather_df = config.feed(spark, "county_weather")
    run_concurrently(
        spark,
        lambda: counties.load_attributes(lake, config.feed(spark, "county_attributes")),
        lambda: drought.load_records(lake, drought_df),
        lambda: drought.append_history(lake, drought_df),
        lambda: weather.upsert_fetches(lake, weather_df),
        lambda: weather.append_fetches(lake, weather_df),
    )
    return config


@pytest.mark.parametrize(
    "name",
    [
        "county_week_panel",
        "drought_revision_history",
        "duplicate_keys",
        "unmatched_counties",
        "weather_preview",
    ],
)
def test_report_reads_only_stored_tables(spark, config, awkward_dir, name):
    result_df = get_reports()[name](spark, replace(config, inputs={}))
    assert_matches_sql(
        result_df.dtypes,
        result_df.toArrow(),
        connect_duckdb(awkward_dir),
        load_sql(name),
    )


def test_daily_counts_prune_older_year_partitions(spark, config):
    assert "PartitionFilters: [isnotnull(year" in get_query_plan(
        get_reports()["weather_daily_counts"](spark, config)
    )


@pytest.mark.parametrize(
    "name", ["duplicate_keys", "silver_freshness", "state_area_by_band"]
)
def test_report_raises_on_missing_table(spark, lake, name):
    with pytest.raises(MissingTableError, match="no load has written silver_"):
        get_reports()[name](spark, Config(lake.database, lake.location, {}))
