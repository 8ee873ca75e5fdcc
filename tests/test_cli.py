"""CLI tests. Each command starts with an empty catalog to simulate a new process without a metastore."""

import re
import uuid
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playa import cli
from playa.registry import get_all_queries
from playa.schemas import COUNTY_WEATHER
from tests.builders import (
    to_arrow_table,
    at,
    make_county_zip_with_geoids,
    make_drought_file,
    fetch,
    make_station_reading,
    record,
    write_feeds,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def playa(spark, tmp_path, capsys):
    """Provide a function that runs a command on a one-county, one-week lakehouse and returns its stdout."""
    (tmp_path / "landing" / "AA").mkdir(parents=True)
    (tmp_path / "landing/AA/1.json").write_text(
        make_drought_file(record("2026-01-06", 250))
    )
    (tmp_path / "landing/AA/1.zip").write_bytes(
        make_county_zip_with_geoids(("01001", "Ash County", "35", "-117", "3000000"))
    )
    write_feeds(
        tmp_path,
        stations=[(1, None, 35.1, -117.0, None)],
        station_days=[
            make_station_reading(1, f"2026-01-0{day}", prcp=25.4) for day in (6, 7, 8)
        ],
        county_weather=[fetch("2026-01-06", prcp=0.5), fetch("2026-04-20")],
        county_attributes=[
            ("01001", "AA", "Ash County", 1, 0, "35", "-117", at("2026-01-01"))
        ],
        drought_records=[
            record("2026-01-06", 100, "2026-01-09"),
            record("2026-01-06", 200, "2026-02-01"),
        ],
    )
    database = f"cli_{uuid.uuid4().hex}"
    feeds = [
        "stations",
        "station_days",
        "county_weather",
        "county_attributes",
        "drought_records",
    ]
    config_lines = [
        f'database = "{database}"',
        f'location = "{tmp_path}/lake"',
        'table_names.gold_weekly = "report"',
        *(
            f'inputs.{name} = "{tmp_path}/landing"'
            for name in ("drought_objects", "county_archives")
        ),
        *(f'inputs.{name} = "{tmp_path}/{name}.parquet"' for name in feeds),
    ]
    (tmp_path / "lakehouse.toml").write_text("\n".join(config_lines))

    def run_command(*args):
        if spark.catalog.databaseExists(database):
            for object_type in ("VIEW", "TABLE"):
                for row in (
                    spark.sql(f"SHOW {object_type}S IN {database}")
                    .filter("NOT isTemporary")
                    .collect()
                ):
                    spark.sql(f"DROP {object_type} {database}.{row[1]}")
        cli.main(["--config", str(tmp_path / "lakehouse.toml"), *args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def result_of(spark, playa, tmp_path):
    """Provide a function that runs a command and returns its output rows."""

    def run_and_collect(*args):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        playa(*args, "--output", output_dir)
        return collect_rows(spark.read.parquet(output_dir))

    return run_and_collect


def test_end_to_end_from_landing_files_to_sql(playa, result_of):
    playa("run")
    assert playa("delete", "silver_weather", "--where", "date > '2026-01-06'") == "2\n"
    playa("weather-daily", "2026-01-16T05:00")
    assert result_of(
        "sql", "SELECT map_date, dsci, weekly_percipitation FROM report"
    ) == [(date(2026, 1, 6), 250, 2.0)]
    assert result_of("report", "silver_freshness") == [
        (date(2026, 1, 7), date(2026, 1, 6))
    ]
    assert result_of("report", "nearest_stations")[0][:3] == ("Ash County", 1, 1)


def test_history_backfill_and_maintenance(playa, result_of):
    playa("load-history")
    playa("weather-backfill", "2026-01-01", "2026-01-07")
    playa("compact", "silver_weather", "--years", "2026")
    assert playa("superseded", "silver_weather").endswith(
        "/generation=1/year=2026/month=4\n"
    )
    playa("store-gold")
    playa("truncate", "silver_weather")
    statement = "SELECT dsci, weekly_percipitation, (SELECT count(*) FROM silver_weather) AS n FROM gold_weekly_stored"
    assert result_of("sql", statement) == [(200, 1.5, 0)]


def test_silver_drought_rebuilds_only_after_ledger_is_also_truncated(playa, result_of):
    playa("run", "land_drought", "load_drought")
    for table, expected in [
        ("silver_drought", []),
        ("bronze_drought_merged", [(250,)]),
    ]:
        playa("truncate", table)
        playa("run", "load_drought")
        assert result_of("sql", "SELECT dsci FROM silver_drought") == expected


def test_append_only_loads(playa, result_of):
    playa("append-history")
    playa("run", "land_drought")
    assert "kept_records=1" in playa("append-newest")
    playa("stream", "drought")
    gold_rows = result_of(
        "sql", "SELECT dsci, weekly_percipitation FROM gold_as_appended"
    )
    assert_same_rows(gold_rows, [(100, 0.5), (200, 0.5), (250, 0.5)])


def test_documented_schedule_populates_reports(playa, result_of):
    playa("catch-up", "2026-01-31")
    assert result_of("report", "silver_freshness") == [(None, date(2026, 1, 6))]
    playa("catch-up", "2100-01-01")
    assert result_of("report", "silver_freshness") == [
        (date(2026, 4, 20), date(2026, 1, 6))
    ]
    assert result_of("report", "weather_daily_counts") == [(date(2026, 4, 20), 1)]
    assert result_of("report", "state_area_by_band") == [
        ("AA", date(2026, 1, 6), 3.0, 0, 0, 1, 0, 0, 0)
    ]
    assert result_of("sql", "SELECT dsci, weekly_percipitation FROM report") == [
        (250, 2.5)
    ]
    assert [row[3] for row in result_of("as-of", "2026-01-31")] == [100]
    assert playa("expire-history", "2026-02-01") == "1\n"


def test_submitted_batches_appear_in_live_gold_before_merge(playa, result_of, tmp_path):
    pq.write_table(
        to_arrow_table([fetch("2026-01-07", prcp=4.0)], COUNTY_WEATHER),
        tmp_path / "late.parquet",
    )
    playa("submit", "drought_records", str(tmp_path / "drought_records.parquet"))
    playa("submit", "county_weather", str(tmp_path / "late.parquet"))
    statement = "SELECT dsci, weekly_percipitation, (SELECT count(*) FROM report) AS merged FROM gold_weekly_live"
    assert result_of("sql", statement) == [(200, 4.0, 0)]
    playa("merge-inbox")
    assert result_of("sql", statement) == [(200, 4.0, 1)]


def test_query_applies_and_validates_settings(result_of, tmp_path):
    command = "query", "weather_daily_counts", str(tmp_path)
    assert result_of(*command) == [(date(2026, 4, 20), 1)]
    assert len(result_of(*command, "--set", "since=2026-01-01")) == 2
    with pytest.raises(ValueError, match="it has since"):
        result_of(*command, "--set", "until=2026-01-01")


def test_every_query_is_listed_with_description(playa):
    descriptions = dict(
        line.split(maxsplit=1) for line in playa("queries").splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_every_query_is_documented():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(
        get_all_queries()
    )
