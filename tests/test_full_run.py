"""End-to-end tests of the full pipeline run, from landing files to the gold layer."""

from dataclasses import replace
from pathlib import Path

import pytest

from playa.config import ALL_STEPS, Config
from playa.jobs import full_run, gold, queries
from playa.jobs.scheduled import SCHEDULED_STEPS
from playa.sql_definitions import load_sql
from playa.tables import specs
from tests.awkward_feeds import COUNTIES
from tests.builders import FEED_SCHEMAS
from tests.support import assert_same_rows, connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def expected_gold(awkward_dir):
    """Compute gold rows from the SQL definitions, replacing the raw feeds with archive, file and station data."""
    connection = connect_duckdb(awkward_dir)

    def replace_feed(feed, statement):
        connection.execute(f"CREATE TABLE new_{feed} AS {statement}")
        connection.execute(f"CREATE OR REPLACE VIEW {feed} AS FROM new_{feed}")

    # Exclude blank names (null in an archive), state DD (no accepted archive), and county 02005 (north of
    # another county with the same name).
    active_counties = [
        county
        for county in COUNTIES
        if county[2] and county[1] != "DD" and county[0] != "02005"
    ]
    connection.execute(
        "CREATE TABLE listed (geoid TEXT, state TEXT, namelsad TEXT, intptlat TEXT, intptlon TEXT)"
    )
    connection.executemany("INSERT INTO listed VALUES (?, ?, ?, ?, ?)", active_counties)
    replace_feed(
        "county_attributes", "SELECT *, 1 AS aland, 1 AS snapshot_at FROM listed"
    )
    replace_feed(
        "drought_records",
        f"""SELECT mapdate, state, county, fips, dsci, statisticstype, landed_at
            FROM ({load_sql("drought_deliveries")}) WHERE object_key IS NOT NULL""",
    )
    replace_feed(
        "county_weather",
        f"""(FROM county_weather LIMIT 0) UNION ALL BY NAME
            SELECT date AS obs_time, county_name, temperature_average AS tavg, precipitation AS prcp,
                   wind_speed AS wspd, pressure AS pres
            FROM ({load_sql("nearest_stations")}) JOIN ({load_sql("station_days_imperial")}) USING (station_id)
            QUALIFY station_rank = min(station_rank) OVER (PARTITION BY county_name, date)""",
    )
    rows = connection.sql(load_sql("gold_weekly")).fetchall()
    assert len(rows) > 100
    return rows


def test_full_run_matches_sql_definitions(spark, awkward_dir, expected_gold):
    assert_same_rows(queries.lakehouse_full_run(spark, awkward_dir), expected_gold)


def test_run_reports_failed_step_and_can_be_restarted(
    spark, lake, awkward_dir, expected_gold
):
    inputs = {name: f"{awkward_dir}/{name}.parquet" for name in FEED_SCHEMAS}
    config = Config(
        lake.database, lake.location, inputs, county_points=specs.COUNTY_RECORDS.source
    )
    with pytest.raises(full_run.StepFailedError) as exc_info:
        full_run.run(
            spark,
            replace(config, inputs=inputs | {"stations": f"{awkward_dir}/absent"}),
        )
    assert exc_info.value.step == "load_weather"
    assert not spark.catalog.tableExists(lake.name_of(gold.GOLD_VIEW))

    loaded_specs = [
        specs.BRONZE_DROUGHT,
        specs.BRONZE_COUNTIES,
        specs.DROUGHT,
        specs.COUNTY_RECORDS,
    ]
    loaded_specs += [specs.DROUGHT_REJECTS, specs.CORRUPT_OBJECTS]
    rows_before_restart = [
        collect_rows(lake.table(spec).read()) for spec in loaded_specs
    ]
    restarted_lake = full_run.run(spark, replace(config, database=f"{lake.database}_2"))
    assert_same_rows(restarted_lake.view(gold.GOLD_VIEW), expected_gold)
    for spec, rows in zip(loaded_specs, rows_before_restart, strict=True):
        assert_same_rows(restarted_lake.table(spec).read(), rows)


@pytest.mark.parametrize("steps", [[], ["land_drought", "make_rain"]])
def test_rejects_invalid_steps_before_execution(spark, tmp_path, steps):
    with pytest.raises(ValueError, match="step"):
        full_run.run(spark, Config("unused", str(tmp_path / "lake"), {}, steps))
    assert not (tmp_path / "lake").exists()


def test_example_config_is_complete():
    config = Config.from_file(Path(__file__).parents[1] / "config" / "lakehouse.toml")
    assert tuple(config.steps) == ALL_STEPS
    assert {*ALL_STEPS, *SCHEDULED_STEPS} == full_run.STEPS.keys()
    assert config.inputs.keys() == FEED_SCHEMAS.keys()
