"""Compare incrementally loaded lakehouses with reference SQL over the full input."""

from datetime import datetime

import pytest

from playa.jobs import queries
from playa.jobs.catalog import CatalogSilver, CatalogTarget, CatalogUnavailableError
from playa.sql_definitions import load_sql
from tests.support import assert_same_rows, connect_duckdb, collect_rows


def connect_with_counties(data_dir, counties):
    """Return a DuckDB connection with ``counties`` as the only county snapshot.

    The ``both_sources`` view combines silver weather from county fetches and station readings.
    """
    connection = connect_duckdb(data_dir)
    connection.register("merged", counties)
    connection.execute(f"""CREATE OR REPLACE VIEW county_attributes AS
            SELECT geoid, state, county_name AS namelsad, aland, 1 AS snapshot_at,
                   lat::DECIMAL(18, 9)::TEXT AS intptlat, lon::DECIMAL(18, 9)::TEXT AS intptlon
            FROM merged;
            CREATE VIEW both_sources AS
            SELECT DISTINCT ON (county_name, date) * FROM (
                (FROM ({load_sql("weather_silver_upsert")})) UNION ALL BY NAME
                SELECT *, date_trunc('week', date - 1)::DATE + 1 AS map_date, year(date) AS year
                FROM ({load_sql("nearest_stations")}) JOIN ({load_sql("station_days_imperial")}) USING (station_id)
            ) ORDER BY station_rank NULLS FIRST""")
    return connection


def test_incremental_weather_merge_matches_full_load(spark, data_dir):
    connection = connect_with_counties(
        data_dir, queries.counties_incremental_merge(spark, data_dir).toArrow()
    )
    merged_df = queries.weather_source_merge(spark, data_dir)
    assert_same_rows(
        merged_df,
        connection.sql(
            f"SELECT {', '.join(merged_df.columns)} FROM both_sources"
        ).fetchall(),
    )


def test_scheduled_runs_match_full_load_and_preserve_drought_history(spark, sample_dir):
    connection = connect_with_counties(
        sample_dir, queries.counties_incremental_merge(spark, sample_dir).toArrow()
    )
    drought_as_of_sql = f"""SELECT DISTINCT ON (fips, map_date) * FROM ({load_sql("clean_drought_deliveries")})
                WHERE landed_at <= ? ORDER BY landed_at DESC, dsci DESC, county DESC, state DESC"""
    status_sql = f"""
        WITH drought AS ({drought_as_of_sql})
        SELECT county_name, geoid, aland, days.*, gold.*, latest.* FROM merged,
            (SELECT count(*), count(station_id), max(date) FROM both_sources w
             WHERE w.county_name = merged.county_name) days,
            (SELECT count(DISTINCT (d.map_date, dsci)), sum(precipitation) FROM drought d
             JOIN both_sources w ON w.county_name = county AND w.map_date = d.map_date
             WHERE county = merged.county_name) gold,
            (SELECT max(map_date), arg_max(dsci, map_date) FROM drought WHERE fips = geoid) latest"""
    runs_df = queries.lakehouse_scheduled_runs(spark, sample_dir)
    assert_same_rows(
        runs_df.filter("run_no = 3").drop("run_no"),
        connection.execute(status_sql, [datetime.max]).fetchall(),
    )

    latest_dsci_sql = f"SELECT fips, (max(map_date), arg_max(dsci, map_date)) FROM ({drought_as_of_sql}) GROUP BY fips"
    expected = dict(
        connection.execute(latest_dsci_sql, [datetime(2026, 1, 1)]).fetchall()
    )
    first_run_rows = collect_rows(
        runs_df.filter("run_no = 1").select("geoid", "latest_map_date", "dsci")
    )
    assert first_run_rows and all(
        row[1:] == expected.get(row[0], (None, None)) for row in first_run_rows
    )


def test_catalog_tables_contain_both_loads(spark, data_dir):
    layers = {
        "drought": ("drought_history_load", "year", "county", "map_date"),
        "weather": ("weather_silver_append", "year", "county_name", "date"),
        "gold": ("gold_as_appended", "year(map_date)", "county", "map_date"),
    }
    county_names = [
        name
        for name, _, _ in collect_rows(queries.counties_monthly_load(spark, data_dir))
    ]
    expected = [
        ("counties", None, len(county_names), len(set(county_names) - {None}), None)
    ]
    for source, (query_name, year_expr, county_col, date_col) in layers.items():
        select_list = f"'{source}', {year_expr}, count(*), count(DISTINCT {county_col}), max({date_col})"
        expected += (
            connect_duckdb(data_dir)
            .sql(f"SELECT {select_list} FROM ({load_sql(query_name)}) GROUP BY ALL")
            .fetchall()
        )
    assert_same_rows(queries.catalog_silver_load(spark, data_dir), expected)


@pytest.mark.parametrize(
    "choice", [{"catalog": "elsewhere"}, {"table_format": "clay_tablets"}], ids=str
)
def test_unavailable_catalog_or_format_fails_fast(spark, choice):
    with pytest.raises(CatalogUnavailableError, match=next(iter(choice.values()))):
        CatalogSilver(spark, CatalogTarget("never_created", **choice))
    assert not spark.catalog.databaseExists("never_created")
