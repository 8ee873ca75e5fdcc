"""Test analytics queries that have no SQL definition against brute-force results or error bounds."""

import itertools
import random
import re
import unicodedata
from functools import partial

import pandas as pd
import pytest

from playa.analytics import queries
from playa.analytics.neighbours import infill_temperature
from playa.folders import find
from playa.quality.queries import county_name_suggestions
from playa.scratch import get_checkpoint_dir
from tests.brute_force import distance_km, edit_distance, solve_harmonic_values
from tests.builders import at
from tests.support import assert_same_rows, run_sql_definition, collect_rows

POINT_SCHEMA = "county_name string, lat double, lon double"
WEEKLY_SCHEMA = "county_name string, map_date date, temperature_average double"


def normalize_county_name(name):
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub(
        " (county|parish|borough|region)$",
        "",
        " ".join("".join(base_chars).lower().split()),
    )


def test_name_suggestions_match_brute_force(spark, data_dir):
    counties = run_sql_definition(data_dir, "counties_current")
    drought = run_sql_definition(data_dir, "drought_silver_upsert")
    unmatched = drought[~drought.county.isin(counties.county_name)]
    expected = []
    for state, name in set(zip(unmatched.state, unmatched.county, strict=True)):
        candidates = counties[counties.state == state].county_name
        distance, best_match = min(
            [
                (
                    edit_distance(
                        normalize_county_name(name), normalize_county_name(candidate)
                    ),
                    candidate,
                )
                for candidate in candidates
            ]
            + [(3, "")]
        )
        expected.append(
            (state, name, best_match, distance)
            if distance <= 2
            else (state, name, None, None)
        )
    assert any(suggestion for _, _, suggestion, _ in expected)
    assert_same_rows(county_name_suggestions(spark, data_dir), expected)


def test_infill_matches_exact_solution(spark, data_dir):
    counties = run_sql_definition(data_dir, "counties_current")
    weather = run_sql_definition(data_dir, "weather_silver_upsert")
    county_names = counties[
        (counties.lat.abs() <= 90) & (counties.lon.abs() <= 180)
    ].county_name
    edges = list(
        run_sql_definition(data_dir, "county_neighbours").itertuples(
            index=False, name=None
        )
    )
    expected = []
    for week, daily_weather in weather.groupby("map_date"):
        observed = (
            daily_weather.groupby("county_name")
            .temperature_average.mean()
            .dropna()
            .to_dict()
        )
        expected_by_county = {
            name: ("estimated", float(value))
            for name, value in solve_harmonic_values(edges, observed).items()
        }
        expected_by_county |= {
            name: ("observed", value) for name, value in observed.items()
        }
        expected += [
            (name, week, *expected_by_county.get(name, ("missing", None)))
            for name in county_names
        ]
    assert {row[2] for row in expected} == {"observed", "estimated", "missing"}
    assert_same_rows(queries.weekly_temperature_infill(spark, data_dir), expected)


@pytest.mark.parametrize(
    "terms_per_task", [10_000, 400], ids=["in one task", "by joins"]
)
def test_infill_interpolates_linearly_along_long_chain(spark, frame, terms_per_task):
    list_checkpoints = partial(find, spark, f"{get_checkpoint_dir(spark)}/stage-*")
    initial_checkpoint_count = len(list_checkpoints())
    week, last_index = at("2026-01-06").date(), 400
    chain = [(str(i), 0.0, i * 0.4) for i in range(last_index + 1)]
    endpoints = [("0", week, 0.0), (str(last_index), week, float(last_index))]
    filled_df = infill_temperature(
        frame(endpoints, WEEKLY_SCHEMA),
        frame(chain, POINT_SCHEMA),
        terms_per_task=terms_per_task,
    )
    assert len(list_checkpoints()) - initial_checkpoint_count < 10
    actual = dict(collect_rows(filled_df.select("county_name", "temperature")))
    assert actual == pytest.approx(
        {name: float(name) for name, _, _ in chain}, abs=0.01
    )


def test_infill_is_exact_in_and_around_dense_cluster(frame):
    """The search radii of outlying counties partly overlap the dense cluster, forcing its grid cells to be split."""
    rng = random.Random(2)
    week = at("2026-01-06").date()
    coordinates = [
        (35 + rng.uniform(-spread, spread), -117 + rng.uniform(-spread, spread))
        for spread in [0.06] * 500 + [1] * 80
    ]
    points = {
        str(i): point for i, point in enumerate(coordinates + coordinates[:1] * 100)
    }
    observed = {
        name: rng.uniform(20, 90) for name in rng.sample(sorted(points)[400:], 12)
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if distance_km(points[a], points[b]) <= 50
    ]
    filled_df = infill_temperature(
        frame([(name, week, observed[name]) for name in observed], WEEKLY_SCHEMA),
        frame([(name, *points[name]) for name in points], POINT_SCHEMA),
    )
    estimates_df = filled_df.where("origin = 'estimated'").select(
        "county_name", "temperature"
    )
    assert_same_rows(estimates_df, solve_harmonic_values(edges, observed).items())


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    weather = run_sql_definition(data_dir, "weather_silver_upsert")
    weather["month"] = [day.replace(day=1) for day in weather.date]
    measures = ["precipitation", "temperature_average", "wind_speed", "pressure"]
    groups = (
        weather.melt("month", measures).dropna().groupby(["month", "variable"]).value
    )
    estimates = collect_rows(queries.approx_weather_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimates) == sorted(groups.groups)
    for month, measure, count, *quantiles in estimates:
        values = groups.get_group((month, measure))
        assert count == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert estimate in set(values)
            assert (values < estimate).sum() <= (probability + 0.005) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * count - 1


def test_coverage_is_within_five_percent(spark, data_dir):
    daily_weather = run_sql_definition(data_dir, "weather_silver_append").dropna(
        subset="county_name"
    )
    dates = pd.to_datetime(daily_weather.date)
    periods = pd.concat(
        [
            daily_weather.assign(period=dates.dt.strftime(date_format))
            for date_format in ("%Y-%m", "%Y", "all")
        ]
    )
    expected = {
        period: (
            len(rows),
            pytest.approx(rows.county_name.nunique(), rel=0.05),
            pytest.approx(len(rows.drop_duplicates(["county_name", "date"])), rel=0.05),
        )
        for period, rows in periods.groupby("period")
    }
    assert {
        row[0]: row[1:]
        for row in collect_rows(queries.approx_reporting_coverage(spark, data_dir))
    } == expected
