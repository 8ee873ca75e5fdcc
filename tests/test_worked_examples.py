"""Query tests on small inputs, with expected rows calculated by hand independently of the SQL definitions."""

from datetime import date, timedelta

import pytest

from playa.registry import get_all_queries
from tests.builders import at, county, fetch, make_station_reading, record, write_feeds
from tests.support import assert_same_rows, collect_rows

ASH = county("01001", "Ash County", 35, -117)
COLOCATED_STATION = (1, None, 35.0, -117.0, None)


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **feeds: get_all_queries()[query_name](
        spark, write_feeds(tmp_path, **feeds)
    )


def week(offset: int) -> date:
    return date(2026, 1, 6) + timedelta(weeks=offset)


def day(offset: int) -> date:
    return date(2026, 1, 6) + timedelta(days=offset)


def make_weekly_records(*dsci_values: int | None, **fields) -> list[dict]:
    """Build drought records for consecutive weeks, skipping weeks whose DSCI is None."""
    return [
        record(str(week(offset)), dsci, **fields)
        for offset, dsci in enumerate(dsci_values)
        if dsci is not None
    ]


def daily(measure: str, values: list, **fields) -> list[dict]:
    return [
        fetch(str(day(offset)), **{measure: value}, **fields)
        for offset, value in enumerate(values)
    ]


def test_duration_curve_censors_at_gaps_and_excludes_unobserved_onsets(run):
    records = [
        *make_weekly_records(0, 300, 0, fips="01001"),
        *make_weekly_records(0, 300, 300, 300, 0, fips="01002"),
        # Lasts beyond its first week, then is censored by a gap. The week after the gap does not count as an onset.
        *make_weekly_records(0, 300, 300, None, 300, 0, fips="01003"),
        *make_weekly_records(300, 0, fips="01004"),
        # A two-week episode whose second record is missing the leading zero in its FIPS code.
        *make_weekly_records(0, 300, None, 0, fips="01005"),
        *make_weekly_records(None, None, 300, fips="1005"),
    ]
    expected = [(1, 1, 1, 3, 0.75), (1, 2, 1, 1, 0.375), (1, 3, 1, 0, 0.0)]
    assert_same_rows(run("drought_duration_curve", drought_records=records), expected)


def test_current_conditions_identify_counties_by_fips(run):
    records = [
        *make_weekly_records(100, None, None, 300),
        *make_weekly_records(
            None, None, None, None, 250, fips="1001", county="Ahs County"
        ),
        *make_weekly_records(50, fips="02001", state="BB"),
    ]
    result_df = run(
        "county_current_conditions",
        drought_records=records,
        county_attributes=[ASH, county("02001", "Ash County", 60, -150, "BB")],
        county_weather=[fetch(str(week(3)), prcp=1.5)],
    )
    expected = [
        ("01001", "AA", "Ahs County", week(4), 250, 150, 1 / 3, 1.5, 35.0, -117.0),
        ("02001", "BB", "Ash County", week(0), 50, None, 0.0, None, 60.0, -150.0),
    ]
    assert_same_rows(result_df, expected)


def test_episodes_end_at_below_threshold_or_missing_week(run):
    records = make_weekly_records(300, 400, 400, 299, 350, None, 500)
    fetches = daily("prcp", [0.5] * 8)
    expected = [
        ("01001", week(0), week(2), 3, 400, week(1), 4.0, False),
        ("01001", week(4), week(4), 1, 350, week(4), None, False),
        ("01001", week(6), week(6), 1, 500, week(6), None, True),
    ]
    assert_same_rows(
        run("drought_episodes", drought_records=records, county_weather=fetches),
        expected,
    )


def test_band_transitions_compare_records_exactly_four_weeks_apart(run):
    result_df = run(
        "drought_band_transitions",
        drought_records=make_weekly_records(
            100, 199, 150, 120, 100, 500, 199, None, 99
        ),
    )
    assert_same_rows(
        result_df, [("AA", 1, 1, 2, 0.5), ("AA", 1, 5, 1, 0.25), ("AA", 1, 0, 1, 0.25)]
    )


def test_area_shares_exclude_counties_with_unknown_area(run):
    counties = [
        county("01001", "Ash", 1, 1, aland=3_000_000),
        county("01002", "Elm", 1, 1, aland=1_000_000),
    ]
    records = (
        make_weekly_records(99)
        + make_weekly_records(500, fips="01002")
        + make_weekly_records(300, fips="01003")
    )
    result_df = run(
        "state_area_by_band", drought_records=records, county_attributes=counties
    )
    assert collect_rows(result_df) == [
        ("AA", week(0), 4.0, 0.75, 0.0, 0.0, 0.0, 0.0, 0.25)
    ]


def test_dry_spell_requires_fourteen_consecutive_observed_dry_days(run):
    precipitation = [0.0] * 13 + [0.04] + [0.039] * 14 + [None] + [0.0] * 13
    result_df = run("dry_spells", county_weather=daily("prcp", precipitation))
    assert collect_rows(result_df) == [("Ash County", day(14), day(27), 14, None)]


def test_heat_wave_requires_three_consecutive_days_above_threshold(run):
    max_temps = [60.0] * 50 + [90.0, 95.0, 91.0] + [60.0] * 46 + [99.0, 99.0, 199.9]
    result_df = run("heat_waves", county_weather=daily("tmax", max_temps))
    assert collect_rows(result_df) == [("Ash County", day(50), day(52), 3, 95.0, 60.0)]


def test_gap_fill_interpolates_gaps_up_to_seven_days(run):
    fetches = [
        fetch(str(day(offset)), tavg=value)
        for offset, value in [(0, 10.0), (8, 26.0), (17, 0.0)]
    ]
    expected = [(0, 10.0, "observed"), (8, 26.0, "observed"), (17, 0.0, "observed")]
    expected += [(offset, 10.0 + 2 * offset, "interpolated") for offset in range(1, 8)]
    expected += [(offset, None, "missing") for offset in range(9, 17)]
    result_df = run("weather_gap_fill", county_weather=fetches)
    assert_same_rows(
        result_df, [("Ash County", day(offset), *rest) for offset, *rest in expected]
    )


def test_monthly_anomaly_baseline_uses_other_years_with_sufficient_coverage(run):
    years = {2023: (10.0, 20), 2024: (20.0, 20), 2025: (60.0, 31), 2026: (99.0, 19)}
    fetches = [
        fetch(f"{y}-01-{n + 1:02d}", tavg=mean)
        for y, (mean, days) in years.items()
        for n in range(days)
    ]
    result_df = run("monthly_climate_anomalies", county_weather=fetches).drop(
        "county_name", "measure"
    )
    expected = [
        (2023, 10.0, 40.0, 2, -30.0),
        (2024, 20.0, 35.0, 2, -15.0),
        (2025, 60.0, 15.0, 2, 45.0),
    ]
    assert_same_rows(result_df, [(date(year, 1, 1), *rest) for year, *rest in expected])


def test_water_balance_matches_textbook_example(run):
    """At 20°S on 3 September (32.2 MJ/m² of radiation), a range of 10-26°C gives 4.33 mm of evapotranspiration."""
    fetches = [
        fetch("2025-09-03", tmin=50.0, tmax=78.8, prcp=1.0),
        fetch("2025-09-04", prcp=5.0),
    ]
    result_df = run(
        "weekly_water_balance",
        county_weather=fetches,
        county_attributes=[county("1", "Ash County", -20, 0)],
    )
    (row,) = collect_rows(result_df)
    assert row[:4] == ("Ash County", date(2025, 9, 2), 1, 1.0)
    assert row[4:] == pytest.approx([0.1704, 0.8296, 0.8296], abs=2e-4)


def test_record_with_mismatched_county_name_is_recovered_by_fips(run):
    records = [
        *make_weekly_records(100),
        *make_weekly_records(None, 200, fips="1001", county="ASH COUNTY"),
    ]
    fetches = daily("prcp", [1.0] * 9)
    result_df = run(
        "gold_recovered_by_code",
        drought_records=records,
        county_attributes=[ASH],
        county_weather=fetches,
    )
    assert collect_rows(result_df) == [
        ("1001", week(1), "ASH COUNTY", "Ash County", 200, 2.0, None, None, None)
    ]


def test_duplicates_inflate_precipitation_and_revisions_supersede_rows(run):
    records = [
        *make_weekly_records(100, 100, 100),
        *make_weekly_records(100),
        *make_weekly_records(None, 150, landed="2026-06-01"),
    ]
    result_df = run(
        "gold_repeat_effects",
        drought_records=records,
        county_weather=daily("prcp", [1.0] * 21),
    )
    expected = [
        (week(0), 100, "distorted", 14.0, 7.0),
        (week(1), 100, "superseded", 7.0, None),
    ]
    assert_same_rows(result_df.drop("county"), expected)


def test_missed_days_reports_target_date_of_failed_run(run):
    runs = [
        (1, "weather", at("2026-01-11 05:00"), 1, "success"),
        (2, "weather", at("2026-01-12 05:00"), 1, "failed"),
    ]
    readings = [
        make_station_reading(1, "2026-01-02"),
        make_station_reading(1, "2026-01-03"),
        *[make_station_reading(2, "2026-01-03")] * 2,
    ]
    assert collect_rows(
        run("weather_missed_days", load_runs=runs, station_days=readings)
    ) == [(date(2026, 1, 3), 3, 2)]


def test_each_implausible_value_is_reported_with_reason(run):
    fetches = [
        fetch(
            "2026-01-06",
            tmin=60.0,
            tmax=50.0,
            prcp=-0.1,
            wdir=999.0,
            pres=850.0,
            tsun=1440.0,
        )
    ]
    expected = [
        ("temperature_min", 60.0, "above_maximum"),
        ("precipitation", -0.1, "too_low"),
        ("wind_direction", 999.0, "too_high"),
    ]
    assert_same_rows(
        run("implausible_readings", county_weather=fetches).drop("county_name", "date"),
        expected,
    )


def test_station_reliability_includes_non_reporting_and_unlisted_stations(run):
    readings = [
        *(make_station_reading(1, str(day(offset))) for offset in (0, 0, 2, 6)),
        make_station_reading(9, str(day(1))),
    ]
    stations = [COLOCATED_STATION, (2, None, 35.1, -117.0, None)]
    expected = [
        (1, True, 1, 1, 3, day(0), day(6), 4, 3),
        (2, True, 1, 0, 0, None, None, None, None),
        (9, False, 0, 0, 1, day(1), day(1), 0, 0),
    ]
    result_df = run(
        "station_reliability",
        stations=stations,
        station_days=readings,
        county_attributes=[ASH],
    )
    assert_same_rows(result_df, expected)


def test_substitution_error_is_station_value_minus_county_value(run):
    result_df = run(
        "station_substitution_error",
        stations=[COLOCATED_STATION],
        county_attributes=[ASH],
        station_days=[
            make_station_reading(1, str(day(offset)), tavg=0.0) for offset in range(3)
        ],
        county_weather=daily("tavg", [31.0, 39.0, 199.9]),
    )
    assert_same_rows(result_df, [("temperature_average", 0, 2, -3.0, 4.0, 5.0)])
