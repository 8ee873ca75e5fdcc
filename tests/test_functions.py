"""Edge-case tests for column expressions."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from playa.functions import (
    dates,
    evaporation,
    geo,
    names,
    object_keys,
    parsing,
    statistics,
    units,
)
from tests.builders import at
from tests.support import collect_rows


@pytest.fixture
def evaluate(frame):
    def apply(function, data_type, values):
        df = frame([(value,) for value in values], f"value {data_type}")
        return dict(collect_rows(df.select("value", function(F.col("value")))))

    return apply


@pytest.fixture
def aggregate(frame):
    return lambda column, schema, rows: frame(rows, schema).agg(column).first()[0]


def test_map_tuesday_returns_tuesday_on_or_before_date(evaluate):
    map_dates = evaluate(
        dates.map_tuesday,
        "date",
        [date(2023, 12, 20) + timedelta(n) for n in range(900)],
    )
    assert all(
        map_date.weekday() == 1 and 0 <= (day - map_date).days <= 6
        for day, map_date in map_dates.items()
    )
    assert map_dates[date(2026, 1, 1)] == date(2025, 12, 30)
    assert map_dates[date(2024, 2, 29)] == date(2024, 2, 27)


def test_water_year_starts_on_october_first(evaluate):
    expected = {
        date(2025, 9, 30): 2025,
        date(2025, 10, 1): 2026,
        date(2025, 12, 31): 2026,
    }
    assert evaluate(dates.water_year, "date", expected) == expected


def test_timestamp_literals_are_utc_in_dst_gap(spark):
    timestamps = at("2026-03-08 02:30"), at("2026-03-08 04:30+02:00")
    assert collect_rows(
        spark.range(1).select(F.array(*map(dates.instant, timestamps)))
    ) == [([timestamps[0]] * 2,)]


def test_parse_date_returns_null_for_invalid_input(evaluate):
    valid = [
        "2026-04-14",
        " 2026-04-14 ",
        "2026-04-14T23:00:00-08:00",
        "2026-04-14 any\ntext",
    ]
    invalid = [
        "20260414",
        "04/14/2026",
        "2026-4-14",
        "2026-02-30",
        "2026-04-14Z",
        "2026-04-14\n",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, date(2026, 4, 14)) | dict.fromkeys(invalid)
    assert evaluate(parsing.parse_date, "string", expected) == expected


def test_integer_parsing_truncates_toward_zero(evaluate):
    expected = {
        "12.7": 12,
        "-12.7": -12,
        "-0.9": 0,
        "+12": 12,
        " 007 ": 7,
        "-2147483648.9": -(2**31),
    }
    expected |= dict.fromkeys(
        ["2147483648", "n/a", "", "12.", ".5", "1e2", "12\n", "１", None]
    )
    assert evaluate(parsing.parse_truncated_int, "string", expected) == expected


def test_malformed_decimals_parse_to_null_and_are_flagged(evaluate):
    malformed = ["35.390 N", "35,4", "NaN", "Infinity", "1e1", "1d", "", " "]
    expected = {"+37.6": 37.6, " -116 ": -116.0, None: None} | dict.fromkeys(malformed)
    assert evaluate(parsing.parse_decimal, "string", expected) == expected
    flags = evaluate(parsing.is_malformed_decimal, "string", expected)
    assert flags == {text: text in malformed for text in expected}


def test_unit_conversions(evaluate):
    assert evaluate(units.celsius_to_fahrenheit, "double", [-40.0, 100.0]) == {
        -40: -40,
        100: 212,
    }
    assert evaluate(units.millimetres_to_inches, "double", [50.8, None]) == {
        50.8: 2,
        None: None,
    }
    assert evaluate(units.kmh_to_mph, "double", [100.0]) == {
        100: pytest.approx(62.1371)
    }


@pytest.mark.parametrize(
    ("lat", "day", "radiation"),
    [
        (-20.0, date(2025, 9, 3), 32.2),
        (45.72, date(2025, 7, 15), 40.6),
        (90.0, date(2025, 12, 21), 0),
    ],
    ids=["published southern example", "published northern example", "polar night"],
)
def test_extraterrestrial_radiation(evaluate, lat, day, radiation):
    actual = evaluate(
        lambda value: evaporation.extraterrestrial_radiation(value, F.lit(day)),
        "double",
        [lat],
    )
    assert actual[lat] == pytest.approx(radiation, abs=0.05)


def test_evapotranspiration_matches_published_example_and_is_zero_in_extreme_cold(
    frame,
):
    temperatures_df = frame([(14.8, 26.6), (-40.0, -30.0)], "low double, high double")
    evapotranspiration = evaporation.hargreaves_millimetres(
        F.col("low"), F.col("high"), F.lit(40.6)
    )
    assert collect_rows(temperatures_df.select(F.round(evapotranspiration, 1))) == [
        (5.0,),
        (0.0,),
    ]


def test_codes_are_zero_padded_without_truncation(evaluate):
    expected = {"1003": "01003", "01003": "01003", "1234567": "1234567", None: None}
    assert evaluate(names.padded_code, "string", expected) == expected


def test_folder_is_key_prefix_before_last_slash(evaluate):
    expected = {
        "a/b/c.json": "a/b",
        "c.json": "",
        "/c.json": "",
        "a//c": "a/",
        "a\nb/": "a\nb",
    }
    assert evaluate(object_keys.folder_of, "string", expected) == expected


def test_file_time_is_null_for_invalid_file_names(evaluate):
    invalid_keys = [
        "20260230_040000_data.zip",
        "20260101_240000_data.zip",
        "20260101_000060_data.zip",
    ]
    invalid_keys += [
        "x20260101_000000_data.zip",
        "20260101_000000_data.json",
        "20260101_000000_data.zip/",
    ]
    expected = {"a/20260308_023000_data.zip": at("2026-03-08 02:30")} | dict.fromkeys(
        invalid_keys
    )
    assert (
        evaluate(lambda key: object_keys.file_time(key, "zip"), "string", expected)
        == expected
    )


def test_file_name_ignores_session_time_zone(evaluate):
    expected = {at("2026-03-08 02:30:59.9"): "20260308_023059_data.json"}
    assert (
        evaluate(
            lambda time: object_keys.file_name_at(time, "json"),
            "timestamp_ntz",
            expected,
        )
        == expected
    )


def test_name_normalization(evaluate):
    expected = {
        " CAÑON \t\n County ": "canon",
        "Cañon Parish": "canon",
        "Region County County": "region county",
        "County": "county",
        "Øst Borough": "øst",
    }
    assert evaluate(names.fold_name, "string", expected) == expected


def test_is_valid_point_rejects_invalid_coordinates(frame):
    valid = [(90.0, -180.0), (-90.0, 180.0)]
    points_df = frame(
        [*valid, (90.1, 0.0), (0.0, -999.0), (math.nan, 0.0), (0.0, None)],
        "lat double, lon double",
    )
    assert collect_rows(points_df.filter(geo.is_valid_point("lat", "lon"))) == valid


@pytest.mark.parametrize(
    ("directions", "bearing"),
    [
        ([350, 10], 0),
        ([360], 0),
        ([359.9999], 0),
        ([180, 270, 999], 225),
        ([0, 180], None),
        ([-1, None], None),
    ],
)
def test_mean_bearing(aggregate, directions, bearing):
    assert (
        aggregate(geo.mean_bearing("d"), "d double", [(value,) for value in directions])
        == bearing
    )


@pytest.mark.parametrize(
    ("pairs", "correlation"),
    [
        ([(1, 6), (2, 4), (3, 2), (9, None), (None, 9)], pytest.approx(-1)),
        ([(1, 1), (2, 2), (3, None)], None),
        ([(1, 1), (1, 2), (1, 3), (2, None)], None),
        ([(1, 0.3), (2, 0.1 + 0.2), (3, 0.3)], None),
        ([(1, 1), (2, math.inf), (3, -math.inf)], None),
    ],
)
def test_correlation_is_null_where_undefined(aggregate, pairs, correlation):
    assert (
        aggregate(statistics.pearson("x", "y"), "x double, y double", pairs)
        == correlation
    )
