"""Test the standardized precipitation index against closed-form values and numerical integration."""

import calendar
import math
import random
from datetime import date
from statistics import NormalDist, fmean

import numpy as np
import pytest

from playa.analytics.queries import standardized_precipitation_index
from playa.analytics.spi import gamma_cdf, precipitation_index
from tests.builders import fetch, write_feeds
from tests.support import assert_same_rows, collect_rows


def test_gamma_cdf_matches_closed_form_values():
    shapes = np.array([0.5, 1, 2, 3, 3, 4e5])
    values = np.array([0.3, 2, 5, 0, np.inf, 4e5])
    expected = [
        math.erf(0.3**0.5),
        1 - math.exp(-2),
        1 - 6 * math.exp(-5),
        0,
        1,
        0.5 + (18 * math.pi * 4e5) ** -0.5,
    ]
    assert gamma_cdf(shapes, values) == pytest.approx(expected, abs=1e-8)


def test_monthly_totals_require_minimum_days_and_prefer_recent_feed(spark, tmp_path):
    def make_days(month, count, prcp, fetched_at="2023-05-01"):
        return [
            fetch(f"2023-{month:02d}-{day + 1:02d}", fetched_at, prcp=prcp)
            for day in range(count)
        ]

    history = (
        make_days(1, 25, 1.0)
        + make_days(2, 28, 9.0)
        + make_days(3, 31, 0.0)
        + make_days(4, 25, 1.0)
        + make_days(5, 31, -99.99)
    )
    recent = make_days(2, 28, 2.0, "2023-03-01") + make_days(4, 1, None, "2023-04-10")
    result_df = standardized_precipitation_index(
        spark, write_feeds(tmp_path, county_rain_history=history, county_weather=recent)
    )
    totals = [(1, 1, 31.0), (2, 1, 56.0), (3, 1, 0.0), (3, 3, 87.0)]
    assert_same_rows(
        result_df,
        [
            ("Ash County", date(2023, month, 1), *rest, 0, None)
            for month, *rest in totals
        ],
    )


def test_spi_matches_fitted_distribution(frame):
    rng = random.Random(3)
    rain = {
        year: 0.0 if year % 7 == 0 else rng.gammavariate(4, 0.5)
        for year in range(1990, 2024)
    } | {2024: 99.0}
    rows = [
        ("Fitted", date(year, calendar.MAY, 1), total) for year, total in rain.items()
    ]
    rows += [("Short", date(year, 5, 1), rain[year]) for year in range(2002, 2024)]
    rows += [("Steady", date(year, 5, 1), 1.0) for year in rain]
    spi_df = precipitation_index(
        frame(rows, "county_name string, month_start date, total double")
    ).dropna()

    nonzero_totals = [rain[year] for year in range(1991, 2021) if rain[year]]
    log_mean_diff = math.log(fmean(nonzero_totals)) - fmean(
        map(math.log, nonzero_totals)
    )
    shape = (1 + math.sqrt(1 + 4 * log_mean_diff / 3)) / (4 * log_mean_diff)

    def compute_spi(total):
        grid = np.linspace(0, total * shape / fmean(nonzero_totals), 200_001)
        cdf = np.trapezoid(grid ** (shape - 1) * np.exp(-grid), grid) / math.gamma(
            shape
        )
        return min(
            NormalDist().inv_cdf(min(1 - len(nonzero_totals) / 30 * (1 - cdf), 0.9999)),
            3.09,
        )

    actual = {(name, month.year): spi for name, month, *_, spi in collect_rows(spi_df)}
    assert actual == pytest.approx(
        {("Fitted", year): compute_spi(total) for year, total in rain.items()}, abs=1e-6
    )
