"""A small, seeded set of raw feeds with many ties, duplicates, gaps and edge-case values.

All names, measurements and corrupt files are synthetic. The data is skewed: one county holds a third of the rows.
"""

import math
import random
from datetime import datetime, timedelta

from tests.builders import at, make_county_zip, make_drought_file

# FIPS code, state, name and centroid. Covers counties with identical coordinates, across the antimeridian and near
# the pole, and names that differ only in case or Unicode normalization form or that sort differently in UTF-16.
COUNTIES = [
    ("01001", "AA", "Ash County", "+35.00", "-117.00"),
    ("01003", "AA", "Birch County", "+35.40", "-117.00"),
    ("01005", "AA", "Cañon County", "+35.80", "-117.00"),
    ("01007", "AA", "Can\u0303on County", "+36.20", "-117.05"),
    ("01009", "AA", "O'Dell/Elm Parish", " 36.60 ", "-117.05"),
    ("1003", "AA", "birch county", "+35.40", "-117.00"),
    ("02001", "BB", "East Borough", "+52.00", "+179.90"),
    ("02003", "BB", "West Borough", "+52.00", "-179.80"),
    ("02005", "BB", "Ash County", "+52.10", "+180"),
    ("03001", "", "\U0001f335 Region", "+89.90", "+10.00"),
    ("03003", "", "\uff26 Region", "+89.90", "-170.00"),
    ("", "", "", "+90", "0"),
    ("04001", "DD", "Swapped County", "-117.00", "+35.00"),
    ("04003", "DD", "Lone County", "-20.00", "+20.00"),
]
_COUNTIES_WITHOUT_WEATHER = {
    "Cañon County",
    "Can\u0303on County",
    "birch county",
    "West Borough",
    "Lone County",
}

_FIRST_TUESDAY = at("2024-11-26")
_NUM_WEEKS = 74

_DATE_FORMATS = [
    "%Y-%m-%d",
    " %Y-%m-%d ",
    "%Y-%m-%dT23:00:00-08:00",
    "%Y-%m-%d x\ny",
    "%Y-%m-%d\n",
    "%Y%m%d",
]
_INVALID_DATES = [
    "",
    "bad",
    "2025-02-29",
    "2025-13-01",
    "0000-01-04",
    "2025-1-7",
    "\u0662025-01-07",
    None,
]
_EDGE_CASE_INDEXES = [
    "12.7",
    "+12",
    " 7 ",
    "-0.9",
    "-99",
    "999",
    "2147483647",
    "-2147483648",
    "2147483648",
]
_INVALID_INDEXES = ["", "n/a", "12.", ".5", "1e2", "12\n", "\t12", "\uff11\uff12", None]


def build_feeds() -> dict[str, list]:
    rng = random.Random(7)
    records = _generate_drought_records(rng)
    stations = _generate_stations(rng)
    return {
        "county_archives": _generate_county_archives(),
        "county_attributes": _generate_county_attributes(rng),
        "county_weather": _generate_county_weather(rng),
        "drought_objects": _generate_drought_objects(rng, records),
        "drought_records": records,
        "load_runs": _generate_load_runs(rng),
        "station_days": _generate_station_days(rng, len(stations)),
        "stations": stations,
    }


def _choose_edge_case_or_default(
    rng: random.Random, probability: float, edge_cases: list, default: object
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_measurements(rng: random.Random, day: datetime, base_temp: float) -> dict:
    seasonal_factor = math.cos(day.timetuple().tm_yday / 58)
    mean_temp = round(base_temp - 15 * seasonal_factor + rng.gauss(0, 3), 1)
    has_rain = rng.random() < 0.4 * seasonal_factor
    values = {
        "tavg": mean_temp,
        "tmin": _choose_edge_case_or_default(
            rng, 0.02, [mean_temp + 30], mean_temp - 8
        ),
        "tmax": mean_temp + 8,
        "prcp": _choose_edge_case_or_default(
            rng, 0.02, [-0.5, 0.04, -0.0], round(rng.random(), 2) if has_rain else 0.0
        ),
        "snow": 0.0,
        "wspd": round(rng.uniform(0, base_temp / 4), 1),
        "wpgt": 30.0,
        "pres": 1013.2 if base_temp < 45 else round(rng.gauss(1013, 4), 1),
    }
    with_missing = {
        name: _choose_edge_case_or_default(rng, 0.03, [None, math.nan], value)
        for name, value in values.items()
    }
    return {
        **with_missing,
        "wdir": rng.choice([0, 10, 180, 350, 360, 999, None, None]),
        "tsun": 400,
    }


def _generate_fetch_times(
    rng: random.Random, day: datetime, count: int
) -> set[tuple[datetime, datetime]]:
    times_of_day = [
        timedelta(hours=2, minutes=30),
        timedelta(hours=5),
        timedelta(days=1, microseconds=-1),
    ]
    return {
        (
            day + _choose_edge_case_or_default(rng, 0.15, times_of_day, timedelta()),
            day
            + timedelta(
                days=_choose_edge_case_or_default(
                    rng, 0.3, [-9, 10, 11, 15, 18, 21, 90], 9
                )
            ),
        )
        for _ in range(count)
    }


def _generate_county_weather(rng: random.Random) -> list[dict]:
    names = [
        name
        for name in dict.fromkeys(row[2] for row in COUNTIES)
        if name not in _COUNTIES_WITHOUT_WEATHER
    ]
    rows = []
    for index, name in enumerate([*names, None, "Unlisted County"]):
        day = _FIRST_TUESDAY + timedelta(days=index)
        while day < _FIRST_TUESDAY + timedelta(weeks=_NUM_WEEKS):
            for obs_time, fetched_at in sorted(
                _generate_fetch_times(rng, day, 6 if index == 0 else 1 + index % 2)
            ):
                row = {
                    "obs_time": obs_time,
                    "fetched_at": fetched_at,
                    "county_name": name,
                }
                rows += [row | _generate_measurements(rng, day, 40 + 4 * index)] * (
                    3 if index == 0 else 1
                )
            day += timedelta(
                days=_choose_edge_case_or_default(rng, 0.02, [2, 7, 8, 9, 16], 1)
            )
    rng.shuffle(rows)
    return rows


def _generate_drought_records(rng: random.Random) -> list[dict]:
    rows = []
    for fips, state, county, *_ in COUNTIES:
        dsci = rng.randrange(500)
        for week in range(_NUM_WEEKS):
            dsci = (
                0
                if county == "Lone County"
                else min(500, max(0, dsci + 25 * rng.randint(-3, 3)))
            )
            for delivery in range(
                7
                if fips == "01001"
                else _choose_edge_case_or_default(rng, 0.15, [0, 2, 3], 1)
            ):
                day = _FIRST_TUESDAY + timedelta(
                    weeks=week, days=_choose_edge_case_or_default(rng, 0.02, [1, 6], 0)
                )
                raw_date = day.strftime(
                    _choose_edge_case_or_default(
                        rng, 0.1, _DATE_FORMATS, "%Y-%m-%dT00:00:00"
                    )
                )
                raw_dsci = str(dsci + (25 * rng.randint(0, 1) if delivery else 0))
                delay = timedelta(
                    days=_choose_edge_case_or_default(rng, 0.3, [1, 2, 10, 40], 3),
                    minutes=40 * (delivery // 2),
                )
                name_variants = [
                    county.upper(),
                    f" {county}",
                    county.replace("h", "", 1),
                    county[:-7],
                    None,
                ]
                rows.append(
                    {
                        "mapdate": _choose_edge_case_or_default(
                            rng, 0.02, _INVALID_DATES, raw_date
                        ),
                        "state": _choose_edge_case_or_default(
                            rng, 0.01, [None, "ZZ"], state
                        ),
                        "county": _choose_edge_case_or_default(
                            rng, 0.04, name_variants, county
                        ),
                        "fips": _choose_edge_case_or_default(rng, 0.01, [None], fips),
                        "dsci": _choose_edge_case_or_default(
                            rng, 0.05, _EDGE_CASE_INDEXES + _INVALID_INDEXES, raw_dsci
                        ),
                        "statisticstype": _choose_edge_case_or_default(
                            rng, 0.01, [None, ""], "1"
                        ),
                        "landed_at": day + delay,
                    }
                )
    rng.shuffle(rows)
    return rows


def _generate_drought_objects(rng: random.Random, records: list[dict]) -> list[tuple]:
    keys = [
        "drought/AA/20260109_040000_data.json",
        "drought/AA/20260308_023000_data.json",
        "drought/AA/20260230_040000_data.json",
        "drought/AA/20260109_040060_data.json",
        "drought/aa/by hand: 50%.json",
        "drought//_hidden.json",
        "20260116_040000_data.json",
        "/20260116_040000_data.json",
        "drought/BB/",
    ]
    valid = [
        (key, at("2026-02-01"), make_drought_file(*rng.choices(records, k=300)))
        for key in keys
    ]
    corrupt = [
        "",
        " ",
        "[]",
        '{"error": 1}',
        "<html>",
        valid[0][2][:900],
        "[1]",
        "[{}, null]",
        "[{}] x",
    ]
    prefixes = ["drought/BB", "drought/CC", "drought/DD"]
    return valid + [
        (f"{prefixes[n % 3]}/{n}.json", at(f"2026-02-0{n + 1}"), text)
        for n, text in enumerate(corrupt)
    ]


def _generate_county_attributes(rng: random.Random) -> list[tuple]:
    rows = []
    for month in range(1, 10):
        edge_case_rate = 0.15 if month < 8 else 0
        for geoid, state, name, lat, lon in COUNTIES:
            for _ in range(
                _choose_edge_case_or_default(rng, edge_case_rate, [0, 2], 1)
            ):
                has_invalid_lat = (
                    month == 9 and state == "AA" or month == 4 and state == "BB"
                )
                rows.append(
                    (
                        _choose_edge_case_or_default(
                            rng, edge_case_rate / 2, [None], geoid
                        ),
                        state,
                        _choose_edge_case_or_default(
                            rng, edge_case_rate, [None, f"New {name}"], name
                        ),
                        rng.choice([None, 0, -5, 10**9, 3 * 10**9, 2**62]),
                        0,
                        (
                            "35,4"
                            if has_invalid_lat
                            else _choose_edge_case_or_default(
                                rng, edge_case_rate, [None, "0", "-0.0"], lat
                            )
                        ),
                        lon,
                        datetime(2025, month, 1, 3),
                    )
                )
    return [*rows, ("05001", "EE", "Refused County", 1, 0, "", "1", at("2025-01-01"))]


def _generate_county_archives() -> list[tuple]:
    def make_state_zip(state: str) -> bytes:
        return make_county_zip(*(row[2:] for row in COUNTIES if row[1] == state))

    return [
        (
            "counties/AA/20260101_030000_data.zip",
            at("2026-01-01"),
            make_county_zip(("Gone County", "1", "2")),
        ),
        (
            "counties/AA/20260201_030000_data.zip",
            at("2026-02-01"),
            make_state_zip("AA"),
        ),
        (
            "counties/AA/20260301_030000_data.zip",
            at("2026-02-01"),
            make_state_zip("AA"),
        ),
        (
            "counties/AA/20260401_030000_data.zip",
            at("2026-04-01"),
            make_state_zip("AA")[:-30],
        ),
        (
            "counties/BB/20260101_030000_data.zip",
            at("2026-01-01"),
            make_state_zip("BB"),
        ),
        ("counties/BB/copy.zip", at("2026-03-01"), make_state_zip("BB")),
        ("counties/DD/20260101_240000_data.zip", at("2026-01-01"), b""),
        ("20260101_030000_data.zip", at("2026-01-01"), make_state_zip("")),
    ]


def _generate_stations(rng: random.Random) -> list[tuple]:
    coordinates = [(35.0, -117.0)] * 5 + [
        (52.0, -180.0),
        (90.0, 77.0),
        (None, 1.0),
        (math.nan, 1.0),
        (-999.0, 1.0),
    ]
    for *_, lat, lon in COUNTIES[1:11]:
        coordinates.append(
            (float(lat) + rng.uniform(-0.3, 0.05), float(lon) + rng.uniform(-0.1, 0.05))
        )
    return [
        (station_id, None, lat, lon, None)
        for station_id, (lat, lon) in enumerate(coordinates)
    ]


def _generate_station_days(rng: random.Random, station_count: int) -> list[dict]:
    rows = []
    for station_id in range(1, station_count + 2):
        for offset in rng.sample(range(140), 70):
            day = at("2025-12-20") + timedelta(days=offset)
            for obs_time, fetched_at in sorted(_generate_fetch_times(rng, day, 2)):
                row = {
                    "obs_time": obs_time,
                    "fetched_at": fetched_at,
                    "station_id": station_id,
                }
                rows += [row | _generate_measurements(rng, day, 20)] * rng.randint(1, 2)
    return rows


def _generate_load_runs(rng: random.Random) -> list[tuple]:
    start_times = [
        at("2025-12-25")
        + timedelta(days=rng.randrange(150), hours=rng.choice([0, 2.5, 5, 5, 23]))
        for _ in range(200)
    ]
    jobs = ["weather"] * 4 + ["drought", "Weather"]
    statuses = ["success"] * 4 + ["failed", None]
    runs = [
        (rng.choice(jobs), start_time, 1, rng.choice(statuses))
        for start_time in start_times
    ]
    runs.append(("drought", at("2026-03-08 02:30:00.999999"), 1, "success"))
    return [(run_id, *run) for run_id, run in enumerate(runs)]
