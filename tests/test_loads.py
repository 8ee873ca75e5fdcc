"""Tests for batch loads: load reports, rerun behaviour and invalid input handling.

All payloads, including the corrupt ones, are synthetic.
"""

import os
from datetime import date

import pytest

from playa.jobs import counties, drought, queries, weather
from playa.jobs.bronze import land_objects
from playa.operators.columns import SchemaMismatchError
from playa.schemas import COUNTY_WEATHER, DOUBLE, DROUGHT_RECORDS
from playa.sources.landing import EmptyBronzeError, read_objects
from playa.sql_definitions import load_sql
from playa.tables import specs
from tests.builders import (
    COUNTY_ARCHIVES_SCHEMA,
    COUNTY_ATTRIBUTES_SCHEMA,
    DROUGHT_OBJECTS_SCHEMA,
    STATION_DAYS_SCHEMA,
    STATIONS_SCHEMA,
    at,
    make_county_zip_with_geoids,
    county,
    make_county_zip,
    make_drought_file,
    fetch,
    make_station_reading,
    record,
    write_feeds,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_input_files,
    collect_rows,
)

ASH = ("Ash County", "+35.0", "-117.0")
BIRCH = ("Birch County", "40", "-100")


def test_landing_does_not_overwrite_existing_objects(lake, frame):
    bronze = lake.table(specs.BRONZE_DROUGHT)
    land_objects(
        bronze, frame([("a", at("2026-01-02 23:00"), "first")], DROUGHT_OBJECTS_SCHEMA)
    )
    land_objects(
        bronze,
        frame(
            [("a", at("2027-01-01"), "again"), ("b", at("2027-01-01"), "")],
            DROUGHT_OBJECTS_SCHEMA,
        ),
    )
    stored_df = bronze.read().select("object_key", "ingest_date", "payload")
    assert_same_rows(
        stored_df, [("a", date(2026, 1, 2), "first"), ("b", date(2027, 1, 1), "")]
    )


def test_landing_does_not_reread_older_files(spark, lake, setting, tmp_path):
    bronze = lake.table(specs.BRONZE_DROUGHT)
    (tmp_path / "old.json").write_text(" " * 1000)
    os.utime(tmp_path / "old.json", (0, 86_400))
    land_objects(bronze, read_objects(spark, str(tmp_path), "json"))

    # The old file exceeds this limit, so Spark fails if it reads the file again.
    setting("spark.sql.sources.binaryFile.maxLength", "100")
    (tmp_path / "new.json").write_text("[]")
    for _ in range(2):
        land_objects(bronze, read_objects(spark, str(tmp_path), "json"))
    assert_same_rows(bronze.read().select("object_key"), [("old.json",), ("new.json",)])


def test_weekly_load_ingests_latest_object_per_folder_once(lake, frame):
    valid_record = record("2026-01-06", 120)
    objects = [
        ("AA/2.json", at("2026-01-02"), make_drought_file(record("2025-12-30", 1))),
        (
            "AA/1.json",
            at("2026-01-09"),
            make_drought_file(valid_record, valid_record, record("2026-01-06", "n/a")),
        ),
        ("BB/1.json", at("2026-01-09"), make_drought_file(record("2025-12-30", 2))),
        ("BB/2.json", at("2026-01-09"), "<html>"),
    ]
    for _ in range(2):
        report = drought.load_latest_objects(
            lake, frame(objects, DROUGHT_OBJECTS_SCHEMA)
        )
        assert report == drought.ScanReport(
            kept_records=2, dropped_records=1, corrupt_objects=1
        )
    assert collect_rows(lake.table(specs.DROUGHT_APPENDED).read().select("dsci")) == [
        (120,),
        (120,),
    ]
    assert collect_rows(lake.table(specs.CORRUPT_OBJECTS).read()) == [objects[-1]]
    rejects_df = (
        lake.table(specs.DROUGHT_REJECTS)
        .read()
        .select("object_key", "record_no", "bad_field", "problem")
    )
    assert collect_rows(rejects_df) == [("AA/1.json", 3, "dsci", "unreadable")]


def test_loads_raise_on_empty_bronze(lake, frame):
    with pytest.raises(EmptyBronzeError, match="drought"):
        drought.load_latest_objects(lake, frame([], DROUGHT_OBJECTS_SCHEMA))
    with pytest.raises(EmptyBronzeError, match="county"):
        counties.load_archives(lake, frame([], COUNTY_ARCHIVES_SCHEMA))


def test_loads_raise_on_missing_column(lake, frame):
    with pytest.raises(SchemaMismatchError, match="statisticstype"):
        drought.append_history(lake, frame([], DROUGHT_RECORDS).drop("statisticstype"))
    with pytest.raises(SchemaMismatchError, match="intptlon"):
        counties.load_attributes(
            lake, frame([], COUNTY_ATTRIBUTES_SCHEMA).drop("intptlon")
        )


def test_quarantine_is_idempotent_and_keeps_source_duplicates(lake, frame):
    initial_records = [record("bad", 1), record("bad", 1), record("2026-01-06", 1)]
    new_records = [
        record("bad", 1, "2026-05-01 00:00:00.000001"),
        record("bad", 1, state=None),
    ]
    for batch in (initial_records, initial_records + new_records):
        drought.quarantine_records(lake, frame(batch, DROUGHT_RECORDS))
    assert lake.table(specs.DROUGHT_REJECTS).read().count() == 4


def test_upsert_tie_breaking_is_consistent_across_batches(lake, frame):
    for name, dsci in [("Ash", 5), ("Elm", 5), ("Yew", 4), ("Yew", "n/a")]:
        drought.upsert_records(
            lake, frame([record("2026-01-06", dsci, county=name)], DROUGHT_RECORDS)
        )
    assert collect_rows(lake.table(specs.DROUGHT).read().select("county", "dsci")) == [
        ("Elm", 5)
    ]

    for row in [
        fetch("2026-01-06 07:00", tavg=1.0),
        fetch("2026-01-06", tavg=2.0, prcp=2.0),
    ]:
        weather.upsert_fetches(lake, frame([row], COUNTY_WEATHER))
    stored_df = (
        lake.table(specs.WEATHER).read().select("temperature_average", "precipitation")
    )
    assert collect_rows(stored_df) == [(1.0, None)]


def test_as_of_reads_are_unaffected_by_later_loads(lake, frame):
    for dsci, landed_at in [(100, "2026-01-09"), (200, "2026-02-01")]:
        drought.load_records(
            lake, frame([record("2026-01-06", dsci, landed_at)], DROUGHT_RECORDS)
        )
    timestamps = map(at, ["2026-01-08 23:59:59.999999", "2026-01-09", "2026-02-01"])
    snapshots = [
        collect_rows(drought.read_as_of(lake, timestamp).select("dsci"))
        for timestamp in timestamps
    ]
    assert snapshots == [[], [(100,)], [(200,)]]


def test_version_expiry_preserves_as_of_reads_from_retention_cutoff(lake, frame):
    arrivals = [
        (1, "2026-01-09"),
        (2, "2026-01-20"),
        (3, "2026-02-01"),
        (4, "2026-02-01"),
        (4, "2026-03-01"),
    ]
    versions = [record("2026-01-06", dsci, landed_at) for dsci, landed_at in arrivals]
    drought.keep_versions(
        lake, frame([*versions, record("2020-01-07", 9, "2020-01-10")], DROUGHT_RECORDS)
    )
    assert [drought.expire_versions(lake, at("2026-02-01")) for _ in range(2)] == [2, 0]
    assert_same_rows(
        lake.read(specs.DROUGHT_VERSIONS).select("dsci"), [(4,), (4,), (9,)]
    )
    assert_same_rows(
        drought.read_as_of(lake, at("2026-02-01")).select("dsci"), [(4,), (9,)]
    )
    assert lake.table(specs.DROUGHT_VERSIONS).superseded_folders() == []
    with pytest.raises(drought.HistoryExpiredError, match="2026-02-01"):
        drought.read_as_of(lake, at("2026-01-31 23:59"))


@pytest.mark.parametrize("load", [weather.append_fetches, weather.upsert_fetches])
def test_unknown_weather_column_is_rejected_until_added_to_schema(lake, frame, load):
    table = lake.table(
        specs.WEATHER if load is weather.upsert_fetches else specs.WEATHER_APPENDED
    )
    df = frame(
        [fetch("2026-01-01", snow=2.5), fetch("2026-01-02", snow=float("nan"))],
        COUNTY_WEATHER,
    )
    for column_name in ("snow depth", "year", "month"):
        with pytest.raises(SchemaMismatchError, match=column_name):
            load(lake, df.withColumnRenamed("snow", column_name))
    table.add_column("snow depth", DOUBLE)
    load(lake, df.withColumnRenamed("snow", "snow depth"))
    assert_same_rows(
        table.read().select("snow", "snow depth"), [(None, 2.5), (None, None)]
    )


def test_date_is_derived_from_first_column_regardless_of_name(lake, frame):
    df = frame([fetch("2026-01-01 23:59", tavg=1.0)], COUNTY_WEATHER)
    weather.append_fetches(
        lake, df.withColumnRenamed("obs_time", "when seen").drop("snow", "fetched_at")
    )
    stored_df = (
        lake.table(specs.WEATHER_APPENDED)
        .read()
        .select("date", "map_date", "year", "snow")
    )
    assert collect_rows(stored_df) == [
        (date(2026, 1, 1), date(2025, 12, 30), 2026, None)
    ]


def test_monthly_load_keeps_latest_valid_archive(spark, lake, frame, tmp_path):
    archives = [
        ("AA/1.zip", at("2026-01-01"), make_county_zip(BIRCH)),
        ("AA/2.zip", at("2026-01-01"), make_county_zip(ASH, ASH, ("", "999", ""))),
        (
            "AA/3.zip",
            at("2026-03-01"),
            make_county_zip(BIRCH, ("Elm County", "35,4", "1")),
        ),
        ("BB/1.zip", at("2026-01-01"), make_county_zip(BIRCH)),
        ("BB/2.zip", at("2026-02-01"), make_county_zip()),
        ("CC/1.zip", at("2026-02-01"), b"not a zip"),
    ]
    expected = [
        ("Ash County", 35.0, -117.0),
        ("Ash County", 35.0, -117.0),
        (None, 999.0, None),
    ]
    assert_same_rows(
        queries.counties_monthly_load(
            spark, write_feeds(tmp_path, county_archives=archives)
        ),
        expected,
    )

    assert (
        counties.load_archives(lake, frame(archives[::3], COUNTY_ARCHIVES_SCHEMA)) == 0
    )
    assert counties.load_archives(lake, frame(archives, COUNTY_ARCHIVES_SCHEMA)) == 2
    assert_same_rows(
        lake.table(specs.COUNTY_RECORDS).read().select("county_name", "lat", "lon"),
        expected,
    )


@pytest.fixture
def stations(lake, frame):
    """Load Ash and Birch counties and return two stations near Ash, nearest first. Birch has none in range."""
    snapshots = [
        ("1", "AA", name, 1, 0, lat, lon, at("2026-01-01"))
        for name, lat, lon in (ASH, BIRCH)
    ]
    invalid_snapshot = ("1", "AA", "Elm County", 1, 0, "unknown", "1", at("2026-02-01"))
    assert (
        counties.load_attributes(
            lake, frame([*snapshots, invalid_snapshot], COUNTY_ATTRIBUTES_SCHEMA)
        )
        == 1
    )
    return frame(
        [(1, None, 35.0, -117.0, None), (2, None, 35.1, -117.0, None)], STATIONS_SCHEMA
    )


def test_daily_load_ingests_only_readings_in_run_windows(lake, frame, stations):
    readings = [
        make_station_reading(2, f"2026-01-0{day}", tavg=0.0) for day in range(1, 6)
    ] + [make_station_reading(1, "2026-01-02")]
    readings_df = frame(readings, STATION_DAYS_SCHEMA)
    table = lake.table(specs.WEATHER)

    assert (
        weather.load_run_windows(lake, at("2025-06-01 05:00"), stations, readings_df)
        == 2
    )
    assert table.partitions() == []
    for _ in range(2):
        assert (
            weather.load_run_windows(
                lake, [at("2026-01-11 05:00"), at("2026-01-12")], stations, readings_df
            )
            == 1
        )
    stored_df = table.read().select("date", "station_id", "temperature_average")
    assert_same_rows(
        stored_df, [(date(2026, 1, 2), 1, None), (date(2026, 1, 3), 2, 32.0)]
    )


def test_backfill_inserts_only_missing_dates_in_range(lake, frame, stations):
    weather.upsert_fetches(
        lake, frame([fetch("2025-06-01"), fetch("2026-01-02")], COUNTY_WEATHER)
    )
    table = lake.table(specs.WEATHER)
    original_files = get_input_files(table, 2025)
    times = [
        "2025-12-31 23:59",
        "2026-01-01",
        "2026-01-02",
        "2026-01-03 23:59",
        "2026-01-04",
    ]
    readings_df = frame(
        [make_station_reading(2, time, tavg=0.0) for time in times], STATION_DAYS_SCHEMA
    )
    for _ in range(2):
        weather.backfill(
            lake, date(2026, 1, 1), date(2026, 1, 3), stations, readings_df
        )
    stored_df = table.read([2026]).selectExpr("day(date)", "temperature_average")
    assert_same_rows(stored_df, [(1, 32.0), (2, None), (3, 32.0)])
    assert get_input_files(table, 2025) == original_files


def test_all_skipped_counties_and_rejected_snapshots_are_stored(lake, frame, caplog):
    names = [f"County {i}" for i in range(30)]
    states = [f"S{i}" for i in range(25)]
    snapshots = [county("1", name, 1, 2) for name in ("Ash County", *names)]
    snapshots += [county("1", "Elm County", "unknown", 1, state) for state in states]
    assert (
        counties.load_attributes(lake, frame(snapshots, COUNTY_ATTRIBUTES_SCHEMA)) == 25
    )
    assert_same_rows(lake.read(specs.REJECTED_SNAPSHOTS).select("state"), zip(states))

    fetches_df = frame(
        [fetch("2026-01-02"), fetch("2026-01-02 00:01", county=names[0])],
        COUNTY_WEATHER,
    )
    result_df = weather.look_up_counties(
        lake, fetches_df, at("2026-01-01"), at("2026-01-02")
    )
    assert collect_rows(result_df.select("county_name", "lat", "lon")) == [
        ("Ash County", 1.0, 2.0)
    ]
    assert_same_rows(lake.read(specs.SKIPPED_BY_LOOKUP), zip(names))
    assert "counties without weather: 30" in caplog.text


@pytest.mark.parametrize("archives_first", [False, True])
def test_archive_replaces_snapshot_for_same_state(lake, frame, archives_first):
    snapshots = [
        county("1", "Ash", 1, 1),
        county("2", "Ash", 2, 2, "BB", 20),
        county("3", "Elm", 3, 3, "CC"),
    ]
    latest_zip = make_county_zip_with_geoids(
        ("4", "Yew", "4", "4", " +40"),
        ("5", "Fir", "5", "", "1.5"),
        ("6", "", "6", "6", ""),
    )
    archives = [
        ("one/AA/1.zip", at("2020-02-01"), latest_zip),
        ("two/AA/2.zip", at("2020-01-01"), make_county_zip(BIRCH)),
        ("one/BB/1.zip", at("2026-01-01"), b""),
        ("one/CC/1.zip", at("2026-01-01"), make_county_zip()),
    ]
    loads = [(counties.load_attributes, frame(snapshots, COUNTY_ATTRIBUTES_SCHEMA))]
    loads += [
        (counties.apply_archives, frame(batch, COUNTY_ARCHIVES_SCHEMA))
        for batch in (archives[:1], archives[1:])
    ]
    for load, df in reversed(loads) if archives_first else loads:
        load(lake, df)
    expected = [
        ("Ash", "BB", "2", 2.0, 2.0, 20, None),
        ("Yew", "AA", "4", 4.0, 4.0, 40, "one/AA/1.zip"),
        ("Fir", "AA", "5", 5.0, None, None, "one/AA/1.zip"),
    ]
    assert_same_rows(lake.read(specs.COUNTIES), expected)


@pytest.mark.parametrize(
    ("spec", "extension"),
    [(specs.BRONZE_DROUGHT, "json"), (specs.BRONZE_COUNTIES, "zip")],
)
def test_zero_byte_file_is_landed(spark, lake, tmp_path, spec, extension):
    (tmp_path / "A A").mkdir()
    (tmp_path / f"A A/5% empty.{extension}").touch()
    os.utime(tmp_path / f"A A/5% empty.{extension}", (0, 86_400))
    for _ in range(2):
        land_objects(lake.table(spec), read_objects(spark, str(tmp_path), extension))
    stored_df = lake.read(spec).selectExpr(
        "object_key", "last_modified", "length(payload)"
    )
    assert collect_rows(stored_df) == [
        (f"A A/5% empty.{extension}", at("1970-01-02"), 0)
    ]


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_dir):
    compacted_df = queries.weather_compaction(spark, awkward_dir)
    rows = collect_rows(compacted_df)
    assert compacted_df.columns[-2:] == ["files_before", "files_after"]
    assert_same_rows(
        [row[:-2] for row in rows],
        connect_duckdb(awkward_dir).sql(load_sql("county_year_contents")).fetchall(),
    )
    assert {row[-1] for row in rows} == {1}
    assert max(row[-2] for row in rows) > 1
