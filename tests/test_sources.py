"""Tests for reading landing zone files. All payloads, including the corrupt ones, are synthetic."""

import json
import os
import random
from datetime import UTC

import pytest

from playa.sources import queries
from playa.sources.county_zip import scan_county_archives
from playa.sources.drought_json import scan_drought_objects
from playa.sources.landing import get_latest_objects, read_objects
from tests.builders import (
    ATTRIBUTE_FIELDS,
    COUNTY_ARCHIVES_SCHEMA,
    DROUGHT_OBJECTS_SCHEMA,
    at,
    make_county_zip,
    make_dbase_table,
    make_zip,
)
from tests.support import assert_same_rows, connect_duckdb, collect_rows

LANDED_AT = at("2026-01-02 04:00")
CANON_COUNTY = ("01005", "Cañon County", "+35.8", "-117.0")


@pytest.fixture
def scan_json(frame):
    return lambda texts: scan_drought_objects(
        frame([(text, LANDED_AT, text) for text in texts], DROUGHT_OBJECTS_SCHEMA)
    )


@pytest.fixture
def scan_zips(frame):
    return lambda zips: scan_county_archives(
        frame([(key, LANDED_AT, zips[key]) for key in zips], COUNTY_ARCHIVES_SCHEMA)
    )


def test_json_values_preserve_original_text(scan_json):
    literals = [
        "12",
        "12.0",
        "12.70",
        "-0",
        "-0.0",
        "1e2",
        "1E+400",
        "9" * 30,
        "12345678.5",
        "0.0001",
        "true",
    ]
    literals += ['{"a": [1, 2.50], "b": "}"}', "[ ]"]
    expected = {f'[{{"dsci": {text}}}]': text for text in literals} | {
        '[{"dsci": " 007 "}]': " 007 ",
        r'[{"dsci": "Río \"x\": 1.50\n"}]': 'Río "x": 1.50\n',
        '[{"dsci": null, "other": [1]}]': None,
        '[{"DSCI": 1}]': None,
        '[{"dsci": 1, "dsci": 2}]': "2",
        '[{"dsci": 1, "dsci": null}]': None,
        r'[{"dsci": 1.50, "other": {"dsci": 2}}]': "1.50",
        '\n [\n\t{ "dsci" : 3 }\r\n] ': "3",
        "[{}]": None,
    }
    scanned_df = scan_json(expected).select("object_key", "dsci", "corrupt")
    assert_same_rows(
        scanned_df, [(text, value, False) for text, value in expected.items()]
    )


def test_payload_is_corrupt_unless_single_array_of_objects(scan_json):
    texts = [
        "",
        " ",
        "null",
        "{}",
        '{"dsci": 1}',
        "<html>",
        '[{"dsci": 1}',
        '[{"dsci": 1}, {"ds',
        "[{}] x",
    ]
    texts += [
        "[{}][{}]",
        "[{},]",
        '[{"a": 1,}]',
        "[{} {}]",
        "[{}, 1]",
        "[null]",
        "[[{}]]",
        "[{'a': 1}]",
    ]
    texts += [
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "\t"}]',
        r'[{"a": "\x"}]',
        "﻿[{}]",
        "[" * 100_000,
    ]
    scanned_df = scan_json([*texts, "[]", " [ ] "]).select(
        "object_key", "corrupt", "dsci", "raw_text"
    )
    assert_same_rows(scanned_df, [(text, True, None, text) for text in texts])


def test_fuzzed_json_scan_matches_strict_decoder(scan_json):
    rng = random.Random(1)
    valid_json = '[{"fips": "01\\n", "dsci": -12.5}, {"state": null, "dsci": 0}]'
    texts = {
        valid_json[:offset]
        + rng.choice(["", *'[]{}",:\\ 0.e-'])
        + valid_json[offset + rng.randint(0, 2) :]
        for offset in range(len(valid_json) + 1)
        for _ in range(15)
    }
    expected = []
    for text in texts:
        try:
            records = json.loads(text, parse_int=str, parse_float=str)
            expected += [(text, False, record.get("dsci")) for record in records]
        except (ValueError, AttributeError):
            expected.append((text, True, None))
    assert_same_rows(scan_json(texts).select("object_key", "corrupt", "dsci"), expected)


def test_non_utf8_file_is_marked_corrupt(spark, tmp_path):
    files = {"page.json": "<html>Cañon", "records.json": '[{"county": "Cañon"}]'}
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="latin-1")
    scanned_df = scan_drought_objects(read_objects(spark, str(tmp_path), "json"))
    expected = [
        (name, True, text.replace("ñ", "\N{REPLACEMENT CHARACTER}"))
        for name, text in files.items()
    ]
    assert_same_rows(scanned_df.select("object_key", "corrupt", "raw_text"), expected)


def test_reads_all_records_from_large_file(frame):
    payload = json.dumps([{"county": "x\\" * 10, "dsci": i} for i in range(50_000)])
    scanned_df = scan_drought_objects(
        frame([("large", LANDED_AT, payload)], DROUGHT_OBJECTS_SCHEMA)
    )
    assert scanned_df.where("int(dsci) + 1 = record_no").count() == 50_000


def test_archive_round_trip(scan_zips):
    def make_shapefile_zip(table, **sidecars):
        return make_zip(
            {"a/c.shp": b"", "a/c.dbf": table}
            | {f"a/c.{ext}": text for ext, text in sidecars.items()}
        )

    quote_row = ("1", "O’Dell", "", " 2 ")
    extra_dbf = make_dbase_table([quote_row])
    archives = {
        "utf-8": make_shapefile_zip(make_dbase_table([CANON_COUNTY])),
        "latin": make_shapefile_zip(
            make_dbase_table([CANON_COUNTY], encoding="latin-1"), cpg=b" ISO-8859-1\r\n"
        ),
        "unknown code page": make_shapefile_zip(
            make_dbase_table([CANON_COUNTY]), cpg=b"850"
        ),
        "reordered": make_shapefile_zip(
            make_dbase_table(
                [("x", *CANON_COUNTY[::-1])], ("EXTRA", *ATTRIBUTE_FIELDS[::-1])
            )
        ),
        "two shapefiles": make_zip(
            {
                "b.shp": b"",
                "b.dbf": extra_dbf,
                "A.dbf": extra_dbf,
                "Z/z.shp": b"",
                "Z/z.dbf": make_dbase_table([CANON_COUNTY]),
            }
        ),
    }
    expected = [(key, 1, True, *CANON_COUNTY) for key in archives]
    archives["no records"] = make_shapefile_zip(make_dbase_table([]))
    archives["1252"] = make_shapefile_zip(
        make_dbase_table(
            [CANON_COUNTY, quote_row, quote_row], encoding="cp1252", deleted=[0]
        ),
        cpg=b"1252",
    )
    expected += [
        ("1252", record_no, True, "1", "O’Dell", None, "2") for record_no in (1, 2)
    ]
    assert_same_rows(scan_zips(archives), expected)


def test_corrupt_archive_returns_one_row_marked_unreadable(scan_zips):
    table = make_dbase_table([CANON_COUNTY, CANON_COUNTY])
    invalid_tables = {
        "table cut off": table[:-9],
        "header cut off": table[:40],
        "empty table": b"",
        "field missing": make_dbase_table([CANON_COUNTY[:3]], ATTRIBUTE_FIELDS[:3]),
        "wrong encoding": make_dbase_table([CANON_COUNTY], encoding="latin-1"),
    }
    archives = {
        key: make_zip({"c.shp": b"", "c.dbf": content})
        for key, content in invalid_tables.items()
    } | {
        "empty": b"",
        "no members": make_zip({}),
        "no shapefile": make_zip({"c.dbf": table}),
        "table of another stem": make_zip({"c.shp": b"", "d.dbf": table}),
        "zip cut off": make_county_zip(CANON_COUNTY[1:])[:-30],
    }
    assert_same_rows(
        scan_zips(archives),
        [(key, 0, False, None, None, None, None) for key in archives],
    )


def test_archive_scan_tolerates_single_byte_corruption(scan_zips):
    valid_zip = make_county_zip(CANON_COUNTY[1:])
    corrupt_zips = {
        f"{offset} {value}": valid_zip[:offset]
        + bytes([value])
        + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for value in (1, 12, 14, 255)
    }
    assert scan_zips(corrupt_zips).count() == len(corrupt_zips)


def test_sample_archive_counties_match_snapshots(spark, sample_dir):
    scanned_pdf = queries.county_archive_scan(spark, sample_dir).toPandas()
    names = set(scanned_pdf[scanned_pdf.readable].namelsad.dropna())
    known_names = {
        name
        for (name,) in connect_duckdb(sample_dir)
        .sql("SELECT namelsad FROM county_attributes")
        .fetchall()
    }
    assert len(names & known_names) > 0.9 * len(names) > 0
    assert not scanned_pdf.duplicated(["object_key", "record_no"]).any()


def test_read_objects_returns_one_row_per_matching_file(spark, tmp_path):
    root = tmp_path / "landing zone"
    (root / "AA").mkdir(parents=True)
    files = {
        "AA/by hand 5%.json": ("[]", "2026-03-08 10:30"),
        "AA/é.json": ('["é"]', "2026-03-08 02:30"),
    }
    for key, (text, modified_at) in files.items():
        (root / key).write_text(text, encoding="utf-8")
        os.utime(root / key, (0, at(modified_at).replace(tzinfo=UTC).timestamp()))
    (root / "AA" / "notes.txt").write_text("not an object")

    objects_df = read_objects(spark, f"{root}/", "json")
    assert objects_df.dtypes == spark.createDataFrame([], DROUGHT_OBJECTS_SCHEMA).dtypes
    assert_same_rows(
        objects_df,
        [(key, at(modified_at), text) for key, (text, modified_at) in files.items()],
    )
    assert collect_rows(get_latest_objects(objects_df).select("object_key")) == [
        ("AA/by hand 5%.json",)
    ]
