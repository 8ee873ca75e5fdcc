"""Tests for WARC parsing and revisit resolution. All records, including the corrupt ones, are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from playa.llm.revisits import resolve_revisits
from playa.llm.urls import canonical_url
from playa.llm.warc import parse_records, read_records
from tests.support import assert_same_rows, collect_rows

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.0/revisit/server-not-modified"
)


def record(kind, name, url, offset_seconds, status, headers, body=b"", fields=()):
    http_block = "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode() + body
    warc_date = (
        "unknown"
        if offset_seconds is None
        else f"{(datetime(2026, 3, 8, 2) + timedelta(seconds=offset_seconds)).isoformat()}Z"
    )
    warc_headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {name}",
        f"WARC-Target-URI: <{url}>",
        f"WARC-Date: {warc_date}",
    ]
    return (
        "\r\n".join(
            [
                "WARC/1.0",
                *warc_headers,
                *fields,
                f"content-length: {len(http_block)}",
                "",
                "",
            ]
        ).encode()
        + http_block
    )


def response(name, url, offset_seconds, *headers, status=200, body=b"page", fields=()):
    return record("response", name, url, offset_seconds, status, headers, body, fields)


def revisit(name, url, offset_seconds, *headers, fields=()):
    return record(
        "revisit",
        name,
        url,
        offset_seconds,
        304,
        headers,
        fields=[NOT_MODIFIED_HEADER, *fields],
    )


def resolved(frame, records):
    parsed_df = parse_records(frame([(raw,) for raw in records], "record binary"))
    return resolve_revisits(
        parsed_df.selectExpr("*", "1 AS url", "2 AS key", "3 AS outcome")
    )


def test_canonicalizes_url_variants(frame):
    cases = {
        "HTTP://user@WWW.Example.com.:80": "example.com/",
        " https://example.com:443/a/./b/../C?z=1&utm_source=x&a=%7e%2f&#top": "example.com/a/C?a=~%2F&z=1",
        "http://example.com:8080/../a//b/..?gclid=1": "example.com:8080/a//",
        "http://example.com?q=100%": "example.com/?q=100%",
        "http://[::1]:443/%41": "[::1]/A",
        "mailto:someone@example.com": None,
        "": None,
        None: None,
    }
    urls_df = frame([(url,) for url in cases], "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonical_url(F.col("url"))))) == cases
    )


def test_splits_archives_by_content_length_and_flags_truncated_records(spark, tmp_path):
    body = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 200_000
    records = [
        response("a", "http://a.example", 0, "X-Long: one,", "\ttwo: é", body=body),
        revisit("b", "", 1),
    ]
    (tmp_path / "whole.warc.gz").write_bytes(
        b"".join(gzip.compress(raw + b"\r\n\r\n") for raw in records)
    )
    (tmp_path / "cut.warc").write_bytes(b"\r\n\r\n".join(records)[:-3])
    records_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        records_df.drop("file"), [*enumerate(records), (0, records[0]), (1, None)]
    )
    first_record = parse_records(records_df.filter("record_no = 0")).first()
    assert (
        first_record.payload,
        first_record.http_status,
        first_record.http_headers,
    ) == (body, 200, [("X-Long", "one, two: é")])


def test_validators_determine_revisit_outcome(frame):
    digest = ["WARC-Payload-Digest: sha1:AAA"]
    other_digest = ["WARC-Payload-Digest: sha1:BBB"]
    cases = [
        (['ETag: "1"'], ['etag: "1"', "Last-Modified: later"], [], "resolved"),
        (['ETag: "1"'], ['ETag: W/"1"'], [], "resolved"),
        (['ETag: W/"1"'], ['ETag: "1"'], [], "etag_mismatch"),
        (
            ["Last-Modified: then"],
            ['ETag: "1"', "Last-Modified: then"],
            [],
            "etag_mismatch",
        ),
        (["Last-Modified: then"], ["Last-Modified: then"], [], "resolved"),
        (
            ["Last-Modified: then"],
            ["Last-Modified: later"],
            [],
            "last_modified_mismatch",
        ),
        (['ETag: "1"'], [], [], "no_validator"),
        (['ETag: "1"'], [], digest, "resolved"),
        (['ETag: "1"'], ['ETag: "1"'], other_digest, "digest_mismatch"),
        ([], [], [], "resolved"),
    ]
    records = []
    for case_id, (original_headers, revisit_headers, fields, _) in enumerate(cases):
        records.append(
            response(
                "full",
                f"http://a.example/{case_id}",
                0,
                *original_headers,
                fields=digest,
            )
        )
        records.append(
            revisit(
                case_id,
                f"https://A.example/{case_id}#top",
                1,
                *revisit_headers,
                fields=fields,
            )
        )
    expected = [
        (str(n), case[-1], b"page" if case[-1] == "resolved" else None)
        for n, case in enumerate(cases)
    ]
    assert_same_rows(
        resolved(frame, records).select("record_id", "outcome", "payload"), expected
    )


def test_merges_only_allowed_headers_and_tolerates_invalid_records(frame):
    url = "http://a.example/"
    original_headers = [
        "Content-Length: 4",
        "Cache-Control: a",
        "cache-control: b",
        "Vary: x",
        "Content-Type: text/html",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "CACHE-CONTROL: c",
        "Expires: soon",
        "Connection: close",
    ]
    records = [
        *[response("full", url, 0, *original_headers)] * 2,
        response("error", url, 1, status=500),
        response("cut", url, 2, fields=["WARC-Truncated: length"]),
        response("undated", url, None),
        response("nowhere", "", 0),
        *[revisit("twice", url, 3, *revisit_headers)] * 2,
        revisit("undated", url, None),
        revisit("nowhere", "", 3),
        record("revisit", "other profile", url, 3, 200, []),
        *[None, b"", b"\xff not a record"],
    ]
    actual_df = resolved(frame, records).selectExpr(
        "record_id", "original_record_id", "http_headers.value"
    )
    merged_row = ("twice", "full", ["4", "x", "text/html", "c", "soon"])
    assert_same_rows(
        actual_df,
        [merged_row, merged_row, ("undated", None, None), ("nowhere", None, None)],
    )
    assert resolved(frame, []).isEmpty()


def test_resolves_long_url_history_across_partitions(frame, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    urls = [f"http://a.example/{rng.choice([0, 0, n % 40])}" for n in range(900)]
    visits = [(f"{n:04d}", url, rng.randrange(99)) for n, url in enumerate(urls)]
    full_responses = [
        visit
        for visit in visits
        if rng.random() < (0.005 if visit[1].endswith("/0") else 0.4)
    ]
    records = [response(*visit, body=visit[0].encode()) for visit in full_responses] + [
        revisit(*visit) for visit in visits
    ]
    expected = []
    for record_id, url, revisit_time in visits:
        prior_responses = [
            (time, response_id.encode())
            for response_id, response_url, time in full_responses
            if response_url == url and time < revisit_time
        ]
        expected.append(
            (record_id, max(prior_responses)[1] if prior_responses else None)
        )
    assert_same_rows(resolved(frame, records).select("record_id", "payload"), expected)
