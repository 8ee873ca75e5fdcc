"""Read web archives (WARC, ISO 28500) into DataFrames with one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playa.operators.columns import with_columns_no_pushdown

_HEADER_SEPARATOR = "\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 64


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped archives of up to 2 GB each into ``file``, ``record_no`` and binary ``record`` columns.

    A truncated or corrupt archive yields the records before the error, followed by one null record.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "record_no": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                records = enumerate(_split_archive(content.as_py()))
                while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                    yield pa.record_batch(
                        [[file_path] * len(chunk), *zip(*chunk, strict=True)], schema
                    )

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        extract_records, "file string, record_no long, record binary"
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each ``record`` into its WARC fields, HTTP status and headers (for responses), and raw payload.

    Missing or malformed fields are null. Headers are arrays of ``name`` and ``value`` structs in their original order.
    """

    def get_field(name: str) -> Column:
        return F.get("fields", F.array_position("names", name).cast("int") - 1)["value"]

    block = F.col("block")
    http_head = F.col("http_head")
    content_length = F.coalesce(get_field("content-length").try_cast("int"), F.lit(0))
    parsed_df = (
        with_columns_no_pushdown(records_df.select("record"), record=F.col("record"))
        .withColumn("head", _extract_header_block(F.col("record")))
        .withColumn("fields", _parse_header_fields(F.col("head")))
        .withColumn(
            "names", F.transform("fields", lambda field: F.lower(field["name"]))
        )
        .withColumn(
            "block",
            F.substr("record", _body_start_position(F.col("head")), content_length),
        )
        .withColumn(
            "http_head",
            F.when(F.startswith(block, F.lit(b"HTTP/")), _extract_header_block(block)),
        )
    )
    columns = {
        "record_id": get_field("warc-record-id"),
        "warc_type": F.lower(get_field("warc-type")),
        "target_uri": F.btrim(get_field("warc-target-uri"), F.lit("<>")),
        "warc_date": get_field("warc-date").try_cast("timestamp_ntz"),
        "profile": get_field("warc-profile"),
        "payload_digest": get_field("warc-payload-digest"),
        "incomplete": F.coalesce(
            get_field("warc-truncated"), get_field("warc-segment-number")
        ),
        "http_status": F.regexp_extract(http_head, r"\AHTTP/\S+ +(\d{3})", 1).try_cast(
            "int"
        ),
        "http_headers": _parse_header_fields(http_head),
        "payload": F.coalesce(F.substr(block, _body_start_position(http_head)), block),
    }
    return with_columns_no_pushdown(parsed_df, **columns).select(*columns)


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, which must be given in lower case."""
    return F.get(F.filter(headers, lambda field: F.lower(field["name"]) == name), 0)[
        "value"
    ]


def _extract_header_block(message: Column) -> Column:
    return F.substring_index(message.cast("string"), _HEADER_SEPARATOR, 1)


def _body_start_position(header_block: Column) -> Column:
    return F.octet_length(header_block) + len(_HEADER_SEPARATOR) + 1


def _parse_header_fields(header_block: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t"))
        return F.struct(F.trim(name).alias("name"), value.alias("value"))

    lines = F.split(
        F.regexp_replace(F.make_valid_utf8(header_block), r"\r\n[ \t]+", " "), "\r\n"
    )
    return F.transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def _split_archive(content: bytes) -> Iterator[bytes | None]:
    stream = io.BytesIO(content)
    stream = (
        gzip.GzipFile(fileobj=stream) if content.startswith(_GZIP_MAGIC) else stream
    )
    try:
        while first_line := stream.readline():
            if first_line.strip():
                yield _read_record(bytearray(first_line), stream)
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(headers: bytearray, stream: io.BufferedIOBase) -> bytes:
    while (line := stream.readline()).strip():
        headers += line
    length = _CONTENT_LENGTH.search(headers)
    if (
        not headers.startswith(b"WARC/")
        or not length
        or len(block := stream.read(int(length[1]))) < int(length[1])
    ):
        raise ValueError("not a whole record")
    return bytes(headers) + line + block
