"""Read county attributes from zipped shapefiles without extracting the geometry.

Archives are distributed across Spark tasks. Each task holds one decompressed attribute table at a time.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from playa.schemas import STRING, TIMESTAMP, struct_of

# Attributes to extract. The DBF field names are uppercase.
ATTRIBUTES = ("geoid", "namelsad", "intptlat", "intptlon")
OPTIONAL_ATTRIBUTES = ("aland",)

# Maps the code page in a shapefile's .cpg file to a Python codec. Other values default to UTF-8.
CODE_PAGES = {b"ISO-8859-1": "latin-1", b"1252": "cp1252"}

_DECODED_SCHEMA = struct_of(
    object_key=STRING,
    last_modified=TIMESTAMP,
    problem=STRING,
    records=ArrayType(
        struct_of(**dict.fromkeys(ATTRIBUTES + OPTIONAL_ATTRIBUTES, STRING))
    ),
)

# A dBASE III header has one (record count, header size, record size) block, followed by a (name, width)
# descriptor block for each field.
_BLOCK_BYTES = 32
_HEADER_FORMAT = "<4xIHH20x"
_FIELD_DESCRIPTOR_FORMAT = "<11s5xB15x"
_END_OF_FIELDS = b"\r"
_DELETED_FLAG = b"*"

_CORRUPT_ARCHIVE_ERRORS = (
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zipfile.BadZipFile,
    zlib.error,
)


def decode_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per archive, with either its parsed ``records`` or an error message in ``problem``."""
    arrow_schema = to_arrow_schema(_DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                (archive,) = batch.slice(row_index, 1).to_pylist()
                try:
                    archive["records"] = read_attributes(archive["payload"])
                except _CORRUPT_ARCHIVE_ERRORS as error:
                    archive["problem"] = f"{type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pylist([archive], arrow_schema)

    return archives_df.select("object_key", "last_modified", "payload").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )


def scan_county_archives(archives_df: DataFrame) -> DataFrame:
    """Return one row per record, numbered from 1. An unreadable archive yields a placeholder row numbered 0."""
    records = F.coalesce("records", F.array(F.lit(None)))
    return (
        decode_archives(archives_df)
        .select("object_key", F.posexplode(records).alias("position", "record"))
        .selectExpr(
            "object_key",
            "if(record IS NULL, 0, position + 1) AS record_no",
            "record IS NOT NULL AS readable",
            *(f"record.{name}" for name in ATTRIBUTES),
        )
    )


def read_attributes(payload: bytes) -> list[dict[str, str | None]]:
    """Return the non-deleted attribute records of the shapefile whose name sorts first in the archive."""
    with zipfile.ZipFile(io.BytesIO(payload)) as archive:
        members = archive.namelist()
        shapefiles = [name for name in members if name.endswith(".shp")]
        if not shapefiles:
            raise ValueError("there is no shapefile in the archive")
        stem = min(shapefiles).removesuffix(".shp")
        code_page = (
            archive.read(f"{stem}.cpg").strip() if f"{stem}.cpg" in members else b""
        )
        return _read_dbase(
            archive.read(f"{stem}.dbf"), CODE_PAGES.get(code_page, "utf-8")
        )


def _read_dbase(dbf_bytes: bytes, encoding: str) -> list[dict[str, str | None]]:
    record_count, header_size, record_size = struct.unpack_from(
        _HEADER_FORMAT, dbf_bytes
    )
    spans = _attribute_spans(dbf_bytes[:header_size], record_size)
    end = header_size + record_count * record_size
    if end > len(dbf_bytes):
        raise ValueError("the attribute table is cut off")
    records = (
        dbf_bytes[start : start + record_size]
        for start in range(header_size, end, record_size)
    )
    error_modes = {
        name: "strict" if name in ATTRIBUTES else "replace" for name in spans
    }
    return [
        {
            name: record[span].decode(encoding, error_modes[name]).strip(" ") or None
            for name, span in spans.items()
        }
        for record in records
        if not record.startswith(_DELETED_FLAG)
    ]


def _attribute_spans(header: bytes, record_size: int) -> dict[str, slice]:
    """Return each attribute's byte range within a record, accounting for the leading deletion flag."""
    spans, start = {}, len(_DELETED_FLAG)
    for offset in range(_BLOCK_BYTES, len(header), _BLOCK_BYTES):
        if header.startswith(_END_OF_FIELDS, offset):
            break
        name, width = struct.unpack_from(_FIELD_DESCRIPTOR_FORMAT, header, offset)
        spans[name.partition(b"\0")[0].decode("latin-1")] = slice(start, start + width)
        start += width
    if start > record_size:
        raise ValueError("the fields are wider than a record")
    if missing := [name.upper() for name in ATTRIBUTES if name.upper() not in spans]:
        raise ValueError(f"the attribute table lacks {', '.join(missing)}")
    return {
        name: spans[name.upper()]
        for name in ATTRIBUTES + OPTIONAL_ATTRIBUTES
        if name.upper() in spans
    }
