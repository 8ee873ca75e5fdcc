"""Read, stream and list objects in landing folders."""

from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playa.folders import list_empty_files, qualified
from playa.functions.dates import from_micros, instant
from playa.functions.object_keys import file_time, folder_of
from playa.operators.ordered import with_previous_value
from playa.operators.ranking import latest_per_key
from playa.scratch import materialize
from playa.sources.raw import create_file_stream_reader
from playa.tasks import cap_setting

Extension = Literal["json", "zip"]

# Order objects by modification time rather than the timestamp in the file name; the key breaks ties.
OBJECT_ORDER = ("last_modified", "object_key")

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class EmptyBronzeError(RuntimeError):
    """Raised when a load requires at least one bronze object and finds none."""


class ObjectStream(NamedTuple):
    """A stream of non-empty files, plus a static DataFrame of the zero-byte files that Spark's file sources skip."""

    arrivals: DataFrame
    empty: DataFrame


def read_objects(spark: SparkSession, folder: str, extension: Extension) -> DataFrame:
    """Recursively read all files with ``extension``, including empty ones, keyed by path relative to ``folder``.

    JSON payloads are strings and zip payloads are binary.
    """
    folder = qualified(spark, folder)
    return _load_objects(spark.read, folder, extension).unionByName(
        _list_empty_objects(spark, folder, extension)
    )


def stream_objects(
    spark: SparkSession,
    folder: str,
    extension: Extension,
    batch_bytes: int | None = None,
) -> ObjectStream:
    """Read the same objects as :func:`read_objects`, as a stream.

    By default, Spark launches one task per file in a micro-batch to look up its size, then one per few files in
    each subsequent job. Both are capped at the larger of the shuffle partition count and the default parallelism.
    """
    folder = qualified(spark, folder)
    max_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    cap_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", max_tasks
    )
    stream_df = _load_objects(
        create_file_stream_reader(spark, batch_bytes), folder, extension
    ).coalesce(max_tasks)
    return ObjectStream(stream_df, _list_empty_objects(spark, folder, extension))


def _list_empty_objects(
    spark: SparkSession, folder: str, extension: Extension
) -> DataFrame:
    mtimes = {
        path: mtime
        for path, mtime in list_empty_files(spark, folder)
        if path.endswith(f".{extension}")
    }
    listing = pa.table(
        {
            "path": pa.array(mtimes.keys(), pa.string()),
            "time": pa.array(mtimes.values(), pa.int64()),
        }
    )
    files_df = spark.createDataFrame(listing).withColumn("content", F.lit(b""))
    return _files_to_objects(files_df, folder, extension, F.col("time") * 1000)


def _load_objects(
    reader: DataFrameReader | DataStreamReader, folder: str, extension: Extension
) -> DataFrame:
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(recursiveFileLookup=True, pathGlobFilter=f"*.{extension}")
        .load(folder)
    )
    # Filters on _metadata let Spark skip files without opening them; filters on modificationTime do not.
    return _files_to_objects(
        files_df, folder, extension, F.unix_micros("_metadata.file_modification_time")
    )


def _files_to_objects(
    files_df: DataFrame, folder: str, extension: Extension, modified_micros: Column
) -> DataFrame:
    return files_df.select(
        F.substr("path", F.lit(len(f"{folder}/") + 1)).alias("object_key"),
        from_micros(modified_micros).alias("last_modified"),
        F.col("content")
        .cast("string" if extension == "json" else "binary")
        .alias("payload"),
    )


def require_objects(objects_df: DataFrame, source: str) -> None:
    if objects_df.isEmpty():
        raise EmptyBronzeError(f"bronze holds no {source} object")


def get_latest_objects(objects_df: DataFrame) -> DataFrame:
    """Return the latest object in each ``folder``."""
    return latest_per_key(
        objects_df.withColumn("folder", folder_of("object_key")),
        ["folder"],
        OBJECT_ORDER,
    )


def filter_listed_objects(objects_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Filter ``objects_df`` to the objects in a listing of keys and modification times.

    A load only needs a few recent objects. Selecting them by metadata and pushing their minimum
    modification time down to the scan avoids reading older payloads.
    """
    (min_mtime,) = listing_df.agg(F.min("last_modified")).first()
    if min_mtime is None:
        return objects_df.limit(0)
    return objects_df.filter(F.col("last_modified") >= instant(min_mtime)).join(
        listing_df, "object_key", "left_semi"
    )


def summarise_folders(objects_df: DataFrame) -> DataFrame:
    """Return the latest object, object count, empty object count and total size per folder."""
    size = F.octet_length("payload")
    listing_df = objects_df.select(
        folder_of("object_key").alias("folder"), *OBJECT_ORDER, size.alias("size")
    )
    return listing_df.groupBy("folder").agg(
        F.max_by("object_key", F.struct(*OBJECT_ORDER)).alias("object_key"),
        F.max("last_modified").alias("last_modified"),
        F.count("*").alias("object_count"),
        F.count_if(F.col("size") == 0).alias("empty_count"),
        F.sum("size").alias("total_bytes"),
    )


def describe_objects(bronze_df: DataFrame, extension: Extension) -> DataFrame:
    """Return a bronze table's inventory: the location, timestamps, size and checksum of each object."""
    return bronze_df.select(
        "object_key",
        folder_of("object_key").alias("folder"),
        file_time("object_key", extension).alias("file_date"),
        "last_modified",
        "ingest_date",
        F.octet_length("payload").cast("bigint").alias("size_bytes"),
        F.sha2("payload", 256).alias("sha256"),
    )


def flag_consecutive_duplicates(inventory_df: DataFrame) -> DataFrame:
    """Add ``same_as_previous``, true when an object's checksum matches the previous object's in its folder."""
    # Materialize first, or sampling the range boundaries would read and hash every payload a second time.
    lagged_df = with_previous_value(
        materialize(inventory_df), ["folder"], OBJECT_ORDER, "sha256", "previous_sha256"
    )
    return lagged_df.selectExpr(
        *inventory_df.columns, "sha256 <=> previous_sha256 AS same_as_previous"
    )
