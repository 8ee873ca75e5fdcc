"""Replay historical data as a stream to rebuild a streaming job's tables from scratch.

Each function writes the history to a new folder in batches. After each batch it yields a stream over
that folder for the caller to run the job on.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playa.folders import make_folder, qualified
from playa.operators.batches import split_by_arrival
from playa.scratch import new_folder
from playa.sources.landing import Extension, ObjectStream, stream_objects
from playa.sources.raw import stream_raw


def replay_rows(
    rows: DataFrame, schema: StructType, arrival_col: str, batches: int
) -> Iterator[DataFrame]:
    """Replay a raw feed as Parquet files, ordered by ``arrival_col``.

    In arrival order, each file contains every location, and many thousands of names overflow Parquet's dictionary.
    They then fall back to plain encoding, which Zstandard compresses far better than the default codec.
    """
    folder = new_folder(rows.sparkSession, "replay")
    for batch_df in split_by_arrival(rows, arrival_col, batches):
        batch_df.write.mode("append").option("compression", "zstd").parquet(folder)
        yield stream_raw(rows.sparkSession, folder, schema)


def replay_objects(
    objects_df: DataFrame, extension: Extension, batches: int
) -> Iterator[ObjectStream]:
    """Replay stored objects as individual files, oldest first.

    Some keys are not valid paths, and some filesystems cannot set modification times. Files are therefore
    named by a hash of their key, and the stream restores the original key and timestamp with a join.

    Spark has no sink for individual files, so Arrow writes them. If Arrow cannot access the filesystem, the
    objects are replayed as rows instead, which produces an equivalent stream.
    """
    spark = objects_df.sparkSession
    folder = qualified(spark, new_folder(spark, "replay"))
    try:
        filesystem, path = FileSystem.from_uri(quote(folder, safe=":/@"))
    except (OSError, ValueError):
        for stream_df in replay_rows(
            objects_df, objects_df.schema, "last_modified", batches
        ):
            yield ObjectStream(stream_df, objects_df.limit(0))
        return
    make_folder(spark, folder)
    named_df = objects_df.withColumn(
        "file_name", F.concat(F.sha2("object_key", 256), F.lit(f".{extension}"))
    )

    def restore_metadata(files_df: DataFrame) -> DataFrame:
        payloads_df = files_df.selectExpr("object_key AS file_name", "payload")
        return payloads_df.join(named_df.drop("payload"), "file_name").select(
            *objects_df.columns
        )

    for batch_df in split_by_arrival(named_df, "last_modified", batches):
        _write_files(batch_df, filesystem, path)
        yield ObjectStream(
            *map(restore_metadata, stream_objects(spark, folder, extension))
        )


def _write_files(files_df: DataFrame, filesystem: FileSystem, path: str) -> None:
    """Write each ``payload`` to a file from the executors. Task retries overwrite the same files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, payload in zip(
                batch["file_name"], batch["payload"], strict=True
            ):
                with filesystem.open_output_stream(f"{path}/{file_name}") as file:
                    file.write(payload.as_buffer())
            yield batch.select(["file_name"])

    written_df = files_df.selectExpr(
        "file_name", "binary(payload) AS payload"
    ).mapInArrow(write, "file_name string")
    written_df.write.format("noop").mode("append").save()
