"""Batch and streaming readers for raw Parquet feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playa.folders import count_bytes
from playa.tasks import tune_partition_sizes


def read_raw(spark: SparkSession, data_dir: str, feed_name: str) -> DataFrame:
    """Read ``<data_dir>/<feed_name>.parquet``, inferring the schema from the files.

    Loads must fail on a missing column, which an explicit schema would silently fill with nulls.
    """
    return read_feed(spark, f"{data_dir}/{feed_name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the Parquet files at ``path`` with a bounded row count per partition; see :func:`tune_partition_sizes`."""
    return tune_partition_sizes(spark.read.parquet(path), count_bytes(spark, path))


def stream_raw(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``folder``."""
    return create_file_stream_reader(spark, batch_bytes).schema(schema).parquet(folder)


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a reader for new files of any age; by default Spark ignores those a week older than the latest.

    If ``batch_bytes`` is set, a backlog is processed oldest first in micro-batches of roughly that size.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
