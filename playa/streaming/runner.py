"""Run a streaming query until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from playa.tables import Lakehouse


def process_available_batches(
    lake: Lakehouse,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Pass each available micro-batch and its ID to ``write_batch``, resuming from the job's checkpoint."""
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", lake.folder_of(f"progress/{job_name}"))
        .trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
