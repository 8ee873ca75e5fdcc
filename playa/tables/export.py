"""Export tables to another catalog, such as an Iceberg catalog shared with other query engines."""

from collections.abc import Collection

from pyspark.sql import functions as F

from playa.tables.table import Table


def export_table(table: Table, target: str, provider: str = "iceberg") -> None:
    """Create or replace the ``target`` table with the data and partitioning of ``table``.

    The session must be configured with the provider's JAR and the target catalog. Spark's built-in catalog
    does not support replacing tables.
    """
    writer = (
        table.read()
        .writeTo(target)
        .using(provider)
        .tableProperty("write.format.default", "parquet")
    )
    if table.spec.partition_by:
        writer = writer.partitionedBy(table.spec.partition_by)
    if table.spark.catalog.tableExists(target):
        writer.createOrReplace()
    else:
        writer.create()


def export_partitions(table: Table, target: str, partitions: Collection[int]) -> None:
    """Overwrite the given partitions of an exported table in a single commit of the target's table format."""
    if not table.spec.partition_by:
        raise ValueError(f"{table.name} has no partitions")
    table.read(partitions).writeTo(target).overwrite(
        F.col(table.spec.partition_by).isin(*partitions)
    )
