"""Ingest source files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.sources.landing import OBJECT_ORDER, filter_listed_objects
from playa.tables import Table


def land_objects(bronze_table: Table, objects: DataFrame) -> None:
    """Append objects with new keys, including malformed objects. Existing objects are never updated."""
    bronze_table.append(
        new_objects(objects, bronze_table).withColumn(
            "ingest_date", F.to_date("last_modified")
        )
    )


def new_objects(objects: DataFrame, target_table: Table) -> DataFrame:
    """Return the objects not yet in ``target_table``, which can be any table keyed by ``object_key``."""
    if not target_table.partitions():
        return objects
    return filter_listed_objects(
        objects, target_table.unseen(objects.select(*OBJECT_ORDER))
    )
