"""Lakehouse storage layer: Parquet tables and views in the Spark catalog."""

from playa.tables.lakehouse import Lakehouse
from playa.tables.table import Table, TableSpec

__all__ = ["Lakehouse", "Table", "TableSpec"]
