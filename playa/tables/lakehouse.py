"""Manage a database of bronze, silver and gold tables."""

import uuid
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from playa import folders
from playa.operators.columns import quoted
from playa.scratch import new_folder
from playa.tables.table import Table, TableSpec


class MissingTableError(LookupError):
    """Raised when a report requires a table that has not been loaded yet."""


class Lakehouse:
    """A database and its storage location, both created on first use.

    Jobs look up tables and views by source name. ``table_names`` overrides a source's catalog name,
    for reports that expect a different one.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark, self.database = spark, database
        self.location = folders.qualified(spark, location)
        self._table_names = dict(table_names or {})
        self._open_tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION ?",
            [self.location],
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty lakehouse in the cluster's shared scratch folder."""
        return cls(spark, f"playa_{uuid.uuid4().hex}", new_folder(spark, "lakehouse"))

    def name_of(self, source: str) -> str:
        """Return the qualified catalog name of a table or view, quoted for use in SQL."""
        return (
            f"{quoted(self.database)}.{quoted(self._table_names.get(source, source))}"
        )

    def folder_of(self, source: str) -> str:
        return f"{self.location}/{source}"

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it does not exist."""
        if spec.source not in self._open_tables:
            table = Table(
                self.spark, spec, self.name_of(spec.source), self.folder_of(spec.source)
            )
            self._open_tables.setdefault(spec.source, table)
        return self._open_tables[spec.source]

    def stored_sources(self) -> set[str]:
        """Return the lakehouse's folder names, whether or not their tables are registered in the catalog."""
        return {
            path.rpartition("/")[2]
            for path in folders.find(self.spark, self.folder_of("*"))
        }

    def require(self, spec: TableSpec) -> None:
        """Raise :class:`MissingTableError` if the table has never been written. An empty table passes."""
        if spec.source not in self.stored_sources():
            raise MissingTableError(
                f"no load has written {spec.source} in {self.location} yet"
            )

    def read(self, spec: TableSpec) -> DataFrame:
        self.require(spec)
        return self.table(spec).read()

    def create_view(self, source: str, statement: str, replace: bool = True) -> None:
        """Create a view. Replacement is not atomic, so concurrent readers may briefly find the view missing."""
        command = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
        self.spark.sql(f"{command} {self.name_of(source)} AS {statement}")

    def view(self, source: str) -> DataFrame:
        return self.spark.table(self.name_of(source))
