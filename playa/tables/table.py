"""Append, upsert and delete operations on an external Parquet table in the Spark catalog.

An append is a plain ``insertInto``. All other writes rewrite the affected partitions and swap them in; see
:mod:`playa.tables.partitions`.

A table supports one writer at a time, and a writer fails if it detects a concurrent write. Loads that need to
run concurrently go through :mod:`playa.tables.inbox`.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from playa.folders import count_bytes, find, qualified
from playa.operators.columns import (
    SchemaMismatchError,
    conform_to_schema,
    quoted,
    require_schema,
)
from playa.operators.ranking import first_per_key, prefix_with_hash
from playa.operators.sizing import BROADCAST_ROWS
from playa.scratch import materialize, temporary_scratch
from playa.tables.partitions import Partition, PartitionFolders, PartitionSelection
from playa.tasks import TASK_COLUMN, deal_to_tasks, tune_partition_sizes

# Each month gets one write task per this many shuffle partitions, or more tasks if the month is large.
_PARTITIONS_PER_MONTH_WRITER = 64
# A merge task buffers its rows twice: once sorted for ranking and once for writing.
_ROWS_PER_MERGE_TASK = 500_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, physical layout and merge rules.

    Attributes:
        source: the logical name that jobs and views use to reference the table.
        schema: the table schema.
        partition_by: a non-null, low-cardinality integer column derived from the key, such as the year.
        month_of: a date column in the key used to subpartition by month. The month column is derived automatically.
        sort_by: the sort order within each file. Rows are clustered by the first column.
        key: the non-null columns that identify a row for ``append_new`` and ``merge``.
        precedence: SQL expressions that ``merge`` compares before ``version``, such as source priority.
        version: columns that rank rows with the same key. ``merge`` keeps the row with the highest values.
        optional: columns that a batch may omit.
    """

    source: str
    schema: StructType
    partition_by: str | None = None
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    precedence: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()

    @property
    def ranking(self) -> list[str]:
        """Sort expressions for deduplication. All remaining columns are tiebreakers, so only exact duplicates tie."""
        tiebreakers = [
            quoted(name)
            for name in self.schema.names
            if name not in (*self.key, *self.version)
        ]
        return [*self.precedence, *self.version, *tiebreakers]

    def winners(self, df: DataFrame, existing_df: DataFrame | None = None) -> DataFrame:
        """Return the top-ranked row per key if it is new or outranks the existing row, clustered for writing."""
        candidates_df = conform_to_schema(df, self.schema, self.optional).withColumn(
            "_is_new", F.lit(True)
        )
        if existing_df is not None:
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("_is_new", F.lit(False))
            )
        order = [*(F.expr(expr).desc() for expr in self.ranking), "_is_new"]
        partition_hash = F.hash(
            self.partition_by or F.lit(0),
            F.month(self.month_of) if self.month_of else F.lit(0),
        )
        key = [
            name
            for name in dict.fromkeys([*self.sort_by, *self.key])
            if name in self.key
        ]
        deduplicate = partial(first_per_key, key=prefix_with_hash(key), order=order)
        deduped_df = first_per_key(
            deal_to_tasks(
                candidates_df,
                partition_hash,
                key[:1],
                _ROWS_PER_MERGE_TASK,
                deduplicate,
            ),
            [*key, TASK_COLUMN],
            order,
        )
        return deduped_df.filter("_is_new").drop("_is_new", TASK_COLUMN)

    def widened(self, new_fields: StructType) -> Self:
        return replace(
            self,
            schema=StructType([*self.schema, *new_fields]),
            optional=(*self.optional, *new_fields.names),
        )


class Table:
    """An external Parquet table. Opening it creates the table if needed and completes any interrupted swap."""

    def __init__(self, spark: SparkSession, spec: TableSpec, name: str, location: str):
        self.spark = spark
        self.spec = spec
        self.name = name
        self.location = qualified(spark, location)
        self._partitioning = (
            {spec.partition_by: spec.partition_by} if spec.partition_by else {}
        )
        self._partitioning |= (
            {"month": f"month({spec.month_of})"} if spec.month_of else {}
        )
        self._folders = PartitionFolders(
            spark, name, self.location, list(self._partitioning)
        )
        for schema_path in sorted(
            find(spark, f"{self.location}/added_columns/*/*.parquet")
        ):
            self.spec = self.spec.widened(spark.read.parquet(schema_path).schema)

        create_table(
            spark,
            name,
            self._physical_schema(),
            self._partitioning,
            self._folders.first_generation,
        )
        table_df = spark.table(name)
        require_schema(table_df, self._physical_schema())
        # The catalog puts partition columns last, and inserts resolve columns by position.
        self._stored_schema = table_df.schema
        self._folders.update_catalog()

    def partitions(self) -> list[Partition]:
        return list(self._folders.current())

    def folders(self) -> list[str]:
        """Return the current data directories. Any write that deletes or replaces a row changes this list."""
        return list(self._folders.current().values())

    def read(self, partitions: PartitionSelection = None) -> DataFrame:
        """Read a snapshot of the table or the selected partitions. Later writes do not affect the DataFrame."""
        columns = [quoted(name) for name in self.spec.schema.names]
        if not (partition_paths := self._folders.current(partitions)):
            return self.spark.table(self.name).selectExpr(columns).limit(0)
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.location
        )
        return reader.parquet(*partition_paths.values()).selectExpr(columns)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read existing rows that may share a key with ``df``, to avoid comparing one day against a whole month.

        The scan is pruned to the partitions of ``df`` and their min/max ranges on the first key column.
        """
        # Dropping the count lets Spark optimize away an upstream aggregation in ``df``.
        key_ranges = self._spans(df).drop("rows").collect()
        return self.read(
            [tuple(key_range.partition) for key_range in key_ranges]
        ).filter(self._within(key_ranges))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct table partitions that ``df`` maps to, whether or not they exist yet."""
        return [
            tuple(values)
            for (values,) in df.select(self._partition_values()).distinct().collect()
        ]

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.partitions():
            return df
        key = list(self.spec.key)
        return df.join(self.read_near(df).select(*key).distinct(), key, "left_anti")

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the rows :meth:`merge` would upsert: the top row per key, if it is new or outranks the existing row.

        A single shuffle covers ranking, comparison with existing rows and clustering for the write.
        """
        batch_df = conform_to_schema(df, self.spec.schema, self.spec.optional)
        return self.spec.winners(
            batch_df, self._contested_by(batch_df) if self.partitions() else None
        )

    def append(self, df: DataFrame) -> None:
        """Append all rows of ``df``. A batch with a schema mismatch is rejected before anything is written."""
        batch_df = self._laid_out(df)
        with self._folders.appending():
            batch_df.write.insertInto(self.name)
        # A streaming micro-batch has its own session, so this session needs a refresh to see the insert.
        self.spark.catalog.refreshTable(self.name)

    def append_new(self, df: DataFrame) -> None:
        """Append only rows whose key is not in the table, so a rerun completes a partial load idempotently."""
        self.append(self.unseen(df))

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, keeping the top-ranked row per key. Idempotent and independent of batch order.

        Only partitions with changed rows are rewritten, all in one swap. A replayed batch writes nothing.
        """
        if not self.partitions():
            self._swap_in(self._sorted(self._checked(self.changes(df))), None)
            return
        with temporary_scratch(self.spark):
            self.store_changes(materialize(self.changes(df)))

    def store_changes(self, changes_df: DataFrame) -> None:
        """Complete a merge from the materialized result of :meth:`changes`, which is already clustered."""
        if not self.partitions():
            self._swap_in(self._sorted(self._checked(changes_df)), None)
        else:
            self._swap_groups(changes_df, self._checked(changes_df), self.spec.key)

    def replace(self, df: DataFrame, partitions: PartitionSelection = None) -> None:
        """Overwrite the whole table, or the given partitions, with ``df``."""
        has_layout = self._partitioning or self.spec.sort_by
        self._swap_in(
            self._laid_out(df) if has_layout else self._checked(df), partitions
        )

    def replace_groups(
        self, groups_df: DataFrame, df: DataFrame, on: Collection[str] = ()
    ) -> None:
        """Replace existing rows matching ``groups_df`` with ``df``. ``on`` defaults to all ``groups_df`` columns.

        The join keys must determine the partition. Keys are broadcast for partitions with few groups, so their
        remaining rows are copied without a shuffle, regardless of how many groups other partitions have.
        """
        if not self.partitions():
            self.replace(df)
        else:
            self._swap_groups(groups_df, self._clustered(df), on or groups_df.columns)

    def delete_where(self, condition: Column | str) -> int:
        """Delete rows where ``condition`` is true (not false or null) and return the number deleted.

        The remaining rows in affected partitions are already clustered, so they are copied without a shuffle.
        """
        predicate = F.expr(condition) if isinstance(condition, str) else condition
        counts = (
            self.read()
            .filter(predicate)
            .groupBy(self._partition_values())
            .count()
            .collect()
        )
        if affected := [tuple(partition) for partition, _ in counts]:
            size_bytes = sum(
                count_bytes(self.spark, path)
                for path in self._folders.current(affected).values()
            )
            remaining_df = tune_partition_sizes(self.read(affected), size_bytes).filter(
                ~predicate.eqNullSafe(True)
            )
            self._swap_in(self._sorted(self._checked(remaining_df)), affected)
        num_deleted = sum(count for _, count in counts)
        logger.info("deleted %d rows from %s", num_deleted, self.name)
        return num_deleted

    def truncate(self) -> None:
        """Delete all rows but keep the table definition. No data is read or written."""
        with self._folders.swapping(None):
            logger.info("emptying %s", self.name)

    def compact(self, partitions: PartitionSelection = None) -> None:
        """Compact the small files left by appends into sorted files of Spark's advisory partition size."""
        self.replace(self.read(partitions), partitions)

    def add_column(self, name: str, data_type: DataType) -> None:
        """Add a column without rewriting data. It is null for existing rows and for batches that omit it."""
        if name.lower() in map(str.lower, self._stored_schema.names):
            raise SchemaMismatchError(name, "is in the table already")
        new_fields = StructType([StructField(name, data_type)])
        # Persist the column's schema in an empty file, for processes that start without a metastore.
        schema_path = f"{self.location}/added_columns/{len(self.spec.schema):05d}"
        self.spark.range(0, numPartitions=1).select(
            F.lit(None).cast(data_type).alias(name)
        ).write.parquet(schema_path)
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({quoted(name)} {data_type.simpleString()})"
        )
        self.spec, self._stored_schema = (
            self.spec.widened(new_fields),
            self.spark.table(self.name).schema,
        )

    def superseded_folders(self) -> list[str]:
        """Return directories the table no longer references. They can be deleted once older queries finish."""
        return self._folders.superseded()

    def release_superseded(self) -> None:
        """Delete superseded directories written by this instance. DataFrames that still reference them will fail."""
        self._folders.release_superseded()

    def _physical_schema(self) -> StructType:
        derived = [
            StructField(name, IntegerType())
            for name in self._partitioning
            if name != self.spec.partition_by
        ]
        return StructType([*self.spec.schema, *derived])

    def _partition_values(self) -> Column:
        return F.expr(f"array({', '.join(self._partitioning.values())})")

    def _spans(self, df: DataFrame) -> DataFrame:
        """Return the row count and the min/max of the first key column for each table partition in ``df``."""
        key_col = F.col(self.spec.key[0])
        # Cast the bounds to strings, since not every Spark date round-trips through Python's date type.
        bounds = F.min(key_col).cast("string").alias("lowest"), F.max(key_col).cast(
            "string"
        ).alias("highest")
        return df.groupBy(self._partition_values().alias("partition")).agg(
            F.count("*").alias("rows"), *bounds
        )

    def _within(self, key_ranges: Collection[Row]) -> Column:
        return _any_of(
            [
                F.col(self.spec.key[0]).between(bounds.lowest, bounds.highest)
                for bounds in key_ranges
            ]
        )

    def _sparse_and_dense(
        self, counts: Mapping[Partition, int]
    ) -> tuple[list[Partition], list[Partition]]:
        """Split existing partitions into those with the lowest ``counts`` that fit in one broadcast, and the rest."""
        partitions = sorted(self._folders.current(counts), key=counts.get)
        num_broadcastable = sum(
            total <= BROADCAST_ROWS for total in accumulate(map(counts.get, partitions))
        )
        return partitions[:num_broadcastable], partitions[num_broadcastable:]

    def _keys_in(
        self, df: DataFrame, partitions: Collection[Partition], key: Collection[str]
    ) -> DataFrame:
        return df.filter(
            self._partition_values().isin([F.lit(list(part)) for part in partitions])
        ).select(*key)

    def _contested_by(self, batch_df: DataFrame) -> DataFrame:
        """Like :meth:`read_near`, but semi-join partitions with few incoming rows: two late days may span a month."""
        key = list(self.spec.key)
        partition_stats = self._spans(batch_df).collect()
        sparse, dense = self._sparse_and_dense(
            {tuple(stats.partition): stats.rows for stats in partition_stats}
        )
        matched_df = self.read(sparse).join(
            F.broadcast(self._keys_in(batch_df, sparse, key)), key, "left_semi"
        )
        return (
            self.read(dense)
            .unionByName(matched_df)
            .filter(self._within(partition_stats))
        )

    def _checked(self, df: DataFrame) -> DataFrame:
        batch_df = conform_to_schema(df, self.spec.schema, self.spec.optional)
        partition_cols = {
            name: F.coalesce(
                F.expr(expr), F.raise_error(f"{expr} is null in {self.name}")
            )
            for name, expr in self._partitioning.items()
        }
        return batch_df.withColumns(partition_cols).selectExpr(
            *map(quoted, self._stored_schema.names)
        )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Cluster rows with a rebalance hint, which unlike ``repartition`` can split a skewed key across files."""
        batch_df = self._checked(df)
        cluster_cols = self.spec.sort_by[:1]
        if not self.spec.month_of:
            return batch_df.hint("rebalance", *self._partitioning, *cluster_cols)
        # Limit the writers per month; otherwise every task would write a small file for every month.
        num_writers = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // _PARTITIONS_PER_MONTH_WRITER
            + 1
        )
        bucketed_df = batch_df.withColumn(
            "_writer", F.pmod(F.xxhash64(*cluster_cols or self.spec.key), num_writers)
        )
        return bucketed_df.hint("rebalance", *self._partitioning, "_writer").drop(
            "_writer"
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return self._sorted(self._clustered(df))

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_cols = [*self._partitioning, *self.spec.sort_by]
        return df.sortWithinPartitions(*sort_cols) if sort_cols else df

    def _swap_groups(
        self, groups_df: DataFrame, clustered_df: DataFrame, on: Collection[str]
    ) -> None:
        counts = groups_df.groupBy(self._partition_values()).count().collect()
        if affected := {tuple(partition): count for partition, count in counts}:
            sparse, dense = self._sparse_and_dense(affected)
            sparse_df = self.read(sparse).join(
                F.broadcast(self._keys_in(groups_df, sparse, on)), list(on), "left_anti"
            )
            dense_df = self.read(dense).join(
                self._keys_in(groups_df, dense, on), list(on), "left_anti"
            )
            self._swap_in(
                self._sorted(
                    self._checked(sparse_df.union(dense_df)).union(clustered_df)
                ),
                list(affected),
            )

    def _swap_in(self, df: DataFrame, partitions: PartitionSelection) -> None:
        with self._folders.swapping(partitions) as output_path:
            df.write.partitionBy(*self._partitioning).parquet(output_path)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_cols: Collection[str],
    location: str,
) -> None:
    """Create an external Parquet table if it does not already exist in the catalog."""
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partition_clause} LOCATION ?",
        [location],
    )


def _any_of(conditions: list[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, which stays shallow even for decades of monthly partitions."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
