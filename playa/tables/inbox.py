"""Concurrent loads into a keyed table, without locks or retries.

Each load is written to its own folder and then registered as one partition of a staging table (the inbox),
so it becomes visible atomically. A view selects the latest version of each key across the target table and
its inbox. The result is independent of load order, so loads cannot conflict. A single maintenance job later
merges the inbox into the target table.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from playa import folders
from playa.operators.columns import conform_to_schema, quoted
from playa.schemas import STRING
from playa.tables.lakehouse import Lakehouse
from playa.tables.partitions import COMPLETE_MARKER
from playa.tables.table import TableSpec, create_table

_MERGED_MARKER = "_MERGED"

_LATEST_VERSIONS_SQL = """
SELECT {columns}
FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {newest_first}) AS position
    FROM (SELECT {columns} FROM {inbox} UNION ALL SELECT {columns} FROM {table})
)
WHERE position = 1
"""


class Inbox:
    """Staging table for a keyed table. Readers query the view whose source name is ``live_source``."""

    def __init__(self, lake: Lakehouse, spec: TableSpec):
        self.spark = lake.spark
        self.table = lake.table(spec)
        spec = self.table.spec
        self.name = lake.name_of(f"{spec.source}_inbox")
        self.location = lake.folder_of(f"{spec.source}_inbox")
        self.live_source = f"{spec.source}_live"
        schema = StructType([*spec.schema.fields, StructField("load_id", STRING)])
        create_table(self.spark, self.name, schema, ["load_id"], self.location)
        for load_id in self.pending_loads():
            self._show(load_id)
        statement = _LATEST_VERSIONS_SQL.format(
            columns=", ".join(map(quoted, spec.schema.names)),
            key=", ".join(spec.key),
            newest_first=", ".join(f"{sort_expr} DESC" for sort_expr in spec.ranking),
            inbox=self.name,
            table=self.table.name,
        )
        lake.create_view(self.live_source, statement, replace=False)

    def submit(self, batch_df: DataFrame) -> None:
        """Stage a batch and make it visible to readers. Safe for concurrent writers.

        Reads and merges already deduplicate by key, so the batch is written without a shuffle.
        """
        load_id, spec = uuid.uuid4().hex, self.table.spec
        conform_to_schema(batch_df, spec.schema, spec.optional).write.parquet(
            self._folder(load_id)
        )
        folders.touch(self.spark, f"{self._folder(load_id)}/{COMPLETE_MARKER}")
        self._show(load_id)

    def read(self) -> DataFrame:
        """Return the current rows of the live view, deduplicating only the keys present in the inbox.

        The view cannot use this optimization: it would list the inbox once per reference, and a concurrent load
        might appear in only one of those listings.
        """
        pending_ids = self.pending_loads()
        target_df = self.table.read()
        key_cols = list(self.table.spec.key)
        if not pending_ids:
            return target_df
        staged_df = self._rows_of(pending_ids)
        latest_df = self.table.spec.winners(
            target_df.join(staged_df, key_cols, "left_semi").unionByName(staged_df)
        )
        return latest_df.unionByName(target_df.join(staged_df, key_cols, "left_anti"))

    def pending_loads(self) -> set[str]:
        """Return the IDs of completed loads that have not been merged into the target table."""
        return self._loads_marked(COMPLETE_MARKER) - self._loads_marked(_MERGED_MARKER)

    def merge_pending(self) -> None:
        """Merge pending loads into the target table without blocking readers or writers.

        A merged load's partition is not dropped until the next call, so an in-flight query that listed the
        table before this merge can still read the load from the inbox.
        """
        merged_ids = self._loads_marked(_MERGED_MARKER)
        for (partition,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
            if (load_id := partition.removeprefix("load_id=")) in merged_ids:
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION (load_id = '{load_id}')"
                )
        if pending_ids := self.pending_loads():
            self.table.merge(self._rows_of(pending_ids))
        for load_id in pending_ids:
            folders.touch(self.spark, f"{self._folder(load_id)}/{_MERGED_MARKER}")

    def _rows_of(self, load_ids: set[str]) -> DataFrame:
        return self.spark.read.schema(self.table.spec.schema).parquet(
            *map(self._folder, load_ids)
        )

    def _show(self, load_id: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}')"
        )

    def _folder(self, load_id: str) -> str:
        return f"{self.location}/load_id={load_id}"

    def _loads_marked(self, marker: str) -> set[str]:
        paths = folders.find(self.spark, f"{self._folder('*')}/{marker}")
        return {path.split("/")[-2].removeprefix("load_id=") for path in paths}
