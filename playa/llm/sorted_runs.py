"""LSM-style storage in levels of immutable runs: bucketed, sorted Parquet that Spark joins without a shuffle."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from playa.folders import ManagedFolders, find

_COMPLETE_RUN = re.compile(r"(.*/run-(\d+)-(\d+)-(\d+)-(\d+)-\w+)/_SUCCESS")
_WRITE_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class Run(NamedTuple):
    """A sorted run containing batches ``first`` through ``last``, inclusive."""

    folder: str
    level: int
    first: int
    last: int
    buckets: int


class SortedRuns:
    """Single-writer store of sorted runs in ``folder``. Compaction merges ``fan_in`` runs into one at the next level.

    The directory names of committed runs are the only state, so an interrupted write leaves the store unchanged. A new
    store takes its bucket count from ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        fan_in: int,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._key = key
        self._fan_in = fan_in
        self._written = ManagedFolders(spark)

    def live(self) -> list[Run]:
        """Return the committed runs not superseded by compaction, oldest first."""
        matches = map(
            _COMPLETE_RUN.fullmatch, find(self._spark, f"{self._folder}/run-*/_SUCCESS")
        )
        runs = [
            Run(match[1], *map(int, match.groups()[1:])) for match in matches if match
        ]
        live_runs: list[Run] = []
        for run in sorted(runs, key=lambda run: (run.first, -run.last)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table, so that a join on the key does not shuffle it."""
        key_cols = ", ".join(self._key)
        location = run.folder.replace("'", r"\'")
        with self._table_name() as table_name:
            self._spark.sql(
                f"CREATE TABLE {table_name} ({self._schema}) USING parquet "
                f"CLUSTERED BY ({key_cols}) SORTED BY ({key_cols}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table_name)

    def read_together(self, runs: Sequence[Run]) -> DataFrame:
        """Read runs as plain Parquet. Spark 4.1 treats a union of bucketed scans as bucketed without co-locating keys."""
        return self._spark.read.schema(self._schema).parquet(
            *(run.folder for run in runs)
        )

    def append(self, df: DataFrame) -> None:
        live_runs = self.live()
        batch_id = live_runs[-1].last + 1 if live_runs else 0
        n_buckets = (
            live_runs[-1].buckets
            if live_runs
            else int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._write(df, 0, batch_id, batch_id, n_buckets)

    def compact(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Compact each full level with ``merge_fn``, deleting superseded runs written by this instance."""
        while (
            len(runs := self.live()[-self._fan_in :]) == self._fan_in
            and runs[0].level == runs[-1].level
        ):
            merged = merge_fn(self.read_together(runs))
            self._write(
                merged, runs[0].level + 1, runs[0].first, runs[-1].last, runs[0].buckets
            )
            self._written.release(keep=[run.folder for run in self.live()])

    def _write(
        self,
        df: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> None:
        folder = self._written.new(
            self._folder, f"run-{level}-{first_batch}-{last_batch}-{n_buckets}"
        )
        writer = (
            df.repartition(n_buckets, *self._key)
            .write.bucketBy(n_buckets, *self._key)
            .sortBy(*self._key)
        )
        with self._table_name() as table_name:
            writer.option(_WRITE_MARKER, True).saveAsTable(
                table_name, "parquet", path=folder
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark only gets bucketing metadata from its catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table_name}")
