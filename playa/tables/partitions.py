"""Partition directory management, with safe overwrites using the standard partition swap pattern.

New data is written to ``<table>/generation=<n>``, that directory is marked complete, and ``ALTER TABLE ...
SET LOCATION`` points the catalog at it. Data files are immutable, so a job can fail at any point without data
loss, and in-flight readers keep reading the files they started with.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playa import folders

COMPLETE_MARKER = "_COMPLETE"

# Partition column values, such as (2026, 4). Empty for an unpartitioned table.
Partition = tuple[int, ...]
# Partitions, or values of the first partition column, such as whole years. None selects all partitions.
PartitionSelection = Collection[Partition | int] | None

_PARTITION_VALUE_PATTERN = re.compile(r"/\w+=(-?\d+)")


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies the table during a write."""

    def __init__(self, table: str):
        super().__init__(f"another job wrote to {table} at the same time")


class PartitionFolders:
    """Tracks the partition directories of the catalog table ``name`` under ``location``."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, columns: Sequence[str]
    ):
        self.spark = spark
        self.name = name
        self.location = location
        self.columns = columns
        self.first_generation = self._folder(0)
        self._complete: set[int] = set()
        self._swapped: dict[Partition, int] = {}
        self._registered: dict[Partition, str] = {}
        self._own = folders.ManagedFolders(spark)

    def current(self, selection: PartitionSelection = None) -> dict[Partition, str]:
        """Return each selected partition's path in the latest complete generation that contains it."""
        self._notice_swaps()
        generations = {
            partition: 0 for _, partition in self._partitions_in(0)
        } | self._swapped
        return {
            partition: self._folder(generation, partition)
            for partition, generation in sorted(generations.items())
            if selection is None
            or partition in selection
            or any(value in selection for value in partition[:1])
        }

    def superseded(self) -> list[str]:
        """Return the partition directories that a newer generation has superseded."""
        self._notice_swaps()
        existing = sorted(self._partitions_in("*"))
        return [
            self._folder(gen, part)
            for gen, part in existing
            if gen < self._swapped.get(part, 0)
        ]

    def release_superseded(self) -> None:
        """Delete the superseded directories that this instance wrote."""
        self._own.release(keep=self.current().values())

    def update_catalog(self) -> None:
        """Point the catalog, and therefore all views and SQL readers, at the current partition locations.

        Locations are rechecked after each update; otherwise a reader opening the table mid-swap could revert the swap.
        """
        while (current_paths := self.current()) != self._registered:
            self._register(current_paths)

    @contextmanager
    def appending(self) -> Iterator[None]:
        """Wrap an insert through the catalog, and fail if a concurrent swap may have orphaned its files."""
        self.update_catalog()
        paths_before = self._registered
        swaps_before = self._swapped
        yield
        paths_after = self.current()
        if self._swapped != swaps_before:
            raise ConcurrentWriteError(self.name)
        self._own.note_written(
            paths_after[partition]
            for partition in paths_after.keys() - paths_before.keys()
        )
        # Spark has already registered the partitions created by the insert.
        self._registered = paths_after

    @contextmanager
    def swapping(self, selection: PartitionSelection) -> Iterator[str]:
        """Yield a new generation directory to write to, then swap its contents in for the selected partitions."""
        snapshot = self._contents(selection)
        generation = max(self._generations(), default=0) + 1
        yield self._folder(generation)

        written_partitions = {
            partition for _, partition in self._partitions_in(generation)
        }
        if self._contents(selection) != snapshot:
            raise ConcurrentWriteError(self.name)
        if unexpected_partitions := written_partitions.intersection(
            self.current()
        ).difference(snapshot):
            raise ValueError(
                f"rows fall into partitions of {self.name} that are not replaced: {unexpected_partitions}"
            )
        for empty_partition in snapshot.keys() - written_partitions:
            folders.make_folder(self.spark, self._folder(generation, empty_partition))
        folders.touch(self.spark, f"{self._folder(generation)}/{COMPLETE_MARKER}")
        self._own.note_written(
            self._folder(generation, partition) for partition in written_partitions
        )
        self.update_catalog()

    def _notice_swaps(self) -> None:
        """Discover newly completed generations. They are immutable, so later commits do not rescan them."""
        if not (new_generations := self._generations() - self._complete - {0}):
            return
        pattern = f"{{{','.join(map(str, new_generations))}}}"
        markers = folders.find(self.spark, f"{self._folder(pattern)}/{COMPLETE_MARKER}")
        complete = {self._values(marker)[0] for marker in markers}
        latest_generations = dict(self._swapped)
        for generation, partition in self._partitions_in(pattern):
            if generation in complete:
                latest_generations[partition] = max(
                    generation, latest_generations.get(partition, 0)
                )
        self._swapped, self._complete = latest_generations, self._complete | complete

    def _contents(
        self, selection: PartitionSelection
    ) -> dict[Partition, tuple[str, int]]:
        """Return each selected partition's path and file count, used to detect swaps and appends respectively."""
        return {
            part: (path, folders.count_files(self.spark, path))
            for part, path in self.current(selection).items()
        }

    def _register(self, locations: dict[Partition, str]) -> None:
        changed = {
            partition: path
            for partition, path in locations.items()
            if self._registered.get(partition) != path
        }
        if self.columns and changed.keys() - self._registered.keys():
            existing = {
                self._numbers(f"/{name}")
                for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            if new := {
                partition: changed.pop(partition)
                for partition in changed.keys() - existing
            }:
                # Use named parameters: Spark 4.1 binds large numbers of positional parameters out of order.
                params = {
                    f"path{index}": path for index, path in enumerate(new.values())
                }
                clauses = [
                    f"{self._clause(part)} LOCATION :{name}"
                    for part, name in zip(new, params, strict=True)
                ]
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}",
                    params,
                )
        for partition, path in changed.items():
            self.spark.sql(
                f"ALTER TABLE {self.name} {self._clause(partition)} SET LOCATION ?",
                [path],
            )
        self._registered = locations

    def _generations(self) -> set[int]:
        return {
            self._values(path)[0]
            for path in folders.find(self.spark, self._folder("*"))
        }

    def _partitions_in(self, generation_glob: int | str) -> list[tuple[int, Partition]]:
        paths = folders.find(
            self.spark, self._folder(generation_glob, "*" * len(self.columns))
        )
        return [(values[0], values[1:]) for values in map(self._values, paths)]

    def _folder(self, generation: int | str, partition: Sequence = ()) -> str:
        return "/".join(
            [self.location, f"generation={generation}", *self._settings(partition)]
        )

    def _clause(self, partition: Partition) -> str:
        return (
            f"PARTITION ({', '.join(self._settings(partition))})" if partition else ""
        )

    def _settings(self, partition: Sequence) -> list[str]:
        return [
            f"{column}={value}"
            for column, value in zip(self.columns, partition, strict=False)
        ]

    def _values(self, path: str) -> tuple[int, ...]:
        return self._numbers(path.removeprefix(self.location))

    @staticmethod
    def _numbers(path: str) -> tuple[int, ...]:
        return tuple(map(int, _PARTITION_VALUE_PATTERN.findall(path)))
