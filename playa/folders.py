"""Folder operations using the Hadoop FileSystem API, which supports every storage backend Spark can write to."""

import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


class ManagedFolders:
    """Track the folders a job creates so that cleanup deletes only those folders."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def new(self, parent: str, prefix: str) -> str:
        folder = qualified(self._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made.add(folder)
        return folder

    def note_written(self, folders: Iterable[str]) -> None:
        self._made.update(folders)

    def release(self, keep: Iterable[str] = ()) -> None:
        """Delete all tracked folders except those in ``keep``."""
        for folder in self._made - set(keep):
            fs, hadoop_path = _resolve(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._made.remove(folder)


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path`` (absolute, with a scheme), matching how Spark reports file paths."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the qualified paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Concatenate the paths in the JVM; fetching them individually takes several Py4J calls each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_empty_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Recursively list zero-byte files as (qualified path, modification time in epoch milliseconds).

    PyArrow lists a folder in one call. If it cannot access the storage, fall back to Hadoop, which takes
    several Py4J calls per file.
    """
    folder = qualified(spark, folder)
    try:
        fs, path = FileSystem.from_uri(quote(folder, safe=":/@"))
        files = fs.get_file_info(FileSelector(path, recursive=True))
    except (OSError, ValueError):
        return _list_empty_files_with_hadoop(spark, folder)
    return (
        (folder + file.path.removeprefix(path), file.mtime_ns // 1_000_000)
        for file in files
        if file.size == 0
    )


def count_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at or below the paths that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def count_files(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, False).close()


def _list_empty_files_with_hadoop(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int]]:
    fs, hadoop_path = _resolve(spark, folder)
    for status in fs.listStatus(hadoop_path):
        if status.isDirectory():
            yield from _list_empty_files_with_hadoop(spark, status.getPath().toString())
        elif not status.getLen():
            yield status.getPath().toString(), status.getModificationTime()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
