"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from playa.concurrency import run_concurrently
from playa.folders import ManagedFolders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_owner: ContextVar[ManagedFolders | None] = ContextVar(
    "owner of new scratch folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="playa-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return (_owner.get() or ManagedFolders(spark)).new(
        get_checkpoint_dir(spark), purpose
    )


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[ManagedFolders]:
    """Track the scratch folders created inside the block. The caller must release them after reading them."""
    scratch_folders = ManagedFolders(spark)
    token = _owner.set(scratch_folders)
    try:
        yield scratch_folders
    finally:
        _owner.reset(token)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. The job must write its results before then."""
    with own_scratch(spark) as scratch_folders:
        try:
            yield
        finally:
            scratch_folders.release()


def leaves_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch folders."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        with own_scratch(rows.sparkSession) as scratch_folders:
            result = operator(rows, *args, **kwargs)
        result = materialize(result)
        scratch_folders.release()
        return result

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates lineage, freezes non-deterministic columns, and gives Spark accurate size statistics
    for deciding whether to broadcast the result in a later join.
    """
    folder = new_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for several actions. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
