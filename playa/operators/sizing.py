"""Choose an execution strategy from the measured input size to avoid overloading any single task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.scratch import materialize

BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Assumes narrow, fixed-width rows.

    Without the hint, Spark would only learn the size after it had started shuffling the other side of the join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def apply_by_group_size(
    df: DataFrame,
    oversized_keys: DataFrame,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``large`` to the groups listed in ``oversized_keys`` and ``small`` to the rest."""
    if oversized_keys.isEmpty():
        return small(df)
    oversized_keys = materialize(oversized_keys)
    return small(
        df.join(oversized_keys, oversized_keys.columns, "left_anti")
    ).unionByName(large(df.join(oversized_keys, oversized_keys.columns, "left_semi")))
