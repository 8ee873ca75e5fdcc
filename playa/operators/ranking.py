"""Top-N selection and deduplication by key.

Spark plans a filter on ``row_number`` as a ``WindowGroupLimit`` on both sides of the shuffle. Each
input task therefore shuffles at most ``limit`` rows per group, even for heavily skewed groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.functions import ColumnOrName


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in sort order."""
    return top_n_per_group(rows, key, order, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``version_cols``, compared left to right."""
    return first_per_key(
        rows, prefix_with_hash(key), [F.desc(name) for name in version_cols]
    )


def prefix_with_hash(key: Sequence[str]) -> list[ColumnOrName]:
    """Prepend a hash to ``key``, which preserves the grouping and makes sorting about twice as fast.

    Spark sorts on an eight-byte prefix of the first column and compares full rows only on ties. Date prefixes
    almost always tie, whereas hashes of the key rarely do.
    """
    return [F.xxhash64(*key), *key]
