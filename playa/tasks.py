"""Partition sizing utilities that bound the number of rows per task, regardless of input size.

Spark sizes scan tasks by compressed bytes. A daily weather record takes at most ten bytes in Parquet but well over
a hundred in memory, so sorting or aggregating one default-sized split needs gigabytes and spills to disk.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
SMALL_INPUT_BYTES = 16 << 20

# The column holding the task ID assigned by :func:`deal_to_tasks`.
TASK_COLUMN = "_task"

_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_FILES_PER_SPLIT = 32
# Compressed shuffle size of a narrow row, such as a key and a count.
_SHUFFLED_ROW_BYTES = 16
_COUNTED_BUCKETS = 1024


def tune_partition_sizes(scan_df: DataFrame, size: int) -> DataFrame:
    """Tune split and shuffle partition sizes for a Parquet scan of ``size`` bytes, and return the scan.

    These Spark settings are session-wide. Partition sizes are never increased, and small inputs change nothing.
    """
    if size <= SMALL_INPUT_BYTES:
        return scan_df
    spark = scan_df.sparkSession
    num_tasks = math.ceil(scan_df.count() / ROWS_PER_TASK)
    if num_tasks > 1:
        cap_setting(spark, _MAX_PARTITION_BYTES_SETTING, size // num_tasks)
        cap_setting(spark, _OPEN_COST_SETTING, size // num_tasks // _FILES_PER_SPLIT)
        cap_setting(
            spark, _ADVISORY_PARTITION_SIZE_SETTING, ROWS_PER_TASK * _SHUFFLED_ROW_BYTES
        )
    if num_tasks > int(
        spark.conf.get(_INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_SETTING, num_tasks)
    return scan_df


def deal_to_tasks(
    rows: DataFrame,
    partition_col: Column,
    together: Sequence[str],
    rows_per_task: int,
    reduce_skew: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition so each value of ``partition_col``, a low-cardinality integer, gets a task per ``rows_per_task`` rows.

    Task IDs are stored in ``TASK_COLUMN``. Rows with the same partition and ``together`` values are colocated, so a
    window or aggregation keyed on ``TASK_COLUMN`` needs no further shuffle. Skewed groups that exceed
    ``rows_per_task`` on their own are first passed through ``reduce_skew``.

    Any input task may contain every group, so partial counts per group would grow as tasks times groups. Rows are
    therefore counted by hash bucket first, and by group only in buckets large enough to contain a skewed group.
    """
    group = F.xxhash64(*together)
    bucket = F.pmod(group, _COUNTED_BUCKETS)
    counts, large_buckets = _get_counts_and_skewed_groups(
        rows, partition_col, bucket, rows_per_task
    )
    skewed_groups = (
        _get_counts_and_skewed_groups(
            rows.filter(bucket.isin(*large_buckets)),
            partition_col,
            group,
            rows_per_task,
        )[1]
        if large_buckets
        else set()
    )
    task_ranges, num_tasks = [], 0
    for value, count in counts.items():
        required_tasks = math.ceil(count / rows_per_task)
        task_ranges.append(f"{value}, array({num_tasks}, {required_tasks})")
        num_tasks += required_tasks
    if not num_tasks:
        return rows.withColumn(TASK_COLUMN, F.lit(0))
    if skewed_groups:
        rows = rows.filter(~group.isin(*skewed_groups)).unionByName(
            reduce_skew(rows.filter(group.isin(*skewed_groups)))
        )
    task_range = F.expr(f"map({', '.join(task_ranges)})")[partition_col]
    return rows.withColumn(
        TASK_COLUMN, (task_range[0] + F.pmod(group, task_range[1])).cast("int")
    ).repartitionById(num_tasks, TASK_COLUMN)


def cap_setting(spark: SparkSession, name: str, most: int) -> None:
    """Cap a Spark setting at ``most``. Its current value may be a number or a byte size such as ``128m``."""
    value = spark.conf.get(name).strip().lower().removesuffix("b")
    number = value.rstrip("kmgtp")
    if int(number) * 1024 ** ["", *"kmgtp"].index(value.removeprefix(number)) > most:
        spark.conf.set(name, most)


def _get_counts_and_skewed_groups(
    rows: DataFrame, partition_col: Column, group: Column, most: int
) -> tuple[dict[int, int], set[int]]:
    """Return the row count per partition, and the groups with more than ``most`` rows in any partition."""
    counts_df = rows.groupBy(partition_col.alias("part"), group.alias("group")).count()
    skewed_groups = F.collect_list(F.when(F.col("count") > most, F.col("group")))
    stats = counts_df.groupBy("part").agg(F.sum("count"), skewed_groups).collect()
    return {value: count for value, count, _ in stats}, {
        group_id for *_, groups in stats for group_id in groups
    }
