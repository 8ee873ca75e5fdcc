"""Exact order-dependent operations for groups too large to sort in one task.

Each group is split into range partitions of roughly equal size. One window runs within each partition; a second,
over one summary row per partition, propagates results across partition boundaries. Group columns must be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.scratch import materialize


def with_previous_value(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's value in each group as ``output_col``, like ``lag``. ``value_col`` must be non-null."""
    partitioned = assign_range_partitions(df, group_cols, order)
    partition_cols = [*group_cols, "_slice"]
    boundary_values = (
        partitioned.groupBy(*partition_cols)
        .agg(F.max_by(value_col, F.struct(*order)).alias("_last"))
        .withColumn(
            "_carried",
            F.lag("_last").over(Window.partitionBy(*group_cols).orderBy("_slice")),
        )
    )
    previous = F.coalesce(
        F.lag(value_col).over(Window.partitionBy(*partition_cols).orderBy(*order)),
        "_carried",
    )
    return partitioned.join(boundary_values, partition_cols).select(
        *df.columns, previous.alias(output_col)
    )


def with_forward_fill(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the group's last non-null ``value_col`` up to and including the current row."""
    partitioned = assign_range_partitions(df, group_cols, order)
    keyed_value = F.struct(
        F.struct(*group_cols).alias("group"),
        F.struct(*order).alias("order"),
        F.col(value_col).alias("value"),
    )
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's last group can continue into the next, so one row per shuffle partition is enough.
    boundary_values = (
        partitioned.groupBy("_slice")
        .agg(F.max(F.when(F.isnotnull(value_col), keyed_value)).alias("_last"))
        .select(
            "_slice",
            F.last("_last", ignorenulls=True).over(preceding_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried_value = F.when(
        F.col("_carried.group") == F.struct(*group_cols), F.col("_carried.value")
    )
    filled_value = F.coalesce(
        F.last(value_col, ignorenulls=True).over(running_window), carried_value
    )
    return partitioned.join(F.broadcast(boundary_values), "_slice").select(
        *df.columns, filled_value.alias(output_col)
    )


def with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add per-group cumulative counts to a histogram (``group_cols``, ``value_col``, ``count``).

    ``below`` counts the occurrences of smaller values, and ``total`` counts all occurrences in the group.
    """
    partitioned = assign_range_partitions(counts, group_cols, [value_col])
    partition_cols = [*group_cols, "_slice"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(F.sum("count").alias("_size"))
        .select(
            *partition_cols,
            (
                F.sum("_size").over(group_window.orderBy("_slice")) - F.col("_size")
            ).alias("_offset"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*partition_cols).orderBy(value_col)
    )
    count_below = F.col("_offset") + running_count - F.col("count")
    return partitioned.join(offsets, partition_cols).select(
        *counts.columns, count_below.alias("below"), "total"
    )


def histogram_median(value_col: str) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to its median, averaging the middle two for an even total."""
    is_middle_value = F.expr("2 * below <= total AND total <= 2 * (below + count)")
    return F.avg(F.when(is_middle_value, F.col(value_col)))


def build_validity_periods(
    df: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Build SCD Type 2 history, with one row per key and period in which ``value_col`` is unchanged.

    ``df`` must have one non-null value per key and time. The result has the key, a 1-based ``version_no``,
    the value, ``previous_value``, ``valid_from`` and ``valid_to`` (null for the last period).
    """
    partition_cols = [*key, "_slice"]
    partition_window = Window.partitionBy(*partition_cols).orderBy(time_col)
    cross_partition_window = Window.partitionBy(*key).orderBy("_slice")
    candidates = (
        assign_range_partitions(df, key, [time_col])
        .withColumn("_before", F.lag(value_col).over(partition_window))
        .filter(~F.col("_before").eqNullSafe(F.col(value_col)))
    )
    # A partition's first row starts a period only if it differs from the previous partition's last value.
    continues_period = F.col("_carried").eqNullSafe(F.col("_first"))
    partition_summaries = (
        candidates.groupBy(*partition_cols)
        .agg(
            F.min_by(value_col, time_col).alias("_first"),
            F.max_by(value_col, time_col).alias("_last"),
            F.min(time_col).alias("_first_at"),
            F.min(F.when(F.isnotnull("_before"), F.col(time_col))).alias(
                "_first_change_at"
            ),
            F.count("_before").alias("_changes"),
        )
        .withColumn("_carried", F.lag("_last").over(cross_partition_window))
        .withColumn(
            "_starts", F.col("_changes") + F.when(continues_period, 0).otherwise(1)
        )
        .withColumn(
            "_start_at",
            F.when(continues_period, F.col("_first_change_at")).otherwise(
                F.col("_first_at")
            ),
        )
        .select(
            *partition_cols,
            "_carried",
            (F.sum("_starts").over(cross_partition_window) - F.col("_starts")).alias(
                "_earlier_starts"
            ),
            F.expr("lead(_start_at) IGNORE NULLS")
            .over(cross_partition_window)
            .alias("_next_start_at"),
        )
    )
    return (
        candidates.join(partition_summaries, partition_cols)
        .withColumn("previous_value", F.coalesce("_before", "_carried"))
        .filter(~F.col("previous_value").eqNullSafe(F.col(value_col)))
        .select(
            *key,
            (F.col("_earlier_starts") + F.row_number().over(partition_window))
            .cast("int")
            .alias("version_no"),
            value_col,
            "previous_value",
            F.col(time_col).alias("valid_from"),
            F.coalesce(F.lead(time_col).over(partition_window), "_next_start_at").alias(
                "valid_to"
            ),
        )
    )


def assign_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the range partition ID as ``_slice``, materialized because sampled boundaries can change on recomputation."""
    return materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
