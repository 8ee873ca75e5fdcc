"""Time series operators.

Inputs must have at most one row per series and date. Window partition size is then bounded by the date range,
regardless of skew in the raw input.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_range_window(
    series_col: str, date_col: str, start_days: int, end_days: int
) -> WindowSpec:
    """Return a per-series window from ``start_days`` to ``end_days`` after the row's date; negative is earlier."""
    return (
        Window.partitionBy(series_col)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(start_days, end_days)
    )


def value_at_offset(
    value_col: str, series_col: str, date_col: str, offset_days: int
) -> Column:
    """Return ``value_col`` exactly ``offset_days`` away. Unlike ``lag``, return null if that date is missing."""
    return F.first(value_col).over(
        date_range_window(series_col, date_col, offset_days, offset_days)
    )


def run_id(series_col: str, date_col: str, step_days: int) -> Column:
    """Return an ID for each run of consecutive dates ``step_days`` apart within a series (gaps and islands)."""
    return (
        F.unix_date(date_col)
        - F.row_number().over(Window.partitionBy(series_col).orderBy(date_col))
        * step_days
    )


def gaps(df: DataFrame, series_col: str, date_col: str, step_days: int) -> DataFrame:
    """Return the gaps within each series as ``gap_start``, ``gap_end`` and ``missing_count`` (in steps)."""
    next_date = F.lead(date_col).over(Window.partitionBy(series_col).orderBy(date_col))
    days_to_next = F.datediff("_following", date_col)
    return (
        df.withColumn("_following", next_date)
        .filter(days_to_next > step_days)
        .select(
            series_col,
            F.date_add(date_col, step_days).alias("gap_start"),
            F.date_sub("_following", step_days).alias("gap_end"),
            (days_to_next / step_days - 1).cast("int").alias("missing_count"),
        )
    )


def as_of_join(
    df: DataFrame, lookup: DataFrame, series_col: str, date_col: str
) -> DataFrame:
    """Join each row to the latest ``lookup`` row of the same series on or before its date.

    Both sides are unioned and the lookup values are forward-filled, which avoids joining each row
    to every earlier lookup row.
    """
    value_cols = [name for name in lookup.columns if name not in (series_col, date_col)]
    lookup_structs = lookup.select(
        series_col, date_col, F.struct(*value_cols).alias("_marker")
    )
    running_window = (
        Window.partitionBy(series_col)
        .orderBy(date_col, F.isnull("_marker"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(lookup_structs, allowMissingColumns=True)
        .withColumn("_latest", F.last("_marker", ignorenulls=True).over(running_window))
        .filter("_marker IS NULL")
        .select(*df.columns, "_latest.*")
    )
