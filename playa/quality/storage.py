"""Statistics for a stored weather table, used before and after table maintenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarise_table(weather: DataFrame) -> DataFrame:
    """Return one row with the row count, county count and latest date."""
    return weather.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("county_name").alias("county_count"),
        F.max("date").alias("latest_date"),
    )


def compare_layouts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarise ``after`` per county and year, with the file counts of both layouts."""

    def count_files(alias: str) -> Column:
        return F.count_distinct("file").alias(alias)

    before_stats = (
        _with_file_path(before)
        .groupBy("county_name", "year")
        .agg(count_files("files_before"))
        .alias("former")
    )
    after_stats = (
        _with_file_path(after)
        .groupBy("county_name", "year")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("precipitation").alias("precipitation_total"),
            count_files("files_after"),
        )
        .alias("current")
    )
    join_condition = F.expr(
        "current.county_name <=> former.county_name AND current.year = former.year"
    )
    summary_cols = [f"current.{name}" for name in after_stats.columns[:-1]]
    return after_stats.join(before_stats, join_condition).select(
        *summary_cols, "files_before", "files_after"
    )


def _with_file_path(df: DataFrame) -> DataFrame:
    return df.withColumn("file", F.col("_metadata.file_path"))
