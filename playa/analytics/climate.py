"""Per-county weather time series analytics. All functions take the keyed silver weather table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import water_year
from playa.functions.plausibility import is_plausible
from playa.operators.series import date_range_window, run_id

DRY_DAY_INCHES = 0.04


def find_dry_spells(
    weather: DataFrame, min_days: int = 14, dry_threshold: float = DRY_DAY_INCHES
) -> DataFrame:
    """Find runs of consecutive dry days. Missing precipitation ends a spell, since it may have rained that day."""
    return (
        weather.filter(F.col("precipitation") < dry_threshold)
        .withColumn("spell", run_id("county_name", "date", 1))
        .groupBy("county_name", "spell")
        .agg(*_spell_aggregates())
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def find_hot_spells(
    weather: DataFrame, min_days: int = 3, quantile: float = 0.95
) -> DataFrame:
    """Find runs of consecutive days whose maximum temperature exceeds the given per-county ``quantile``."""
    threshold = F.percentile("temperature_max", quantile).over(
        Window.partitionBy("county_name")
    )
    return (
        weather.filter(is_plausible("temperature_max"))
        .withColumn("threshold", threshold)
        .filter("temperature_max > threshold")
        .withColumn("spell", run_id("county_name", "date", 1))
        .groupBy("county_name", "spell")
        .agg(*_spell_aggregates(), F.max("threshold").alias("threshold"))
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def trailing_rain(
    weather: DataFrame, window_sizes: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Compute rolling precipitation totals over ``window_sizes`` calendar days and for the water year to date."""
    totals = []
    for size in window_sizes:
        window = date_range_window("county_name", "date", 1 - size, 0)
        totals.append(
            F.sum("precipitation").over(window).alias(f"precipitation_{size}d")
        )
        totals.append(
            F.count("precipitation").over(window).cast("int").alias(f"days_{size}d")
        )
    ytd_window = Window.partitionBy("county_name", water_year("date")).orderBy("date")
    return (
        weather.select("county_name", "date", "precipitation", *totals)
        .withColumn("water_year_precipitation", F.sum("precipitation").over(ytd_window))
        .drop("precipitation")
    )


def interpolate_daily_temperature(
    weather: DataFrame, max_gap_days: int = 7
) -> DataFrame:
    """Return the mean temperature for every day in each county's date range, linearly interpolating short gaps."""
    date_window = Window.partitionBy("county_name").orderBy("date")
    ffill_window = date_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reading = F.when(
        F.isnotnull("temperature_average"),
        F.struct("date", F.col("temperature_average").alias("value")),
    )
    existing_days = weather.select(
        "county_name",
        "date",
        F.last(reading, ignorenulls=True).over(ffill_window).alias("before"),
        F.first(reading, ignorenulls=True)
        .over(date_window.rowsBetween(1, max_gap_days + 1))
        .alias("after"),
        F.datediff(F.lead("date").over(date_window), "date").alias("days_to_next"),
    )
    # Explode each row into its own date plus any missing dates before the next row.
    offsets = F.sequence(F.lit(0), F.coalesce(F.col("days_to_next") - 1, F.lit(0)))
    days = existing_days.withColumn("offset", F.explode(offsets)).withColumn(
        "date", F.date_add("date", "offset")
    )

    before, after = F.col("before"), F.col("after")
    elapsed = F.datediff("date", before.date)
    span = F.datediff(after.date, before.date)
    is_observed = elapsed == 0
    is_short_gap = span <= max_gap_days + 1
    interpolated = before.value + (after.value - before.value) / span * elapsed
    return days.select(
        "county_name",
        "date",
        F.when(is_observed, before.value)
        .when(is_short_gap, interpolated)
        .alias("temperature_average"),
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
        .alias("origin"),
    )


def monthly_anomalies(weather: DataFrame, min_observations: int = 20) -> DataFrame:
    """Compare monthly mean temperature and precipitation with the same month in the county's other years.

    Months with fewer than ``min_observations`` daily values are excluded from both the output and the climate normals.
    """
    measures = ["temperature_average", "precipitation"]
    monthly_means = (
        weather.groupBy("county_name", F.trunc("date", "month").alias("month_start"))
        .agg(
            *(
                F.when(F.count(name) >= min_observations, F.avg(name)).alias(name)
                for name in measures
            )
        )
        .unpivot(["county_name", "month_start"], measures, "measure", "mean_value")
        .filter("mean_value IS NOT NULL")
    )
    month_window = Window.partitionBy(
        "county_name", "measure", F.month("month_start")
    ).orderBy("month_start")
    other_year_windows = [
        month_window.rowsBetween(Window.unboundedPreceding, -1),
        month_window.rowsBetween(1, Window.unboundedFollowing),
    ]
    total = sum(
        F.zeroifnull(F.sum("mean_value").over(window)) for window in other_year_windows
    )
    year_count = sum(F.count("*").over(window) for window in other_year_windows)
    return monthly_means.withColumns(
        {
            "normal_value": F.try_divide(total, year_count),
            "normal_years": year_count.cast("int"),
        }
    ).withColumn("anomaly", F.expr("round(mean_value - normal_value, 9)"))


def _spell_aggregates() -> list[Column]:
    return [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("day_count"),
        F.max("temperature_max").alias("hottest"),
    ]
