"""Checks on reading plausibility, station reliability and the accuracy of stations as a county feed substitute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.plausibility import PLAUSIBLE_RANGES, null_if_implausible
from playa.plans.stations import join_station_days
from playa.schemas import MAIN_MEASURES

DISTANCE_BAND_KM = 10


def find_invalid_readings(weather: DataFrame) -> DataFrame:
    """Return one row per invalid value: ``too_low``, ``too_high`` or ``above_maximum`` (daily min above max)."""

    def validate_measure(measure: str) -> Column:
        value, (lower_bound, upper_bound) = F.col(measure), PLAUSIBLE_RANGES[measure]
        fault = F.when(value < lower_bound, "too_low").when(
            value > upper_bound, "too_high"
        )
        if measure == "temperature_min":
            fault = fault.when(value > F.col("temperature_max"), "above_maximum")
        details = F.struct(
            F.lit(measure).alias("measure"), value.alias("value"), fault.alias("fault")
        )
        return F.when(fault.isNotNull(), details)

    violations = F.explode(F.array(*map(validate_measure, PLAUSIBLE_RANGES)))
    return (
        weather.select("county_name", "date", violations.alias("finding"))
        .filter("finding IS NOT NULL")
        .select("county_name", "date", "finding.*")
    )


def compute_station_reliability(
    stations: DataFrame, ranked_stations: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Compute each station's reporting coverage and gaps, and the number of counties that depend on it.

    Includes stations that never report and reporting stations missing from ``stations`` (``listed`` is false).
    """
    previous_date = F.lag("date").over(Window.partitionBy("station_id").orderBy("date"))
    reporting_stats = (
        station_days.withColumn(
            "gap", F.coalesce(F.datediff("date", previous_date) - 1, F.lit(0))
        )
        .groupBy("station_id")
        .agg(
            F.count("*").alias("day_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    county_counts = ranked_stations.groupBy("station_id").agg(
        F.count("*").alias("counties_served"),
        F.count_if(F.col("station_rank") == 1).alias("nearest_for"),
    )
    return (
        stations.select("station_id", F.lit(True).alias("listed"))
        .join(county_counts, "station_id", "left")
        .join(reporting_stats, "station_id", "full")
        .fillna(
            {"listed": False, "counties_served": 0, "nearest_for": 0, "day_count": 0}
        )
    )


def compute_substitution_errors(
    ranked_stations: DataFrame, station_days: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute error metrics between same-day station and county readings, by measure and distance band.

    ``bias`` is the mean of the station value minus the county value. Implausible values are excluded.
    """
    station_readings = station_days.select(
        "station_id",
        "date",
        *(null_if_implausible(m).alias(f"station_{m}") for m in MAIN_MEASURES),
    )
    distance_band = (
        F.floor(F.col("distance_km") / DISTANCE_BAND_KM).cast("int") * DISTANCE_BAND_KM
    )
    errors = [
        (F.col(f"station_{measure}") - null_if_implausible(measure)).alias(measure)
        for measure in MAIN_MEASURES
    ]
    return (
        join_station_days(ranked_stations, station_readings)
        .join(
            weather.select("county_name", "date", *MAIN_MEASURES),
            ["county_name", "date"],
        )
        .select(distance_band.alias("from_km"), *errors)
        .unpivot("from_km", list(MAIN_MEASURES), "measure", "error")
        .filter("error IS NOT NULL")
        .groupBy("measure", "from_km")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mean_absolute_error"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("root_mean_squared_error"),
        )
        .orderBy("measure", "from_km")
    )
