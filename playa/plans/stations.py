"""Estimate the weather at each county's centre point from nearby stations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.geo import is_valid_point
from playa.functions.units import TO_IMPERIAL
from playa.operators.proximity import find_nearest_neighbours
from playa.operators.ranking import latest_per_key
from playa.plans.counties import county_points
from playa.plans.weather import normalize_readings, with_week_and_year
from playa.schemas import MAIN_MEASURES
from playa.tables.specs import WEATHER

STATIONS_PER_COUNTY = 4
STATION_RADIUS_KM = 35.0
COUNTIES_PER_SALT_BUCKET = 64


def rank_stations(
    counties: DataFrame,
    stations: DataFrame,
    max_stations: int = STATIONS_PER_COUNTY,
    radius_km: float = STATION_RADIUS_KM,
) -> DataFrame:
    """Rank each county's nearest stations within ``radius_km``, reporting or not. ``station_rank`` starts at 1."""
    points = stations.selectExpr("station_id", "latitude AS lat", "longitude AS lon")
    valid_points = points.filter(is_valid_point("lat", "lon"))
    ranked = find_nearest_neighbours(
        county_points(counties),
        "county_name",
        valid_points,
        "station_id",
        max_stations,
        radius_km,
    )
    return ranked.withColumnRenamed("rank", "station_rank")


def clean_station_days(station_days: DataFrame) -> DataFrame:
    """Return the latest fetch per station and date, converted to silver column names and units."""
    latest = latest_per_key(
        normalize_readings(station_days, "station_id"),
        ["station_id", "date"],
        WEATHER.version,
    )
    return convert_to_imperial(latest)


def convert_to_imperial(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: convert(F.col(name)) for name, convert in TO_IMPERIAL.items()}
    )


def join_station_days(
    ranked_stations: DataFrame,
    station_days: DataFrame,
    counties_per_bucket: int = COUNTIES_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``ranked_stations`` to their daily readings using a salted join.

    Spark's skew handling splits a hot key by input size, but here the skew is in the output. The counties of a
    heavily used station are therefore hashed into salt buckets, and its readings are replicated to each bucket.
    """
    bucket_counts = ranked_stations.groupBy("station_id").agg(
        F.ceil(F.count("*") / counties_per_bucket).alias("shares")
    )
    salted = ranked_stations.join(bucket_counts, "station_id").withColumn(
        "share", F.pmod(F.xxhash64("county_name"), "shares")
    )
    replicated = station_days.join(bucket_counts, "station_id").withColumn(
        "share", F.expr("explode(sequence(0, shares - 1))")
    )
    return (
        salted.drop("shares")
        .join(replicated.drop("shares"), ["station_id", "share"])
        .drop("share")
    )


def select_nearest_station_days(
    ranked_stations: DataFrame,
    station_days: DataFrame,
    among: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build silver weather by taking the nearest reporting station's full row for each county and date.

    Stations are selected using key columns only, to avoid shuffling the measures for every candidate.
    ``among`` optionally filters the candidate county days.
    """
    candidates = join_station_days(
        ranked_stations.select("county_name", "station_id", "station_rank"),
        station_days.select("station_id", "date"),
    )
    nearest = (
        among(candidates)
        .groupBy(*WEATHER.key)
        .agg(F.min_by("station_id", "station_rank").alias("station_id"))
    )
    return with_week_and_year(nearest.join(station_days, ["station_id", "date"]))


def interpolate_county_days(
    ranked_stations: DataFrame, station_days: DataFrame
) -> DataFrame:
    """Interpolate each county's daily measures from its stations using inverse distance weighting (power 2).

    Distances are clamped to at least 1 km to avoid division by zero for a station at the centre point.
    """

    def weighted_mean(name: str) -> Column:
        return F.expr(
            f"sum(weight * {name}) / sum(weight) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )

    return (
        join_station_days(
            ranked_stations.withColumn(
                "weight", F.expr("1 / pow(greatest(distance_km, 1), 2)")
            ),
            station_days,
        )
        .groupBy("county_name", "date")
        .agg(
            F.count("*").cast("int").alias("station_count"),
            *map(weighted_mean, MAIN_MEASURES),
        )
    )
