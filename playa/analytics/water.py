"""Climatic water balance: precipitation minus potential evapotranspiration. A cumulative deficit indicates drought."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import water_year
from playa.functions.evaporation import (
    extraterrestrial_radiation,
    hargreaves_millimetres,
)
from playa.functions.plausibility import is_plausible
from playa.functions.units import fahrenheit_to_celsius, millimetres_to_inches
from playa.plans.counties import county_points


def weekly_balance(weather: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute precipitation, potential evapotranspiration (PET) and water balance in inches per county-week.

    Only days with plausible precipitation and minimum and maximum temperatures are included, so both terms cover the
    same days. Also returns the water-year-to-date balance, assigning each week to the water year of its Tuesday.
    """
    min_temp = F.col("temperature_min")
    max_temp = F.col("temperature_max")
    is_valid = (
        is_plausible("precipitation")
        & is_plausible("temperature_min")
        & is_plausible("temperature_max")
    )
    pet_mm = hargreaves_millimetres(
        fahrenheit_to_celsius(min_temp),
        fahrenheit_to_celsius(max_temp),
        extraterrestrial_radiation("lat", "date"),
    )
    ytd_window = Window.partitionBy("county_name", water_year("map_date")).orderBy(
        "map_date"
    )
    return (
        weather.filter(is_valid & (min_temp <= max_temp))
        .join(county_points(counties), "county_name")
        .withColumn("demand", millimetres_to_inches(pet_mm))
        .groupBy("county_name", "map_date")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum("precipitation").alias("precipitation"),
            F.sum("demand").alias("evapotranspiration"),
        )
        .withColumn("balance", F.col("precipitation") - F.col("evapotranspiration"))
        .withColumn("water_year_balance", F.sum("balance").over(ytd_window))
    )
