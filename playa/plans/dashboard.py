"""Dashboard datasets built from the county-week panel: drill-down totals and map data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.dates import DAYS_PER_WEEK
from playa.functions.geo import is_valid_point
from playa.functions.names import padded_code
from playa.operators.ranking import first_per_key
from playa.plans.gold import normalize_panel_fips


def compute_rollup_totals(panel: DataFrame) -> DataFrame:
    """Roll up totals by county, state, year and overall. Subtotals use sums and counts to avoid averaging averages."""
    county_years = panel.groupBy(F.year("map_date").alias("year"), "state", "fips").agg(
        F.max("dsci").alias("max_dsci"),
        *(
            aggregate(name).alias(f"{name}_{label}")
            for name in ("dsci", "precipitation", "temperature")
            for label, aggregate in (("sum", F.sum), ("count", F.count))
        ),
    )

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))

    # The grouping ID has one bit set for each column rolled up at that level.
    level = F.lit(["county", "state", "year", "all"])[F.bit_count(F.grouping_id())]
    totals = county_years.rollup("year", "state", "fips").agg(
        F.sum("dsci_count").alias("county_weeks"),
        F.count_distinct("fips").alias("county_count"),
        mean("dsci").alias("mean_dsci"),
        F.max("max_dsci").alias("max_dsci"),
        mean("precipitation").alias("mean_weekly_precipitation"),
        mean("temperature").alias("mean_temperature"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def get_latest_conditions(
    panel: DataFrame, counties: DataFrame, weeks: int = 4
) -> DataFrame:
    """Return each county's latest DSCI and coordinates, with the DSCI change and precipitation over ``weeks``.

    ``share_of_milder_weeks`` is the fraction of the county's history with a lower DSCI. Counties are keyed by
    FIPS code only, since names can be misspelt and are not unique across states.
    """
    coordinates = counties.filter(is_valid_point("lat", "lon")).select(
        padded_code("geoid").alias("fips"), "lat", "lon"
    )
    latest = F.max(F.struct("map_date", "state", "county", "dsci")).over(
        Window.partitionBy("fips")
    )
    weeks_ago = F.datediff("latest.map_date", "map_date") / DAYS_PER_WEEK
    dsci_change = F.col("latest.dsci") - F.col("dsci")
    metrics = {
        "dsci_change": F.max(F.when(weeks_ago == weeks, dsci_change)),
        "share_of_milder_weeks": F.avg((dsci_change > 0).cast("int")),
        "recent_precipitation": F.sum(
            F.when(weeks_ago < weeks, F.col("precipitation"))
        ),
    }
    return (
        normalize_panel_fips(panel)
        .withColumn("latest", latest)
        .groupBy("fips", "latest")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(first_per_key(coordinates, ["fips"], ["lat", "lon"]), "fips", "left")
        .select(
            "fips",
            "latest.state",
            "latest.county",
            "latest.map_date",
            "latest.dsci",
            *metrics,
            "lat",
            "lon",
        )
    )
