"""Spatial analytics on the county neighbour graph. By default, neighbours have centre points at most 50 km apart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.operators.components import connected_components
from playa.operators.harmonic import TERMS_PER_TASK, harmonic_values
from playa.operators.neighbourhoods import build_neighbourhoods
from playa.operators.proximity import build_patch_graph
from playa.plans.counties import county_points
from playa.plans.drought import MAX_DSCI, SEVERE_DSCI
from playa.scratch import materialize, materialize_concurrently

NEIGHBOUR_RADIUS_KM = 50.0
INFILL_TOLERANCE_DEGREES = 1e-9


def severe_regions(
    drought: DataFrame, counties: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Group counties in severe drought into weekly connected components, each labelled by its minimum county name."""
    severe_counties = (
        drought.filter(F.col("dsci").between(SEVERE_DSCI, MAX_DSCI))
        .selectExpr("map_date", "county AS county_name")
        .distinct()
        .join(county_points(counties), "county_name")
    )
    members, edges = build_patch_graph(
        materialize(severe_counties), ["map_date"], radius_km
    )
    labels = connected_components(edges, ["map_date"]).withColumnRenamed(
        "node", "patch"
    )
    labelled = materialize(
        members.join(labels, ["map_date", "patch"], "left").selectExpr(
            "map_date", "county_name", "coalesce(component, patch) AS region"
        )
    )
    regions = labelled.groupBy("map_date", "region").agg(
        F.min("county_name").alias("region_name"), F.count("*").alias("region_size")
    )
    return labelled.join(materialize(regions), ["map_date", "region"]).drop("region")


def infill_temperature(
    weather: DataFrame,
    counties: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    terms_per_task: int = TERMS_PER_TASK,
) -> DataFrame:
    """Return the mean temperature for every county-week, flagged as ``observed``, ``estimated`` or ``missing``.

    Gaps are filled by harmonic interpolation: each estimate is the mean of the county's neighbours, including
    estimated ones, so observations propagate along paths of any length.
    """
    nodes = (
        county_points(counties)
        .orderBy(_z_order())
        .withColumn("node", F.monotonically_increasing_id())
    )
    weekly_means = weather.groupBy("map_date", "county_name").agg(
        F.avg("temperature_average").alias("value")
    )
    points, means = materialize_concurrently(nodes, weekly_means)

    # The collected set has one entry per week, regardless of the number of counties.
    weeks = means.agg(F.collect_set("map_date")).scalar()
    county_weeks = (
        points.select("county_name", "node", weeks.alias("weeks"))
        .repartition("county_name")
        .select("county_name", "node", F.explode("weeks").alias("map_date"))
        .join(means, ["map_date", "county_name"], "left")
    )
    county_weeks, neighbourhoods = materialize_concurrently(
        county_weeks, build_neighbourhoods(points, radius_km)
    )

    estimates = harmonic_values(
        county_weeks,
        neighbourhoods,
        ["map_date"],
        INFILL_TOLERANCE_DEGREES,
        terms_per_task,
    )
    origin = (
        F.when(F.isnotnull("value"), "observed")
        .when(F.isnotnull("estimate"), "estimated")
        .otherwise("missing")
    )
    return county_weeks.join(
        estimates.withColumnRenamed("value", "estimate"), ["map_date", "node"], "left"
    ).select(
        "county_name",
        "map_date",
        origin.alias("origin"),
        F.coalesce("value", "estimate").alias("temperature"),
    )


def _z_order(bits: int = 20) -> Column:
    """Compute a Z-order (Morton) code by interleaving the bits of latitude and longitude."""
    lat, lon = (f"floor(({name} + 180) / 361 * {1 << bits})" for name in ("lat", "lon"))
    bit_pair = f"shiftleft(2L * getbit({lat}, bit) + getbit({lon}, bit), 2 * bit)"
    return F.expr(
        f"aggregate(sequence(0, {bits - 1}), 0L, (position, bit) -> position + {bit_pair})"
    )
