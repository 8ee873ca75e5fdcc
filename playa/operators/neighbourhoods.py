"""Fixed-radius neighbour search that avoids enumerating all pairs in dense regions.

Neighbours are represented as *cells*. In sparse regions, each point is its own cell. Dense cubes are subdivided,
and a subcube entirely within a point's radius becomes one cell, regardless of its point count. Only subcubes that
cross the radius boundary are searched further. A sum over neighbours then reduces to a sum over a few cell totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.functions.geo import great_circle_km
from playa.operators import grid
from playa.operators.columns import union_by_name
from playa.operators.grid import AXES, CUBE_COLUMNS, SUBCUBE_COLUMNS
from playa.scratch import materialize

CUBE_CAPACITY = 64

# Exceeds the maximum subdivision depth of an Earth-sized cube.
_MAX_LEVELS = 32


def build_neighbourhoods(
    points: DataFrame, radius_km: float, cube_capacity: int = CUBE_CAPACITY
) -> DataFrame:
    """Return each ``node`` with arrays of the cells within its radius (``reaches``) and containing it (``homes``).

    ``points`` must have a unique, non-negative ``node`` ID and valid ``lat`` and ``lon``. Every neighbour of a
    node, including itself, is in exactly one cell of ``reaches``. All members of a cell are mutual neighbours.
    Single-point cells use their node's ID; subcube cells have negative IDs.
    """
    edge_km = grid.cube_edge_for_radius(radius_km)
    probe_cubes = grid.explode_neighbour_cubes(
        grid.to_cartesian_points(points, ["node"], "probe"), edge_km
    )
    targets = grid.assign_cubes(
        grid.to_cartesian_points(
            points.withColumnRenamed("node", "member"), ["member"], "target"
        ),
        edge_km,
    )
    links = [points.select("node", F.col("node").alias("home"))]
    for level in range(_MAX_LEVELS):
        dense_cubes = (
            targets.groupBy(*CUBE_COLUMNS)
            .count()
            .filter(F.col("count") > cube_capacity)
        )
        if edge_km < grid.TOLERANCE_KM or dense_cubes.isEmpty():
            break
        dense_cubes = materialize(dense_cubes)
        links.append(
            _find_single_point_cells(
                probe_cubes,
                targets.join(dense_cubes, CUBE_COLUMNS, "left_anti"),
                radius_km,
            )
        )

        edge_km /= grid.SUBCUBES_PER_EDGE
        dense_targets = materialize(
            grid.assign_cubes(
                targets.join(dense_cubes, CUBE_COLUMNS, "left_semi"),
                edge_km,
                SUBCUBE_COLUMNS,
            )
        )
        subcubes = materialize(_compute_subcube_bounds(dense_targets, level))
        in_radius = materialize(
            _find_subcubes_in_radius(probe_cubes, subcubes, radius_km)
        )
        links.append(
            dense_targets.join(subcubes, SUBCUBE_COLUMNS).selectExpr(
                "member AS node", "cell AS home"
            )
        )
        links.append(in_radius.filter("wholly").selectExpr("node", "cell AS reached"))

        probe_cubes = in_radius.filter("NOT wholly").select(*probe_cubes.columns)
        targets = grid.promote_subcubes(dense_targets).join(
            probe_cubes.select(*CUBE_COLUMNS).distinct(), CUBE_COLUMNS, "left_semi"
        )
    links.append(_find_single_point_cells(probe_cubes, targets, radius_km))
    return (
        union_by_name(links)
        .groupBy("node")
        .agg(
            F.collect_list("reached").alias("reaches"),
            F.collect_list("home").alias("homes"),
        )
    )


def _find_single_point_cells(
    probe_cubes: DataFrame, targets: DataFrame, radius_km: float
) -> DataFrame:
    return grid.filter_within_radius(
        probe_cubes.join(targets, CUBE_COLUMNS), radius_km
    ).selectExpr("node", "member AS reached")


def _compute_subcube_bounds(dense_targets: DataFrame, level: int) -> DataFrame:
    """Return the ``cell`` ID and the bounding box of the points in each non-empty subcube."""
    return dense_targets.groupBy(*CUBE_COLUMNS, *SUBCUBE_COLUMNS).agg(
        (-1 - level - F.min("member") * _MAX_LEVELS).alias("cell"),
        *(F.min(f"target_{axis}").alias(f"low_{axis}") for axis in AXES),
        *(F.max(f"target_{axis}").alias(f"high_{axis}") for axis in AXES),
    )


def _find_subcubes_in_radius(
    probe_cubes: DataFrame, subcubes: DataFrame, radius_km: float
) -> DataFrame:
    """Match probes to subcubes whose bounding box overlaps the radius; ``wholly`` flags full containment."""
    axis_offsets = [
        (
            F.col(f"low_{a}") - F.col(f"probe_{a}"),
            F.col(f"probe_{a}") - F.col(f"high_{a}"),
        )
        for a in AXES
    ]
    min_distance = grid.length(
        F.greatest(below, above, F.lit(0.0)) for below, above in axis_offsets
    )
    max_distance = grid.length(F.least(below, above) for below, above in axis_offsets)
    return (
        grid.promote_subcubes(probe_cubes.join(subcubes, CUBE_COLUMNS))
        .filter(min_distance <= radius_km + grid.TOLERANCE_KM)
        .select(
            *probe_cubes.columns,
            "cell",
            (great_circle_km(max_distance) <= radius_km).alias("wholly"),
        )
    )
