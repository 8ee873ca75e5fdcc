"""A 3D spatial grid of cubes that turns distance searches into equi-joins.

A *probe* is a query point and a *target* is a point it may match. Their Earth-centred coordinates are
stored in ``probe_x``, ``target_x`` and so on, and ``CUBE_COLUMNS`` is the join key.
"""

from collections.abc import Iterable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.functions.geo import DISTANCE_DECIMALS, great_circle_km, position_km

AXES = ("x", "y", "z")
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
SUBCUBE_COLUMNS = [f"part_{axis}" for axis in AXES]
PROBE_COLUMNS = [f"probe_{axis}" for axis in AXES]
TARGET_COLUMNS = [f"target_{axis}" for axis in AXES]

# A dense cube is split into this many subcubes along each edge.
SUBCUBES_PER_EDGE = 4
# Distances are compared after rounding, so every bound is padded by this tolerance.
TOLERANCE_KM = 2 * 10**-DISTANCE_DECIMALS


def to_cartesian_points(
    points_df: DataFrame, keep_cols: Sequence[str], role: Literal["probe", "target"]
) -> DataFrame:
    """Select ``keep_cols`` and each point's Cartesian coordinates. Expects valid ``lat`` and ``lon`` values."""
    coords = zip(AXES, position_km("lat", "lon"), strict=True)
    return points_df.select(
        *keep_cols, *(value.alias(f"{role}_{axis}") for axis, value in coords)
    )


def assign_cubes(
    targets_df: DataFrame,
    edge_km: float,
    cube_cols: Sequence[str] = tuple(CUBE_COLUMNS),
) -> DataFrame:
    """Add the indices of the cube containing each target."""
    return targets_df.withColumns(
        {
            name: F.floor(F.col(coord) / edge_km)
            for name, coord in zip(cube_cols, TARGET_COLUMNS, strict=True)
        }
    )


def cube_edge_for_radius(radius_km: float) -> float:
    """Return the edge length at which the eight cubes around a probe cover its entire search radius."""
    return 2 * (radius_km + TOLERANCE_KM)


def explode_neighbour_cubes(probes_df: DataFrame, edge_km: float) -> DataFrame:
    """Explode each probe into eight rows, one per cube within half an edge length of it."""
    for name, coord in zip(CUBE_COLUMNS, PROBE_COLUMNS, strict=True):
        lower_index = F.floor(F.col(coord) / edge_km - 0.5)
        probes_df = probes_df.withColumn(
            name, F.explode(F.array(lower_index, lower_index + 1))
        )
    return probes_df


def promote_subcubes(df: DataFrame) -> DataFrame:
    """Move to the next finer grid level by replacing ``CUBE_COLUMNS`` with ``SUBCUBE_COLUMNS``."""
    return df.drop(*CUBE_COLUMNS).withColumnsRenamed(
        dict(zip(SUBCUBE_COLUMNS, CUBE_COLUMNS, strict=True))
    )


def filter_within_radius(pairs_df: DataFrame, radius_km: float) -> DataFrame:
    """Keep the probe-target pairs at most ``radius_km`` apart and add their ``distance_km``."""
    chord = length(
        F.col(probe) - F.col(target)
        for probe, target in zip(PROBE_COLUMNS, TARGET_COLUMNS, strict=True)
    )
    return (
        pairs_df.filter(chord <= radius_km + TOLERANCE_KM)
        .withColumn("distance_km", great_circle_km(chord))
        .filter(F.col("distance_km") <= radius_km)
    )


def length(vector: Iterable[Column]) -> Column:
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)
