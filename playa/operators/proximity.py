"""Exact nearest-neighbour searches on the globe, using the cube grid in :mod:`playa.operators.grid`.

Inputs must have valid coordinates in ``lat`` and ``lon``. Each probe (query point) searches the few cubes
that could contain a target within its radius. Targets in sparse cubes are joined directly. Dense cubes are
subdivided, and subcubes that cannot contain a nearest target are pruned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playa.functions.geo import EARTH_RADIUS_KM
from playa.operators import grid
from playa.operators.columns import union_by_name
from playa.operators.grid import (
    CUBE_COLUMNS,
    SUBCUBE_COLUMNS,
    PROBE_COLUMNS,
    TOLERANCE_KM,
    TARGET_COLUMNS,
)
from playa.operators.ranking import top_n_per_group
from playa.scratch import materialize

CUBE_CAPACITY = 256


def find_nearest_neighbours(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    count: int,
    radius_km: float,
    cube_capacity: int = CUBE_CAPACITY,
) -> DataFrame:
    """Return each probe's ``count`` nearest targets within the radius, with ``rank`` and ``distance_km``.

    Ties are broken by ascending ``target_id``.
    """
    search = _NearestNeighbourSearch(
        [probe_id], [], target_id, count, radius_km, cube_capacity
    )
    edge_km = grid.cube_edge_for_radius(radius_km)
    probe_cubes = grid.explode_neighbour_cubes(
        grid.to_cartesian_points(probes, [probe_id], "probe"), edge_km
    )
    pairs = search.pairs(
        probe_cubes, grid.to_cartesian_points(targets, [target_id], "target"), edge_km
    )
    ranked = top_n_per_group(
        pairs, [probe_id], ["distance_km", target_id], count, "rank"
    )
    return ranked.select(probe_id, "rank", target_id, "distance_km")


def build_patch_graph(
    points: DataFrame,
    group_cols: Sequence[str],
    radius_km: float,
    cube_capacity: int = CUBE_CAPACITY,
) -> tuple[DataFrame, DataFrame]:
    """Contract each group's radius neighbour graph into patches, preserving connectivity.

    A patch is a cube small enough that all its points are within the radius of each other, so it needs no
    internal edges. Returns ``points`` with their ``patch`` ID, and the edges (``group_cols``, ``src``, ``dst``)
    between patches. Linking two patches only requires each point's nearest neighbour in the other patch.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    edge_km = (chord_km - TOLERANCE_KM) / math.sqrt(3)
    cubes_per_axis = 2 * math.ceil(EARTH_RADIUS_KM / edge_km) + 8
    x, y, z = map(F.col, CUBE_COLUMNS)
    patch_id = (x * cubes_per_axis + y) * cubes_per_axis + z
    members = grid.assign_cubes(
        grid.to_cartesian_points(points, points.columns, "target"), edge_km
    ).withColumn("patch", patch_id)

    # The radius is less than two edge lengths, so linked patches are at most two cubes apart on each axis.
    occupied_patches = members.select("patch", *CUBE_COLUMNS).distinct()
    patch_pairs = occupied_patches.withColumnRenamed("patch", "src")
    for name in CUBE_COLUMNS:
        patch_pairs = patch_pairs.withColumn(
            name, F.explode(F.sequence(F.col(name) - 2, F.col(name) + 2))
        )
    patch_pairs = (
        patch_pairs.withColumn("dst", patch_id)
        .filter("src < dst")
        .join(occupied_patches, CUBE_COLUMNS, "left_semi")
    )

    targets = members.select(*group_cols, "patch", *TARGET_COLUMNS)
    probes = targets.toDF(*group_cols, "src", *PROBE_COLUMNS).distinct()
    search = _NearestNeighbourSearch(
        [*probes.columns, "dst"], group_cols, "patch", 1, radius_km, cube_capacity
    )
    edges = (
        search.pairs(probes.join(patch_pairs, "src"), targets, edge_km)
        .select(*group_cols, "src", "dst")
        .distinct()
    )
    return members.select(*points.columns, "patch"), edges


@dataclass(frozen=True)
class _NearestNeighbourSearch:
    """A search for the ``count`` nearest targets of each ``probe`` within the same ``group``."""

    probe: Sequence[str]
    group: Sequence[str]
    target_id: str
    count: int
    radius_km: float
    cube_capacity: int

    def pairs(
        self, probe_cubes: DataFrame, targets: DataFrame, edge_km: float
    ) -> DataFrame:
        """Return candidate pairs within the radius, including each probe's nearest targets in the searched cubes."""
        cube_key = [*self.group, *CUBE_COLUMNS]
        targets = grid.assign_cubes(targets, edge_km)
        candidates = []
        while edge_km > TOLERANCE_KM:
            dense_cubes = (
                targets.groupBy(*cube_key)
                .count()
                .filter(F.col("count") > self.cube_capacity)
            )
            if dense_cubes.isEmpty():
                break
            dense_cubes = materialize(dense_cubes)
            candidates.append(
                probe_cubes.join(
                    targets.join(dense_cubes, cube_key, "left_anti"), cube_key
                )
            )
            edge_km /= grid.SUBCUBES_PER_EDGE
            dense_targets = self._thin_shared_sites(
                targets.join(dense_cubes, cube_key, "left_semi")
            )
            dense_targets = materialize(
                grid.assign_cubes(dense_targets, edge_km, SUBCUBE_COLUMNS)
            )
            probe_cubes = materialize(
                self._follow_parts(probe_cubes, dense_targets, edge_km)
            )
            targets = grid.promote_subcubes(dense_targets)
        candidates.append(probe_cubes.join(targets, cube_key))
        return grid.filter_within_radius(union_by_name(candidates), self.radius_km)

    def _thin_shared_sites(self, targets: DataFrame) -> DataFrame:
        """Keep the ``count`` smallest target IDs per location, since co-located targets tie for every probe."""
        return top_n_per_group(
            targets,
            [*self.group, *TARGET_COLUMNS],
            [self.target_id],
            self.count,
            "_place",
        ).drop("_place")

    def _follow_parts(
        self, probe_cubes: DataFrame, dense_targets: DataFrame, edge_km: float
    ) -> DataFrame:
        """Expand each probe's subdivided cubes into the subcubes that could contain a nearest target.

        A subcube with at least ``count`` targets gives an upper bound on the distance to the nearest targets.
        Subcubes whose centre is more than one diagonal farther away cannot improve on it and are pruned.
        """
        cube_key = [*self.group, *CUBE_COLUMNS]
        centre_distance = grid.length(
            F.col(probe_col) - (F.col(subcube_col) + 0.5) * edge_km
            for probe_col, subcube_col in zip(
                PROBE_COLUMNS, SUBCUBE_COLUMNS, strict=True
            )
        )
        candidate_bound = F.when(F.col("count") >= self.count, F.col("to_centre"))
        distance_bound = F.least(
            F.min(candidate_bound).over(Window.partitionBy(*self.probe)),
            F.lit(self.radius_km),
        )
        candidate_subcubes = (
            probe_cubes.join(
                dense_targets.groupBy(*cube_key, *SUBCUBE_COLUMNS).count(), cube_key
            )
            .withColumn("to_centre", centre_distance)
            .withColumn(
                "reach", distance_bound + (edge_km * math.sqrt(3) + TOLERANCE_KM)
            )
            .filter("to_centre <= reach")
        )
        return grid.promote_subcubes(candidate_subcubes).select(*probe_cubes.columns)
