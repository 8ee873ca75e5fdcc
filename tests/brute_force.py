"""Brute-force reference implementations of computations that are hard to express in SQL."""

import math
from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def distance_km(point_a: Sequence[float], point_b: Sequence[float]) -> float:
    """Return the haversine distance between two (latitude, longitude) points."""
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(haversine))), 6)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def find_connected_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node: dict[Hashable, frozenset] = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def solve_harmonic_values(
    edges: Sequence[tuple[Hashable, Hashable]], known: dict[Hashable, float]
) -> dict[Hashable, float]:
    """Solve for unknown node values so that each equals the mean of its neighbours.

    Nodes with no path to a known node are omitted.
    """
    reachable = [
        node
        for component in find_connected_components(edges)
        if component & known.keys()
        for node in component
    ]
    node_index = {node: i for i, node in enumerate(reachable)}
    matrix = np.diag([float(node in known) for node in reachable])
    for a, b in {*edges, *(edge[::-1] for edge in edges)}:
        if a in node_index and a not in known:
            matrix[node_index[a], node_index[a]] += 1
            matrix[node_index[a], node_index[b]] -= 1
    values = np.linalg.solve(matrix, [known.get(node, 0.0) for node in reachable])
    return {node: values[node_index[node]] for node in reachable if node not in known}
