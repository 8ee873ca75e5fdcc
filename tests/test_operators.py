"""Compare generic operators with brute-force results. Low limits exercise the code paths for oversized groups."""

import itertools
import math
import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest

from playa.operators.batches import split_by_arrival
from playa.operators.columns import cast_numeric_to_double, union_with_label
from playa.operators.components import connected_components
from playa.operators.fuzzy import fuzzy_join
from playa.operators.harmonic import harmonic_values
from playa.operators.neighbourhoods import build_neighbourhoods
from playa.operators.ordered import (
    histogram_median,
    build_validity_periods,
    with_cumulative_counts,
    with_previous_value,
)
from playa.operators.proximity import build_patch_graph, find_nearest_neighbours
from tests.brute_force import (
    distance_km,
    edit_distance,
    find_connected_components,
    solve_harmonic_values,
)
from tests.builders import at
from tests.support import assert_same_rows, collect_rows


def generate_points(seed: int) -> list[tuple[int, float, float]]:
    """Generate sparse, dense and coincident points, plus points across the antimeridian and near a pole."""
    rng = random.Random(seed)

    def sample_around(lat, lon, spread, count):
        return [
            (lat + rng.uniform(-spread, spread), lon + rng.uniform(-spread, spread))
            for _ in range(count)
        ]

    coords = (
        sample_around(35, -117, 1.5, 60)
        + sample_around(35 + seed / 10, -117, 0.01, 60)
        + [(35.2, -117.2)] * 30
    )
    coords += [
        (lat, (lon + 180) % 360 - 180) for lat, lon in sample_around(-52, 180, 0.7, 20)
    ]
    coords += [(90 - rng.uniform(0, 0.8), rng.uniform(-180, 180)) for _ in range(20)]
    return [(point_id, *coord) for point_id, coord in enumerate(coords)]


@pytest.mark.parametrize("cube_capacity", [1000, 12])
def test_nearest_neighbours_match_brute_force(frame, cube_capacity):
    probes = generate_points(1)
    targets = generate_points(2)
    result_df = find_nearest_neighbours(
        frame(probes, "probe int, lat double, lon double"),
        "probe",
        frame(targets, "target int, lat double, lon double"),
        "target",
        count=4,
        radius_km=35,
        cube_capacity=cube_capacity,
    )
    expected = []
    for probe, *probe_coords in probes:
        nearest = sorted(
            (distance_km(probe_coords, target_coords), target)
            for target, *target_coords in targets
        )[:4]
        expected += [
            (probe, rank, target, km)
            for rank, (km, target) in enumerate(nearest, 1)
            if km <= 35
        ]
    assert_same_rows(result_df, expected)


def test_radius_filter_uses_rounded_distance(frame):
    degrees_per_km = 180 / math.pi / 6371
    targets = [
        (1, 35.0000004 * degrees_per_km, 0.0),
        (2, 35.0000006 * degrees_per_km, 0.0),
    ]
    probe_df = frame([(0, 0.0, 0.0)], "probe int, lat double, lon double")
    result_df = find_nearest_neighbours(
        probe_df,
        "probe",
        frame(targets, "target int, lat double, lon double"),
        "target",
        4,
        35,
    )
    assert collect_rows(result_df) == [(0, 1, 1, 35.0)]


def group_points_by_cell(rows: list[tuple]) -> dict[int, list[int]]:
    nodes_by_cell = defaultdict(list)
    for node, _, containing_cells in rows:
        for cell in containing_cells:
            nodes_by_cell[cell].append(node)
    return nodes_by_cell


@pytest.mark.parametrize("cube_capacity", [1000, 6])
def test_neighbourhoods_match_brute_force(frame, cube_capacity):
    points = generate_points(3)
    rows = collect_rows(
        build_neighbourhoods(
            frame(points, "node long, lat double, lon double"), 50, cube_capacity
        )
    )
    nodes_by_cell = group_points_by_cell(rows)
    expected = [
        (a[0], b[0]) for a in points for b in points if distance_km(a[1:], b[1:]) <= 50
    ]
    assert_same_rows(
        [
            (node, other)
            for node, cells, _ in rows
            for cell in cells
            for other in nodes_by_cell[cell]
        ],
        expected,
    )
    assert {
        pair
        for nodes in nodes_by_cell.values()
        for pair in itertools.combinations(nodes, 2)
    } <= set(expected)


def test_dense_neighbourhoods_avoid_pairwise_expansion(frame):
    rng = random.Random(3)
    dense_points = [
        (node, 35 + rng.random() / 10, -117 + rng.random() / 10) for node in range(5000)
    ]
    rows = collect_rows(
        build_neighbourhoods(
            frame(dense_points, "node long, lat double, lon double"), 50
        )
    )
    nodes_by_cell = group_points_by_cell(rows)
    assert {
        sum(len(nodes_by_cell[cell]) for cell in cells) for _, cells, _ in rows
    } == {len(dense_points)}
    assert max(len(cells) for _, cells, _ in rows) <= 8


@pytest.mark.parametrize("cube_capacity", [1000, 8])
def test_patch_graph_preserves_connectivity(frame, cube_capacity):
    points = [
        (point_id % 3, point_id, lat, lon) for point_id, lat, lon in generate_points(4)
    ]
    members_df, edges_df = build_patch_graph(
        frame(points, "week int, point int, lat double, lon double"),
        ["week"],
        50,
        cube_capacity,
    )
    edges = [((week, a), (week, b)) for week, a, b in collect_rows(edges_df)]
    edges += [
        (point, (week, patch)) for week, point, _, _, patch in collect_rows(members_df)
    ]
    actual = {
        frozenset(node for node in group if isinstance(node, int))
        for group in find_connected_components(edges)
    }
    nearby_pairs = [
        (a[1], b[1])
        for a in points
        for b in points
        if a[0] == b[0] and distance_km(a[2:], b[2:]) <= 50
    ]
    assert actual == find_connected_components(nearby_pairs)


@pytest.mark.parametrize("edges_per_task", [1000, 5])
def test_connected_components_match_brute_force(frame, edges_per_task):
    rng = random.Random(5)
    graphs = {
        "chain": list(itertools.pairwise(rng.sample(range(-40, 40), 80))),
        "star": [(leaf, 50) for leaf in range(49)],
        "random": [tuple(rng.sample(range(100), 2)) for _ in range(60)],
        "repeats": [(1, 2), (2, 1), (1, 2)],
    }
    edges_df = frame(
        [(name, *edge) for name in graphs for edge in graphs[name]],
        "graph string, src long, dst long",
    )
    expected = [
        (name, node, min(group))
        for name in graphs
        for group in find_connected_components(graphs[name])
        for node in group
    ]
    assert_same_rows(
        connected_components(edges_df, ["graph"], edges_per_task), expected
    )


@pytest.mark.parametrize("terms_per_task", [1000, 4])
def test_harmonic_values_match_brute_force(frame, terms_per_task):
    """Dense cell -1 contains nodes 1 to 3. Node 0 is adjacent to its subcell -2, which contains nodes 1 and 2."""
    low_node, high_node = 20, 21
    known_values = {low_node: 10.0, high_node: 80.0}
    edges = [
        (low_node, 0),
        (3, high_node),
        (low_node, 4),
        (high_node, 4),
        (high_node, 5),
        (5, 6),
        (7, 8),
        (8, 9),
        (10, 11),
    ]
    nodes = [*range(13), *known_values]
    symmetric_edges = edges + [edge[::-1] for edge in edges]
    cell_overrides = {
        0: ([0, -2], [0, -3]),
        1: ([-1, -3], [1, -1, -2]),
        2: ([-1, -3], [2, -1, -2]),
        3: ([-1], [3, -1]),
    }
    neighbourhoods = []
    for node in nodes:
        neighbour_cells, containing_cells = cell_overrides.get(node, ([node], [node]))
        neighbourhoods.append(
            (
                node,
                neighbour_cells + [b for a, b in symmetric_edges if a == node],
                containing_cells,
            )
        )
    result_df = harmonic_values(
        frame(
            [(1, node, known_values.get(node)) for node in nodes],
            "week int, node long, value double",
        ),
        frame(neighbourhoods, "node long, reaches array<long>, homes array<long>"),
        ["week"],
        tolerance=0.001,
        terms_per_task=terms_per_task,
    )
    expected = solve_harmonic_values(
        [*edges, (0, 1), (0, 2), (1, 2), (1, 3), (2, 3)], known_values
    )
    assert dict(collect_rows(result_df.drop("week"))) == pytest.approx(
        expected, abs=0.001
    )


def test_fuzzy_join_matches_brute_force(frame):
    rng = random.Random(6)
    alphabet = "abé漢\U0001f335"

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    candidates = {
        "".join(rng.choices(alphabet, k=size))
        for size in [*range(20), 130]
        for _ in range(4)
    }
    probes = {apply_random_edits(text) for text in sorted(candidates) for _ in range(6)}
    result_df = fuzzy_join(
        frame([(1, text) for text in probes], "state int, probe string"),
        frame(
            [(state, text) for text in candidates for state in (1, 2)],
            "state int, candidate string",
        ),
        ["state"],
    )
    candidate_pairs = [
        (a, b) for a in probes for b in candidates if abs(len(a) - len(b)) <= 2
    ]
    assert_same_rows(
        result_df,
        [
            (1, a, b, edits)
            for a, b in candidate_pairs
            if (edits := edit_distance(a, b)) <= 2
        ],
    )


@pytest.fixture
def many_slices(setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "40")


def test_previous_value_carries_across_partitions(frame, many_slices):
    rows = [
        (group, time, time * time) for group in "ab" for time in (1, 2, 3, 15, 40, 41)
    ]
    result_df = with_previous_value(
        frame(rows, "g string, time int, v int"), ["g"], ["time"], "v", "previous"
    )
    previous_by_time = dict(
        zip((1, 2, 3, 15, 40, 41), (None, 1, 4, 9, 225, 1600), strict=True)
    )
    assert_same_rows(result_df, [(*row, previous_by_time[row[1]]) for row in rows])


def test_validity_periods_span_partitions(frame, many_slices):
    rng = random.Random(8)
    times = [
        at("2026-01-01") + timedelta(minutes=minute)
        for minute in sorted(rng.sample(range(3000), 150))
    ]
    rows = [("key", time, rng.choice([1, 1, 1, 2])) for time in times]
    starts = [next(run) for _, run in itertools.groupby(rows, lambda row: row[2])]
    padding = [(None, None, None)]
    expected = [
        ("key", period_no, row[2], prev_row[2], row[1], next_row[1])
        for period_no, prev_row, row, next_row in zip(
            itertools.count(1), padding + starts, starts, starts[1:] + padding
        )
    ]
    timeline_df = frame(rows, "k string, time timestamp_ntz, v int")
    assert_same_rows(build_validity_periods(timeline_df, ["k"], "time", "v"), expected)


def test_median_is_exact_across_partitions(frame, many_slices):
    rng = random.Random(9)
    samples = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 3, 4, 200, 201)
    }
    df = frame(
        [(size, value) for size in samples for value in samples[size]],
        "size int, v double",
    )
    cumulative_df = with_cumulative_counts(
        df.groupBy("size", "v").count(), ["size"], "v"
    )
    medians_df = cumulative_df.groupBy("size").agg(histogram_median("v"))
    assert_same_rows(
        medians_df,
        [(size, statistics.median(values)) for size, values in samples.items()],
    )


def test_arrival_batches_are_ordered_and_complete(frame):
    times = [(at(f"2026-01-{day:02d}"),) for day in (1, 1, 2, 11, 11, 31)]
    batches = split_by_arrival(frame(times, "arrived timestamp_ntz"), "arrived", 3)
    assert [collect_rows(batch) for batch in batches] == [
        times[:3],
        times[3:5],
        times[5:],
    ]


def test_only_numeric_columns_are_cast_to_double(frame):
    df = frame(
        [(2**60 + 1, 3, math.nan, "NaN")], "id long, `a.b` int, c float, text string"
    )
    result_df = cast_numeric_to_double(df, keep=["id"])
    assert [data_type for _, data_type in result_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
    ]
    assert collect_rows(result_df) == [(2**60 + 1, 3.0, None, "NaN")]


def test_union_resolves_columns_by_name(frame):
    union_df = union_with_label(
        "side",
        upper=frame([(1, 2)], "a int, b int"),
        lower=frame([(3, 4)], "c int, a int"),
    )
    assert_same_rows(union_df, [("upper", 1, 2, None), ("lower", 4, None, 3)])
