"""Connected components, computed per group or over a single large graph."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playa.operators.sizing import apply_by_group_size
from playa.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, group: Sequence[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the minimum reachable node ID.

    ``edges`` contains the ``group`` columns and integer ``src`` and ``dst`` IDs. Edges are undirected and must
    not be self-loops. Groups with at most ``edges_per_task`` edges are labelled in a single task; larger
    groups use distributed joins.
    """
    edges = materialize(edges.select(*group, "src", "dst"))
    oversized_groups = (
        edges.groupBy(*group).count().where(F.col("count") > edges_per_task)
    )
    return apply_by_group_size(
        edges,
        oversized_groups.select(*group),
        small=lambda df: _label_in_tasks(df, group),
        large=lambda df: _label_by_star_contraction(df, group),
    )


def global_connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a single graph without collecting it into one task.

    Returns ``node`` and ``component`` as in :func:`connected_components`. Regardless of graph size, each task
    contracts its local edges to stars, which are then merged with distributed joins.

    The edges are materialized first. If they come from a Python step, a task that ran both steps would start a
    second Python worker, which its executor would then keep, with all its memory, for the rest of the session.
    """

    def contract_to_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.column_stack([batch["src"], batch["dst"]]), return_inverse=True
            )
            centres = nodes[
                compute_component_labels(endpoints.reshape(-1, 2), len(nodes))
            ]
            yield pa.record_batch(
                {"src": nodes[nodes != centres], "dst": centres[nodes != centres]}
            )

    materialized_edges = materialize(
        edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    )
    star_edges = materialized_edges.mapInArrow(
        contract_to_stars, "src long, dst long"
    ).distinct()
    return _label_by_star_contraction(
        materialize(star_edges.coalesce(_choose_num_partitions(materialized_edges))), []
    )


def _label_in_tasks(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    def label_group(key, edges_pdf):
        nodes, endpoints = np.unique(
            edges_pdf[["src", "dst"]].to_numpy().ravel(), return_inverse=True
        )
        roots = compute_component_labels(endpoints.reshape(-1, 2), len(nodes))
        return pd.DataFrame(
            {
                **dict(zip(group, key, strict=True)),
                "node": nodes,
                "component": nodes[roots],
            }
        )

    schema = edges.selectExpr(*group, "src AS node", "dst AS component").schema
    return edges.groupBy(*group).applyInPandas(label_group, schema)


def compute_component_labels(ends: np.ndarray, node_count: int) -> np.ndarray:
    """Return the minimum reachable node index for each node.

    ``ends`` holds one pair of zero-based node indices per edge. Each iteration hooks every tree onto its lowest
    neighbouring root and applies path compression, until no edge connects two different trees.
    """
    parent = np.arange(node_count)
    while len(ends):
        np.minimum.at(parent, ends.max(axis=1), ends.min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        ends = parent[ends]
        ends = ends[ends[:, 0] != ends[:, 1]]
    return parent


def _label_by_star_contraction(edges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Label components by alternating large-star and small-star steps until every component is a star.

    See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
    grows, and a long chain takes a logarithmic number of steps. Edges point from ``high`` to ``low``.
    """
    directed_edges = edges.selectExpr(
        *group, "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    num_partitions = _choose_num_partitions(edges)
    while not _is_star_forest(directed_edges, group, num_partitions):
        directed_edges = _small_star(
            _large_star(directed_edges, group, num_partitions), group, num_partitions
        )
    centres = (
        directed_edges.selectExpr(*group, "low AS node", "low AS component")
        .distinct()
        .coalesce(num_partitions)
    )
    return directed_edges.selectExpr(
        *group, "high AS node", "low AS component"
    ).unionByName(centres)


def _choose_num_partitions(edges: DataFrame) -> int:
    """Choose one partition per core, or more for a large graph.

    Using the shuffle partition count would write mostly tiny files.
    """
    return max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / EDGES_PER_TASK),
    )


def _large_star(
    edges: DataFrame, group: Sequence[str], num_partitions: int
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(*group, F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    # Materialize first: a star's centre is a hot key, and Spark's skew join optimization
    # only splits it if there is no aggregate below the join.
    joined = edges.join(
        materialize(min_neighbours.coalesce(num_partitions)), [*group, "low"], "left"
    )
    return materialize(
        joined.selectExpr(*group, "high", "coalesce(lowest, low) AS low").coalesce(
            num_partitions
        )
    )


def _small_star(
    edges: DataFrame, group: Sequence[str], num_partitions: int
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = materialize(
        edges.groupBy(*group, "high")
        .agg(F.min("low").alias("lowest"))
        .coalesce(num_partitions)
    )
    joined = edges.join(min_neighbours, [*group, "high"])
    new_edges = joined.selectExpr(
        *group, "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
    return materialize(new_edges.coalesce(num_partitions))


def _is_star_forest(
    edges: DataFrame, group: Sequence[str], num_partitions: int
) -> bool:
    """Return whether every component is a star, i.e. every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr(
        *group, "stack(2, high, true, low, false) AS (node, points)"
    )
    unconverged = F.expr("any(points) AND count(*) > 1 AS unsettled")
    return (
        endpoints.groupBy(*group, "node")
        .agg(unconverged)
        .where("unsettled")
        .coalesce(num_partitions)
        .isEmpty()
    )
