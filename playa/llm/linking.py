"""Connected components of a pairwise relation evaluated within groups of any size, without materializing all pairs.

Groups are partitioned into tiles of bounded weight. Within a tile, a task compares only the pairs it has not yet
connected, and emits one edge for each member merged into another component.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.operators.components import (
    global_connected_components,
    compute_component_labels,
)
from playa.operators.ranking import top_n_per_group
from playa.scratch import leaves_only_result, materialize

# A relation takes the rows of complete tiles and returns a predicate over pairs of row indices.
PairTest = Callable[[np.ndarray, np.ndarray], np.ndarray]
Relation = Callable[[pa.Table], PairTest]
# Splits members, labelled with their current ``component``, into smaller groups without losing undiscovered edges.
Regrouping = Callable[[DataFrame], DataFrame]

_NUM_PIVOTS = 4
# With this many outer blocks, a group's replication factor is at most twice this value.
_OUTER_BLOCK_THRESHOLD = 4


@leaves_only_result
def link_within_groups(
    members: DataFrame,
    relation: Relation,
    block_weight: int,
    regroup: Regrouping | None = None,
) -> DataFrame:
    """Return ``doc_id`` and ``component`` (the smallest reachable id) for each document with a match in any group.

    ``members`` needs ``group``, ``doc_id``, a positive ``weight``, ``centrality`` and any columns the relation reads.
    Groups exceeding ``block_weight`` are split into blocks, and their most central members are replicated to every
    block as pivots. This connects large duplicate clusters in linear time. Members outside the group's main component
    are then compared with all other blocks so that no edge is missed. That step is quadratic when there are many such
    members, so those groups are passed to ``regroup``, if provided.
    """
    sizes = materialize(
        members.groupBy("group").agg(
            _block_count(F.col("weight"), block_weight).alias("blocks")
        )
    )
    sized_members = members.join(sizes, "group").withColumn(
        "component", F.col("doc_id")
    )
    tiled = sized_members.withColumn(
        "tile", F.xxhash64("group", _assign_block(F.col("blocks")))
    )
    if sizes.filter("blocks > 1").isEmpty():
        return _components(_spanning_edges(tiled, relation))

    large_groups = materialize(sized_members.filter("blocks > 1"))
    pivots = top_n_per_group(
        large_groups, ["group"], [F.desc("centrality"), "doc_id"], _NUM_PIVOTS, "rank"
    )
    pivot_replicas = pivots.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    pivot_replicas = pivot_replicas.withColumn(
        "tile", F.xxhash64("group", "block")
    ).select(tiled.columns)
    partial_components = materialize(
        _components(_spanning_edges(tiled.unionByName(pivot_replicas), relation))
    )

    labelled = large_groups.drop("component").join(partial_components, "doc_id", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "doc_id"))
    )
    layout = materialize(_plan_block_layout(labelled, block_weight).filter("outer > 0"))
    needs_regroup = F.col("outer") > _OUTER_BLOCK_THRESHOLD
    if regroup and not layout.filter(needs_regroup).isEmpty():
        to_regroup = labelled.join(layout.filter(needs_regroup), "group", "left_semi")
        partial_components = partial_components.union(
            link_within_groups(regroup(to_regroup), relation, block_weight)
        )
        layout = layout.filter(~needs_regroup)
    cross_block_edges = _spanning_edges(_build_outer_tiles(labelled, layout), relation)
    return _components(
        cross_block_edges.union(partial_components.filter("doc_id != component"))
    )


def _block_count(weight: Column, block_weight: int) -> Column:
    return F.ceil(F.sum(weight) / block_weight)


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "doc_id"), num_blocks)


def _plan_block_layout(large_groups: DataFrame, block_weight: int) -> DataFrame:
    """Return each group's ``main`` component, and the block counts for it (``inner``) and for the rest (``outer``)."""
    weights = large_groups.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    return weights.groupBy("group").agg(
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil(F.max("weight") / block_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )


def _build_outer_tiles(large_groups: DataFrame, layout: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a group, skipping pairs where both belong to the main component."""
    in_main = F.col("component") == F.col("main")
    inner = F.col("inner")
    outer = F.col("outer")
    return (
        large_groups.join(layout, "group")
        .withColumn(
            "block",
            F.when(in_main, outer + _assign_block(inner)).otherwise(
                _assign_block(outer)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(in_main, outer).otherwise(outer + inner) - 1
                )
            ),
        )
        .filter("block != other")
        .withColumn(
            "tile",
            F.xxhash64(
                "group", F.least("block", "other"), F.greatest("block", "other")
            ),
        )
    )


def _components(edges: DataFrame) -> DataFrame:
    return global_connected_components(edges).selectExpr("node AS doc_id", "component")


def _spanning_edges(tiled: DataFrame, relation: Relation) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield _link_rows_within_tiles(rows, relation(rows))

    pruned = tiled.drop("group", "weight", "centrality", "blocks")
    return (
        pruned.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, "src long, dst long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by tile so that no tile spans two output tables."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.Table.from_batches(pending)


def _link_rows_within_tiles(rows: pa.Table, is_match: PairTest) -> pa.RecordBatch:
    """Return spanning edges by comparing rows of the same tile at increasing offsets, vectorized across all tiles."""
    tiles = rows["tile"].to_numpy()
    component_ids, node = np.unique(rows["component"].to_numpy(), return_inverse=True)
    root = np.arange(len(component_ids))
    tile_end = np.searchsorted(tiles, tiles, "right")
    active_rows, offset = np.arange(len(tiles)), 1
    while len(active_rows := active_rows[active_rows + offset < tile_end[active_rows]]):
        candidates = active_rows[
            root[node[active_rows]] != root[node[active_rows + offset]]
        ]
        matches = candidates[is_match(candidates, candidates + offset)]
        if len(matches):
            edges = root[node[np.column_stack([matches, matches + offset])]]
            root = compute_component_labels(edges, len(component_ids))[root]
        offset += 1
    is_merged = root != np.arange(len(component_ids))
    return pa.record_batch(
        {"src": component_ids[is_merged], "dst": component_ids[root[is_merged]]}
    )
