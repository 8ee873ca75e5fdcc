"""Harmonic interpolation: impute each missing node value as the mean of its neighbours' values.

This gives one linear equation per unknown node, over its neighbours and itself::

    degree * value - sum(unknown values) = anchor_total, the sum of the known values

Each connected component of unknown nodes is a *system*, which has a unique solution if any of its nodes has a
known neighbour. All are solved by the conjugate gradient method: small systems are batched within a task, and large
ones use distributed joins. No entry of a system's inverse matrix exceeds its node count, so the node count times
the L1 norm of the residual bounds the error of every value. Both solvers use this bound as their stopping criterion.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from playa.operators.components import connected_components, compute_component_labels
from playa.operators.ordered import with_cumulative_counts
from playa.operators.sizing import apply_by_group_size
from playa.scratch import cached, leaves_only_result, materialize, own_scratch

TERMS_PER_TASK = 1_000_000

# Convergence tolerance for a block, relative to its largest residual.
_BLOCK_TOLERANCE = 1e-12


class ConvergenceError(ArithmeticError):
    """Raised when the iteration count far exceeds the node count, which would suffice in exact arithmetic."""


def _bounded_iterations(num_nodes: int) -> Iterator[int]:
    yield from range(10 * num_nodes + 100)
    raise ConvergenceError(f"the values of a system of {num_nodes} nodes do not settle")


@leaves_only_result
def harmonic_values(
    nodes: DataFrame,
    neighbourhoods: DataFrame,
    group: Sequence[str],
    tolerance: float,
    terms_per_task: int = TERMS_PER_TASK,
) -> DataFrame:
    """Interpolate ``value``, to within ``tolerance``, for each unknown node with a path to a known node.

    ``nodes`` has ``group``, ``node`` and a ``value`` that is null where unknown. ``neighbourhoods`` is shared by
    all groups and uses the schema described in :mod:`playa.operators.neighbourhoods`. A system adjacent to an
    infinite value has no finite solution, so its values are null. Large systems converge fastest when
    nearby nodes have numerically close IDs.
    """
    equations_df = materialize(
        _build_equations(nodes.join(neighbourhoods, "node"), group)
    )
    return apply_by_group_size(
        equations_df,
        _sizes(equations_df, group)
        .where(F.col("terms") > terms_per_task)
        .select(*group),
        small=lambda df: _solve_in_tasks(
            df.withColumn("bundle", F.lit(0)), group, tolerance
        ),
        large=lambda df: _solve_by_system(df, group, tolerance, terms_per_task),
    )


def _build_equations(nodes: DataFrame, group: Sequence[str]) -> DataFrame:
    """Build one equation row per unknown node, filtering ``reaches`` to the cells that contain unknown nodes."""
    cell_stats_df = (
        nodes.withColumn("cell", F.explode("homes"))
        .groupBy(*group, "cell")
        .agg(
            F.count("*").alias("members"),
            F.count("value").alias("known"),
            F.sum("value").alias("total"),
        )
    )
    return (
        nodes.where("value IS NULL")
        .withColumn("cell", F.explode("reaches"))
        .join(cell_stats_df, [*group, "cell"])
        .groupBy("node", *group, "homes")
        .agg(
            F.sum("members").alias("degree"),
            F.sum("known").alias("anchors"),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("anchor_total"),
            F.collect_list(
                F.when(F.col("members") > F.col("known"), F.col("cell"))
            ).alias("reaches"),
        )
    )


def _sizes(equations_df: DataFrame, key: Sequence[str]) -> DataFrame:
    return equations_df.groupBy(*key).agg(F.sum(F.size("reaches")).alias("terms"))


def _solve_by_system(
    equations_df: DataFrame, group: Sequence[str], tolerance: float, terms_per_task: int
) -> DataFrame:
    """Solve oversized groups as independent systems, hashing the small systems into roughly task-sized buckets."""
    system_key = [*group, "component"]
    cells = F.array_union("reaches", "homes")
    edges_df = equations_df.select(
        *group, F.col("node").alias("src"), F.explode(cells).alias("dst")
    )
    buckets_df = _sizes(equations_df, group).select(
        *group, F.ceil(F.col("terms") / terms_per_task).alias("bundles")
    )
    labelled_df = materialize(
        equations_df.join(
            connected_components(edges_df.where("src <> dst"), group),
            [*group, "node"],
            "left",
        )
        .withColumn("component", F.coalesce("component", "node"))
        .join(materialize(buckets_df), list(group))
        .withColumn("bundle", F.pmod(F.xxhash64("component"), "bundles"))
    )
    return apply_by_group_size(
        labelled_df,
        _sizes(labelled_df, system_key)
        .where(F.col("terms") > terms_per_task)
        .select(*system_key),
        small=lambda df: _solve_in_tasks(df, group, tolerance),
        large=lambda df: _solve_by_joins(df, group, tolerance, terms_per_task),
    )


def _solve_in_tasks(
    equations_df: DataFrame, group: Sequence[str], tolerance: float
) -> DataFrame:
    def solve_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        solution, system_ids = _solve(pdf, pdf["anchor_total"].to_numpy(), tolerance)
        is_solvable = np.bincount(system_ids, pdf["anchors"])[system_ids] > 0
        return pdf.assign(value=solution).loc[is_solvable, [*group, "node", "value"]]

    schema = equations_df.select(
        *group, "node", F.col("anchor_total").alias("value")
    ).schema
    return _repartition_and_group(equations_df, [*group, "bundle"]).applyInPandas(
        solve_bucket, schema
    )


def _repartition_and_group(equations_df: DataFrame, key: Sequence[str]) -> GroupedData:
    """Group by ``key`` with an explicit partition count, so AQE does not coalesce small but compute-heavy groups."""
    num_partitions = int(
        equations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return equations_df.repartition(num_partitions, *key).groupBy(*key)


def _solve(
    pdf: pd.DataFrame, rhs: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the equations for ``rhs`` and return each node's value and system ID. Missing nodes are treated as 0."""
    num_nodes = len(pdf)
    degree = pdf["degree"].to_numpy()
    member_nodes, src_nodes = (
        np.repeat(np.arange(num_nodes), pdf[name].map(len))
        for name in ("homes", "reaches")
    )
    cell_ids, first_index, member_cells = np.unique(
        np.concatenate(pdf["homes"].tolist()), return_index=True, return_inverse=True
    )
    neighbour_cell_ids = np.concatenate(pdf["reaches"].tolist())
    is_present = np.isin(neighbour_cell_ids, cell_ids)
    src_nodes = src_nodes[is_present]
    dst_cells = np.searchsorted(cell_ids, neighbour_cell_ids[is_present])
    system_ids = compute_component_labels(
        np.column_stack([src_nodes, member_nodes[first_index][dst_cells]]), num_nodes
    )

    def sum_by_system(values: np.ndarray) -> np.ndarray:
        return np.bincount(system_ids, values)[system_ids]

    solution = np.zeros(num_nodes)
    direction = np.zeros(num_nodes)
    prev_rho = np.ones(num_nodes)
    residual = rhs
    system_size = np.bincount(system_ids)[system_ids]
    with np.errstate(all="ignore"):
        for _ in _bounded_iterations(num_nodes):
            if not (
                is_active := system_size * sum_by_system(abs(residual)) >= tolerance
            ).any():
                break
            rho = sum_by_system(residual * residual / degree)
            direction = np.where(
                is_active, residual / degree + rho / prev_rho * direction, 0
            )
            matvec = degree * direction - np.bincount(
                src_nodes,
                np.bincount(member_cells, direction[member_nodes])[dst_cells],
                num_nodes,
            )
            step_size = np.where(is_active, rho / sum_by_system(direction * matvec), 0)
            solution, residual, prev_rho = (
                solution + step_size * direction,
                residual - step_size * matvec,
                rho,
            )
    solution[np.isnan(sum_by_system(residual))] = np.nan
    return solution, system_ids


def _solve_by_joins(
    equations_df: DataFrame, group: Sequence[str], tolerance: float, terms_per_task: int
) -> DataFrame:
    """Iterate on all systems together; each stops updating once its error bound is below ``tolerance``.

    Each iteration first solves blocks of neighbouring nodes exactly, each within a task, so the iteration count scales
    with a system's diameter in blocks rather than nodes. Only the latest state is kept in the shared scratch directory.
    """
    system_key = [*group, "component"]
    solvable_keys_df = materialize(
        equations_df.where("anchors > 0").select(*system_key).distinct()
    )
    solvable_df = equations_df.join(
        solvable_keys_df, system_key, "left_semi"
    ).withColumn("count", F.size("reaches"))
    state_df = with_cumulative_counts(solvable_df, system_key, "node").selectExpr(
        *system_key,
        *(
            "node",
            "degree",
            "homes",
            "reaches",
            f"below DIV {terms_per_task} AS block",
            "anchor_total AS residual",
        ),
        *(
            f"0D AS {name}"
            for name in ("value", "direction", "effect", "last_energy", "last_step")
        ),
    )
    agg_exprs = {
        "energy": "sum(residual * guess)",
        "curvature": "sum(guess * guess_effect)",
        "error_bound": "count(*) * sum(abs(coalesce(residual, double('nan'))))",
    }
    is_active = F.col("error_bound").between(tolerance, sys.float_info.max)
    prev_scratch = None
    for _ in _bounded_iterations(equations_df.count()):
        with own_scratch(equations_df.sparkSession) as scratch, cached(
            _apply_block_preconditioner(state_df, system_key)
        ) as preconditioned_df:
            state_df = materialize(
                _with_matrix_vector_product(preconditioned_df, group)
            )
            stats_df = state_df.groupBy(*system_key).agg(
                *(F.expr(sql).alias(name) for name, sql in agg_exprs.items())
            )
            stats_df = materialize(stats_df.withColumn("is_open", is_active))
        if prev_scratch:
            prev_scratch.release()
        if stats_df.where("is_open").isEmpty():
            break
        state_df = _conjugate_gradient_step(state_df.join(stats_df, system_key)).drop(
            *agg_exprs
        )
        prev_scratch = scratch
    value = F.when(F.col("error_bound") < tolerance, F.col("value"))
    solution_df = materialize(
        state_df.join(stats_df, system_key).select(*group, "node", value.alias("value"))
    )
    scratch.release()
    return solution_df


def _apply_block_preconditioner(
    state_df: DataFrame, system_key: Sequence[str]
) -> DataFrame:
    """Add ``guess``, the block Jacobi correction that zeroes a block's residuals with all other nodes held fixed."""

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        scale = pdf["residual"].abs().max() or 1.0
        return pdf.assign(
            guess=scale
            * _solve(pdf, (pdf["residual"] / scale).to_numpy(), _BLOCK_TOLERANCE)[0]
        )

    schema = state_df.withColumn("guess", F.col("residual")).schema.toNullable()
    return _repartition_and_group(state_df, [*system_key, "block"]).applyInPandas(
        solve_block, schema
    )


def _with_matrix_vector_product(state_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``guess_effect``, the left-hand side of each equation evaluated at ``guess``."""
    node_key = [*group, "node"]
    cell_key = [*group, "cell"]
    totals_df = (
        state_df.withColumn("cell", F.explode("homes"))
        .groupBy(*cell_key)
        .agg(F.sum("guess").alias("total"))
    )
    joined_df = state_df.select(*node_key, F.explode("reaches").alias("cell")).join(
        materialize(totals_df), cell_key
    )
    neighbour_sums_df = joined_df.groupBy(*node_key).agg(F.sum("total").alias("pull"))
    return (
        state_df.join(neighbour_sums_df, node_key)
        .withColumn("guess_effect", F.expr("degree * guess - pull"))
        .drop("pull")
    )


def _conjugate_gradient_step(state_df: DataFrame) -> DataFrame:
    """Run one step of the Chronopoulos and Gear (1989) variant, which needs only one aggregation per iteration."""
    return (
        state_df.withColumn(
            "carried",
            F.expr("if(is_open AND last_energy > 0, energy / last_energy, 0)"),
        )
        .withColumn(
            "bend",
            F.expr("curvature - if(carried > 0, carried * energy / last_step, 0)"),
        )
        .withColumn("last_step", F.expr("if(is_open, energy / bend, 0)"))
        .withColumn("last_energy", F.col("energy"))
        .withColumn("direction", F.expr("guess + carried * direction"))
        .withColumn("effect", F.expr("guess_effect + carried * effect"))
        .withColumn("value", F.expr("value + last_step * direction"))
        .withColumn("residual", F.expr("residual - last_step * effect"))
        .drop("carried", "bend", "guess", "guess_effect", "is_open")
    )
