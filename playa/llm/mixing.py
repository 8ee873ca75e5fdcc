"""Corpus sampling to target weights over a hierarchy of domains, languages and sources, using Spark built-ins."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playa.llm.identity import deduplicate_by_id
from playa.llm.texts import WORD
from playa.scratch import leaves_only_result, materialize

UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. ``levels`` lists the hierarchy columns from root to leaf.

    ``weights`` sets, per level, each node's weight relative to its siblings. Weights are looked up by path
    (``"web/en"``), then by name (``"en"``), and default to 1. ``total_tokens`` defaults to the corpus size. Each
    document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    levels: Sequence[str] = ("domain", "lang", "source")
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if unknown := self.weights.keys() - set(self.levels):
            raise ValueError(
                f"weights are given for {sorted(unknown)}, which are not levels"
            )
        if not all(
            0 <= weight < float("inf")
            for level in self.weights.values()
            for weight in level.values()
        ):
            raise ValueError("weights must be finite and not negative")

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        config = self.weights.get(self.levels[depth - 1], {})
        names = F.lit(list(config)).cast("array<string>")
        weights = F.lit(list(config.values())).cast("array<double>")
        keys = F.array_join(F.slice(path, 1, depth), "/"), path[depth - 1]
        return F.coalesce(
            *(F.try_element_at(F.map_from_arrays(names, weights), key) for key in keys),
            F.lit(1.0),
        )


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return one row per sampled document and epoch, adding ``epoch``, ``draw``, ``n_tokens`` and ``tokens_taken``.

    Each leaf's documents are ordered by epoch and then by the seeded random key ``draw``, and are taken until the
    leaf's token budget is met exactly. Only the last document can have ``tokens_taken`` below ``n_tokens``; its text
    is not truncated. ``tokens`` is the token count expression and defaults to the word count.

    Null level values map to the ``unknown`` node. Documents with a null id or no tokens are never sampled. Rows are
    deduplicated with :func:`deduplicate_by_id`. Existing output columns are overwritten. Empty input gives empty
    output.
    """
    docs = deduplicate_by_id(docs.filter(F.isnotnull("doc_id")))
    samples = _sample_documents(
        docs, mixture, F.regexp_count("text", F.lit(WORD)) if tokens is None else tokens
    )
    return docs.drop(*set(samples.columns) - {"doc_id"}).join(samples, "doc_id")


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate an integer token ``budget`` to each eligible leaf in ``leaves`` (``path``, ``tokens``).

    A node's capacity is the total number of tokens its leaves can supply. Budgets are split top-down by weight, and any
    excess over a child's capacity is redistributed to its siblings. A shortfall therefore reaches an ancestor's
    siblings only when its whole subtree is exhausted. A weight of 0 excludes a subtree. The budgets sum to the
    requested total, capped at the total capacity.
    """
    path = F.col("path")
    depths = range(1, len(mixture.levels) + 1)
    is_enabled = (
        F.array_min(F.array(*(mixture.weight(path, depth) for depth in depths))) > 0
    )
    capacity = F.sum(
        F.when(is_enabled, F.col("tokens") * mixture.max_epochs).otherwise(0)
    )
    total = (
        F.sum("tokens") if mixture.total_tokens is None else F.lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        F.least(total, capacity).alias("budget")
    )
    for depth in depths:
        nodes = leaves.groupBy(F.slice(path, 1, depth).alias("path")).agg(
            capacity.alias("capacity")
        )
        nodes = nodes.withColumns(
            {
                "parent": F.slice(path, 1, depth - 1),
                "weight": mixture.weight(path, depth),
            }
        )
        budgets = _allocate_sibling_budgets(
            nodes.filter("capacity > 0").join(
                budgets.toDF("parent", "to_share"), "parent"
            )
        )
    return budgets


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling, and round with the largest remainder method.

    Each node gives a candidate level (tokens per unit weight), assuming that all siblings which saturate before it are
    at capacity. The actual level is the maximum of these candidates.
    """
    siblings = Window.partitionBy("parent")
    saturation_level = F.col("capacity") / F.col("weight")
    preceding_capacity = F.sum("capacity").over(
        siblings.orderBy(saturation_level, "path")
    ) - F.col("capacity")
    remaining_weight = F.sum("weight").over(
        siblings.orderBy(saturation_level.desc(), F.desc("path"))
    )
    by_remainder = siblings.orderBy(
        F.expr("whole = capacity"), F.expr("whole - share"), "path"
    )
    rounds_up = F.row_number().over(by_remainder) <= F.col("to_share") - F.sum(
        "whole"
    ).over(siblings)
    return (
        nodes.withColumn(
            "level", (F.col("to_share") - preceding_capacity) / remaining_weight
        )
        .withColumn(
            "share",
            F.least("capacity", F.max("level").over(siblings) * F.col("weight")),
        )
        .withColumn("whole", F.floor("share"))
        .select("path", (F.col("whole") + rounds_up.cast("long")).alias("budget"))
    )


@leaves_only_result
def _sample_documents(docs: DataFrame, mixture: Mixture, tokens: Column) -> DataFrame:
    path = F.array(
        *(
            F.coalesce(F.col(level).cast("string"), F.lit(UNKNOWN))
            for level in mixture.levels
        )
    )
    doc_sizes = materialize(
        docs.select("doc_id", path.alias("path"), tokens.cast("long").alias("n_tokens"))
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0")
    leaves = materialize(
        doc_sizes.groupBy("path").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("size")
        )
    )
    plans = leaves.join(allocate_leaf_budgets(leaves, mixture), "path").selectExpr(
        "path",
        "int(budget DIV tokens) AS full_epochs",
        "budget % tokens AS rest",
        "ceil(sqrt(size)) AS slices",
    )
    planned = doc_sizes.join(materialize(plans), "path")
    sort_key = F.xxhash64(F.lit(mixture.seed), "epoch", "doc_id")
    full_epochs = planned.filter("full_epochs > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, full_epochs - 1))")
    )
    full_epochs = full_epochs.select(
        "doc_id",
        "epoch",
        sort_key.alias("draw"),
        "n_tokens",
        F.col("n_tokens").alias("tokens_taken"),
    )
    partial_epoch = (
        planned.filter("rest > 0")
        .withColumn("epoch", F.col("full_epochs"))
        .withColumn("draw", sort_key)
    )
    return full_epochs.unionByName(
        _take_within_token_budget(partial_epoch).select(full_epochs.columns)
    )


def _take_within_token_budget(candidates: DataFrame) -> DataFrame:
    """Select the documents covering the first ``rest`` tokens of each leaf, in ``draw`` order.

    ``draw`` is uniformly distributed, so equal-width ranges partition a leaf of n documents into about sqrt(n) slices
    of sqrt(n) documents. Only slice totals and individual slices are sorted, never a whole leaf.
    """
    position = F.shiftright("draw", 32) + (1 << 31)
    sliced = candidates.withColumn(
        "slice", F.shiftright(position * F.col("slices"), 32)
    )
    slice_offset = F.sum("tokens").over(
        Window.partitionBy("path").orderBy("slice")
    ) - F.col("tokens")
    budgets = (
        sliced.groupBy("path", "slice", "rest")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("path", "slice", (F.col("rest") - slice_offset).alias("wanted"))
        .filter("wanted > 0")
    )
    offset = F.sum("n_tokens").over(
        Window.partitionBy("path", "slice").orderBy("draw", "doc_id")
    ) - F.col("n_tokens")
    tokens_taken = F.least("n_tokens", F.col("wanted") - offset)
    return (
        sliced.join(budgets, ["path", "slice"])
        .withColumn("tokens_taken", tokens_taken)
        .filter("tokens_taken > 0")
    )
