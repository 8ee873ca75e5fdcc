"""A random forest trained with Spark MLlib and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playa.scratch import cached

MAX_TRAINING_EXAMPLES = 100_000

_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<threshold>\S+)\)|Predict: (?P<label>\S+)"
)


@dataclass(frozen=True)
class Forest:
    """A random forest in which each tree is a SQL expression over the feature columns that evaluates to 0 or 1."""

    trees: tuple[str, ...]

    def vote(self) -> Column:
        """Return the fraction of trees that predict 1. Using ``aggregate`` avoids Spark's codegen size limit."""
        return F.expr(
            f"aggregate(array({', '.join(self.trees)}), 0, (votes, vote) -> votes + vote)"
        ) / len(self.trees)


def train_forest(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int = 40,
    max_depth: int = 9,
    most_examples: int = MAX_TRAINING_EXAMPLES,
) -> Forest:
    """Fit on up to ``most_examples`` rows without nulls, sampled by hash. With no such rows, the forest predicts 1."""
    non_null_df = examples_df.select(
        *(F.col(name).cast("double") for name in (*feature_cols, label_col))
    ).dropna()
    sample_df = non_null_df.orderBy(F.xxhash64(*non_null_df.columns)).limit(
        most_examples
    )
    classifier = RandomForestClassifier(
        labelCol=label_col, numTrees=trees, maxDepth=max_depth, seed=0
    )
    with cached(
        sample_df.select(
            array_to_vector(F.array(*feature_cols)).alias("features"), label_col
        )
    ) as train_df:
        if train_df.isEmpty():
            return Forest(("1",))
        nodes = _NODE.finditer(classifier.fit(train_df).toDebugString)
    return Forest(tuple(_tree_to_sql(nodes, feature_cols) for _ in range(trees)))


def _tree_to_sql(nodes: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    """Consume the next tree from the preorder iterator ``nodes`` and convert it to a SQL expression."""
    node = next(nodes)
    if node["label"]:
        return str(int(float(node["label"])))
    condition = f"{feature_cols[int(node['feature'])]} <= {node['threshold']}D"
    return f"if({condition}, {_tree_to_sql(nodes, feature_cols)}, {_tree_to_sql(nodes, feature_cols)})"
