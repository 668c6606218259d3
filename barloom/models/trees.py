"""Loading and scoring of persisted gradient-boosted tree models.

A model is a table with one row per tree, so it can be queried, versioned and copied like any other data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, raise_error, size, when

from barloom.operators.matrix import get_feature_columns
from barloom.session import collect_bounded

# Models are serialized and sent to every task, so their size is validated at load time.
MAX_TREES = 20_000
MAX_NODES_PER_TREE = 2**11


class Node(NamedTuple):
    """A split on ``feature`` with the indices of its children, or a leaf if ``feature`` is ``None``."""

    feature: str | None
    threshold: float | None
    if_less: int | None
    if_not_less: int | None
    if_missing: int | None
    leaf_value: float | None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose leaf values sum to the log-odds of target 1. Each tree's root is its first node."""

    version: str
    trees: tuple[tuple[Node, ...], ...]

    def probability(self, features: Sequence[str]) -> Column:
        """Predict the probability from the ``features`` columns. Unlisted features and nulls are treated as missing.

        Spark cannot compile thousands of nested CASE branches efficiently, so traversal is vectorized
        over Arrow batches, advancing all rows one tree level at a time.
        """
        used_features = {node.feature for tree in self.trees for node in tree}
        feature_names = [name for name in features if name in used_features]
        flat_trees = [_Walk.of(tree, feature_names) for tree in self.trees]

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(self._predict(flat_trees, columns))

        # Mark the UDF nondeterministic so the optimizer does not inline it into filters and score rows twice.
        return predict.asNondeterministic()(
            *([col(name).cast("double") for name in feature_names] or [lit(0.0)])
        )

    def score(self, df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
        """Add ``model_version`` and ``model_proba``. ``features`` defaults to all feature columns of ``df``."""
        probability = self.probability(features or get_feature_columns(df))
        return df.withColumns(
            {"model_version": lit(self.version), "model_proba": probability}
        )

    def _predict(
        self, flat_trees: Sequence["_Walk"], columns: Sequence[pa.Array]
    ) -> np.ndarray:
        values = np.stack([column.to_numpy(zero_copy_only=False) for column in columns])
        has_nulls = any(column.null_count for column in columns)
        null_mask = (
            np.stack([np.asarray(column.is_null()) for column in columns])
            if has_nulls
            else None
        )
        log_odds = np.zeros(values.shape[1])
        for tree in flat_trees:
            log_odds += tree.values_reached(values, null_mask)
        if np.isnan(log_odds).any():
            raise ValueError(
                f"model {self.version} has a path that reaches no leaf value"
            )
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-log_odds))


def load_models(trees_df: DataFrame) -> dict[str, TreeModel]:
    """Load all models from a table of trees, keyed by version."""
    size_error = raise_error(lit(f"a tree has more than {MAX_NODES_PER_TREE} nodes"))
    nodes = when(size("nodes") > MAX_NODES_PER_TREE, size_error).otherwise(col("nodes"))
    rows = collect_bounded(
        trees_df.select("model_version", "tree_no", nodes.alias("nodes")),
        MAX_TREES,
        "trees",
    )
    trees_by_version: dict[str, list] = {}
    for row in sorted(rows, key=lambda row: (row.model_version, row.tree_no)):
        tree = tuple(
            Node(*(node[field] if node else None for field in Node._fields))
            for node in row.nodes
        )
        trees_by_version.setdefault(row.model_version, []).append(tree)
    return {
        version: TreeModel(version, tuple(trees))
        for version, trees in trees_by_version.items()
    }


def load_model(trees_df: DataFrame, version: str) -> TreeModel:
    """Load one model from a table of trees. Raise ``LookupError`` if the version is not found."""
    models = load_models(trees_df.where(col("model_version") == version))
    if not models:
        raise LookupError(f"no saved trees for model {version}")
    return models[version]


class _Walk(NamedTuple):
    """A tree flattened into arrays indexed by node, for vectorized traversal.

    Leaves point to themselves, and invalid child indices point to a sentinel leaf with no value.
    ``children`` has three entries per node: the not-less, less and missing branches, in that order.
    """

    columns: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaf_values: np.ndarray
    steps: int

    @classmethod
    def of(cls, tree: Sequence[Node], feature_names: Sequence[str]) -> "_Walk":
        nodes = []
        for node_index, node in enumerate([*tree, Node(*[None] * len(Node._fields))]):
            if node.feature is None:
                nodes.append((0, None, [node_index] * 3, node.leaf_value))
                continue
            has_feature = node.feature in feature_names
            branches = (
                (node.if_not_less, node.if_less, node.if_missing)
                if has_feature
                else [node.if_missing] * 3
            )
            branches = [
                child if child in range(len(tree)) else len(tree) for child in branches
            ]
            nodes.append(
                (
                    feature_names.index(node.feature) if has_feature else 0,
                    node.threshold,
                    branches,
                    None,
                )
            )
        columns, thresholds, children, leaf_values = zip(*nodes)

        # Cap the depth at the node count: a path that has not reached a leaf by then contains a cycle.
        frontier, depth = {0}, 0
        while depth < len(tree) and any(
            i < len(tree) and tree[i].feature is not None for i in frontier
        ):
            frontier, depth = {
                child for i in frontier for child in children[i]
            }, depth + 1
        thresholds = np.array(thresholds, float)
        leaf_values = np.array(leaf_values, float)
        return cls(
            np.array(columns), thresholds, np.ravel(children), leaf_values, depth
        )

    def values_reached(
        self, values: np.ndarray, null_mask: np.ndarray | None
    ) -> np.ndarray:
        """Return each row's leaf value, or NaN if it reaches none. Both inputs have shape (columns, rows)."""
        row_indices = np.arange(values.shape[1])
        column_offsets = self.columns * len(row_indices)
        node_indices = 0
        for _ in range(self.steps):
            flat_indices = column_offsets[node_indices] + row_indices
            branch = values.ravel()[flat_indices] < self.thresholds[node_indices]
            if null_mask is not None:
                branch = np.where(null_mask.ravel()[flat_indices], 2, branch)
            node_indices = self.children[3 * node_indices + branch]
        return self.leaf_values[node_indices]
