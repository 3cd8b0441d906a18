"""Vectorized batch inference for a saved MLlib random forest.

MLlib evaluates all trees for one row at a time, which causes a CPU cache miss at nearly every node of a large forest.
Evaluating one tree at a time over a batch of rows produces the same predictions much faster.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, zeroifnull

from flightspark.model.descent import (
    TOP_LEVELS,
    evaluate_splits,
    traverse_top_levels,
    deduplicate_splits,
)

# Pickle this module by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trees(NamedTuple):
    """Flat node arrays for regression trees over continuous features. Both `children` of a leaf point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Trees":
        """Load the trees of the forest saved at `path`."""
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        split_cols = col("split.featureIndex"), zeroifnull(
            get("split.leftCategoriesOrThreshold", 0)
        ).alias("cut")
        nodes = nodes_df.select(
            "treeID", "id", "leftChild", "rightChild", *split_cols, "prediction"
        ).toArrow()
        sorted_nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
        _, node_ids, left, right, feature, threshold, value = (
            column.to_numpy() for column in sorted_nodes.columns
        )
        root_offsets = np.arange(len(node_ids)) - node_ids
        children = np.column_stack(
            [
                root_offsets + np.where(child < 0, node_ids, child)
                for child in (left, right)
            ]
        )
        level, depth = np.unique(root_offsets), 0
        while len(level := children[level[left[level] >= 0]].ravel()):
            depth += 1
        return cls(
            np.unique(root_offsets),
            np.maximum(feature, 0).astype(np.intp),
            threshold,
            children,
            value,
            depth,
        )

    def prediction(self, feature_cols: list[str]) -> Column:
        """Return the mean prediction across all trees. Values in `feature_cols` must not be null or NaN."""
        top_level_tables = self._tops()

        @arrow_udf("double")
        def predict(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self._mean(
                    np.stack([column.to_numpy() for column in columns]),
                    *top_level_tables,
                )
            )

        return predict(*(col(name).cast("double") for name in feature_cols))

    def _tops(self) -> tuple[list[tuple[int, float]], np.ndarray, np.ndarray]:
        """Return the distinct splits in the top levels, each tree's split index per node, and its subtree roots."""
        levels = [self.roots[:, None]]
        for _ in range(min(self.depth, TOP_LEVELS)):
            levels.append(self.children[levels[-1]].reshape(len(self.roots), -1))
        nodes = np.hstack([levels[0], *levels[:-1]])
        return (
            *deduplicate_splits(self.feature[nodes], self.threshold[nodes]),
            levels[-1],
        )

    def _mean(
        self,
        columns: np.ndarray,
        splits: list[tuple[int, float]],
        split_indices: np.ndarray,
        subtree_roots: np.ndarray,
    ) -> np.ndarray:
        num_rows = columns.shape[1]
        split_results = evaluate_splits(columns, splits)
        total = np.zeros(num_rows)
        row_indices = np.arange(num_rows)
        feature_offsets = self.feature * num_rows
        for tree_split_indices, tree_subtree_roots in zip(split_indices, subtree_roots):
            node = tree_subtree_roots.take(
                traverse_top_levels(split_results, tree_split_indices, num_rows),
                mode="wrap",
            )
            for _ in range(TOP_LEVELS, self.depth):
                value = columns.take(
                    feature_offsets.take(node, mode="wrap") + row_indices, mode="wrap"
                )
                node = self.children.take(
                    node + node + (value > self.threshold.take(node, mode="wrap")),
                    mode="wrap",
                )
            total += self.value.take(node, mode="wrap")
        return total / len(self.roots)
