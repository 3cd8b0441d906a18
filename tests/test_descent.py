"""Tests for bitwise traversal of the top levels of a decision tree."""

import numpy as np
import pytest

from flightspark.model.descent import (
    TOP_LEVELS,
    evaluate_splits,
    traverse_top_levels,
    deduplicate_splits,
)
from flightspark.model.trees import Trees


def traverse_tree(row: np.ndarray, feature: np.ndarray, threshold: np.ndarray) -> int:
    node = 1
    while node < len(feature):
        node = 2 * node + int(row[feature[node]] > threshold[node])
    return node


@pytest.mark.parametrize("size", [0, 1, 64, 203])
@pytest.mark.parametrize("levels", [0, 1, 3, TOP_LEVELS])
def test_bitwise_traversal_matches_row_by_row_traversal(size, levels):
    rng = np.random.default_rng(levels)
    columns = rng.integers(9, size=(3, size))
    feature = rng.integers(3, size=2**levels)
    threshold = rng.integers(9, size=2**levels)
    splits, split_indices = deduplicate_splits(feature, threshold)

    node_offsets = traverse_top_levels(
        evaluate_splits(columns, splits), split_indices, size
    )

    assert len(splits) == len(set(zip(feature, threshold)))
    assert node_offsets.tolist() == [
        traverse_tree(row, feature, threshold) - 2**levels for row in columns.T
    ]


def test_predicts_with_leaves_above_and_below_top_level_cutoff():
    depth = TOP_LEVELS + 3
    # Node 2n sends values <= n to a leaf on the left and all other values to the right subtree.
    node = np.arange(2 * depth + 1)
    is_internal = (node % 2 == 0) & (node < 2 * depth)
    children = np.column_stack([node + is_internal, node + 2 * is_internal])
    trees = Trees(
        np.array([0]), np.ones_like(node), node / 2, children, node // 2 * 10.0, depth
    )
    values = np.arange(-2, 2 * depth + 4) / 2

    predictions = trees._mean(np.stack([-values, values]), *trees._tops())

    assert predictions.tolist() == (np.ceil(values).clip(0, depth) * 10).tolist()
