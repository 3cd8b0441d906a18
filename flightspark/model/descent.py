"""Bit-parallel traversal of a decision tree's top levels for a batch of rows, with 64 rows per machine word.

The trees in a forest share a few hundred distinct splits. Each split is evaluated once per batch into a bitmask with
one bit per row, so each tree level takes a few bitwise operations instead of several lookups per row.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# The cost doubles with each level. Beyond this depth, per-row node lookups are cheaper.
TOP_LEVELS = 8

# Node indices for each level, with all left children before all right children.
_LEVELS = [np.ones(1, np.intp)]
while len(_LEVELS) < TOP_LEVELS:
    _LEVELS.append(np.concatenate([2 * _LEVELS[-1], 2 * _LEVELS[-1] + 1]))

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_splits(
    feature: np.ndarray, threshold: np.ndarray
) -> tuple[list[tuple[int, float]], np.ndarray]:
    """Return the distinct (feature, threshold) pairs of the given nodes and each node's index into that list."""
    values, rank = np.unique(threshold, return_inverse=True)
    keys, split_indices = np.unique(
        feature.astype(np.intp) * len(values) + rank.reshape(feature.shape),
        return_inverse=True,
    )
    splits = [(key // len(values), values[key % len(values)]) for key in keys.tolist()]
    return splits, split_indices.reshape(feature.shape)


def evaluate_splits(
    columns: np.ndarray, splits: Sequence[tuple[int, float]]
) -> np.ndarray:
    """Return a bitmask per split marking the rows that go right. `columns` has shape (features, rows)."""
    split_masks = np.zeros((len(splits), (columns.shape[1] + 63) // 64), np.uint64)
    for mask, (feature, threshold) in zip(split_masks, splits):
        bits = np.packbits(columns[feature] > threshold)
        mask.view(np.uint8)[: len(bits)] = bits
    return split_masks


def traverse_top_levels(
    split_masks: np.ndarray, split_indices: np.ndarray, num_rows: int
) -> np.ndarray:
    """Return, for each row, the left-to-right position of the node it reaches just below a tree's top levels.

    `split_indices` maps each node of at most `TOP_LEVELS` complete levels to its entry in `split_masks`.
    It uses binary heap order: the root is at index 1, and node n has children 2n and 2n + 1.
    """
    positions = np.zeros(num_rows, np.uint8)
    node_masks = np.empty((len(split_indices), split_masks.shape[1]), np.uint64)
    node_masks[0] = ~np.uint64(0)
    for nodes in _LEVELS[: len(split_indices).bit_length() - 1]:
        left = node_masks[: len(nodes)]
        right = node_masks[len(nodes) : 2 * len(nodes)]
        split_masks.take(split_indices[nodes], axis=0, out=right, mode="wrap")
        right &= left
        if 2 * len(nodes) < len(split_indices):
            left ^= right
        positions += positions
        positions += np.unpackbits(
            np.bitwise_or.reduce(right).view(np.uint8), count=num_rows
        )
    return positions
