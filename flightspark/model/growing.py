"""Histogram-based random forest training for large datasets.

The algorithm matches MLlib's `RandomForestRegressor`: each tree uses its own Poisson bootstrap sample, and each node
selects the feature and threshold that reduce squared error the most. MLlib stores a bootstrap weight and a node ID per
row and tree, about 1 KB per row for 100 trees. This implementation stores only the label and one byte per feature,
regenerates weights from the seed, and builds a histogram only for the smaller of two siblings. Trees agree on more
splits as the dataset grows, so a node shared by several trees is located once and aggregated for all of them together.

Each tree level runs as one Spark job. Each task builds histograms for one shard and one group of trees, and the
histograms are shuffled by tree to select the splits. Only the trees are collected to the driver.
"""

from __future__ import annotations

import json
import math
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from flightspark.sources.folders import StagingArea

# Blocks are sized so that their arrays fit in the CPU cache. A task holds one shard (about 65 MB) plus the histograms
# for its trees (1.5 MB each at depth 10).
ROWS_PER_BLOCK = 50_000
BLOCKS_PER_SHARD = 80
# Number of binned rows (about 25 MB) that a task buffers before grouping them by block.
ROWS_PER_DEAL = 1_000_000
# Approximate number of bootstrap weights (one per row and tree) per chunk of a shard. Each needs up to four bytes.
DRAWS_AT_ONCE = 64_000_000
# Aggregating a shared node for several trees at once requires sorting its rows, which only pays off from these sizes.
MIN_SHARING_TREES = 6
MIN_SHARED_DRAWS = 100_000
# Minimum mean run length at which it pays to pre-aggregate the weights of rows with the same bin and label.
MIN_MEAN_RUN = 3

# A tree is an array with these columns and one row per node. The root is row 1, and node n has children 2n and 2n + 1.
# The first three columns are sums over the node's rows. Bins up to and including `CUT` go left. Leaves have zero `GAIN`.
WEIGHT, TOTAL, SQUARES, FEATURE, CUT, GAIN = range(6)
_SUMS, _FIELDS = 3, 6
# Gains below this fraction of a node's mean squared label are treated as floating-point error.
_ROUNDING = 1e-13
# Quantile lookup table for the Poisson distribution with mean 1. A lookup is much faster than sampling directly.
_POISSON = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(n) for n in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
# Maximum number of rows whose bootstrap weights can be summed without overflowing a byte.
_LONGEST_RUN = 255 // int(_POISSON.max())

_COUNTS = "tree long, shard long, sums binary"
# Sentinel shard ID for the parent level's histograms, which are shuffled along with the per-shard histograms.
_PARENTS = -1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _LevelPlan(NamedTuple):
    """Inputs for the deepest level's histograms: each tree's earlier splits and a `counted` mask of nodes to aggregate."""

    split_on: np.ndarray
    cuts: np.ndarray
    counted: np.ndarray
    shape: tuple[int, int]
    seed: int | None


def train_forest(
    df: DataFrame,
    size: int,
    key: str,
    features: dict[str, list[float] | None],
    label: str,
    path: str,
    *,
    trees: int,
    max_depth: int,
    bins: int,
    seed: int,
    bootstrap: bool = True,
) -> None:
    """Train a forest on `df` and save it to a new `path` as a `RandomForestRegressionModel`.

    `df` must contain only finite values, and `size` is its row count. `features` maps each model input, in order, to
    its thresholds (fewer than `bins`), or to None to learn them from the data.
    Rows are hash-partitioned into blocks by `key`, so the same data and seed produce the same forest on any cluster,
    apart from floating-point rounding when summing fractional labels.
    """
    spark = df.sparkSession
    num_blocks = math.ceil(size / ROWS_PER_BLOCK)
    df = df.select(
        pmod(xxhash64(key), lit(num_blocks)).alias("block"), key, *features, label
    )
    # An even shard count needs fewer tree groups to use all cores, and trees in a larger group share more work.
    num_shards = (
        1
        if num_blocks <= BLOCKS_PER_SHARD
        else 2 * math.ceil(num_blocks / BLOCKS_PER_SHARD / 2)
    )
    num_cores = spark.sparkContext.defaultParallelism
    # Replicate each shard across tree groups (the `team` column) as needed to keep all cores busy for the whole stage.
    num_tree_groups = min(
        trees,
        num_cores // math.gcd(num_cores, num_shards),
        math.ceil(4 * num_cores / num_shards),
    )

    with StagingArea(spark) as staging:
        thresholds = _compute_bin_thresholds(df, features, bins)
        blocks_df = (
            staging.stage(_build_blocks(df, key, thresholds, label))
            .withColumn("shard", col("block") % num_shards)
            .withColumn("team", explode(sequence(lit(0), lit(num_tree_groups - 1))))
            .repartitionById(
                num_shards * num_tree_groups,
                (col("shard") * num_tree_groups + col("team")).cast("int"),
            )
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            forest, parents_df, shape = (
                np.zeros((trees, 2, _FIELDS)),
                None,
                (len(features), bins),
            )
            for depth in range(max(max_depth, 1)):
                histograms_df = _compute_level_histograms(
                    blocks_df,
                    forest,
                    num_tree_groups,
                    shape,
                    seed if bootstrap else None,
                )
                level_df = _split_level(
                    (
                        histograms_df
                        if parents_df is None
                        else histograms_df.unionByName(parents_df)
                    ),
                    forest,
                    shape,
                )
                level_df = (
                    staging.stage(level_df) if depth + 1 < max_depth else level_df
                )
                parents_df = level_df.drop("nodes")
                tree_rows = sorted(level_df.select("tree", "nodes").collect())
                forest = np.stack(
                    [
                        np.frombuffer(nodes).reshape(-1, _FIELDS)
                        for _, nodes in tree_rows
                    ]
                )
        finally:
            blocks_df.unpersist()
    forest = forest[:, : 2 ** (max_depth + 1)]
    forest[:, 2**max_depth :, GAIN] = 0
    params = {
        "impurity": "variance",
        "maxDepth": max_depth,
        "maxBins": bins,
        "seed": seed,
    }
    _save(spark, forest, list(thresholds.values()), params, path)


def _compute_bin_thresholds(
    df: DataFrame, features: dict[str, list[float] | None], bins: int
) -> dict[str, np.ndarray]:
    """Return each feature's bin thresholds. As in MLlib, missing ones come from quantiles of a sample (here, one block)."""
    sample = df.filter(col("block") == 0).select(*features).toArrow()

    def estimate_thresholds(name: str) -> np.ndarray:
        values, counts = np.unique(
            sample[name].to_numpy().astype(float), return_counts=True
        )
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) <= bins:
            return midpoints
        cdf = np.cumsum(counts[:-1]) / counts.sum()
        return midpoints[
            np.unique(
                [np.abs(cdf - bin_idx / bins).argmin() for bin_idx in range(1, bins)]
            )
        ]

    return {
        name: estimate_thresholds(name) if preset is None else np.array(preset, float)
        for name, preset in features.items()
    }


def _build_blocks(
    df: DataFrame, key: str, thresholds: dict[str, np.ndarray], label: str
) -> DataFrame:
    """Return one row per block, with its `binned` features and `labels` serialized in a deterministic order."""

    def merge_partial_blocks(partial_blocks: pa.Table) -> pa.Table:
        labels = np.frombuffer(b"".join(partial_blocks["labels"].to_pylist()))
        binned = np.frombuffer(
            b"".join(partial_blocks["binned"].to_pylist()), np.uint8
        ).reshape(len(labels), -1)
        columns = [pc.list_flatten(partial_blocks["keys"]), *binned.T, labels]
        names = [str(i) for i in range(len(columns))]
        order = pc.sort_indices(
            pa.table(columns, names), [(name, "ascending") for name in names]
        ).to_numpy()
        binned = binned[order].tobytes()
        labels = labels[order].tobytes()
        return pa.table(
            {
                "block": partial_blocks["block"][:1],
                "binned": [binned],
                "labels": [labels],
            }
        )

    partial_blocks_df = _build_partial_blocks(df, key, thresholds, label)
    return partial_blocks_df.groupBy("block").applyInArrow(
        merge_partial_blocks, "block long, binned binary, labels binary"
    )


def _build_partial_blocks(
    df: DataFrame, key: str, thresholds: dict[str, np.ndarray], label: str
) -> DataFrame:
    """Bin rows and pack them by block within each partition, to avoid shuffling individual rows."""

    def bin_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = [
            np.searchsorted(edges, batch[name].to_numpy()).astype(np.uint8)
            for name, edges in thresholds.items()
        ]
        binned = pa.FixedSizeListArray.from_arrays(
            np.column_stack(columns).ravel(), len(columns)
        )
        labels = batch[label].to_numpy().astype(float)
        return pa.record_batch(
            {
                "block": batch["block"],
                "keys": batch[key],
                "binned": binned,
                "labels": labels,
            }
        )

    def pack_by_block(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_table = pa.Table.from_batches(buffer).combine_chunks().sort_by("block")
        block_ids, keys, binned, labels = (
            column.chunk(0) for column in sorted_table.columns
        )
        starts = np.flatnonzero(np.diff(block_ids.to_numpy(), prepend=-1))
        packed = {
            "block": block_ids.take(starts),
            "keys": pa.ListArray.from_arrays(np.append(starts, len(keys)), keys),
        }
        for name, values in (("binned", binned.flatten()), ("labels", labels)):
            packed[name] = [
                chunk.tobytes()
                for chunk in np.split(
                    values.to_numpy().reshape(len(keys), -1), starts[1:]
                )
            ]
        return pa.record_batch(packed)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(bin_batch(batch))
            if sum(map(len, buffer)) >= ROWS_PER_DEAL:
                yield pack_by_block(buffer)
                buffer = []
        if buffer:
            yield pack_by_block(buffer)

    key_type = df.schema[key].dataType.simpleString()
    return df.mapInArrow(
        pack_partition,
        f"block long, keys array<{key_type}>, binned binary, labels binary",
    )


def _compute_level_histograms(
    blocks_df: DataFrame,
    forest: np.ndarray,
    num_tree_groups: int,
    shape: tuple[int, int],
    seed: int | None,
) -> DataFrame:
    """Return histograms per tree and shard, indexed by feature, selected node of the deepest level, and bin."""
    level_start = forest.shape[1] // 2
    split_features = forest[:, :level_start, FEATURE].astype(np.uint8)
    split_bins = forest[:, :level_start, CUT].astype(np.uint8)
    plan = _LevelPlan(
        split_features,
        split_bins,
        np.stack([_select_histogram_nodes(tree) for tree in forest]),
        shape,
        seed,
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = [block for batch in batches for block in batch.to_pylist()]
        blocks.sort(key=lambda block: (block["shard"], block["team"], block["block"]))
        for (shard_id, tree_group), shard in groupby(
            blocks, lambda block: (block["shard"], block["team"])
        ):
            trees = range(tree_group, len(plan.counted), num_tree_groups)
            for tree, sums in zip(trees, _compute_shard_histograms(plan, trees, shard)):
                yield pa.record_batch(
                    {"tree": [tree], "shard": [shard_id], "sums": [sums.tobytes()]}
                )

    return blocks_df.mapInArrow(aggregate_partition, _COUNTS)


def _compute_shard_histograms(
    plan: _LevelPlan, trees: range, shard: Iterable[dict]
) -> Iterator[np.ndarray]:
    """Compute the histograms for each of `trees` over all blocks in a shard."""
    (num_features, bins), shard = plan.shape, list(shard)
    sums = np.zeros(
        (len(trees), _SUMS, num_features, max(plan.cuts.shape[1] // 2, 1), bins)
    )
    num_chunks = math.ceil(len(shard) * ROWS_PER_BLOCK * len(trees) / DRAWS_AT_ONCE)
    chunk_size = math.ceil(len(shard) / num_chunks)
    for start in range(0, len(shard), chunk_size):
        _accumulate_block_histograms(
            plan, trees, shard[start : start + chunk_size], sums
        )
    return iter(sums.reshape(len(trees), _SUMS, num_features, -1))


def _accumulate_block_histograms(
    plan: _LevelPlan, trees: range, blocks: list[dict], sums: np.ndarray
) -> None:
    """Add the rows in `blocks` to each tree's histograms, updating `sums` in place."""
    num_features, bins = plan.shape
    labels = np.concatenate([np.frombuffer(block["labels"]) for block in blocks])
    binned = np.concatenate(
        [np.frombuffer(block["binned"], np.uint8) for block in blocks]
    ).reshape(-1, num_features)
    node_iter = _iter_histogram_nodes(plan, trees, np.ascontiguousarray(binned.T))
    selected_nodes = [
        (parent_idx, tree_indices, row_indices.astype(np.int32))
        for parent_idx, tree_indices, row_indices in node_iter
    ]

    # Most rows are not in a selected node of any tree, so they need no bootstrap weights.
    row_mask = np.zeros(len(labels), bool)
    for _, _, row_indices in selected_nodes:
        row_mask[row_indices] = True
    (binned, labels), index_map = (
        _filter_arrays(row_mask, binned, labels),
        row_mask.cumsum(dtype=np.int32) - 1,
    )
    weights_by_tree, weights_by_row = _gather_bootstrap_weights(
        plan, trees, blocks, row_mask
    )

    remaining_nodes = [{} for _ in trees]
    while selected_nodes:
        parent_idx, tree_indices, row_indices = selected_nodes.pop()
        row_indices = _take_rows(index_map, row_indices)
        if (
            len(tree_indices) >= MIN_SHARING_TREES
            and len(row_indices) * len(tree_indices) >= MIN_SHARED_DRAWS
        ):
            sums[tree_indices, :, :, parent_idx] += _compute_shared_histograms(
                binned, labels, weights_by_row, row_indices, tree_indices, bins
            )
        else:
            for tree_idx in tree_indices:
                remaining_nodes[tree_idx][parent_idx] = row_indices
    for tree_idx, nodes in enumerate(remaining_nodes):
        if nodes:
            _accumulate_tree_histograms(
                binned, labels, weights_by_tree[tree_idx], nodes, sums[tree_idx]
            )


def _iter_histogram_nodes(
    plan: _LevelPlan, trees: range, columns: np.ndarray
) -> Iterator[tuple[int, list[int], np.ndarray]]:
    """Yield (parent's index within its level, indices of trees sharing the node, row indices) for each selected node.

    Trees with identical splits so far are traversed together, so each shared split is evaluated only once.
    """
    level_start = plan.cuts.shape[1]
    split_features, split_bins, node_mask = (
        values[trees].tolist() for values in (plan.split_on, plan.cuts, plan.counted)
    )
    stack = [(1, list(range(len(trees))), np.arange(columns.shape[1]))]
    if level_start == 1:
        yield 0, *stack.pop()[1:]
    while stack:
        node, node_trees, row_indices = stack.pop()
        is_last_split = 2 * node >= level_start
        trees_by_split = defaultdict(list)
        for tree_idx in node_trees:
            child_mask = (
                node_mask[tree_idx][2 * node : 2 * node + 2]
                if is_last_split
                else (True, True)
            )
            if any(child_mask):
                trees_by_split[
                    split_features[tree_idx][node],
                    split_bins[tree_idx][node],
                    *child_mask,
                ].append(tree_idx)
        for (
            feature,
            split_bin,
            use_left,
            use_right,
        ), tree_indices in trees_by_split.items():
            goes_right = _take_rows(columns[feature], row_indices) > split_bin
            if is_last_split:
                yield node - level_start // 2, tree_indices, (
                    row_indices
                    if use_left and use_right
                    else _filter_arrays(goes_right == use_right, row_indices)[0]
                )
                continue
            for child, child_rows in enumerate(
                (
                    *_filter_arrays(~goes_right, row_indices),
                    *_filter_arrays(goes_right, row_indices),
                ),
                2 * node,
            ):
                if len(child_rows):
                    stack.append((child, tree_indices, child_rows))


def _gather_bootstrap_weights(
    plan: _LevelPlan, trees: range, blocks: list[dict], row_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bootstrap weights of the rows in `row_mask`, both tree-major and row-major (padded to 64-bit words)."""
    by_tree = np.zeros(
        (8 * math.ceil(len(trees) / 8), np.count_nonzero(row_mask)), np.uint8
    )
    by_row = np.empty(by_tree.shape[::-1], np.uint8)
    offset = 0
    for block in blocks:
        block_size = len(block["binned"]) // plan.shape[0]
        row_indices = row_mask[:block_size].nonzero()[0]
        row_mask = row_mask[block_size:]
        block_slice = slice(offset, offset + len(row_indices))
        offset = offset + len(row_indices)
        for tree_weights, tree in zip(by_tree, trees):
            tree_weights[block_slice] = _draw_bootstrap_weights(
                block_size, plan.seed, tree, block["block"], row_indices
            )
        by_row[block_slice] = by_tree[:, block_slice].T
    return by_tree, by_row


def _compute_shared_histograms(
    binned: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    row_indices: np.ndarray,
    tree_indices: list[int],
    bins: int,
) -> np.ndarray:
    """Compute the histograms of a node shared by several trees. `tree_indices` selects columns of `weights`.

    One matrix product per bin covers every tree whose weights are packed in the same 64-bit words as these trees.
    """
    # Group equal labels to get longer runs. The row order does not affect the sums.
    label_codes = (
        pa.array(_take_rows(labels, row_indices)).dictionary_encode().indices.to_numpy()
    )
    row_indices = _take_rows(
        row_indices, label_codes.astype(np.uint16).argsort(kind="stable")
    )
    word_idx, byte_idx = np.divmod(tree_indices, 8)
    unique_words, word_idx = np.unique(word_idx, return_inverse=True)
    sums = np.zeros((binned.shape[1], bins, _SUMS, 8 * len(unique_words)))
    for start in range(0, len(row_indices), ROWS_PER_BLOCK):
        chunk = row_indices[start : start + ROWS_PER_BLOCK]
        chunk_labels = _take_rows(labels, chunk)
        packed_weights = _take_rows(
            _take_rows(weights.view(np.uint64), chunk).T, unique_words
        )
        for feature, bin_ids in enumerate(
            np.ascontiguousarray(_take_rows(binned, chunk).T)
        ):
            bin_ids, run_labels, run_weights = _aggregate_bin_label_runs(
                bin_ids, chunk_labels, packed_weights
            )
            bin_ends = bin_ids.searchsorted(
                np.arange(bins, dtype=np.uint8), "right"
            ).tolist()
            label_powers = np.stack(
                [np.ones(len(run_labels)), run_labels, run_labels * run_labels]
            )
            for bin_sums, low, high in zip(sums[feature], [0, *bin_ends], bin_ends):
                if low < high:
                    bin_sums += label_powers[:, low:high] @ run_weights[
                        low:high
                    ].astype(float)
    return sums[..., 8 * word_idx + byte_idx].transpose(3, 2, 0, 1)


def _aggregate_bin_label_runs(
    bin_ids: np.ndarray, labels: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows by bin and return the bin, label and per-tree weight sums for each run of equal bin and label.

    Each element of `words` packs the weights of eight trees, one byte each, so a single addition covers all eight.
    """
    order = bin_ids.argsort(kind="stable")
    bin_ids = _take_rows(bin_ids, order)
    labels = _take_rows(labels, order)
    is_run_start = np.append(
        True, (bin_ids[1:] != bin_ids[:-1]) | (labels[1:] != labels[:-1])
    )
    is_run_start[::_LONGEST_RUN] = True
    run_starts = is_run_start.nonzero()[0]
    if len(run_starts) * MIN_MEAN_RUN > len(order):
        return bin_ids, labels, _take_rows(words.T, order).view(np.uint8)
    run_weights = np.column_stack(
        [
            np.add.reduceat(_take_rows(packed_weights, order), run_starts)
            for packed_weights in words
        ]
    )
    return (
        _take_rows(bin_ids, run_starts),
        _take_rows(labels, run_starts),
        run_weights.view(np.uint8),
    )


def _accumulate_tree_histograms(
    binned: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    nodes: dict[int, np.ndarray],
    sums: np.ndarray,
) -> None:
    """Update one tree's histograms in `sums`. `nodes` maps each node's parent index to the node's row indices."""
    row_indices = np.concatenate(list(nodes.values()), dtype=np.intp)
    node_offsets = np.repeat(
        np.array(list(nodes)) * sums.shape[-1], list(map(len, nodes.values()))
    )
    # Pack the weight and weighted label into one complex number to accumulate both in a single pass.
    packed_sums = np.zeros(sums.shape[1:], complex)
    square_sums = sums[SQUARES]
    for start in range(0, len(row_indices), ROWS_PER_BLOCK):
        chunk = slice(start, start + ROWS_PER_BLOCK)
        chunk_weights = _take_rows(weights, row_indices[chunk])
        sampled_rows, chunk_weights, chunk_offsets = _filter_arrays(
            chunk_weights > 0, row_indices[chunk], chunk_weights, node_offsets[chunk]
        )
        chunk_labels = _take_rows(labels, sampled_rows)
        packed_terms = np.empty(len(sampled_rows), complex)
        packed_terms.real, packed_terms.imag = (
            chunk_weights,
            chunk_weights * chunk_labels,
        )
        weighted_squares = packed_terms.imag * chunk_labels
        for feature, bin_ids in enumerate(_take_rows(binned, sampled_rows).T):
            flat_indices = chunk_offsets + bin_ids
            np.add.at(packed_sums[feature].reshape(-1), flat_indices, packed_terms)
            np.add.at(square_sums[feature].reshape(-1), flat_indices, weighted_squares)
    sums[WEIGHT] += packed_sums.real
    sums[TOTAL] += packed_sums.imag


def _take_rows(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return values.take(indices, axis=0, mode="wrap")


def _filter_arrays(mask: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    indices = mask.nonzero()[0]
    return [_take_rows(values, indices) for values in arrays]


def _draw_bootstrap_weights(
    size: int,
    seed: int | None,
    tree: int,
    block: int,
    row_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return a tree's bootstrap weights for a block, optionally only at `row_indices`. Without a seed, all weights are 1."""
    if seed is None:
        return np.ones(size if row_indices is None else len(row_indices), np.uint8)
    random_bits = (
        np.random.PCG64([seed % 2**64, tree, block])
        .random_raw(math.ceil(size / 4))
        .view(np.uint16)
    )
    return _take_rows(
        _POISSON,
        (
            random_bits[:size]
            if row_indices is None
            else _take_rows(random_bits, row_indices)
        ),
    )


def _select_histogram_nodes(tree: np.ndarray) -> np.ndarray:
    """Return a mask of the deepest-level nodes to aggregate from rows: the root, or the lower-weight sibling of each pair."""
    level_start = len(tree) // 2
    node_mask = np.zeros(len(tree), bool)
    if level_start == 1:
        node_mask[1] = True
    else:
        left = tree[level_start::2, WEIGHT]
        right = tree[level_start + 1 :: 2, WEIGHT]
        node_mask[level_start::2], node_mask[level_start + 1 :: 2] = (left > 0) & (
            left <= right
        ), left > right
    return node_mask


def _split_level(
    histograms_df: DataFrame, forest: np.ndarray, shape: tuple[int, int]
) -> DataFrame:
    """Return each tree's `nodes` extended by one level, and the histograms (`sums`) of all nodes considered for a split."""
    num_features, bins = shape
    spark = histograms_df.sparkSession
    forest_broadcast = spark.sparkContext.broadcast(forest)

    def split_tree(group: pa.Table) -> pa.Table:
        tree_id = group["tree"][0].as_py()
        tree = forest_broadcast.value[tree_id]
        sums_by_shard = {
            shard.as_py(): np.frombuffer(sums.as_buffer()).reshape(
                _SUMS, num_features, -1, bins
            )
            for shard, sums in zip(group["shard"], group["sums"])
        }
        parent_sums = sums_by_shard.pop(_PARENTS, None)
        sums = sum(sums_by_shard[shard] for shard in sorted(sums_by_shard))
        if parent_sums is not None:
            node_mask = _select_histogram_nodes(tree)[len(tree) // 2 :, None]
            sums = np.where(
                node_mask,
                sums.repeat(2, axis=2),
                (parent_sums - sums).repeat(2, axis=2),
            )
            sums = np.where(
                (sums[WEIGHT] > 0) & (tree[len(tree) // 2 :, WEIGHT, None] > 0),
                sums,
                0.0,
            )
        nodes = _apply_best_splits(tree, sums).tobytes()
        return pa.table(
            {
                "tree": [tree_id],
                "shard": [_PARENTS],
                "sums": [sums.tobytes()],
                "nodes": [nodes],
            }
        )

    num_partitions = min(len(forest), 2 * spark.sparkContext.defaultParallelism)
    return (
        histograms_df.repartition(num_partitions, "tree")
        .groupBy("tree")
        .applyInArrow(split_tree, f"{_COUNTS}, nodes binary")
    )


def _apply_best_splits(tree: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return `tree` with the best split applied to each deepest node. Ties go to the first feature, then the lowest bin."""
    level_start, bins = len(tree) // 2, sums.shape[-1]
    cumulative = sums.transpose(0, 2, 1, 3).cumsum(axis=3)
    node_totals = cumulative[:, :, 0, -1]
    left, right = (
        side.reshape(_SUMS, level_start, -1)
        for side in (cumulative, cumulative[..., -1:] - cumulative)
    )
    mean_diff = left[TOTAL] / np.maximum(left[WEIGHT], 1) - right[TOTAL] / np.maximum(
        right[WEIGHT], 1
    )
    gains = (
        mean_diff**2
        * (left[WEIGHT] * right[WEIGHT])
        / np.maximum(node_totals[WEIGHT, :, None], 1) ** 2
    )
    split_nodes = np.flatnonzero(
        gains.max(axis=1) * node_totals[WEIGHT]
        > _ROUNDING * np.abs(node_totals[SQUARES])
    )
    best_splits = gains[split_nodes].argmax(axis=1)

    new_tree = np.concatenate([tree, np.zeros_like(tree)])
    new_tree[level_start : 2 * level_start, :_SUMS] = node_totals.T
    (
        new_tree[level_start + split_nodes, FEATURE],
        new_tree[level_start + split_nodes, CUT],
    ) = divmod(best_splits, bins)
    new_tree[level_start + split_nodes, GAIN] = gains[split_nodes, best_splits]
    new_tree[2 * (level_start + split_nodes), :_SUMS] = left[
        :, split_nodes, best_splits
    ].T
    new_tree[2 * (level_start + split_nodes) + 1, :_SUMS] = right[
        :, split_nodes, best_splits
    ].T
    return new_tree


def _save(
    spark: SparkSession,
    forest: np.ndarray,
    thresholds: list[np.ndarray],
    params: dict,
    path: str,
) -> None:
    """Write the forest in MLlib's model persistence format."""

    def build_metadata(
        class_name: str, uid: str, param_map: dict, **extra_fields
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": uid,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": param_map,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    num_trees_param = {"numTrees": len(forest)}
    forest_params = {**params, **num_trees_param, "featureSubsetStrategy": "all"}
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        "forest",
        forest_params,
        numFeatures=len(thresholds),
        **num_trees_param,
    )
    tree_metadata = [
        build_metadata("DecisionTreeRegressionModel", f"tree_{tree}", params)
        for tree in range(len(forest))
    ]
    tree_columns = {
        "treeID": np.arange(len(forest), dtype=np.int32),
        "metadata": tree_metadata,
        "weights": np.ones(len(forest)),
    }
    spark.createDataFrame(pa.table({"value": [forest_metadata]})).coalesce(
        1
    ).write.text(f"{path}/metadata")
    spark.createDataFrame(pa.table(tree_columns)).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    spark.createDataFrame(_build_node_table(forest, thresholds)).write.parquet(
        f"{path}/data"
    )


def _build_node_table(forest: np.ndarray, thresholds: list[np.ndarray]) -> pa.Table:
    """Return all nodes in MLlib's node schema, with consecutive IDs within each tree."""
    node_mask = forest[:, :, WEIGHT] > 0
    node_ids = node_mask.cumsum(axis=1, dtype=np.int32) - 1
    tree_idx, node_idx = np.nonzero(node_mask)
    weight, total, squares, feature, split_bin, gain = forest[node_mask].T
    is_internal = gain > 0
    feature = feature.astype(np.int32)
    threshold_idx = np.cumsum([0, *map(len, thresholds)])[feature] + split_bin.astype(
        int
    )
    split_data = {
        "featureIndex": np.where(is_internal, feature, -1),
        "leftCategoriesOrThreshold": pa.ListArray.from_arrays(
            np.append(0, is_internal.cumsum()),
            np.concatenate(thresholds)[threshold_idx[is_internal]],
        ),
        "numCategories": np.full(len(node_idx), -1, np.int32),
    }
    node_data = {
        "id": node_ids[node_mask],
        "prediction": total / weight,
        "impurity": np.maximum(squares / weight - (total / weight) ** 2, 0),
        "impurityStats": pa.ListArray.from_arrays(
            np.arange(len(node_idx) + 1) * _SUMS, forest[node_mask][:, :_SUMS].ravel()
        ),
        "rawCount": weight.astype(np.int64),
        "gain": np.where(is_internal, gain, -1),
        "leftChild": np.where(
            is_internal, node_ids[tree_idx, 2 * node_idx * is_internal], -1
        ),
        "rightChild": np.where(
            is_internal, node_ids[tree_idx, 2 * node_idx * is_internal + 1], -1
        ),
        "split": pa.record_batch(split_data).to_struct_array(),
    }
    return pa.table(
        {
            "treeID": tree_idx.astype(np.int32),
            "nodeData": pa.record_batch(node_data).to_struct_array(),
        }
    )
