"""Distributed random forest training, with one pass per level shared by all trees and subsets.

Rows are binned once and cached at one byte per feature. No state is stored per (row, tree) pair:
bootstrap counts are derived from each row's random draw. In each pass, tasks build histograms per
tree, active leaf and bin, then a shuffle by tree merges them and selects the splits. Only the trees
are collected to the driver.

Counts are integers, so a given seed yields the same forest on any cluster and input partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from ebbline.models.binning import compute_exact_bins
from ebbline.models.growing import MIN_SPLIT_GAIN, NODE_DTYPE, Bins
from ebbline.models.shared_passes import build_row_blocks

# Sized so that a chunk stays in the CPU cache during tree traversal.
_CHUNK_ROWS = 1 << 14
_CELLS_PER_MERGER = 1 << 23

# Inverse CDF lookup table for sampling a row's bootstrap count from Poisson(1).
_COPIES = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# A partially grown tree: nodes, active leaves, and a column of candidate features per active leaf.
_PartialTree = tuple[np.ndarray, np.ndarray, np.ndarray]
# A chunk of one subset's rows: features encoded as 2 * bin + label, and random draws as integers.
_BinnedChunk = tuple[np.ndarray, np.ndarray]


class ForestTaskParams(NamedTuple):
    """Forest hyperparameters and training data properties needed by each task."""

    trees: int
    depth: int
    leaf_size: int
    bootstrap: bool
    bins: int
    seed: int
    width: int
    weights: tuple[float, float]
    leaf_weight: float

    def copies(
        self, tree_idx: int, draws: Iterable[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield a tree's bootstrap counts from per-row draws, independent of partitioning."""
        multiplier = (
            self._generator(tree_idx, 1, 0).integers(1 << 32, dtype=np.uint32) | 1
        )
        for chunk in draws:
            yield (
                _COPIES.take(chunk * multiplier >> 16)
                if self.bootstrap
                else np.ones_like(chunk)
            )

    def candidates(self, tree_idx: int, level: int, leaves: int) -> np.ndarray:
        """Sample ``ceil(sqrt(width))`` candidate features for each leaf."""
        shuffled = (
            self._generator(tree_idx, 2, level).random((leaves, self.width)).argsort()
        )
        return shuffled.T[: math.ceil(self.width**0.5)].astype(
            np.min_scalar_type(self.width)
        )

    def risk(self, classes: np.ndarray) -> np.ndarray:
        """Return the weighted churn probability from negative and positive class counts."""
        return (
            classes[1]
            * self.weights[1]
            / np.maximum(self._weight(classes), min(self.weights))
        )

    def impurity(self, classes: np.ndarray) -> np.ndarray:
        """Return the Gini impurity multiplied by the total weight."""
        return 2 * self.weights[0] * classes[0] * self.risk(classes)

    def permits(self, classes: np.ndarray) -> np.ndarray:
        """Check whether the class counts meet the minimum leaf size and weight."""
        return (sum(classes) >= self.leaf_size) & (
            self._weight(classes) >= self.leaf_weight
        )

    def _weight(self, classes: np.ndarray) -> np.ndarray:
        return classes[0] * self.weights[0] + classes[1] * self.weights[1]

    def _generator(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % (1 << 64), *stream_key])


def fit_forests_distributed(
    rows: DataFrame,
    subsets: Sequence[str],
    plans: Sequence[ForestTaskParams],
    size: int,
) -> list[list[np.ndarray]]:
    """Fit one forest per subset with the matching entry of ``plans``, and return their trees.

    ``rows`` must contain ``draw``, ``churn`` and the feature array ``x``. ``size`` is the row count
    of the largest subset.
    """
    blocks_rdd = build_row_blocks(
        rows.selectExpr("*", "false AS held_out"), subsets, size
    )
    train_rdd = blocks_rdd.map(lambda block: (block["rows"], block["masks"]))
    bins = compute_exact_bins(train_rdd, [params.bins for params in plans])
    chunks = blocks_rdd.flatMap(lambda block: _binned_chunks(block, bins, plans))
    partial_trees = {
        (fit_idx, tree_idx): (
            _make_leaf_nodes(0, [0]),
            np.array([0]),
            params.candidates(tree_idx, 0, 1),
        )
        for fit_idx, params in enumerate(plans)
        for tree_idx in range(params.trees)
    }
    chunks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for level in range(max(params.depth for params in plans)):
            if active_trees := {
                key: tree for key, tree in partial_trees.items() if len(tree[1])
            }:
                partial_trees |= _grow_level(chunks, plans, active_trees, level)
    finally:
        chunks.unpersist()
    return [
        [
            bins[fit_idx].unbinned(_prune_tree(partial_trees[fit_idx, tree_idx][0]))
            for tree_idx in range(params.trees)
        ]
        for fit_idx, params in enumerate(plans)
    ]


def _binned_chunks(
    block: dict, bins: Sequence[Bins], plans: Sequence[ForestTaskParams]
) -> Iterator[tuple[int, _BinnedChunk]]:
    draws = (block["draws"] * 2.0**32).astype(np.uint32)
    for fit_idx, mask in enumerate(block["masks"]):
        row_ids = np.flatnonzero(mask)
        dtype = np.min_scalar_type(2 * plans[fit_idx].bins)
        for chunk_rows in filter(
            len, np.split(row_ids, range(_CHUNK_ROWS, len(row_ids), _CHUNK_ROWS))
        ):
            binned = np.ascontiguousarray(
                bins[fit_idx].place(block["rows"][chunk_rows]).T, dtype
            )
            yield fit_idx, (
                2 * binned + block["churn"][chunk_rows, None],
                draws[chunk_rows],
            )


def _grow_level(
    chunks: RDD,
    plans: Sequence[ForestTaskParams],
    saplings: dict[tuple, _PartialTree],
    level: int,
) -> dict[tuple, _PartialTree]:
    """Split the active leaves of all trees in a single pass over the data."""
    broadcast_trees = chunks.context.broadcast(list(saplings.items()))

    def compute_histograms(
        partition: Iterable[tuple[int, _BinnedChunk]],
    ) -> Iterator[tuple]:
        chunks_by_fit = defaultdict(list)
        for fit_idx, chunk in partition:
            chunks_by_fit[fit_idx].append(chunk)
        for key, ((fit_idx, tree_idx), tree) in enumerate(broadcast_trees.value):
            yield key, _pack_counts(
                _compute_class_histograms(
                    plans[fit_idx], tree_idx, level, tree, chunks_by_fit[fit_idx]
                )
            )

    def apply_splits(partial_counts: Iterable[tuple]) -> Iterator[tuple]:
        for key, counts in _merge_counts(partial_counts).items():
            (fit_idx, tree_idx), tree = broadcast_trees.value[key]
            yield (fit_idx, tree_idx), _split_leaves(
                plans[fit_idx], tree_idx, level, tree, counts
            )

    num_cells = sum(
        2 * plans[fit_idx].bins * tree[2].size
        for (fit_idx, _), tree in saplings.items()
    )
    num_reducers = min(
        max(chunks.getNumPartitions(), num_cells // _CELLS_PER_MERGER + 1),
        len(saplings),
    )
    try:
        return (
            chunks.mapPartitions(compute_histograms)
            .partitionBy(num_reducers)
            .mapPartitions(apply_splits)
            .collectAsMap()
        )
    finally:
        broadcast_trees.destroy()


def _compute_class_histograms(
    params: ForestTaskParams,
    tree_idx: int,
    level: int,
    tree: _PartialTree,
    chunks: Sequence[_BinnedChunk],
) -> np.ndarray:
    """Count a tree's sampled rows by candidate feature, active leaf, bin and class."""
    (nodes, active_leaves, candidates), stride = tree, 2 * params.bins
    feature, left = (nodes[name].astype(np.intp) for name in ("feature", "left"))
    threshold = np.minimum(2 * nodes["threshold"] + 1, stride).astype(
        np.min_scalar_type(stride)
    )
    # Rows in finished leaves are counted in a dummy slot, which is cheaper than filtering them out.
    node_offsets = np.full(len(nodes), len(active_leaves) * stride)
    node_offsets[active_leaves] = np.arange(len(active_leaves)) * stride
    node_candidates = np.zeros((len(candidates), len(nodes)), np.intp)
    node_candidates[:, active_leaves] = candidates
    counts = np.zeros((len(candidates), (len(active_leaves) + 1) * stride), np.int32)
    bootstrap_counts = params.copies(tree_idx, (draws for _, draws in chunks))
    for (encoded, _), copies in zip(chunks, bootstrap_counts, strict=True):
        in_bag = np.flatnonzero(copies > 0)
        row_offsets = in_bag * params.width
        weights = copies.take(in_bag).astype(np.int32)
        node_ids = 0
        for _ in range(level):
            goes_right = encoded.take(
                row_offsets + feature.take(node_ids)
            ) > threshold.take(node_ids)
            node_ids = left.take(node_ids) + goes_right
        hist_offsets = node_offsets.take(node_ids)
        for hist, features in zip(counts, node_candidates, strict=True):
            np.add.at(
                hist,
                hist_offsets + encoded.take(row_offsets + features.take(node_ids)),
                weights,
            )
    return counts[:, :-stride].ravel()


def _pack_counts(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pack counts as low bytes, plus the indices and high bits of the few that overflow a byte."""
    overflow_idx = np.flatnonzero(counts > 255)
    return (
        counts.astype(np.uint8),
        overflow_idx.astype(np.uint32),
        counts.take(overflow_idx) & ~255,
    )


def _merge_counts(partial_counts: Iterable[tuple]) -> dict[int, np.ndarray]:
    totals = {}
    for key, (low_bytes, overflow_idx, high_bits) in partial_counts:
        if key not in totals:
            totals[key] = np.zeros(len(low_bytes))
        totals[key] += low_bytes
        totals[key][overflow_idx] += high_bits
    return totals


def _split_leaves(
    params: ForestTaskParams,
    tree_idx: int,
    level: int,
    tree: _PartialTree,
    counts: np.ndarray,
) -> _PartialTree:
    """Return the tree with each active leaf's best split applied, if it reduces impurity."""
    nodes, active_leaves, candidates = tree
    by_class = counts.reshape(*candidates.shape, params.bins, 2).transpose(3, 1, 0, 2)
    left_counts = by_class.copy().cumsum(axis=3).reshape(2, len(active_leaves), -1)
    totals = left_counts[:, :, -1]
    right_counts = left_counts[:, :, -1:] - left_counts
    gains = (
        params.impurity(totals)[:, None]
        - params.impurity(left_counts)
        - params.impurity(right_counts)
    )
    gains *= params.permits(left_counts) & params.permits(right_counts)
    splittable = np.flatnonzero(gains.max(axis=1) > MIN_SPLIT_GAIN)
    splits = gains.argmax(axis=1)[splittable]
    parents = active_leaves[splittable]
    nodes = nodes.copy()

    nodes["value"][active_leaves] = params.risk(totals)
    nodes["feature"][parents] = candidates[splits // params.bins, splittable]
    nodes["threshold"][parents] = splits % params.bins
    nodes["left"][parents] = len(nodes) + 2 * np.arange(len(splittable))
    nodes["gain"][parents] = gains[splittable, splits]
    child_counts = np.stack(
        [left_counts[:, splittable, splits], right_counts[:, splittable, splits]],
        axis=2,
    ).reshape(2, -1)
    active_children = np.flatnonzero(
        child_counts.all(axis=0) & (level + 1 < params.depth)
    )
    updated_nodes = np.concatenate(
        [nodes, _make_leaf_nodes(len(nodes), params.risk(child_counts))]
    )
    return (
        updated_nodes,
        len(nodes) + active_children,
        params.candidates(tree_idx, level + 1, len(active_children)),
    )


def _make_leaf_nodes(first: int, values: Sequence[float]) -> np.ndarray:
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["threshold"], nodes["left"], nodes["value"] = (
        np.inf,
        first + np.arange(len(values)),
        values,
    )
    return nodes


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Collapse sibling leaves that predict the same class into their parent, as MLlib does."""
    nodes = tree.copy()
    predictions = tree["value"] > 0.5
    while True:
        is_leaf = np.isinf(nodes["threshold"])
        internal = np.flatnonzero(~is_leaf)
        left = nodes["left"][~is_leaf]
        prunable = internal[
            is_leaf[left]
            & is_leaf[left + 1]
            & (predictions[left] == predictions[left + 1])
        ]
        if not len(prunable):
            return nodes
        (
            nodes["threshold"][prunable],
            nodes["left"][prunable],
            nodes["gain"][prunable],
        ) = (np.inf, prunable, 0)
