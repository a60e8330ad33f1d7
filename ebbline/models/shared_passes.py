"""Distributed gradient boosting for data too large for one task, with passes shared by all fits.

Rows are binned once and cached in blocks, using one byte per feature. In each pass, every task
routes its rows through each fit's current tree and aggregates them by open leaf and bin. Only these
histograms are collected, and their size is independent of the row count. The number of passes
depends on the tree levels of the longest fit, not on the number of hyperparameter settings and
folds, as long as all the histograms fit in one task.

A fit makes thousands of passes, so they run on an RDD to avoid query planning overhead.
"""

import heapq
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from ebbline.models.binning import compute_exact_bins
from ebbline.models.growing import (
    MIN_SPLIT_GAIN,
    NODE_DTYPE,
    Bins,
    BoostingTaskParams,
    update_log_odds,
    find_best_split,
    build_histogram,
    flatten_best_trees,
    make_leaf_node,
    predict_leaf_indices,
    log_loss,
    compute_gradients_and_hessians,
)
from ebbline.operators.matrices import as_matrix

# Maximum histogram cells per task and pass, at 24 bytes each. Remaining leaves are deferred.
_CELLS_AT_ONCE = 1 << 22
# Above this many cells across all tasks, a shuffle merges the histograms before they are collected.
_CELLS_UNMERGED = 1 << 22
_CELLS_PER_MERGER = 1 << 21
# Tasks apply the latest trees to the cached log-odds, which are refreshed after this many trees.
_TREES_REPLAYED = 4
# Refreshes are incremental. After this many, recompute from scratch to keep the lineage short.
_RENEWALS_CHAINED = 16

_BLOCK_ROWS = 1 << 17
_SMALLEST_TASK = 1 << 16
_LARGEST_TASK = 1 << 20

_KEPT = StorageLevel.MEMORY_AND_DISK_DESER
# Sentinel leaf index used in the key of a fit's validation loss.
_LOSS = -1


class _PreSerialized:
    """Serialises a value once for reuse across jobs, and unpickles as the value itself."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


@dataclass(frozen=True)
class _FitParams:
    """The parameters that a task needs for one fit, excluding its trees."""

    place: int
    binning: int
    plan: BoostingTaskParams
    prior: float
    churner_weight: float
    starts: np.ndarray
    cells: int

    def features(self, num_trees: int) -> np.ndarray:
        return self.plan.takes_features(num_trees, len(self.starts))

    def tally(
        self,
        block: dict,
        num_trees: int,
        latest: list,
        tree: np.ndarray,
        requested: Sequence[int],
    ) -> Iterator[tuple]:
        """Yield a block's partial histograms for the requested leaves, or its validation loss.

        Of the ``num_trees`` finished trees, the ``latest`` are not yet in the block's log-odds.
        """
        columns, churn = block["columns"], block["churn"]
        log_odds = _log_odds(block, self.place, self.prior)
        if block["held_out"]:
            if _LOSS in requested:
                log_odds = update_log_odds(log_odds, latest, columns)
                yield _LOSS, log_loss(log_odds, churn, self.churner_weight)
            return
        leaves = [leaf for leaf in requested if leaf != _LOSS]
        row_leaves = predict_leaf_indices(tree, columns)
        sampled = self.plan.takes_rows(num_trees, block["draws"])
        rows_by_leaf = [
            np.flatnonzero((row_leaves == leaf) & sampled) for leaf in leaves
        ]
        rows = np.concatenate(rows_by_leaf)
        features = self.features(num_trees)
        columns = columns.take(rows, axis=1)
        log_odds = update_log_odds(log_odds.take(rows), latest, columns)
        grad_hess = compute_gradients_and_hessians(
            log_odds, churn.take(rows), self.churner_weight
        )
        spans = pairwise(np.cumsum([0, *map(len, rows_by_leaf)]))
        for leaf, (start, stop) in zip(leaves, spans, strict=True):
            leaf_data = columns[features, start:stop], grad_hess[:, start:stop]
            yield leaf, build_histogram(*leaf_data, self.starts[features], self.cells)


@dataclass
class _Node:
    """A node's aggregated statistics and, once evaluated, its best split if there is one.

    A node that stores its parent's histogram derives its own by subtracting its sibling's.
    """

    sums: Sequence[float] = (0, 0, math.inf)
    with_sibling: np.ndarray | None = None
    examined: bool = False
    cut: int = 0
    gain: float = 0
    children: list["_Node"] = field(default_factory=list)


class _BoostingState:
    """The finished trees of one fit, and the state of the tree being built."""

    def __init__(
        self, params: _FitParams, bins: Bins, has_validation: bool, max_cells: int
    ):
        self.view = params
        self.bins = bins
        self.validated = has_validation
        self.root = _Node()
        self.trees = []
        self.latest = []
        self.losses = []
        self.room, self.cells_held = max_cells, 0

    def lacks_loss(self) -> bool:
        return self.validated and len(self.losses) < len(self.trees)

    def is_over(self) -> bool:
        return not self.lacks_loss() and self.view.plan.is_over(
            len(self.trees), self.losses
        )

    def outline(self) -> tuple[np.ndarray, dict[int, _Node]]:
        """Return the best tree from the known splits, and its open leaves.

        Open leaves still need to be evaluated. The tree is final when there are none.
        """
        params = self.view.plan
        nodes = []
        candidates = []
        open_leaves = {}

        def add_leaf(node: _Node, level: int, below_leaf_limit: bool = True) -> None:
            splittable = (
                level <= (params.depth or level)
                and node.sums[2] >= 2 * params.leaf_size
            )
            if node.children:
                priority = (-node.gain if params.leaves else -level, len(nodes))
                heapq.heappush(candidates, (*priority, level, node))
            elif splittable and below_leaf_limit and not node.examined:
                open_leaves[len(nodes)] = node
            nodes.append(make_leaf_node(len(nodes), *node.sums[:2]))

        add_leaf(self.root, 1)
        while candidates and (num_leaves := len(nodes) // 2 + 1) != params.leaves:
            _, node_idx, level, node = heapq.heappop(candidates)
            nodes[node_idx] = (*self.bins.question(node.cut), len(nodes), 0, node.gain)
            for child in node.children:
                add_leaf(child, level + 1, num_leaves + 1 != params.leaves)
        return np.array(nodes, NODE_DTYPE), open_leaves

    def learn(self, node: _Node, histogram: np.ndarray, features: np.ndarray) -> None:
        """Find a node's best split from its own histogram or its sibling's."""
        sums = histogram if node.with_sibling is None else node.with_sibling - histogram
        left_sums = self.bins.sums_below(sums, features)
        min_rows = self.view.plan.leaf_size
        node.sums, node.with_sibling, node.examined = (
            left_sums[:, -1].copy(),
            None,
            True,
        )
        valid = (left_sums[2] >= min_rows) & (left_sums[2] <= node.sums[2] - min_rows)
        if len(splits := np.flatnonzero(valid & (sums[2] > 0))):
            best, node.gain = find_best_split(left_sums.take(splits, axis=1), node.sums)
            node.cut = splits[best]
        if node.gain > MIN_SPLIT_GAIN:
            left = left_sums[:, node.cut].copy()
            node.children = [_Node(left), _Node(node.sums - left)]
            self.cells_held += self.view.cells
            if self.cells_held <= self.room:
                max(node.children, key=lambda child: child.sums[2]).with_sibling = sums

    def keep_if_final(self) -> None:
        tree, open_leaves = self.outline()
        if open_leaves or self.is_over():
            return
        tree["value"] *= self.view.plan.rate
        self.trees.append(tree)
        self.latest.append(tree)
        self.root, self.cells_held = _Node(), 0

    def model(self) -> tuple[float, np.ndarray, np.ndarray]:
        trees = [*map(self.bins.unbinned, self.trees)]
        return self.view.prior, *flatten_best_trees(
            trees, self.losses, self.view.plan.patience
        )


def fit_boosters_distributed(
    rows: DataFrame,
    conditions: Sequence[str],
    task_params: Sequence[BoostingTaskParams],
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Fit one booster per parameter set on the rows that match its condition.

    This is the distributed equivalent of ``growing.fit_boosted_trees``.
    ``rows`` has ``draw``, ``churn``, ``held_out`` and the features as the array ``x``.
    """
    specs = [
        (cond, params.bins)
        for cond, params in zip(conditions, task_params, strict=True)
    ]
    binnings = list(dict.fromkeys(specs))
    subsets, max_bins = zip(*binnings, strict=True)
    groups = ("churn = 0 AND NOT held_out", "churn = 1 AND NOT held_out", "held_out")
    count_exprs = [
        f"count_if({group} AND {subset})" for subset in subsets for group in groups
    ]
    sizes = np.reshape(rows.selectExpr(*count_exprs).first(), (-1, len(groups)))

    raw = build_row_blocks(rows, subsets, int(sizes.sum()))
    train_rdd = raw.map(
        lambda block: (block["rows"], block["masks"] & ~block["held_out"])
    )
    bins = compute_exact_bins(train_rdd, max_bins)
    states = []
    for i, binning in enumerate(map(binnings.index, specs)):
        (num_retained, num_churned, num_held_out), fit_bins = (
            sizes[binning],
            bins[binning],
        )
        prior, weight = task_params[i].start(num_retained, num_churned)
        params = _FitParams(
            i,
            binning,
            task_params[i],
            prior,
            weight,
            fit_bins.starts,
            len(fit_bins.feature),
        )
        states.append(
            _BoostingState(
                params, fit_bins, num_held_out > 0, _CELLS_AT_ONCE // len(task_params)
            )
        )

    binned = raw.flatMap(lambda block: _bin_block(block, bins)).persist(_KEPT)
    fit_params = _PreSerialized([state.view for state in states])
    cached = [binned]
    refreshes = 0
    try:
        while unfinished := [state for state in states if not state.is_over()]:
            if any(len(state.latest) >= _TREES_REPLAYED for state in unfinished):
                recompute, refreshes = refreshes % _RENEWALS_CHAINED == 0, refreshes + 1
                cached.append(
                    _with_log_odds(
                        binned if recompute else cached[-1], unfinished, recompute
                    )
                )
            _examine_open_leaves(cached[-1], fit_params, unfinished)
            if len(cached) > 2:
                cached.pop(1).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return [state.model() for state in states]


def build_row_blocks(rows: DataFrame, subsets: Sequence[str], size: int) -> RDD:
    """Build an RDD of row blocks, balancing the ``size`` rows of all subsets across the cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    waves = math.ceil(size / (cores * _LARGEST_TASK))
    num_partitions = max(min(waves * cores, size // _SMALLEST_TASK), 2)
    metadata_exprs = [
        f"double({expr})" for expr in ("draw", "churn", "held_out", *subsets)
    ]

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            buffer = as_matrix(batch.column(0)).tobytes()
            yield pa.record_batch({"size": [len(batch)], "cells": [buffer]})

    def build_block(matrices: list[np.ndarray]) -> dict:
        metadata, features = np.hsplit(np.vstack(matrices), [len(metadata_exprs)])
        churn, held_out, *masks = metadata.T[1:] == 1
        flags = {
            "churn": churn.astype(np.uint8),
            "held_out": held_out,
            "masks": np.array(masks),
        }
        return {"rows": features, "draws": metadata[:, 0], **flags}

    def batches_to_blocks(batches: Iterable[tuple[int, bytes]]) -> Iterator[dict]:
        pending = []
        for num_rows, buffer in batches:
            pending.append(np.frombuffer(buffer).reshape(num_rows, -1))
            if sum(map(len, pending)) >= _BLOCK_ROWS:
                full_block, pending = build_block(pending), []
                yield full_block
        if pending:
            yield build_block(pending)

    return (
        rows.filter(" OR ".join(subsets))
        .repartition(num_partitions, "draw")
        .selectExpr(f"concat(array({', '.join(metadata_exprs)}), x) AS row")
        .mapInArrow(serialize_batches, "size bigint, cells binary")
        .rdd.mapPartitions(batches_to_blocks)
    )


def _bin_block(block: dict, bins: Sequence[Bins]) -> Iterator[dict]:
    """Yield separate binned blocks for each subset's training rows and held-out rows."""
    for binning, mask in enumerate(block["masks"]):
        columns = bins[binning].place(block["rows"])
        for held_out in (False, True):
            if len(indices := np.flatnonzero(mask & (block["held_out"] == held_out))):
                row_data = {
                    name: block[name].take(indices) for name in ("draws", "churn")
                }
                tags = {"binning": binning, "held_out": held_out}
                yield {"columns": columns.take(indices, axis=1), **row_data, **tags}


def _log_odds(block: dict, place: int, prior: float) -> np.ndarray:
    return (
        block["log_odds"][place]
        if "log_odds" in block
        else np.full(len(block["churn"]), prior)
    )


def _with_log_odds(
    blocks: RDD, growths: Sequence[_BoostingState], recompute: bool
) -> RDD:
    """Cache the blocks with the log-odds of all finished trees, so passes need not reapply them.

    The input blocks are missing only the latest trees, or all trees if ``recompute`` is set.
    """
    pending = [
        (state.view, state.trees if recompute else state.latest) for state in growths
    ]
    broadcast_fits = blocks.context.broadcast(
        [
            (params.place, params.binning, params.prior, trees)
            for params, trees in pending
        ]
    )

    def score_block(block: dict) -> dict:
        log_odds = {
            fit_idx: update_log_odds(
                _log_odds(block, fit_idx, prior), trees, block["columns"]
            )
            for fit_idx, binning, prior, trees in broadcast_fits.value
            if binning == block["binning"]
        }
        return block | {"log_odds": log_odds}

    for state in growths:
        state.latest = []
    return blocks.map(score_block).persist(_KEPT)


def _histogram_leaf_for(place: int, node: _Node) -> int:
    """Return the index of the leaf whose histogram a node needs. Left children have odd indices."""
    if node.with_sibling is None:
        return place
    return place + 1 if place % 2 else place - 1


def _examine_open_leaves(
    blocks: RDD, views: _PreSerialized, growths: Sequence[_BoostingState]
) -> None:
    """Run one pass to find the best split for as many open leaves as the cell budget allows."""
    leaf_budget = max(_CELLS_AT_ONCE // max(state.view.cells for state in growths), 1)
    examined, requests, num_cells = {}, {}, 0
    for state in growths:
        tree, open_leaves = state.outline()
        examined[state] = selected = list(open_leaves.items())[:leaf_budget]
        requested = sorted({_histogram_leaf_for(*entry) for entry in selected})
        requested += [_LOSS] * bool(state.lacks_loss())
        requests[state.view.place] = (len(state.trees), state.latest, tree, requested)
        num_cells += state.view.cells * len(requested)
        if not (leaf_budget := leaf_budget - len(selected)):
            break

    def aggregate_partition(partition: Iterable[dict]) -> Iterable[tuple]:
        block_sums = (
            ((fit_idx, leaf), sums)
            for block in partition
            for fit_idx, request in requests.items()
            if views[fit_idx].binning == block["binning"]
            for leaf, sums in views[fit_idx].tally(block, *request)
        )
        return [
            (key, _pack_histogram(sums))
            for key, sums in _sum_by_key(block_sums).items()
        ]

    partials = blocks.mapPartitions(aggregate_partition)
    num_tasks = blocks.getNumPartitions()
    if num_tasks * num_cells > _CELLS_UNMERGED:
        num_reducers = min(
            math.ceil(num_tasks * num_cells / _CELLS_PER_MERGER), num_tasks
        )
        partials = partials.partitionBy(num_reducers).mapPartitions(
            lambda pairs: [
                (key, _pack_histogram(sums))
                for key, sums in _unpack_and_sum(pairs).items()
            ]
        )
    _best_cuts(examined, _unpack_and_sum(partials.collect()))


def _pack_histogram(sums: np.ndarray | float) -> tuple | float:
    """Encode a histogram as its size, non-empty cells and their sums. Deep leaves are sparse."""
    if np.isscalar(sums):
        return sums
    indices = np.flatnonzero(sums[2] > 0)
    size = sums.shape[1]
    gradients, hessians, counts = sums.take(indices, axis=1)
    counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
    return size, indices.astype(np.min_scalar_type(size)), gradients, hessians, counts


def _unpack_and_sum(partials: Iterable[tuple]) -> dict:
    """Sum partial losses or packed histograms by key."""
    totals = {}
    for key, partial in partials:
        if np.isscalar(partial):
            totals[key] = totals.get(key, 0) + partial
            continue
        size, indices, *sums = partial
        if key not in totals:
            totals[key] = np.zeros((len(sums), size))
        indices = indices.astype(np.intp)
        for total, values in zip(totals[key], sums, strict=True):
            np.add.at(total, indices, values.astype(float))
    return totals


def _sum_by_key(partials: Iterable[tuple]) -> dict:
    totals = {}
    for key, partial in partials:
        totals[key] = totals[key] + partial if key in totals else partial
    return totals


def _best_cuts(
    examined: Mapping[_BoostingState, list[tuple[int, _Node]]], sums: Mapping
) -> None:
    """Update each fit with the histograms and validation loss aggregated in a pass."""
    for state, leaves in examined.items():
        fit_idx = state.view.place
        features = state.view.features(len(state.trees))
        if state.lacks_loss():
            state.losses.append(sums[fit_idx, _LOSS])
        for leaf, node in leaves:
            state.learn(node, sums[fit_idx, _histogram_leaf_for(leaf, node)], features)
        state.keep_if_final()
