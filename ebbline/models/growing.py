"""Second-order boosting of histogram trees (Chen and Guestrin 2016) within a single task."""

import heapq
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# A row goes to node `left` if its feature value is at most `threshold`, otherwise to `left + 1`.
# A leaf has an infinite threshold and its `left` points to itself.
NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("value", "f4"),
        ("gain", "f4"),
    ]
)

LEAF_L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 1e-9

# Gradients and Hessians are rounded to multiples of this, making their sums order-independent.
_QUANTIZATION_STEP = 2.0**-24
_EXACT_SUM_LIMIT = _QUANTIZATION_STEP * 2**53
_SUM_BATCH_SIZE = 1 << 15


class BoostingTaskParams(NamedTuple):
    """Boosting hyperparameters needed by each task."""

    rounds: int
    depth: int | None
    rate: float
    leaf_size: int
    leaves: int | None
    row_share: float
    feature_share: float
    balanced: bool
    bins: int
    seed: int
    patience: int

    def start(self, num_negatives: int, num_positives: int) -> tuple[float, float]:
        """Return the prior log-odds and the positive (churn) class weight."""
        odds = max(num_positives, 1) / max(num_negatives, 1)
        return (0.0, 1 / odds) if self.balanced else (math.log(odds), 1.0)

    def takes_rows(self, tree_idx: int, draws: np.ndarray) -> np.ndarray:
        """Return a tree's row sampling mask from per-row draws, independent of partitioning."""
        multiplier = (
            np.random.default_rng([self.seed, tree_idx, 1]).integers(
                1 << 64, dtype=np.uint64
            )
            | 1
        )
        return (draws * 2.0**53).astype(
            np.uint64
        ) * multiplier >> 11 < self.row_share * 2.0**53

    def takes_features(self, tree_idx: int, num_features: int) -> np.ndarray:
        """Return the sorted indices of the features sampled for a tree."""
        shuffled = np.random.default_rng([self.seed, tree_idx, 2]).permutation(
            num_features
        )
        return np.sort(shuffled[: math.ceil(self.feature_share * num_features)])

    def is_over(self, num_trees: int, losses: Sequence[float]) -> bool:
        """Check whether all rounds are complete or the validation losses trigger early stopping."""
        stop_early = (
            bool(losses)
            and num_trees - find_best_tree_count(losses, self.patience) >= self.patience
        )
        return stop_early or num_trees >= self.rounds


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def compute_gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray, pos_weight: float
) -> np.ndarray:
    """Return the quantised gradient and Hessian of each row's weighted log loss."""
    probs = sigmoid(log_odds)
    weights = np.array([1, pos_weight]).take(labels)
    grad_hess = np.array([weights * (probs - labels), weights * probs * (1 - probs)])
    return np.rint(grad_hess / _QUANTIZATION_STEP) * _QUANTIZATION_STEP


def log_loss(log_odds: np.ndarray, labels: np.ndarray, pos_weight: float) -> float:
    """Return the weighted log loss, summed over all rows."""
    losses = np.logaddexp(0, log_odds) - labels * log_odds
    return (np.where(labels, pos_weight, 1) * losses).sum()


def make_leaf_node(node_id: int, grad_sum: float, hess_sum: float) -> tuple:
    """Build a ``NODE_DTYPE`` leaf record whose value is the Newton step for the given sums."""
    return 0, np.inf, node_id, -grad_sum / (hess_sum + LEAF_L2_PENALTY), 0


def predict_leaf_values(
    nodes: np.ndarray, roots: Sequence[int], rows: np.ndarray
) -> np.ndarray:
    """Return the leaf value for each row in each tree."""
    feature, left = (nodes[name].astype(np.intp) for name in ("feature", "left"))
    threshold = nodes["threshold"].copy()
    flat_rows = rows.ravel()
    node_ids = np.tile(roots, (len(rows), 1))
    row_offsets = np.arange(len(rows))[:, None] * rows.shape[1]
    while np.isfinite(row_thresholds := threshold.take(node_ids)).any():
        node_ids = left.take(node_ids) + (
            flat_rows.take(row_offsets + feature.take(node_ids)) > row_thresholds
        )
    return nodes["value"][node_ids].astype(float)


def predict_leaf_indices(tree: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return each row's leaf index, given one array per feature.

    When node IDs fit in a byte, evaluating every split on all rows is faster than traversing the
    tree for each row.
    """
    if len(tree) > 256:
        indexed_tree = tree.copy()
        indexed_tree["value"] = np.arange(len(tree))
        return predict_leaf_values(indexed_tree, [0], columns.T)[:, 0].astype(np.int32)
    return _subtree_leaf_indices(0, tree.tolist(), columns) + np.zeros(
        columns.shape[1], np.uint8
    )


def _subtree_leaf_indices(
    node_id: int, nodes: list[tuple], columns: np.ndarray
) -> np.ndarray | int:
    feature, threshold, left, *_ = nodes[node_id]
    if left == node_id:
        return node_id
    left_ids = _subtree_leaf_indices(left, nodes, columns)
    right_ids = _subtree_leaf_indices(left + 1, nodes, columns)
    return (columns[feature] > int(threshold)).view(np.uint8) * (
        right_ids - left_ids
    ) + left_ids


def update_log_odds(
    log_odds: np.ndarray, trees: Iterable[np.ndarray], columns: np.ndarray
) -> np.ndarray:
    """Return the log-odds of binned rows after adding the predictions of ``trees``."""
    return sum(
        (tree["value"].take(predict_leaf_indices(tree, columns)) for tree in trees),
        log_odds,
    )


def replace_nan_with_lowest(values: np.ndarray) -> np.ndarray:
    """Replace NaN with the lowest finite float, since neither exceeds any threshold."""
    return np.fmax(values, np.finfo(float).min)


def build_histogram(
    columns: np.ndarray, grad_hess: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the gradient sum, Hessian sum and row count for each of ``num_bins`` bins.

    Each column's bins begin at its offset. One complex addition accumulates all three sums: the
    count is packed into the imaginary part using a unit larger than the total Hessian. Rows are
    processed in batches small enough to keep the sums exact.
    """
    num_rows = columns.shape[1]
    count_unit = 2.0 ** math.frexp(grad_hess[1].sum() + 1)[1]
    if num_rows > _SUM_BATCH_SIZE or (
        num_rows > 1 and count_unit * (num_rows + 1) > _EXACT_SUM_LIMIT
    ):
        halves = (slice(num_rows // 2), slice(num_rows // 2, num_rows))
        return sum(
            build_histogram(columns[:, half], grad_hess[:, half], offsets, num_bins)
            for half in halves
        )
    packed = np.empty(num_rows, complex)
    sums = np.zeros(num_bins, complex)
    packed.real, packed.imag = grad_hess[0], grad_hess[1] + count_unit
    for offset, column in zip(offsets.tolist(), columns, strict=True):
        np.add.at(sums[offset:], column.astype(np.intp), packed)
    counts = np.floor(sums.imag / count_unit)
    return np.array([sums.real, sums.imag - counts * count_unit, counts])


def find_best_split(left_sums: np.ndarray, totals: np.ndarray) -> tuple[int, float]:
    """Return the index and gain of the best split, taking the first in case of a tie."""
    scores = _structure_score(*left_sums[:2]) + _structure_score(
        *totals[:2, None] - left_sums[:2]
    )
    best_idx = scores.argmax()
    return best_idx, scores[best_idx] - _structure_score(*totals[:2])


def _structure_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
    return grad_sum * grad_sum / (hess_sum + LEAF_L2_PENALTY)


@dataclass(frozen=True)
class Bins:
    """Equal-frequency bins for all features, indexed globally with a start offset per feature.

    Binned rows, and tree thresholds during training, use zero-based indices within each feature.
    """

    feature: np.ndarray
    upper_end: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, max_bins: int) -> "Bins":
        """Compute bins from ``rows``, with edges midway between adjacent values.

        A feature with at most ``max_bins`` distinct values gets one bin per value.
        """
        edges = []
        for column in rows.T:
            values, counts = np.unique(
                replace_nan_with_lowest(column), return_counts=True
            )
            bin_keys = (
                (counts.cumsum() - counts) * max_bins // len(rows)
                if len(values) > max_bins
                else values
            )
            last_in_bin = np.flatnonzero(np.diff(bin_keys))
            edges.append(
                np.append(values[last_in_bin] / 2 + values[last_in_bin + 1] / 2, np.inf)
            )
        return cls.ending_at(edges)

    @classmethod
    def ending_at(cls, edges: Sequence[np.ndarray]) -> "Bins":
        """Build bins from each feature's upper bin edges."""
        sizes = np.array([*map(len, edges)])
        return cls(
            np.arange(len(edges)).repeat(sizes),
            np.concatenate(edges),
            sizes.cumsum() - sizes,
        )

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Map rows to bin indices, returning one array per feature."""
        edges = np.split(self.upper_end, self.starts[1:])
        columns = np.empty(
            rows.shape[::-1], np.min_scalar_type(max(map(len, edges)) - 1)
        )
        for column, feature_edges, values in zip(columns, edges, rows.T, strict=True):
            column[:] = np.searchsorted(feature_edges, replace_nan_with_lowest(values))
        return columns

    def question(self, bin_idx: int) -> tuple[int, int]:
        """Return the feature and binned threshold for a split at a global bin index."""
        return int(self.feature[bin_idx]), int(
            bin_idx - self.starts[self.feature[bin_idx]]
        )

    def unbinned(self, tree: np.ndarray) -> np.ndarray:
        """Return a copy of the tree with thresholds converted from bin indices to upper edges."""
        nodes = tree.copy()
        is_internal = np.isfinite(tree["threshold"])
        splits = self.starts[tree["feature"][is_internal]] + tree["threshold"][
            is_internal
        ].astype(int)
        nodes["threshold"][is_internal] = self.upper_end[splits]
        return nodes

    def sums_below(self, hist: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return a histogram's per-feature cumulative sums. ``features`` must be ascending."""
        offsets = self.starts[features]
        increments = hist.copy()
        increments[:, offsets[1:]] -= hist[:, offsets[-1] :].sum(axis=1, keepdims=True)
        return increments.cumsum(axis=1, out=increments)

    def grow_tree(
        self,
        columns: np.ndarray,
        grad_hess: np.ndarray,
        features: np.ndarray,
        params: BoostingTaskParams,
    ) -> np.ndarray:
        """Grow a tree with Newton-step leaf values from the binned ``columns`` of ``features``.

        A node passes on to its children only the splits that are valid and distinct on its rows.
        The smaller child's histogram is computed directly and the larger child's by subtraction.
        """
        nodes, split_heap = [], []
        by_feature = dict(zip(features.tolist(), columns, strict=True))

        def compute_left_sums(*arrays: np.ndarray) -> np.ndarray:
            hist = build_histogram(*arrays, self.starts[features], len(self.feature))
            return self.sums_below(hist, features)

        def enqueue_best_split(
            level: int,
            row_ids: np.ndarray,
            totals: np.ndarray,
            splits: np.ndarray,
            left_sums: np.ndarray,
        ) -> None:
            left_counts = left_sums[2]
            min_leaf_size = params.leaf_size
            is_valid = (left_counts >= min_leaf_size) & (
                left_counts <= len(row_ids) - min_leaf_size
            )
            dedup_keys = left_counts + len(row_ids) * self.feature.take(splits)
            is_valid[1:] &= dedup_keys[1:] != dedup_keys[:-1]
            if not len(valid_idx := np.flatnonzero(is_valid)):
                return
            splits = splits.take(valid_idx)
            left_sums = left_sums.take(valid_idx, axis=1)
            best_idx, gain = find_best_split(left_sums, totals)
            if gain > MIN_SPLIT_GAIN:
                # Without a leaf limit any order works, and depth-first stores the fewest histograms.
                priority = (-gain if params.leaves else -level, len(nodes) - 1)
                heapq.heappush(
                    split_heap,
                    (
                        *priority,
                        level,
                        gain,
                        best_idx,
                        row_ids,
                        totals,
                        splits,
                        left_sums,
                    ),
                )

        splits, left_sums = np.flatnonzero(
            np.isin(self.feature, features)
        ), compute_left_sums(columns, grad_hess)
        nodes.append(make_leaf_node(0, *left_sums[:2, -1]))
        enqueue_best_split(
            1,
            np.arange(columns.shape[1]),
            left_sums[:, -1],
            splits,
            left_sums.take(splits, axis=1),
        )
        while split_heap and len(nodes) // 2 + 1 != params.leaves:
            _, node_id, level, gain, best_idx, row_ids, totals, splits, left_sums = (
                heapq.heappop(split_heap)
            )
            feature, threshold = self.question(splits[best_idx])
            nodes[node_id] = (feature, threshold, len(nodes), 0, gain)
            child_sums = (left_sums[:, best_idx], totals - left_sums[:, best_idx])
            if (
                level == params.depth
                or max(sums[2] for sums in child_sums) < 2 * params.leaf_size
            ):
                nodes += [
                    make_leaf_node(len(nodes) + i, *sums[:2])
                    for i, sums in enumerate(child_sums)
                ]
                continue
            goes_left = by_feature[feature].take(row_ids) <= threshold
            children = (row_ids.compress(goes_left), row_ids.compress(~goes_left))
            smaller = min(children, key=len)
            smaller_sums = compute_left_sums(
                columns.take(smaller, 1), grad_hess.take(smaller, 1)
            ).take(splits, 1)
            for child, sums in zip(children, child_sums, strict=True):
                nodes.append(make_leaf_node(len(nodes), *sums[:2]))
                enqueue_best_split(
                    level + 1,
                    child,
                    sums,
                    splits,
                    smaller_sums if child is smaller else left_sums - smaller_sums,
                )
        return np.array(nodes, NODE_DTYPE)


def fit_boosted_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
    num_train: int,
    params: BoostingTaskParams,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit on the first ``num_train`` rows and return the prior log-odds, nodes and root indices.

    Any remaining rows form a validation set, used only for early stopping.
    """
    prior, pos_weight = params.start(*np.bincount(labels[:num_train], minlength=2))
    bins = Bins.of(rows[:num_train], params.bins)
    log_odds = np.full(len(rows), prior)
    columns = bins.place(rows)

    trees, losses = [], []
    while not params.is_over(len(trees), losses):
        row_ids = np.flatnonzero(params.takes_rows(len(trees), draws[:num_train]))
        features = params.takes_features(len(trees), len(columns))
        grad_hess = compute_gradients_and_hessians(
            log_odds.take(row_ids), labels.take(row_ids), pos_weight
        )
        tree = bins.grow_tree(
            columns[features].take(row_ids, axis=1), grad_hess, features, params
        )
        tree["value"] *= params.rate
        log_odds = update_log_odds(log_odds, [tree], columns)
        trees.append(bins.unbinned(tree))
        if num_train < len(rows):
            losses.append(
                log_loss(log_odds[num_train:], labels[num_train:], pos_weight)
            )
    return prior, *flatten_best_trees(trees, losses, params.patience)


def flatten_best_trees(
    trees: Sequence[np.ndarray], losses: Sequence[float], patience: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the trees up to the best iteration, returning the nodes and root indices."""
    best_trees = trees[: find_best_tree_count(losses, patience)] if losses else trees
    nodes = np.concatenate(best_trees)
    sizes = [*map(len, best_trees)]
    roots = np.cumsum(sizes) - sizes
    nodes["left"] += np.repeat(roots, sizes)
    return nodes, roots


def find_best_tree_count(losses: Sequence[float], patience: int) -> int:
    """Return the tree count with the lowest loss seen before early stopping triggers."""
    best_idx = 0
    for i, loss in enumerate(losses):
        if loss < losses[best_idx]:
            best_idx = i
        elif i - best_idx >= patience:
            break
    return best_idx + 1
