"""Change-point detection on user activity, which tends to decline before churn."""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ebbline.features.window import count_daily_events, filter_observation_window

CHANGE_POINT_PENALTY = 10.0

_MIN_SEGMENT_LENGTH = 2
_TIE_TOLERANCE = 1e-9
_RESULT_SCHEMA = "user_id bigint, days int, change_days array<int>, cost double"


def detect_activity_change_points(
    events: DataFrame, penalty: float = CHANGE_POINT_PENALTY
) -> DataFrame:
    """Return the change points in each user's daily activity and the segmentation cost.

    Uses exact kernel change-point detection (Arlot, Celisse and Harchaoui 2019) with a Gaussian
    kernel. Spark aggregates each history to event counts per active day, and each task batches
    series with the same number of blocks. Runtime is independent of the length of inactive periods.
    """

    def detect_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            series_by_size = defaultdict(list)
            for user_id, days, counts in batch.itertuples(index=False):
                bounds, levels = _build_activity_blocks(days.tolist(), counts.tolist())
                series_by_size[len(levels)].append((user_id, bounds, levels))
            for group in series_by_size.values():
                user_ids, bounds, levels = map(np.array, zip(*group, strict=True))
                change_points, costs = _best_cuts(bounds, levels, penalty)
                yield pd.DataFrame(
                    {
                        "user_id": user_ids,
                        "days": bounds[:, -1],
                        "change_days": change_points,
                        "cost": costs,
                    }
                )

    daily_counts = count_daily_events(filter_observation_window(events, days=None))
    return daily_counts.select("user_id", "counts.day", "counts.events").mapInPandas(
        detect_partition, _RESULT_SCHEMA
    )


def _build_activity_blocks(
    days: list[int], event_counts: list[int]
) -> tuple[list[int], list[float]]:
    """Split a series at candidate change points and return the block bounds and daily counts.

    Segment cost is concave in the number of inactive days added, so an optimal change point in an
    inactive period lies at either end, or one day inside to meet the minimum segment length.
    """
    counts_by_day = dict(zip(days, event_counts, strict=True))
    length = days[-1] + 1
    bounds = sorted(
        {min(max(day + offset, 0), length) for day in days for offset in (-1, 0, 1, 2)}
    )
    return bounds, [float(counts_by_day.get(day, 0)) for day in bounds[:-1]]


def _estimate_bandwidth(levels: np.ndarray, days: np.ndarray) -> float:
    """Return the median pairwise squared difference of daily counts, or 1 if 0 or undefined."""
    values, inverse_indices = np.unique(levels, return_inverse=True)
    counts = np.bincount(inverse_indices, days).astype(int)
    pair_counts = (np.outer(counts, counts) - np.diag(counts)).ravel()
    squared_diffs = (np.subtract.outer(values, values) ** 2).ravel()
    order = np.argsort(squared_diffs)
    cumulative_counts = np.cumsum(pair_counts[order])
    if cumulative_counts[-1] == 0:
        return 1.0
    median_indices = np.searchsorted(
        cumulative_counts, [cumulative_counts[-1] // 2, cumulative_counts[-1] // 2 + 1]
    )
    return squared_diffs[order[median_indices]].mean() or 1.0


def _best_cuts(
    bounds: np.ndarray, levels: np.ndarray, penalty: float
) -> tuple[list[list[int]], np.ndarray]:
    """Find the minimum-cost segmentation of each row by backward dynamic programming.

    Iterating backwards breaks ties by fewest change points, then earliest. Memory is linear in the
    number of blocks: ``scatter[:, end]`` sums ``1 - kernel`` over all pairs of days between
    ``start`` and ``end``.
    """
    num_users, num_blocks = levels.shape
    user_indices = np.arange(num_users)
    block_lengths = np.diff(bounds)
    bandwidth = np.array([*map(_estimate_bandwidth, levels, block_lengths)])[:, None]
    min_length = np.minimum(_MIN_SEGMENT_LENGTH, bounds[:, -1:])
    scatter = np.zeros((num_users, num_blocks + 1))
    cost = np.full((num_users, num_blocks + 1), np.inf)
    cost[:, num_blocks] = -penalty
    segment_counts, next_start = np.zeros((2, num_users, num_blocks + 1), dtype=int)

    for start in reversed(range(num_blocks)):
        ends = slice(start + 1, None)
        dissimilarity = -np.expm1(
            -((levels[:, start:] - levels[:, [start]]) ** 2) / bandwidth
        )
        scatter[:, ends] += (
            2
            * block_lengths[:, [start]]
            * np.cumsum(dissimilarity * block_lengths[:, start:], axis=1)
        )
        segment_lengths = bounds[:, ends] - bounds[:, [start]]
        total_costs = scatter[:, ends] / segment_lengths + (penalty + cost[:, ends])
        total_costs[segment_lengths < min_length] = np.inf
        is_optimal = (
            total_costs <= total_costs.min(axis=1, keepdims=True) + _TIE_TOLERANCE
        )
        best_offset = np.where(
            is_optimal, segment_counts[:, ends], num_blocks + 1
        ).argmin(axis=1)
        next_start[:, start] = start + 1 + best_offset
        cost[:, start] = total_costs[user_indices, best_offset]
        segment_counts[:, start] = (
            segment_counts[user_indices, next_start[:, start]] + 1
        )

    paths = zip(bounds.tolist(), next_start.tolist(), strict=True)
    return [
        [starts[block] for block in _trace_segment_starts(pointers)]
        for starts, pointers in paths
    ], cost[:, 0]


def _trace_segment_starts(next_start: list[int]) -> Iterator[int]:
    block = next_start[0]
    while block < len(next_start) - 1:
        yield block
        block = next_start[block]
