"""Distributed equivalent of ``Bins.of``, computed from the exact ranks of feature values."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark import RDD

from ebbline.models.growing import Bins, replace_nan_with_lowest

# Sampling stride: tasks emit every Nth distinct value, and every Nth of those is a range boundary.
_RANGE_STEP = 1 << 9

_ValueCounts = tuple[np.ndarray, np.ndarray]


def compute_exact_bins(blocks: RDD, bin_limits: Sequence[int]) -> list[Bins]:
    """Compute up to ``bin_limits[i]`` bins per feature for subset i, collecting two values per bin.

    Each block holds a feature matrix and one row mask per subset.
    Feature values are range-partitioned so that no single task has to rank them all.
    """
    step = _RANGE_STEP

    def sample_values(block: tuple) -> Iterator[tuple[int, np.ndarray]]:
        for feature, column in enumerate(block[0].T):
            yield feature, np.unique_counts(replace_nan_with_lowest(column)).values[
                step // 2 :: step
            ]

    samples = blocks.flatMap(sample_values).groupByKey()
    bounds = samples.mapValues(
        lambda xs: np.sort(np.concatenate([*xs]))[step::step]
    ).collectAsMap()

    def count_by_range(block: tuple) -> Iterator[tuple[tuple[int, int], _ValueCounts]]:
        features, masks = block
        for feature, column in enumerate(features.T):
            values, counts = _sum_counts([(replace_nan_with_lowest(column), masks)])
            splits = np.searchsorted(values, bounds[feature])
            parts = enumerate(
                zip(np.split(values, splits), np.hsplit(counts, splits), strict=True)
            )
            yield from (
                ((feature, range_id), part) for range_id, part in parts if len(part[0])
            )

    ranges = blocks.flatMap(count_by_range).groupByKey().mapValues(_sum_counts)
    sizes = ranges.mapValues(
        lambda x: np.array([x[1], x[1] > 0]).sum(axis=2)
    ).collectAsMap()
    offsets, totals = {}, {}
    for key in sorted(sizes):
        offsets[key] = totals.get(key[0], 0 * sizes[key])
        totals[key[0]] = offsets[key] + sizes[key]

    def compute_bin_extents(
        entry: tuple[tuple[int, int], _ValueCounts],
    ) -> Iterator[tuple]:
        key, (values, counts) = entry
        for subset, max_bins in enumerate(bin_limits):
            subset_values = values[counts[subset] > 0]
            freqs = counts[subset][counts[subset] > 0]
            (row_offset, rank), (n_rows, n_distinct) = (
                offsets[key][:, subset],
                totals[key[0]][:, subset],
            )
            quantile_bins = (row_offset + freqs.cumsum() - freqs) * max_bins // n_rows
            bins = (
                quantile_bins
                if n_distinct > max_bins
                else rank + np.arange(len(subset_values))
            )
            is_boundary = (np.diff(bins, prepend=-1) != 0) | (
                np.diff(bins, append=-1) != 0
            )
            yield (subset, *key), np.array(
                [bins[is_boundary], subset_values[is_boundary]]
            )

    extents = defaultdict(list)
    for (subset, feature, _), extent in sorted(
        ranges.flatMap(compute_bin_extents).collect()
    ):
        extents[subset, feature].append(extent)
    return [
        Bins.ending_at(
            [
                _compute_upper_edges(*np.hstack(extents[subset, feature]))
                for feature in sorted(bounds)
            ]
        )
        for subset in range(len(bin_limits))
    ]


def _sum_counts(tallies: Iterable[_ValueCounts]) -> _ValueCounts:
    values, counts = map(np.hstack, zip(*tallies, strict=True))
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, np.array(
        [np.bincount(inverse, weights) for weights in counts], np.int64
    )


def _compute_upper_edges(bins: np.ndarray, values: np.ndarray) -> np.ndarray:
    bin_ends = np.flatnonzero(np.diff(bins))
    return np.append(values[bin_ends] / 2 + values[bin_ends + 1] / 2, np.inf)
