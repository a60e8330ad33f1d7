"""Test boosted trees against an exhaustive split search and check size and resource limits."""

import math
import pickle
import tracemalloc
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from ebbline.models import binning, boosting, shared_passes
from ebbline.models.boosting import BoostedTrees, Boosting, EarlyStopping
from ebbline.models.growing import (
    Bins,
    find_best_tree_count,
    build_histogram,
    predict_leaf_values,
    compute_gradients_and_hessians,
)
from ebbline.models.recipes import FULL_CONFIG
from ebbline.plans.steps import as_vectors
from tests.comparing import to_pandas
from tests.made_up import from_pandas, make_users_with_signal

USERS = make_users_with_signal()
ROWS = USERS.iloc[:, :-2].to_numpy()
CHURN = USERS.churn.to_numpy()


@pytest.fixture(scope="module")
def vectors(spark):
    return as_vectors(from_pandas(spark, USERS))


def reference_newton_tree(
    rows: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
):
    """Return each row's leaf value, evaluating every feature value as a split threshold."""

    def leaf_score(mask: np.ndarray) -> float:
        return gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    leaf_values = np.full(len(rows), -gradients.sum() / (hessians.sum() + 1))
    splits = [column <= value for column in rows.T for value in np.unique(column)[::-1]]
    valid_splits = [
        mask for mask in splits if mask.all() or 15 <= mask.sum() <= len(rows) - 15
    ]
    left = max(valid_splits, key=lambda mask: leaf_score(mask) + leaf_score(~mask))
    if depth and not left.all():
        for mask in (left, ~left):
            leaf_values[mask] = reference_newton_tree(
                rows[mask], gradients[mask], hessians[mask], depth - 1
            )
    return leaf_values


@pytest.mark.parametrize("balanced", [False, True])
def test_scores_match_exact_greedy_trees_with_shrinkage(vectors, balanced):
    rows = ROWS[:200]
    churn = CHURN[:200]
    train = vectors.where("user_id < 200")
    weights = np.where(churn & balanced, (1 - churn).sum() / churn.sum(), 1)
    log_odds = np.full(200, math.log(weights @ churn / (weights @ (1 - churn))))
    for _ in range(4):
        probs = 1 / (1 + np.exp(-log_odds))
        gradients = weights * (probs - churn)
        hessians = weights * probs * (1 - probs)
        log_odds += 0.3 * reference_newton_tree(rows, gradients, hessians, depth=2)
    model = Boosting(rounds=4, depth=2, rate=0.3, leaf_size=15, balanced=balanced).fit(
        train
    )
    scores = to_pandas(model.score(train).drop("features"), "user_id").score
    assert list(scores) == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-6)


def leaf_sizes(model: BoostedTrees) -> list[np.ndarray]:
    indexed_nodes = model.nodes.copy()
    indexed_nodes["value"] = np.arange(len(indexed_nodes))
    leaf_ids = predict_leaf_values(indexed_nodes, model.roots, ROWS)
    return [np.unique_counts(leaves).counts for leaves in leaf_ids.T]


def test_trees_respect_leaf_size_leaf_count_and_depth_limits(vectors):
    boosters = [
        Boosting(5, None, leaf_size=7),
        Boosting(5, None, leaves=11),
        Boosting(5, depth=3),
    ]
    size_limited, count_limited, depth_limited = (
        leaf_sizes(model)
        for [model] in Boosting.fit_together(boosters, vectors, ["true"])
    )
    assert min(map(min, size_limited)) == 7 and min(map(len, size_limited)) > 11
    assert set(map(len, count_limited)) == {11} and max(map(len, depth_limited)) == 8


def test_model_fit_on_subsample_scores_all_users(vectors):
    model = Boosting(rounds=1, depth=None, leaf_size=20, fit_rows=100).fit(vectors)
    assert 2 <= len(leaf_sizes(model)[0]) <= 6
    assert model.score(vectors).where("score BETWEEN 0 AND 1").count() == len(USERS)


@pytest.mark.parametrize(
    ("losses", "kept"),
    [([3, 2, 1], 3), ([1, 1, 1], 1), ([3, 2, 4, 1], 4), ([3, 2, 4, 4, 1], 2)],
)
def test_best_tree_count_respects_patience(losses, kept):
    assert find_best_tree_count(losses, patience=2) == kept


def test_early_stopping_truncates_to_best_iteration(vectors):
    train = vectors.where("user_id < 700")
    valid = vectors.where("user_id >= 700")
    booster = Boosting(rounds=24, depth=2, rate=0.4, row_share=0.8)
    stopped = EarlyStopping(booster, patience=2).fit(train, valid)
    full = booster.fit(train)
    log_odds = (
        full.prior
        + predict_leaf_values(full.nodes, full.roots, ROWS[700:]).cumsum(axis=1).T
    )
    losses = (np.logaddexp(0, log_odds) - CHURN[700:] * log_odds).sum(axis=1)
    assert (
        stopped.rounds == find_best_tree_count(losses, patience=2) < full.rounds == 24
    )
    assert (stopped.nodes == full.nodes[: full.roots[stopped.rounds]]).all()


def assert_same_trees(actual: BoostedTrees, expected: BoostedTrees) -> None:
    assert (actual.prior, actual.width) == (expected.prior, expected.width)
    assert list(actual.roots) == list(expected.roots)
    assert actual.nodes.tolist() == expected.nodes.tolist()


def test_distributed_fit_matches_single_task_fit(vectors, monkeypatch):
    monkeypatch.setattr(shared_passes, "_TREES_REPLAYED", 2)
    boosters = [
        Boosting(3, depth=2, balanced=True, row_share=0.7, feature_share=0.6),
        Boosting(2, depth=None, leaves=6, leaf_size=9),
        Boosting(1, depth=None, leaf_size=25, bins=16, fit_rows=200),
    ]
    distributed = [replace(booster, task_rows=0) for booster in boosters]
    subsets = ["user_id % 3 != 0", "user_id < 600"]
    models = Boosting.fit_together(
        distributed + boosters, vectors.repartition(3), subsets
    )
    for actual, expected in zip(models[:3], models[3:], strict=True):
        for pair in zip(actual, expected, strict=True):
            assert_same_trees(*pair)


@pytest.mark.parametrize(("boosters", "cells", "passes"), [(6, 1 << 22, 2), (1, 1, 3)])
def test_each_pass_batches_leaves_up_to_cell_limit(
    vectors, monkeypatch, boosters, cells, passes
):
    best_cuts_spy = mock.Mock(wraps=shared_passes._best_cuts)
    monkeypatch.setattr(shared_passes, "_best_cuts", best_cuts_spy)
    monkeypatch.setattr(shared_passes, "_CELLS_AT_ONCE", cells)
    configs = [Boosting(1, 2, leaf_size=20 + i, task_rows=0) for i in range(boosters)]
    models = Boosting.fit_together(configs, vectors, ["true"])
    assert best_cuts_spy.call_count == passes and {
        len(model.nodes) for [model] in models
    } == {7}


def test_distributed_early_stopping_matches_single_task_fit(vectors):
    train = vectors.where("user_id < 700")
    valid = vectors.where("user_id >= 700")
    booster = Boosting(rounds=12, depth=1, rate=2.5)
    distributed = EarlyStopping(replace(booster, task_rows=0), patience=1).fit(
        train, valid
    )
    assert_same_trees(distributed, EarlyStopping(booster, patience=1).fit(train, valid))
    assert distributed.rounds < 12


@pytest.mark.parametrize("churner_weight", [1, 3.7, 9000.1])
def test_histogram_is_exact_for_many_rows_and_large_weights(churner_weight):
    rng = np.random.default_rng(0)
    columns = rng.integers(3, size=(2, 70_000), dtype=np.uint8)
    grad_hess = compute_gradients_and_hessians(
        rng.normal(size=70_000), rng.integers(2, size=70_000), churner_weight
    )
    expected = [
        [np.bincount(column, stat) for stat in (*grad_hess, None)] for column in columns
    ]
    assert np.array_equal(
        build_histogram(columns, grad_hess, np.array([0, 3]), 6), np.hstack(expected)
    )


def test_distributed_binning_matches_local_binning(spark, monkeypatch):
    monkeypatch.setattr(binning, "_RANGE_STEP", 4)
    rows = np.column_stack(
        [ROWS, ROWS[:, 0].round(1), np.where(CHURN, np.nan, ROWS[:, 1])]
    )
    masks = np.array([CHURN >= 0, ROWS[:, 0] > 0])
    limits = [255, 16]
    blocks = spark.sparkContext.parallelize(
        zip(np.vsplit(rows, 6), np.hsplit(masks, 6)), 3
    )
    for actual, mask, max_bins in zip(
        binning.compute_exact_bins(blocks, limits), masks, limits, strict=True
    ):
        assert np.array_equal(actual.upper_end, Bins.of(rows[mask], max_bins).upper_end)


def test_tree_level_and_validation_loss_share_one_spark_job(spark, vectors):
    train = vectors.where("user_id < 700")
    valid = vectors.where("user_id >= 700")
    sc = spark.sparkContext

    def count_jobs(rounds: int) -> int:
        sc.setLocalProperty("spark.jobGroup.id", f"{rounds} trees")
        EarlyStopping(Boosting(rounds, depth=2, task_rows=0)).fit(train, valid)
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{rounds} trees"))

    assert count_jobs(4) - count_jobs(1) == 3 * 2


def test_grouped_configs_share_training_rows_and_produce_same_trees(
    vectors, monkeypatch
):
    boosters = [Boosting(2, 2), Boosting(3, 3, bins=16)]
    subsets = ["user_id < 500", "true"]
    separate_models = Boosting.fit_together(boosters, vectors, subsets)
    monkeypatch.setattr(boosting, "_TASKS_PER_CORE", 0)
    repartition_spy = mock.create_autospec(
        method := type(vectors).repartitionById, side_effect=method
    )
    monkeypatch.setattr(type(vectors), "repartitionById", repartition_spy)
    grouped_models = Boosting.fit_together(boosters, vectors, subsets)
    assert repartition_spy.call_args.args[0].count() == 500 + len(USERS)
    for pair in zip(sum(grouped_models, []), sum(separate_models, []), strict=True):
        assert_same_trees(*pair)


def test_full_config_has_expected_hyperparameters():
    assert FULL_CONFIG.blend_booster == Boosting(
        400, 7, 0.03, leaf_size=3, row_share=0.85, bins=255
    )
    assert FULL_CONFIG.contenders()["weighted_boosted"] == Boosting(
        100, 6, 0.1, balanced=True
    )
    stopping = FULL_CONFIG.early_stopping
    assert (stopping.booster.rounds, stopping.booster.rate, stopping.patience) == (
        500,
        0.05,
        50,
    )


def test_log_odds_are_updated_incrementally_with_bounded_lineage(vectors, monkeypatch):
    examine_spy = mock.Mock(wraps=shared_passes._examine_open_leaves)
    monkeypatch.setattr(shared_passes, "_examine_open_leaves", examine_spy)
    monkeypatch.setattr(shared_passes, "_TREES_REPLAYED", 1)
    monkeypatch.setattr(shared_passes, "_RENEWALS_CHAINED", 3)
    booster = Boosting(rounds=6, depth=1, row_share=0.8)
    assert_same_trees(replace(booster, task_rows=0).fit(vectors), booster.fit(vectors))
    input_rdds = [call.args[0] for call in examine_spy.call_args_list]
    lineage_depths = [rdd.toDebugString().count(b"PythonRDD[") for rdd in input_rdds]
    assert [depth - lineage_depths[0] for depth in lineage_depths] == [0, 1, 2, 3, 1, 2]
    assert not any(rdd.is_cached for rdd in input_rdds)


def test_packed_histogram_stores_only_nonempty_bins():
    histogram = np.zeros((3, 70_000))
    histogram[:, [3, 69_999]] = [[0, -0.5], [0.25, 0], [300, 1]]
    packed = [
        shared_passes._pack_histogram(partial)
        for partial in (histogram, 0 * histogram, histogram)
    ]
    assert len(pickle.dumps(packed)) < histogram.nbytes / 100
    assert np.array_equal(
        shared_passes._unpack_and_sum((0, partial) for partial in packed)[0],
        2 * histogram,
    )


def test_shuffle_aggregation_of_histograms_and_losses_produces_same_trees(
    vectors, monkeypatch
):
    monkeypatch.setattr(shared_passes, "_CELLS_UNMERGED", 0)
    monkeypatch.setattr(shared_passes, "_CELLS_PER_MERGER", 1)
    splits = vectors.where("user_id < 700"), vectors.where("user_id >= 700")
    distributed = EarlyStopping(Boosting(2, 3, task_rows=0)).fit(*splits)
    assert_same_trees(distributed, EarlyStopping(Boosting(2, 3)).fit(*splits))


def test_sorting_task_rows_copies_features_only_once():
    x = np.random.default_rng(0).random((4000, 100))
    table = pa.table({"draw": x[:, 0].round(2), "held_out": x[:, 1] < 0.2, "x": [*x]})
    batched = pa.Table.from_batches(table.to_batches(300))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    metadata, matrix = boosting._sort_by_draw(batched)
    used_bytes = (
        tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    expected = table.sort_by([("held_out", "ascending"), ("draw", "ascending")])
    assert (
        metadata.equals(expected.drop_columns("x"))
        and matrix.tolist() == expected["x"].to_pylist()
    )
    assert used_bytes < 1.5 * x.nbytes


def test_training_code_is_serialised_once_per_fit(vectors, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    matches = []

    def reducer_spy(pickler, value):
        matches.append(value is shared_passes._FitParams)
        return original_reducer(pickler, value)

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reducer_spy)
    Boosting(2, depth=2, balanced=True, task_rows=0).fit(vectors)
    assert sum(matches) == 1
