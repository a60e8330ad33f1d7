"""Test forest training for large tables against MLlib and an exhaustive split search."""

from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from ebbline.models import forest_passes, shared_passes, trees
from ebbline.models.base import Classifier, fit_all
from ebbline.models.forest_passes import ForestTaskParams
from ebbline.models.growing import predict_leaf_values
from ebbline.models.trees import Forest, VotingTrees
from ebbline.plans.steps import as_vectors
from tests.comparing import roc_auc, to_pandas
from tests.made_up import from_pandas, make_users_with_signal

USERS = make_users_with_signal()
ROWS = USERS.iloc[:, :-2].to_numpy()
CHURN = USERS.churn.to_numpy()
FOREST_CONFIG = ForestTaskParams(
    1, 4, 12, True, bins=8, seed=3, width=5, weights=(0.7, 1.9), leaf_weight=0
)


@pytest.fixture(scope="module")
def vectors(spark):
    return as_vectors(from_pandas(spark, USERS))


@pytest.fixture(autouse=True)
def small_tables_count_as_large(monkeypatch):
    monkeypatch.setattr(trees, "_MLLIB_ROWS", 100)


def scores(model, vectors) -> np.ndarray:
    return to_pandas(model.score(vectors).drop("features"), "user_id").score.to_numpy()


def nodes_of(model: VotingTrees) -> list:
    return [tree.tolist() for tree in model.trees]


@pytest.mark.parametrize(
    "options", [{"leaf_size": 25}, {"balanced": False, "leaf_share": 0.04}]
)
def test_forest_matches_mllib_without_random_sampling(spark, options):
    discretized = USERS[["x0", "x1", "user_id", "churn"]].copy()
    discretized[["x0", "x1"]] = (3 * discretized[["x0", "x1"]]).round() + 0.0
    vectors = as_vectors(from_pandas(spark, discretized))
    forest = Forest(trees=2, depth=4, bootstrap=False, **options)
    actual = forest.fit(vectors)
    expected = forest.fit_mllib(vectors)
    assert isinstance(actual, VotingTrees) and isinstance(expected, Classifier)
    assert scores(actual, vectors) == pytest.approx(scores(expected, vectors), abs=1e-6)
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-6)


def test_each_split_minimizes_impurity_over_candidates_on_bootstrap_sample():
    rng = np.random.default_rng(0)
    rows = rng.integers(8, size=(3000, 5))
    draws = rng.integers(1 << 32, size=3000, dtype=np.uint32)
    churn = (rng.random(3000) < rows[:, :3].sum(axis=1) / 30).astype(int)
    histogram_indices = (2 * rows + churn[:, None]).astype(np.uint8)
    chunks = list(zip(np.split(histogram_indices, 3), np.split(draws, 3), strict=True))
    [bootstrap_counts] = FOREST_CONFIG.copies(0, [draws])

    def impurity(mask: np.ndarray) -> float:
        weights = (
            np.bincount(churn[mask], bootstrap_counts[mask], 2) * FOREST_CONFIG.weights
        )
        return (
            2 * weights.prod() / weights.sum()
            if bootstrap_counts[mask].sum() >= 12
            else np.inf
        )

    tree_state = (
        forest_passes._make_leaf_nodes(0, [0]),
        np.array([0]),
        FOREST_CONFIG.candidates(0, 0, 1),
    )
    node_masks = {0: bootstrap_counts > 0}
    for level in range(FOREST_CONFIG.depth):
        _, leaves, candidates = tree_state
        counts = forest_passes._compute_class_histograms(
            FOREST_CONFIG, 0, level, tree_state, chunks
        )
        tree_state = forest_passes._split_leaves(
            FOREST_CONFIG, 0, level, tree_state, counts
        )
        for node_id, features in zip(leaves, candidates.T, strict=True):
            in_node, (feature, threshold, left, _, gain) = (
                node_masks[node_id],
                tree_state[0][node_id],
            )
            splits = [
                rows[:, column] <= upper_bin
                for column in features
                for upper_bin in range(8)
            ]
            min_impurity = min(
                impurity(in_node & split) + impurity(in_node & ~split)
                for split in splits
            )
            goes_left = rows[:, feature] <= threshold
            node_masks[left], node_masks[left + 1] = (
                in_node & goes_left,
                in_node & ~goes_left,
            )
            assert impurity(in_node & goes_left) + impurity(
                in_node & ~goes_left
            ) == pytest.approx(min_impurity)
            assert gain == pytest.approx(max(impurity(in_node) - min_impurity, 0))
    assert len(tree_state[0]) > 20 and not len(tree_state[1])


def test_trees_draw_independent_bootstrap_samples():
    draws = np.random.default_rng(0).integers(1 << 32, size=200_000, dtype=np.uint32)
    bootstrap_counts = np.vstack(
        [[*FOREST_CONFIG.copies(tree, [draws])] for tree in range(20)]
    )
    assert bootstrap_counts.mean(axis=1) == pytest.approx(np.ones(20), abs=0.02)
    assert np.cov(bootstrap_counts) == pytest.approx(np.eye(20), abs=0.02)


def test_pack_and_merge_preserve_counts_larger_than_one_byte():
    counts = np.array([0, 1, 255, 256, 257, 9_000_000], np.int32)
    partial_counts = [(0, forest_passes._pack_counts(counts))] * 300
    assert forest_passes._merge_counts(partial_counts)[0].tolist() == [
        300 * count for count in counts.tolist()
    ]


def test_seeded_forest_is_accurate_and_independent_of_partitioning(
    vectors, monkeypatch
):
    forest = Forest(trees=20, depth=4)
    train = vectors.where("user_id < 700")
    baseline = forest.fit(train)
    reseeded = replace(forest, seed=-1).fit(train)
    monkeypatch.setattr(shared_passes, "_SMALLEST_TASK", 200)
    monkeypatch.setattr(forest_passes, "_CHUNK_ROWS", 50)
    assert (
        nodes_of(forest.fit(train.repartition(7)))
        == nodes_of(baseline)
        != nodes_of(reseeded)
    )
    holdout = USERS.assign(score=scores(baseline, vectors))[700:]
    assert roc_auc(holdout.churn, holdout.score) > 0.8
    assert list(baseline.importances().argsort()[-2:]) == [1, 0]


def test_constant_features_predict_base_churn_rate(spark):
    vectors = as_vectors(
        from_pandas(spark, USERS[["x0", "user_id", "churn"]].assign(x0=1.0))
    )
    model = Forest(trees=2, balanced=False, bootstrap=False).fit(vectors)
    assert predict_leaf_values(model.trees[0], [0], ROWS) == pytest.approx(CHURN.mean())
    assert list(model.importances()) == [0]


def test_large_forest_takes_one_pass_per_level_regardless_of_tree_count(
    vectors, monkeypatch
):
    grow_level_spy = mock.Mock(wraps=forest_passes._grow_level)
    monkeypatch.setattr(forest_passes, "_grow_level", grow_level_spy)
    assert len(Forest(trees=250, depth=3).fit(vectors).trees) == 250
    assert (
        grow_level_spy.call_count == 3
        and not grow_level_spy.call_args.args[0].is_cached
    )


def test_large_folds_share_passes_and_match_separate_fits(vectors, monkeypatch):
    forest = Forest(trees=3, depth=2)
    subsets = ["user_id % 3 != 0", "user_id < 90", "user_id > 99"]
    separate_models = [forest.fit(vectors.where(subset)) for subset in subsets[::2]]
    grow_level_spy = mock.Mock(wraps=forest_passes._grow_level)
    monkeypatch.setattr(forest_passes, "_grow_level", grow_level_spy)
    [batched_models] = fit_all([forest], vectors, subsets)
    assert grow_level_spy.call_count == 2 and isinstance(batched_models[1], Classifier)
    assert [*map(nodes_of, batched_models[::2])] == [*map(nodes_of, separate_models)]
