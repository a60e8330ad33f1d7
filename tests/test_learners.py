"""Test stochastic models by evaluating them on held-out users."""

import threading
from dataclasses import dataclass, replace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from ebbline.models import linear, networks, trees, validation
from ebbline.models.base import fit_all, build_training_table, with_folds, with_holdout
from ebbline.models.boosting import Boosting
from ebbline.models.linear import Logistic
from ebbline.models.networks import JointOutcomes, Network
from ebbline.models.recipes import FULL_CONFIG
from ebbline.models.sequences import (
    SHAPE_LEARNER,
    SparseLogistic,
    build_pattern_vectors,
    build_shape_vectors,
)
from ebbline.models.trees import Forest
from ebbline.models.validation import (
    Trial,
    compare_models,
    holdout_scores,
    out_of_fold_scores,
)
from ebbline.plans.steps import as_vectors
from tests.comparing import roc_auc, to_pandas
from tests.made_up import from_pandas, make_users_with_signal

UNWEIGHTED = ("boosted", "adaboost")


@pytest.fixture(scope="module")
def vectors(spark):
    return as_vectors(from_pandas(spark, make_users_with_signal()))


@pytest.fixture(scope="module")
def split(vectors):
    return with_holdout(vectors)


@pytest.fixture(scope="module")
def folded(vectors):
    return with_folds(vectors, folds=3)


def held_out_auc(learner, vectors) -> float:
    valid = to_pandas(
        holdout_scores(learner, with_holdout(vectors)).where("part = 'valid'")
    )
    return roc_auc(valid.churn, valid.score)


def test_deep_forest_averages_batch_scores_weighted_by_tree_count(split, monkeypatch):
    forest = Forest(trees=5, depth=trees.UNLIMITED_DEPTH)
    assert forest.groves(720) == [forest]
    monkeypatch.setattr(trees, "_NODES_AT_ONCE", 5000)
    batches = forest.groves(720)
    assert [batch.trees for batch in batches] == [3, 2] and batches[0].seed != batches[
        1
    ].seed
    first, second = (
        to_pandas(holdout_scores(batch, split), "user_id") for batch in batches
    )
    actual = to_pandas(validation.deep_forest_scores(forest, split), "user_id")
    assert actual.drop(columns="score").equals(first.drop(columns="score"))
    assert list(actual.score) == pytest.approx(
        list(0.6 * first.score + 0.4 * second.score)
    )


def test_training_table_partitioning_is_independent_of_core_count(spark, monkeypatch):
    users = from_pandas(spark, make_users_with_signal(2500))
    layouts = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        layouts.append(
            build_training_table(users)
            .select("user_id", spark_partition_id())
            .collect()
        )
    assert (
        layouts[0] == layouts[1]
        and len({partition for _, partition in layouts[0]}) == 5
    )


def test_network_centres_constant_feature_without_scaling_it_to_zero(spark, split):
    centring, scaling, _ = Network(hidden=(2,), passes=1).fit(split).model.stages
    shifted = as_vectors(
        from_pandas(spark, make_users_with_signal().assign(constant=2.1))
    )
    inputs = np.array(
        [row[-1] for row in scaling.transform(centring.transform(shifted)).collect()]
    )
    assert inputs[:, -1] == pytest.approx(2) and inputs[:, :-1].std(
        axis=0
    ) == pytest.approx(1)


@dataclass(frozen=True)
class ConstantLearner:
    """Stub learner that predicts a constant score. Fitting raises if the score is negative."""

    value: float

    def fit(self, examples):
        if self.value < 0:
            raise ValueError("negative on purpose")
        return self

    def score(self, df, into="score"):
        return df.withColumn(into, lit(self.value))


@dataclass(frozen=True)
class MemorizingLearner:
    """Stub learner that scores 1 for users in its training set and 0 for all others."""

    seen: tuple[int, ...] = ()

    def fit(self, examples):
        return MemorizingLearner(tuple(row.user_id for row in examples.collect()))

    def score(self, df, into="score"):
        return df.withColumn(into, expr(f"double(user_id IN {self.seen})"))


def test_out_of_fold_scores_have_no_training_leakage(folded):
    scored = to_pandas(out_of_fold_scores(MemorizingLearner(), folded))
    assert sorted(scored.user_id) == list(range(900)) and set(scored.score) == {0}


def test_model_failure_is_reported_without_affecting_other_models(folded):
    trials = {
        ("broken",): Trial(ConstantLearner(-1.0), folded),
        ("never",): Trial(ConstantLearner(0.0), folded),
    }
    table = to_pandas(
        compare_models(trials, {"model": "string"}, tolerate_failures=True), "model"
    )
    assert table.error.to_dict() == {
        "broken": "ValueError: negative on purpose",
        "never": None,
    }
    assert table.loc["broken"].drop("error").isna().all()
    retention_rate = 1 - make_users_with_signal().churn.mean()
    assert table.accuracy_mean["never"] == pytest.approx(retention_rate, abs=0.002)
    assert (table.f1_mean["never"], table.roc_auc_mean["never"]) == (0, 0.5)


def test_booster_failure_does_not_affect_other_boosters_in_same_job(folded):
    trials = {(rounds,): Trial(Boosting(rounds), folded) for rounds in (0, 3)}
    table = to_pandas(
        compare_models(trials, {"rounds": "int"}, tolerate_failures=True), "rounds"
    )
    assert list(table.error.notna()) == list(table.roc_auc_mean.isna()) == [True, False]


def test_full_search_samples_thirty_distinct_settings_reproducibly():
    settings = FULL_CONFIG.search.settings()
    assert len({tuple(setting.values()) for setting in settings}) == 30
    assert {name: {setting[name] for setting in settings} for name in settings[0]} == {
        "rate": {0.01, 0.05, 0.1},
        "rounds": {100, 200, 300},
        "depth": {5, 10, 15, None},
        "leaves": {15, 31, 63, 127},
        "leaf_size": {10, 20, 50},
        **dict.fromkeys(["row_share", "feature_share"], {0.7, 0.8, 0.9, 1.0}),
    }
    assert (
        settings
        == FULL_CONFIG.search.settings()
        != replace(FULL_CONFIG.search, seed=1).settings()
    )


def test_sequence_model_uses_order_and_ignores_padding(spark):
    def make_sequences(padding: str):
        return spark.range(200).selectExpr(
            "id AS user_id",
            "int(id % 2) AS churn",
            "4 AS seq_length",
            f"IF(id % 2 = 0, array(1, 2, 3, 1{padding}), array(1, 3, 2, 1{padding})) AS tokens",
            f"array(0, 0, 0, 0{padding}) AS gap_hours",
        )

    unpadded = build_pattern_vectors(make_sequences(""))
    padded = build_pattern_vectors(make_sequences(", 0, 0"))
    assert unpadded.collect() == padded.collect()
    assert held_out_auc(SparseLogistic(), unpadded) == 1


def test_series_model_distinguishes_rising_and_falling_trends_with_equal_totals(spark):
    rising = "transform(sequence(0, 13), day -> day + id % 7)"
    series = spark.range(200).selectExpr(
        "id AS user_id",
        "int(id % 2) churn",
        f"IF(id % 2 = 0, {rising}, reverse({rising})) series",
    )
    assert held_out_auc(SHAPE_LEARNER, build_shape_vectors(series)) == 1


def test_joint_network_learns_multiple_outcomes(spark, split):
    users = make_users_with_signal()
    upset_labels = from_pandas(
        spark, users[["user_id"]].assign(upset=np.int32(users.x2 > 0.5))
    )
    examples = split.join(upset_labels, "user_id")
    network = Network(hidden=(8,), passes=25)
    model = JointOutcomes.fit(
        network, examples.where("part = 'train'"), ["churn", "upset"]
    )
    valid = to_pandas(model.score(examples.where("part = 'valid'")).drop("features"))
    assert roc_auc(valid.churn, valid.churn_score) > 0.8
    assert roc_auc(valid.upset, valid.upset_score) > 0.95


def test_each_fold_is_scored_in_a_separate_job(folded, monkeypatch):
    materialize_spy = mock.Mock(wraps=validation.materialize)
    monkeypatch.setattr(validation, "materialize", materialize_spy)
    assert (
        out_of_fold_scores(ConstantLearner(0.5), folded.repartition(6)).count() == 900
    )
    materialized_dfs = [call.args[0] for call in materialize_spy.call_args_list]
    assert sorted([*to_pandas(df).fold.unique()] for df in materialized_dfs) == [
        [0],
        [1],
        [2],
    ]
    assert [df.rdd.getNumPartitions() for df in materialized_dfs] == [2, 2, 2]


def test_three_forests_fit_concurrently_only_when_small(folded, monkeypatch):
    barrier = threading.Barrier(3)
    subsets = ["true"] * 3
    monkeypatch.setattr(trees, "_LARGE_FIT", 900)
    monkeypatch.setattr(Forest, "grow", lambda *_: barrier.wait(60))
    assert sorted(*fit_all([Forest(trees=1)], folded, subsets)) == [0, 1, 2]
    monkeypatch.setattr(Forest, "grow", lambda *_: barrier.wait(2))
    with pytest.raises(threading.BrokenBarrierError):
        fit_all([Forest(trees=2)], folded, subsets)


def test_network_scales_partitions_with_cores_without_changing_weights(
    spark, monkeypatch
):
    examples = build_training_table(
        as_vectors(from_pandas(spark, make_users_with_signal(1100)))
    )
    fit_spy = mock.Mock(wraps=networks.fit_estimator)
    weights = []
    monkeypatch.setattr(networks, "fit_estimator", fit_spy)
    monkeypatch.setattr(networks, "_SMALLEST_TASK", 100)
    for cores in (2, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        weights.append(
            Network(hidden=(4,), passes=3).fit(examples).model.stages[-1].weights
        )
    assert [call.args[1].rdd.getNumPartitions() for call in fit_spy.call_args_list] == [
        2,
        6,
    ]
    assert weights[1].toArray() == pytest.approx(weights[0].toArray(), rel=0, abs=1e-9)


def test_logistic_folds_share_passes_and_match_separate_fits(folded, monkeypatch):
    sum_spy = mock.Mock(wraps=linear.sum_over_rows)
    monkeypatch.setattr(linear, "sum_over_rows", sum_spy)
    subsets = ["fold != 0", "nullif(fold, 1) = 0 AND user_id < 150"]
    separate_pass_counts = []
    [batched_models], shared_pass_count = (
        fit_all([Logistic()], folded, subsets),
        sum_spy.call_count,
    )
    for actual, subset in zip(batched_models, subsets, strict=True):
        sum_spy.reset_mock()
        expected = Logistic().fit(folded.where(subset))
        separate_pass_counts.append(sum_spy.call_count)
        for name, value in vars(expected).items():
            assert getattr(actual, name) == pytest.approx(value, rel=0, abs=1e-10)
    assert shared_pass_count == max(separate_pass_counts)
