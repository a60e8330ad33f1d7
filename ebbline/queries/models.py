"""Queries that fit individual models and score them out of sample."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.features.labels import attach_labels, build_labels_with_event_counts
from ebbline.features.window import build_daily_series, filter_observation_window
from ebbline.functions.formulas import derive_columns, sigmoid
from ebbline.models import importance
from ebbline.models.base import Learner, with_folds, with_holdout
from ebbline.models.discriminant import discriminant_log_odds
from ebbline.models.linear import Logistic
from ebbline.models.networks import Network
from ebbline.models.recipes import FOREST, FULL_CONFIG
from ebbline.models.sequences import SHAPE_LEARNER, SparseLogistic, build_shape_vectors
from ebbline.models.validation import (
    compare_discriminants,
    holdout_scores,
    out_of_fold_scores,
)
from ebbline.operators import sampling
from ebbline.plans.cohort_scoring import DISCRIMINANTS, normalised
from ebbline.plans.steps import as_vectors, sequence_vectors
from ebbline.queries.folder import Tables
from ebbline.transforms.columns import feature_columns

SAMPLE_SIZE = 3_000
SERIES_DAYS = 14


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split training users 80/20 and sample 3,000 from the 80%, stratifying both by churn label."""
    users = Tables(spark, data_dir).cohort().select("user_id", "churn")
    return sampling.stratified_split(users, sample_size=SAMPLE_SIZE)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training users to five folds, stratified by churn label."""
    return sampling.stratified_folds(
        Tables(spark, data_dir).cohort().select("user_id", "churn")
    )


def _holdout(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    return holdout_scores(
        learner, with_holdout(as_vectors(Tables(spark, data_dir).cohort()))
    )


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with a class-balanced logistic regression fitted on the 80% training split."""
    return _holdout(spark, data_dir, Logistic())


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with a class-weighted random forest fitted on the 80% training split."""
    return _holdout(spark, data_dir, FOREST)


def randomized_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with randomised trees, each fitted on the entire 80% training split."""
    return _holdout(spark, data_dir, FULL_CONFIG.randomized_trees)


def balanced_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with a forest fitted on class-balanced samples of the 80% training split."""
    return _holdout(spark, data_dir, FULL_CONFIG.balanced_forest)


def adaboost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with AdaBoost (100 decision stumps) fitted on the 80% training split."""
    return _holdout(spark, data_dir, FULL_CONFIG.adaboost)


def network_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with a feed-forward network fitted on the 80% training split."""
    return _holdout(spark, data_dir, Network())


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with unweighted boosted trees fitted on the 80% training split."""
    return _holdout(spark, data_dir, FULL_CONFIG.booster)


def weighted_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit class-weighted boosted trees on the 80% training split; return scores and tree count."""
    examples = with_holdout(as_vectors(Tables(spark, data_dir).cohort()))
    model = FULL_CONFIG.contenders()["weighted_boosted"].fit(
        examples.filter("part = 'train'")
    )
    return derive_columns(
        model.score(examples).drop("features"), {"rounds": str(model.rounds)}
    )


def voting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the scores of three class-balanced boosters fitted on the 80% training split."""
    return _holdout(spark, data_dir, FULL_CONFIG.contenders()["voting"])


def stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with a stacking ensemble fitted on the 80% training split.

    A logistic regression meta-learner combines two boosted models and a random forest.
    """
    return _holdout(spark, data_dir, FULL_CONFIG.stack())


def early_stopped_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users with boosted trees, using early stopping on the 20% validation split."""
    examples = with_holdout(as_vectors(Tables(spark, data_dir).cohort()))
    train = examples.filter("part = 'train'")
    validation = examples.filter("part = 'valid'")
    model = FULL_CONFIG.early_stopping.fit(train, validation)
    return derive_columns(
        model.score(examples).drop("features"), {"rounds": str(model.rounds)}
    )


def combined_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by combining logistic regression coefficients and random forest importances."""
    users = Tables(spark, data_dir).cohort()
    feature_names = feature_columns(users)
    train = with_holdout(as_vectors(users)).filter("part = 'train'")
    return importance.combined_importance(
        importance.coefficient_table(spark, Logistic().fit(train), feature_names),
        importance.tree_importance(spark, FOREST.fit(train), feature_names),
    )


def shrunk_lda_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test users using linear discriminant analysis with covariance shrinkage."""
    cohorts = normalised(Tables(spark, data_dir).cohorts())
    log_odds = discriminant_log_odds(
        *cohorts, {"log_odds": DISCRIMINANTS["shrunk_lda"]}
    )
    return derive_columns(log_odds, {"score": sigmoid("log_odds")})


def qda_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quadratic discriminant log-odds for test users at three regularisation strengths."""
    models = {
        f"log_odds_{reg}": DISCRIMINANTS[f"qda_{reg}"] for reg in ("r10", "r30", "r50")
    }
    return discriminant_log_odds(*normalised(Tables(spark, data_dir).cohorts()), models)


def discriminant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six discriminant models by five-fold cross-validated accuracy, F1 and ROC AUC."""
    return compare_discriminants(
        DISCRIMINANTS, normalised(Tables(spark, data_dir).cohorts()).train
    )


def sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold churn scores from the order and timing of each user's first events."""
    examples = with_folds(sequence_vectors(Tables(spark, data_dir).log()))
    return out_of_fold_scores(SparseLogistic(), examples)


def daily_series_model(
    spark: SparkSession, data_dir: str, days: int = SERIES_DAYS
) -> DataFrame:
    """Compute out-of-fold churn scores from daily activity in each user's first ``days`` days."""
    events = Tables(spark, data_dir).log()
    labels = build_labels_with_event_counts(events)
    series = attach_labels(
        build_daily_series(filter_observation_window(events, days, labels), days),
        labels,
    )
    scores = out_of_fold_scores(SHAPE_LEARNER, with_folds(build_shape_vectors(series)))
    return derive_columns(scores, {"series": "CAST(series AS ARRAY<INT>)"})
