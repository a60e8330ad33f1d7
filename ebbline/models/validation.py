"""Concurrent cross-validation of multiple models.

Every model is fitted once per fold, and all metrics come from the same out-of-fold scores.
"""

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Mapping
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.formulas import derive_columns, sigmoid, summarize
from ebbline.models.base import (
    ClassSizes,
    Learner,
    Scorer,
    fit_all,
    group_compatible_learners,
)
from ebbline.models.discriminant import Discriminant, compute_power_sums, with_log_odds
from ebbline.models.trees import Forest
from ebbline.operators.joins import union_all
from ebbline.operators.metrics import METRIC_COLUMNS, fold_summary
from ebbline.operators.sampling import FOLDS, stratified_folds
from ebbline.runtime import (
    cached,
    run_concurrently,
    materialize,
    create_local_dataframe,
)
from ebbline.schema import ColumnTypes
from ebbline.transforms.columns import numeric_columns

logger = logging.getLogger(__name__)

_SCORES: ColumnTypes = {
    "trial": "int",
    "fold": "int",
    "churn": "int",
    "score": "double",
}


class Trial(NamedTuple):
    """A learner and the training table, with fold assignments, used to cross-validate it."""

    learner: Learner
    examples: DataFrame


def holdout_scores(learner: Learner, examples: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and score both splits."""
    model = learner.fit(examples.filter("part = 'train'"))
    return model.score(examples).drop("features")


def deep_forest_scores(forest: Forest, examples: DataFrame) -> DataFrame:
    """Compute ``holdout_scores`` for a forest whose trees may not all fit in memory at once.

    Each sub-forest in turn is fitted on the full ``train`` split, used for scoring and released.
    """
    subforests = forest.groves(sum(ClassSizes.of(examples.filter("part = 'train'"))))
    if len(subforests) == 1:
        return holdout_scores(forest, examples)
    indexed_df = materialize(
        derive_columns(examples, {"_row": "monotonically_increasing_id()"})
    )

    def score_subforest(subforest: Forest) -> DataFrame:
        # Decimal sums are order-independent, so identical features get identical scores.
        weighted_score = {
            "score": f"CAST(score * {subforest.trees} AS DECIMAL(28, 18))"
        }
        return materialize(
            derive_columns(holdout_scores(subforest, indexed_df), weighted_score)
        )

    mean_score = {"score": f"double(sum(score)) / {forest.trees}"}
    keys = indexed_df.drop("features").columns
    return summarize(
        union_all(map(score_subforest, subforests)), keys, mean_score
    ).drop("_row")


def out_of_fold_scores(learner: Learner, examples: DataFrame) -> DataFrame:
    """Score every user with a model that was fitted on the other folds."""
    with cached(examples):
        return _fit_and_score_folds([learner], examples, _list_folds(examples))[0]


def validated_fit(learner: Learner, examples: DataFrame) -> tuple[Scorer, DataFrame]:
    """Return a model fitted on all users and ``out_of_fold_scores``, sharing work across fits."""
    with cached(examples):
        folds = _list_folds(examples)
        [[model, *fold_models]] = fit_all(
            [learner], examples, ["true", *_training_fold_filters(folds)]
        )
        return model, _score_held_out_folds([fold_models], examples, folds)[0]


def compare_models(
    trials: Mapping[tuple, Trial], labels: ColumnTypes, tolerate_failures: bool = False
) -> DataFrame:
    """Return one row per trial, with its key in the ``labels`` columns and its metrics.

    A failed fit raises its error. With ``tolerate_failures``, the trial is instead reported with
    null metrics and the cause in an additional ``error`` column.
    """
    entries = list(trials.values())
    indices_by_table = defaultdict(list)
    errors = {}
    spark = entries[0].examples.sparkSession
    for i, trial in enumerate(entries):
        indices_by_table[id(trial.examples)].append(i)

    def cross_validate(group: list[int]) -> list[DataFrame]:
        examples = entries[group[0]].examples
        learners = [entries[i].learner for i in group]
        try:
            scores = _fit_and_score_folds(learners, examples, folds[id(examples)])
        except Exception as error:
            if not tolerate_failures:
                raise
            if len(group) > 1:
                return [df for i in group for df in cross_validate([i])]
            logger.warning("%s failed", list(trials)[group[0]], exc_info=True)
            errors[group[0]] = _format_error(error)
            return []
        return [
            df.selectExpr(f"{i} AS trial", "fold", "churn", "score")
            for i, df in zip(group, scores, strict=True)
        ]

    with ExitStack() as caches:
        folds, trial_groups = {}, []
        for table_id, indices in indices_by_table.items():
            folds[table_id] = _list_folds(
                caches.enter_context(cached(entries[indices[0]].examples))
            )
            for group in group_compatible_learners(
                [entries[i].learner for i in indices]
            ):
                trial_groups.append([indices[member] for member in group])
        scores = list(
            itertools.chain(*run_concurrently(spark, cross_validate, trial_groups))
        )
    comparison = _build_comparison_table(spark, list(trials), labels, scores, errors)
    return comparison if tolerate_failures else comparison.drop("error")


def compare_discriminants(
    models: Mapping[str, Discriminant], users: DataFrame, folds: int = FOLDS
) -> DataFrame:
    """Like ``compare_models``, in two passes over standardised users for all models and folds."""
    columns = numeric_columns(users)
    examples = materialize(stratified_folds(users, folds))
    sums = compute_power_sums(examples, columns, folds)
    boundaries, errors = {}, {}
    for (i, model), fold in itertools.product(enumerate(models.values()), range(folds)):
        try:
            train_folds = [other for other in range(folds) if other != fold]
            boundaries[f"odds_{i}_{fold}"] = model.fit(sums[train_folds].sum(axis=0))
        except (ValueError, ArithmeticError) as error:
            logger.warning("%s failed in fold %d", list(models)[i], fold, exc_info=True)
            errors[i] = _format_error(error)

    def build_score_expr(trial_idx: int) -> str:
        by_fold = ", ".join(f"odds_{trial_idx}_{fold}" for fold in range(folds))
        return f"struct({trial_idx} AS trial, {sigmoid(f'array({by_fold})[fold]')} AS score)"

    score_exprs = [build_score_expr(i) for i in range(len(models)) if i not in errors]
    scores = []
    if score_exprs:
        log_odds = with_log_odds(examples, columns, boundaries)
        scores.append(
            log_odds.selectExpr(
                "fold", "churn", f"inline(array({', '.join(score_exprs)}))"
            )
        )
    return _build_comparison_table(
        users.sparkSession, list(zip(models)), {"model": "string"}, scores, errors
    )


def _list_folds(examples: DataFrame) -> list[int]:
    return sorted(row.fold for row in examples.select("fold").distinct().collect())


def _training_fold_filters(folds: list[int]) -> list[str]:
    return [f"fold != {fold}" for fold in folds]


def _fit_and_score_folds(
    learners: list[Learner], examples: DataFrame, folds: list[int]
) -> list[DataFrame]:
    return _score_held_out_folds(
        fit_all(learners, examples, _training_fold_filters(folds)), examples, folds
    )


def _score_held_out_folds(
    fold_models: list[list[Scorer]], examples: DataFrame, folds: list[int]
) -> list[DataFrame]:
    """Score and materialize each held-out fold, so that later tasks do not need its model.

    Every task deserialises all the models in its job, which for a forest takes longer than scoring
    a small slice of a partition. Each fold therefore runs as a separate job, coalesced to
    partitions as large as those of the input table.
    """
    num_partitions = max(
        math.ceil(examples.rdd.getNumPartitions() / (len(folds) or 1)), 1
    )

    def score_fold(pair: tuple[Scorer, int]) -> DataFrame:
        model, fold = pair
        held_out_df = examples.filter(f"fold = {fold}").coalesce(num_partitions)
        return materialize(model.score(held_out_df).drop("features"))

    pairs = [pair for models in fold_models for pair in zip(models, folds, strict=True)]
    scores = run_concurrently(examples.sparkSession, score_fold, pairs)
    return [*map(union_all, itertools.batched(scores, len(folds)))]


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}".splitlines()[0]


def _build_comparison_table(
    spark: SparkSession,
    keys: list[tuple],
    labels: ColumnTypes,
    scores: list[DataFrame],
    errors: Mapping[int, str],
) -> DataFrame:
    rows = [(i, *key, errors.get(i)) for i, key in enumerate(keys)]
    trials_df = create_local_dataframe(
        spark, rows, {"trial": "int", **labels, "error": "string"}
    )
    metrics = fold_summary(
        union_all(scores or [create_local_dataframe(spark, [], _SCORES)]), ["trial"]
    )
    table = (
        trials_df.join(metrics, "trial", "left")
        .coalesce(1)
        .sortWithinPartitions("trial")
    )
    return materialize(table.select(*labels, *METRIC_COLUMNS, "error"))
