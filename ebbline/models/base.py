"""Shared model utilities: training tables, class weights, and the fit/score interface."""

import math
import threading
from collections import ChainMap, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbline.functions.formulas import number
from ebbline.operators.sampling import FOLDS, SEED, stratified_folds, stratified_split
from ebbline.runtime import (
    CONCURRENT_JOBS,
    run_concurrently,
    materialize,
    get_shared_folder,
)

# Rows per training table partition. Fits make hundreds of passes, so partitions must be large
# enough to amortise task overhead, yet small enough for MLlib to cache a binned copy of each.
_MIN_PARTITION_ROWS = 500
_MAX_PARTITION_ROWS = 250_000
_SMALL_TABLE_PARTITIONS = 8

# Ensembles fit their members inside folds that already run concurrently. Each running fit caches
# its own copy of the data, so concurrency is limited globally rather than at each nesting level.
_FIT_SEMAPHORE = threading.BoundedSemaphore(CONCURRENT_JOBS)

# Mark the label as binary so MLlib does not scan the data to infer the number of classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Scorer(Protocol):
    """A fitted model."""

    def score(self, df: DataFrame, into: str = "score") -> DataFrame:
        """Add a churn probability column computed from each row's ``features`` vector."""


class Learner(Protocol):
    """An unfitted model and its hyperparameters.

    Learners that can share scans across fits also implement ``fit_together``, like ``fit_all``.
    """

    def fit(self, examples: DataFrame) -> Scorer:
        """Fit on rows of ``user_id``, ``churn`` and a ``features`` vector."""


class SingleClassError(ValueError):
    """Raised when the training data contains only churners or only non-churners."""


class ClassSizes(NamedTuple):
    """Non-churner and churner counts, and the class weights derived from them."""

    stayers: int
    churners: int

    @classmethod
    def of(cls, examples: DataFrame) -> "ClassSizes":
        """Count the rows in each class, raising ``SingleClassError`` if either is empty."""
        return cls.of_subsets(examples, ["true"])[0]

    @classmethod
    def of_subsets(
        cls, examples: DataFrame, subsets: Sequence[str]
    ) -> list["ClassSizes"]:
        """Count and validate the classes for each SQL predicate in ``subsets``, in one pass."""
        count_exprs = [
            f"array(count_if(churn = 0 AND ({subset})), count_if(churn = 1 AND ({subset})))"
            for subset in subsets
        ]
        subset_sizes = [
            cls(*pair) for pair in examples.selectExpr(*count_exprs).first()
        ]
        for sizes in subset_sizes:
            if not all(sizes):
                raise SingleClassError(f"training needs both classes, but has {sizes}")
        return subset_sizes

    def balanced_weights(self) -> tuple[float, float]:
        """Return (non-churner, churner) weights with a row mean of 1 and equal class totals."""
        return sum(self) / (2 * self.stayers), sum(self) / (2 * self.churners)

    def balanced_weight(self) -> str:
        """Return ``balanced_weights`` as a SQL expression."""
        neg_weight, pos_weight = map(number, self.balanced_weights())
        return f"IF(churn = 1, {pos_weight}, {neg_weight})"

    def churner_weight(self) -> str:
        """Return a SQL weight expression that balances the classes, keeping non-churners at 1."""
        return f"IF(churn = 1, {number(self.stayers / self.churners)}, 1D)"


def build_training_table(
    vectors: DataFrame, *transforms: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition and materialise labelled vectors for repeated fitting. Requires both classes.

    ``transforms`` add columns such as folds. Rows are partitioned and sorted by user because
    MLlib's seeded sampling depends on row order. The same users then produce the same model
    regardless of input file layout or cluster size.
    """
    df = materialize(vectors)
    num_rows = sum(ClassSizes.of(df))
    for transform in transforms:
        df = transform(df)
    min_partitions = min(_SMALL_TABLE_PARTITIONS, num_rows // _MIN_PARTITION_ROWS)
    num_partitions = max(min_partitions, math.ceil(num_rows / _MAX_PARTITION_ROWS))
    sort_cols = [
        name for name in ("user_id", "slice", "cutoff") if name in vectors.columns
    ]
    return materialize(
        df.repartition(num_partitions, "user_id").sortWithinPartitions(*sort_cols)
    )


def with_folds(vectors: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Build a training table with stratified folds, deterministic for a given set of users."""
    return build_training_table(
        vectors, partial(stratified_folds, folds=folds, seed=seed)
    )


def with_holdout(vectors: DataFrame, seed: int = SEED) -> DataFrame:
    """Build a training table with ``part`` set to ``valid`` for a stratified 20% of users."""
    return build_training_table(vectors, partial(stratified_split, seed=seed))


def weighted(examples: DataFrame, weight_expr: str) -> DataFrame:
    """Select the ``features``, ``label`` and ``weight`` columns that MLlib expects."""
    label = expr("double(churn)").alias("label", metadata=_BINARY_LABEL_METADATA)
    return examples.select("features", label, expr(f"double({weight_expr}) AS weight"))


def fit_all(
    learners: Sequence[Learner], examples: DataFrame, subsets: Sequence[str]
) -> list[list[Scorer]]:
    """Fit each learner on each subset (a SQL predicate), returning ``models[learner][subset]``."""
    spark = examples.sparkSession

    def fit_group(group: list[int]) -> dict[int, list[Scorer]]:
        learner = learners[group[0]]
        if hasattr(learner, "fit_together"):
            models = learner.fit_together(
                [learners[i] for i in group], examples, subsets
            )
        else:
            models = [
                run_concurrently(spark, learner.fit, map(examples.where, subsets))
            ]
        return dict(zip(group, models, strict=True))

    fitted = ChainMap(
        *run_concurrently(spark, fit_group, group_compatible_learners(learners))
    )
    return [fitted[i] for i in range(len(learners))]


def group_compatible_learners(learners: Sequence[Learner]) -> list[list[int]]:
    """Group the indices of learners that can be fitted together."""
    groups = defaultdict(list)
    for i, learner in enumerate(learners):
        groups[type(learner) if hasattr(learner, "fit_together") else i].append(i)
    return list(groups.values())


def fit_estimator[Fitted: Model](
    estimator: Estimator[Fitted], rows: DataFrame
) -> Fitted:
    """Fit an MLlib estimator, letting it checkpoint long lineages to the shared folder."""
    get_shared_folder(rows.sparkSession)
    with _FIT_SEMAPHORE:
        return estimator.fit(rows)


@dataclass(frozen=True)
class Classifier:
    """Adapter from a fitted MLlib classifier to the ``Scorer`` protocol."""

    model: Model

    def importances(self) -> np.ndarray:
        """Return normalised impurity-based feature importances (tree models only)."""
        return self.model.featureImportances.toArray()

    def score(self, df: DataFrame, into: str = "score") -> DataFrame:
        probability = vector_to_array("probability")[1].alias(into)
        return self.model.transform(df).select(*df.columns, probability)


def score_each(
    scorers: Sequence[Scorer], df: DataFrame, prefix: str
) -> tuple[DataFrame, list[str]]:
    """Add a score column per scorer without a join; return the DataFrame and new column names."""
    score_cols = [f"{prefix}_{i}" for i in range(len(scorers))]
    for scorer, score_col in zip(scorers, score_cols, strict=True):
        df = scorer.score(df, score_col)
    return df, score_cols


def score_by_formula(df: DataFrame, score_expr: str, into: str) -> DataFrame:
    """Add a score column computed by a SQL expression over the feature array ``x``."""
    array_df = df.withColumn("x", vector_to_array("features"))
    return array_df.select(*df.columns, expr(score_expr).alias(into))
