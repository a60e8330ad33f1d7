"""Jobs that process the out-of-fold scores stored by earlier model runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline import schema
from ebbline.functions.formulas import derive_columns, number
from ebbline.models.base import SingleClassError
from ebbline.models.linear import Logistic
from ebbline.operators.decisions import (
    BLEND_WEIGHTS,
    THRESHOLD,
    blend,
    flag_threshold,
    flag_top_percents,
    prediction_summary,
    pivot_scores_by_model,
)
from ebbline.operators.metrics import (
    accuracy_table,
    fold_summary,
    flag_best_runs,
    with_gain,
)
from ebbline.plans.steps import PREDICTIONS, publish_percent_predictions
from ebbline.runtime import materialize
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_table
from ebbline.transforms.design import Design

STACKED_MODELS = ("boosted", "forest", "logistic")

_BASELINE_RUN = "model = 'forest' AND feature_set = 'base'"


def get_valid_scores(scores: DataFrame) -> DataFrame:
    """Drop null scores and exact duplicates, leaving one row per run and scored user."""
    return scores.filter("score IS NOT NULL").distinct()


def with_outcomes(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join valid scores to their ``churn`` labels, dropping unlabelled users."""
    return get_valid_scores(scores).join(labels, "user_id")


def blended_scores(scores: DataFrame, feature_set: str = "base") -> DataFrame:
    """Blend GBT and random forest scores for users with both, keeping the GBT model's fold."""
    model_scores = pivot_scores_by_model(scores, feature_set, list(BLEND_WEIGHTS))
    return model_scores.selectExpr(
        "user_id", "fold", f"{blend(BLEND_WEIGHTS)} AS score"
    )


def stacked_scores(
    scores: DataFrame,
    labels: DataFrame,
    feature_set: str = "base",
    models: Sequence[str] = STACKED_MODELS,
) -> DataFrame:
    """Fit a logistic meta-model on labelled users' base model scores, and rescore all users.

    All scores are null if either class is missing from the labelled users.
    """
    model_scores = pivot_scores_by_model(scores, feature_set, models).drop("fold")
    meta_features = materialize(
        Design(tuple(models)).vectors(model_scores).join(labels, "user_id", "left")
    )
    try:
        scored = (
            Logistic(standardize=False)
            .fit(meta_features.filter("churn IS NOT NULL"))
            .score(meta_features)
        )
    except SingleClassError:
        scored = derive_columns(meta_features, {"score": number(None)})
    return scored.drop("features")


def blend_fractions_job(
    spark: SparkSession, scores: str, output: str, *, feature_set: str = "base"
) -> DataFrame:
    """Blend two models' scores, rank all users exactly, and write a file per campaign size."""
    blended = blended_scores(
        read_table(spark, scores, schema.SCORES), feature_set
    ).drop("fold")
    return publish_percent_predictions(
        JobOutput(spark, output), PREDICTIONS, flag_top_percents(blended)
    )


def threshold_job(
    spark: SparkSession, scores: str, output: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Apply a decision threshold to each run's scores, and write one prediction file per run."""
    raw_scores = read_table(spark, scores, schema.SCORES).select(
        *schema.RUN_KEY, "user_id", "score"
    )
    job_output = JobOutput(spark, output)
    predictions = materialize(flag_threshold(get_valid_scores(raw_scores), threshold))
    job_output.predictions(PREDICTIONS, predictions, per=schema.RUN_KEY)
    job_output.report(
        f"{PREDICTIONS}_summary", prediction_summary(predictions, schema.RUN_KEY)
    )
    return predictions.withColumnRenamed("user_id", "id")


def leaderboard_job(
    spark: SparkSession, scores: str, labels: str, output: str
) -> DataFrame:
    """Aggregate fold metrics per run, flag the best runs and report the gain over the baseline."""
    raw_scores = read_table(spark, scores, schema.SCORES)
    labelled_scores = with_outcomes(
        raw_scores, read_table(spark, labels, schema.LABELS)
    )
    job_output = JobOutput(spark, output)
    runs = raw_scores.select(*schema.RUN_KEY).distinct()
    summary = runs.join(
        fold_summary(labelled_scores, schema.RUN_KEY), list(schema.RUN_KEY), "left"
    )
    ranked = flag_best_runs(summary.fillna(0, ["folds"]))
    leaderboard = materialize(with_gain(ranked, "accuracy_mean", _BASELINE_RUN))
    job_output.reports(
        {
            "comparison": lambda: leaderboard,
            "accuracy": lambda: accuracy_table(leaderboard),
        }
    )
    return leaderboard
