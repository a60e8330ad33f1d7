"""Prediction and evaluation queries over stored scores from earlier model runs."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.operators import decisions, metrics
from ebbline.plans import stored_scores
from ebbline.queries.folder import Tables
from ebbline.runtime import materialize
from ebbline.schema import RUN_KEY

_PERCENTS = (22, 30, 35, 40, 46, 50)
_SCORED_SQL = """(
SELECT DISTINCT *, (score >= 0.5)::INT AS predicted
FROM model_scores JOIN score_labels USING (user_id) WHERE score IS NOT NULL
)"""
_BLEND_SQL = """(
SELECT DISTINCT user_id, b.fold, 0.65e0 * b.score + 0.35e0 * f.score AS score
FROM model_scores b JOIN model_scores f USING (user_id, feature_set)
WHERE feature_set = 'base' AND b.model = 'boosted' AND f.model = 'forest'
  AND b.score IS NOT NULL AND f.score IS NOT NULL
)"""


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return stored_scores.with_outcomes(tables.scores(), tables.outcomes())


def blend_top_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by a blend of two models and add a target flag for each of six campaign sizes."""
    return Tables(spark, data_dir).run(
        stored_scores.blend_fractions_job, "model_scores"
    )


BLEND_TOP_FRACTIONS_SQL = f"""
SELECT id, score, rank,
       {", ".join(f"(rank <= floor(users * 0.{p}e0))::INT AS target_{p}" for p in _PERCENTS)}
FROM (SELECT user_id AS id, score, row_number() OVER (ORDER BY score DESC, user_id) AS rank,
             count(*) OVER () AS users FROM {_BLEND_SQL})
"""


def threshold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's scores to binary predictions at a threshold of 0.5."""
    return Tables(spark, data_dir).run(stored_scores.threshold_job, "model_scores")


THRESHOLD_PREDICTIONS_SQL = """
SELECT DISTINCT model, feature_set, user_id AS id, score, (score >= 0.5)::INT AS target
FROM model_scores WHERE score IS NOT NULL
"""


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's score range and number of users flagged at a threshold of 0.5."""
    scores = stored_scores.get_valid_scores(Tables(spark, data_dir).scores())
    return decisions.prediction_summary(decisions.flag_threshold(scores), RUN_KEY)


PREDICTION_SUMMARY_SQL = f"""
SELECT model, feature_set, count(*) AS users, sum(target)::BIGINT AS flagged,
       avg(target) AS flagged_share, min(score) AS lowest_score, max(score) AS highest_score
FROM ({THRESHOLD_PREDICTIONS_SQL}) GROUP BY model, feature_set
"""


def approx_top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the score cutoff that flags the top 30% of users in each run."""
    scores = stored_scores.get_valid_scores(Tables(spark, data_dir).scores())
    return decisions.approximate_cutoffs(
        materialize(scores.select(*RUN_KEY, "score")), RUN_KEY
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by actual and predicted class for each run."""
    return metrics.confusion_matrix(_load_labelled_scores(spark, data_dir), RUN_KEY)


CONFUSION_MATRIX_SQL = f"""
SELECT model, feature_set, count(*) FILTER (churn = 0 AND predicted = 0) AS tn,
       count(*) FILTER (churn = 0 AND predicted = 1) AS fp,
       count(*) FILTER (churn = 1 AND predicted = 0) AS fn,
       count(*) FILTER (churn = 1 AND predicted = 1) AS tp
FROM {_SCORED_SQL} GROUP BY model, feature_set
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and its per-class and averaged precision, recall and F1."""
    return metrics.classification_report(confusion_matrix(spark, data_dir), RUN_KEY)


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model, feature_set, class::VARCHAR AS label, count(*) FILTER (churn = class) AS support,
           count(*) FILTER (churn = class AND predicted = 0) AS predicted_0,
           count(*) FILTER (churn = class AND predicted = 1) AS predicted_1,
           coalesce(avg((churn = class)::INT) FILTER (predicted = class), 0) AS "precision",
           coalesce(avg((predicted = class)::INT) FILTER (churn = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((predicted = churn)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM {_SCORED_SQL}) GROUP BY model, feature_set, class
)
SELECT * FROM classes
UNION ALL
SELECT model, feature_set, mean, sum(support)::BIGINT, sum(predicted_0)::BIGINT,
       sum(predicted_1)::BIGINT, sum(w * "precision") / sum(w), sum(w * recall) / sum(w),
       sum(w * f1) / sum(w), max(accuracy)
FROM (SELECT *, unnest(['macro', 'weighted']) AS mean, unnest([1, support]) AS w FROM classes)
GROUP BY model, feature_set, mean
"""


def auc_and_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and class-weighted log loss for each run and fold."""
    return metrics.auc_and_log_loss(_load_labelled_scores(spark, data_dir), RUN_KEY)


_FOLDS_SQL = f"""(
SELECT model, feature_set, fold, count(*) FILTER (churn = 1) AS positives,
       count(*) FILTER (churn = 0) AS negatives,
       (sum(churn * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
           AS roc_auc,
       avg((predicted = churn)::INT) AS accuracy,
       coalesce(2 * sum(predicted * churn) / nullif(sum(predicted + churn), 0), 0) AS f1
FROM (
    SELECT *, rank() OVER (PARTITION BY model, feature_set, fold ORDER BY score)
              + (count(*) OVER (PARTITION BY model, feature_set, fold, score) - 1) / 2 AS mid_rank
    FROM {_SCORED_SQL}
) GROUP BY model, feature_set, fold
)"""
AUC_AND_LOG_LOSS_SQL = f"""
SELECT model, feature_set, fold, positives, negatives, roc_auc, pos_weight,
       avg(-(pos_weight * churn * ln(p) + (1 - churn) * ln(1 - p))) AS log_loss
FROM (
    SELECT *, (sum(negatives) OVER run - negatives) / nullif(sum(positives) OVER run - positives, 0)
                  AS pos_weight
    FROM {_FOLDS_SQL} WINDOW run AS (PARTITION BY model, feature_set)
) JOIN (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM {_SCORED_SQL})
USING (model, feature_set, fold) GROUP BY ALL
"""


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored runs across folds, flag the best and report the gain over the baseline."""
    tables = Tables(spark, data_dir)
    return tables.run(stored_scores.leaderboard_job, "model_scores", "score_labels")


CV_LEADERBOARD_SQL = f"""
WITH runs AS (
    SELECT model, feature_set, count(fold)::INT AS folds,
           avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
           avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
           avg(roc_auc) AS roc_auc_mean, stddev_pop(roc_auc) AS roc_auc_std,
           row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC NULLS LAST, feature_set, model)
               AS place
    FROM (SELECT DISTINCT model, feature_set FROM model_scores)
    LEFT JOIN {_FOLDS_SQL} USING (model, feature_set) GROUP BY model, feature_set
)
SELECT * EXCLUDE (place),
       folds > 0 AND place = min(place) OVER (PARTITION BY feature_set) AS best_in_set,
       folds > 0 AND place = 1 AS best_overall,
       accuracy_mean - (SELECT accuracy_mean FROM runs
                        WHERE model = 'forest' AND feature_set = 'base') AS gain
FROM runs
"""


def cv_top_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-fold accuracy of flagging six top fractions of users by blended score."""
    tables = Tables(spark, data_dir)
    blended = stored_scores.blended_scores(tables.scores())
    return metrics.top_fraction_accuracy(blended.join(tables.outcomes(), "user_id"))


CV_TOP_FRACTION_SQL = f"""
SELECT "percent", sum(flagged)::BIGINT AS flagged, avg(accuracy) AS accuracy_mean,
       stddev_pop(accuracy) AS accuracy_std,
       row_number() OVER (ORDER BY round(avg(accuracy), 9) DESC, "percent") = 1 AS best
FROM (
    SELECT "percent", count(*) FILTER (rank <= floor(users * ("percent" / 100))) AS flagged,
           avg(((rank <= floor(users * ("percent" / 100)))::INT = churn)::INT) AS accuracy
    FROM (
        SELECT *, row_number() OVER (PARTITION BY fold ORDER BY score DESC, user_id) AS rank,
               count(*) OVER (PARTITION BY fold) AS users, unnest({list(_PERCENTS)}) AS "percent"
        FROM {_BLEND_SQL} JOIN score_labels USING (user_id)
    ) GROUP BY "percent", fold
) GROUP BY "percent"
"""


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the probability threshold that maximizes out-of-fold accuracy for each run."""
    return metrics.best_thresholds(_load_labelled_scores(spark, data_dir), RUN_KEY)


THRESHOLD_TUNING_SQL = f"""
SELECT model, feature_set, users, score AS threshold, correct / users AS accuracy, flagged,
       flagged / users AS flagged_share, default_accuracy
FROM (
    SELECT *, count(*) OVER run AS users, count(*) OVER at_or_above AS flagged,
           sum(2 * churn - 1) OVER at_or_above + sum(1 - churn) OVER run AS correct,
           avg((predicted = churn)::INT) OVER run AS default_accuracy
    FROM {_SCORED_SQL}
    WINDOW run AS (PARTITION BY model, feature_set),
           at_or_above AS (PARTITION BY model, feature_set ORDER BY score DESC)
) QUALIFY row_number() OVER (PARTITION BY model, feature_set ORDER BY correct DESC, score DESC) = 1
"""


def stack_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore all users by stacking three models' out-of-fold scores with logistic regression."""
    tables = Tables(spark, data_dir)
    return stored_scores.stacked_scores(tables.scores(), tables.outcomes())
