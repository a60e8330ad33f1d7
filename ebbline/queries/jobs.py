"""Entry points that run the modelling jobs on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans import cohort_scoring, experiments, forecasting, log_scoring
from ebbline.queries.folder import Tables

_LOGS = ("train_log", "test_log")
_COHORTS = ("train_cohort", "test_cohort")


def top_fraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 30% of test users by churn score, based on their first seven days."""
    return Tables(spark, data_dir).run(log_scoring.top_fraction_job, *_LOGS)


def fixed_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for test users with a cross-validated random forest on first-week features."""
    return Tables(spark, data_dir).run(log_scoring.fixed_window_job, *_LOGS)


def smoothed_blend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 46% of test users using a blend of models on smoothed lifetime features."""
    return Tables(spark, data_dir).run(log_scoring.smoothed_blend_job, *_LOGS)


def neural_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for test users with a feed-forward network on first-week features."""
    return Tables(spark, data_dir).run(log_scoring.neural_scoring_job, *_LOGS)


def window_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for test users by averaging random forests for week 1, week 2 and both."""
    return Tables(spark, data_dir).run(log_scoring.window_ensemble_job, *_LOGS)


def survival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test user's relative churn hazard and 30-day survival probability."""
    return Tables(spark, data_dir).run(log_scoring.survival_job, *_LOGS)


def survival_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for test users from their survival probability at the end of the test log."""
    return Tables(spark, data_dir).run(log_scoring.survival_decision_job, *_LOGS)


def ten_day_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast ten-day churn at the end of the test log and at four historical cutoffs."""
    return Tables(spark, data_dir).run(forecasting.forecast_job, *_LOGS)


def survivor_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score four window configurations, each trained only on users who survive past its window."""
    return Tables(spark, data_dir).run(forecasting.survivor_window_job, *_LOGS)


def multi_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test user's risk of churn, downgrade, halved engagement and long inactivity."""
    return Tables(spark, data_dir).run(log_scoring.multi_outcome_job, *_LOGS)


def lifetime_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for the test cohort with a random forest on 78 enriched lifetime features."""
    return Tables(spark, data_dir).run(cohort_scoring.lifetime_forest_job, *_COHORTS)


def discriminant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six discriminant analysis models, then predict churn for the test cohort with LDA."""
    return Tables(spark, data_dir).run(cohort_scoring.discriminant_job, *_COHORTS)


def model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate seven tree ensembles on base and enriched features."""
    return Tables(spark, data_dir).run(cohort_scoring.model_selection_job, *_COHORTS)


def tuned_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict churn for the test cohort with boosted trees tuned by random search."""
    return Tables(spark, data_dir).run(cohort_scoring.tuned_boosting_job, *_COHORTS)


def baseline_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and random forest by holdout and five-fold cross-validation."""
    return Tables(spark, data_dir).run(experiments.baseline_models_job, "train_cohort")


def feature_set_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cross-validated accuracy of six feature sets built from the training log."""
    return Tables(spark, data_dir).run(
        experiments.feature_set_comparison_job, "train_log"
    )


def sliced_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training on pre-churn snapshots with training on full user histories."""
    return Tables(spark, data_dir).run(experiments.sliced_training_job, "train_log")


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a random forest and boosted trees on windows of 7, 10 and 14 days."""
    return Tables(spark, data_dir).run(experiments.window_sweep_job, "train_log")


def leakage_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a random forest on feature sets with progressively less label leakage."""
    return Tables(spark, data_dir).run(experiments.leakage_ablation_job, "train_log")
