"""Reporting jobs: exploratory log profiling and the data for the report's charts."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis.churners import (
    activity_by_label,
    cancel_to_churn_lag,
    churner_breakdown,
)
from ebbline.analysis.correlation import compute_correlation_matrix
from ebbline.analysis.profiling import (
    count_categories,
    summarize_logs,
    profile_nulls,
    profile_numeric_columns,
)
from ebbline.analysis.statistics import compute_class_balance, histogram_by_label
from ebbline.models.base import SingleClassError, build_training_table
from ebbline.models.importance import top_features, tree_importance
from ebbline.models.trees import Forest
from ebbline.operators.joins import union_tagged
from ebbline.runtime import materialize, create_local_dataframe
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_features, read_log
from ebbline.transforms.columns import numeric_columns
from ebbline.transforms.design import Design

# Features included in the report's correlation matrix.
KEY_FEATURES = (
    "days_active",
    "total_events",
    "total_sessions",
    "events_per_day",
    "thumbs_up_ratio",
    "thumbs_down_ratio",
    "ad_ratio",
    "error_rate",
    "has_downgrade",
    "is_paid",
    "activity_trend",
)


def log_exploration_job(
    spark: SparkSession, train_log: str, test_log: str, output: str
) -> DataFrame:
    """Profile both logs and churner behaviour, and return the log overview."""
    train_events = read_log(spark, train_log)
    logs = union_tagged({"train": train_events, "test": read_log(spark, test_log)})
    job_output = JobOutput(spark, output)
    column_types = create_local_dataframe(
        spark, train_events.dtypes, {"name": "string", "type": "string"}
    )
    overview = materialize(summarize_logs(logs))
    job_output.reports(
        {
            "overview": lambda: overview,
            "columns": lambda: column_types,
            "numbers": lambda: profile_numeric_columns(logs),
            "nulls": lambda: profile_nulls(logs),
            "categories": lambda: count_categories(logs),
            "activity_by_label": lambda: activity_by_label(train_events),
            "cancel_to_churn_lag": lambda: cancel_to_churn_lag(train_events),
            "churner_breakdown": lambda: churner_breakdown(train_events),
        }
    )
    return overview


def report_data_job(
    spark: SparkSession,
    train_features: str,
    output: str,
    *,
    forest: Forest = Forest(balanced=False),
) -> DataFrame:
    """Write the data for the report's charts, and return the days-active histogram."""
    features = read_features(spark, train_features)
    job_output = JobOutput(spark, output)
    histogram = materialize(histogram_by_label(features, "days_active"))

    def compute_feature_importance() -> DataFrame:
        design = Design(tuple(numeric_columns(features)))
        try:
            model = forest.fit(build_training_table(design.vectors(features)))
        except SingleClassError:
            # Importance is undefined for single-class data, but the other charts are still valid.
            return create_local_dataframe(
                spark, [], {"feature": "string", "importance": "double"}
            )
        return top_features(tree_importance(spark, model, design.names()))

    job_output.reports(
        {
            "days_active": lambda: histogram,
            "classes": lambda: compute_class_balance(features),
            "importance": compute_feature_importance,
            "correlations": lambda: compute_correlation_matrix(
                features, [*KEY_FEATURES, "churn"]
            ),
        }
    )
    return histogram
