"""Pipeline steps shared across jobs."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ebbline.features.labels import (
    attach_labels,
    build_churn_labels,
    build_labels_with_event_counts,
    with_durations,
)
from ebbline.features.lifetime import lifetime_features
from ebbline.features.sequences import event_sequences, build_page_vocabulary
from ebbline.features.window import filter_observation_window
from ebbline.functions.formulas import number
from ebbline.models.sequences import build_pattern_vectors
from ebbline.operators.decisions import prediction_summary, unpivot_percent_targets
from ebbline.runtime import materialize
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_features
from ebbline.transforms.categories import fit_and_encode_categories
from ebbline.transforms.columns import align_columns, one_sided_columns
from ebbline.transforms.design import Design

PREDICTIONS = "predictions"

WindowFeatures = Callable[[DataFrame], DataFrame]


class Cohorts(NamedTuple):
    """A labelled training cohort and a test cohort with the same feature columns."""

    train: DataFrame
    test: DataFrame


def read_cohorts(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    job_output: JobOutput,
    common_only: bool = False,
) -> Cohorts:
    """Read both feature files, report columns present in only one, and align their schemas."""
    train = read_features(spark, train_path)
    test = read_features(spark, test_path, labelled=False)
    job_output.report("one_sided_columns", one_sided_columns(train, test))
    return Cohorts(*align_columns(train, test, common_only))


def get_training_labels(events: DataFrame, label_file: str | None = None) -> DataFrame:
    """Return labels with event counts; ``label_file`` restricts the users and overrides churn."""
    labels = build_labels_with_event_counts(events)
    if label_file is None:
        return labels
    file_labels = read_features(events.sparkSession, label_file)
    return materialize(attach_labels(labels.drop("churn"), file_labels))


def filter_survivor_labels(
    labels: DataFrame, events: DataFrame, days: float
) -> DataFrame:
    """Keep the labels of users whose time to churn or censoring exceeds ``days``."""
    return with_durations(labels, events).filter(f"duration > {number(days)}")


def labelled_window_features(
    events: DataFrame,
    feature_fn: WindowFeatures,
    days: float,
    label_file: str | None = None,
    survivors_only: bool = False,
) -> DataFrame:
    """Build window features with ``churn``. One scan yields both labels and window start times."""
    labels = get_training_labels(events, label_file)
    if survivors_only:
        labels = materialize(filter_survivor_labels(labels, events, days))
    return attach_labels(
        feature_fn(filter_observation_window(events, days, labels)), labels
    )


def labelled_lifetime_features(events: DataFrame) -> DataFrame:
    """Build lifetime features with ``churn``, materialized for reuse."""
    return materialize(lifetime_features(events, extra=["churn"]))


def as_vectors(features: DataFrame) -> DataFrame:
    """Assemble feature vectors, encoding categorical values in sorted order."""
    encoded = fit_and_encode_categories(features)
    return Design.fit(encoded).vectors(encoded)


def sequence_vectors(events: DataFrame) -> DataFrame:
    """Build sequence pattern vectors from each user's first events, labelled with ``churn``."""
    sequences = event_sequences(events, materialize(build_page_vocabulary(events)))
    return attach_labels(build_pattern_vectors(sequences), build_churn_labels(events))


def publish_predictions(
    job_output: JobOutput, name: str, predictions: DataFrame
) -> DataFrame:
    """Write the prediction file and its summary, and return the predictions keyed by ``id``."""
    materialized = materialize(predictions.drop("features"))
    job_output.predictions(name, materialized)
    job_output.report(f"{name}_summary", prediction_summary(materialized))
    return materialized.withColumnRenamed("user_id", "id")


def publish_percent_predictions(
    job_output: JobOutput, name: str, predictions: DataFrame
) -> DataFrame:
    """Write ``flag_top_percents`` output like ``publish_predictions``, one file per percent."""
    materialized = materialize(predictions)
    targets = unpivot_percent_targets(materialized, ["user_id", "score"])
    job_output.predictions(name, targets, per=["percent"])
    job_output.report(f"{name}_summary", prediction_summary(targets, ["percent"]))
    return materialized.withColumnRenamed("user_id", "id")
