"""Structured Streaming jobs that read incoming log files from a directory.

Without a trigger ``interval`` such as ``"1 minute"``, each job processes the available files and
stops; a later run with the same output resumes from the checkpoint.
"""

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession

from ebbline.features.window import COMPACT_FEATURES, WINDOW_DAYS, compact_features
from ebbline.models.base import Classifier, build_training_table
from ebbline.models.recipes import WINDOW_FOREST
from ebbline.models.trees import Forest
from ebbline.operators.decisions import THRESHOLD
from ebbline.plans.steps import labelled_window_features
from ebbline.sources import folders
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_log
from ebbline.streaming.aggregates import maintain_labels, maintain_sessions
from ebbline.streaming.first_week import maintain_risk_scores, maintain_window_features
from ebbline.streaming.live import read_log_stream
from ebbline.transforms.design import Design


def stream_labels_job(
    spark: SparkSession,
    arrivals: str,
    output: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each user's churn label and first and last activity timestamps."""
    events = read_log_stream(spark, arrivals, files_per_batch)
    return maintain_labels(events, output, interval).finish()


def stream_sessions_job(
    spark: SparkSession,
    arrivals: str,
    output: str,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the sessions table."""
    events = read_log_stream(spark, arrivals, files_per_batch)
    return maintain_sessions(events, output, interval).finish().drop("last_position")


def stream_window_features_job(
    spark: SparkSession,
    arrivals: str,
    output: str,
    *,
    window_days: float = WINDOW_DAYS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each user's 18 compact window features."""
    events = read_log_stream(spark, arrivals, files_per_batch)
    features = maintain_window_features(events, output, window_days, interval).finish()
    return features.drop("first_ts", "last_ts")


def stream_risk_job(
    spark: SparkSession,
    train_log: str,
    arrivals: str,
    output: str,
    *,
    window_days: float = WINDOW_DAYS,
    threshold: float = THRESHOLD,
    files_per_batch: int | None = None,
    interval: str | None = None,
    forest: Forest = WINDOW_FOREST,
) -> DataFrame:
    """Score users as events arrive, using a random forest trained and saved on the first run."""
    model_path = JobOutput(spark, output).path("model")
    if not folders.is_complete(spark, model_path):
        train = labelled_window_features(
            read_log(spark, train_log), compact_features, window_days
        )
        fitted = forest.fit_mllib(
            build_training_table(Design(COMPACT_FEATURES).vectors(train))
        )
        fitted.model.save(folders.prepare_output_path(spark, model_path))
        folders.mark_complete(spark, model_path)
    model = Classifier(RandomForestClassificationModel.load(model_path))
    events = read_log_stream(spark, arrivals, files_per_batch)
    return maintain_risk_scores(
        events, model, output, window_days, threshold, interval
    ).finish()
