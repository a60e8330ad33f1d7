"""Jobs that build and write model inputs from event logs and feature files."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.features.labels import CANCEL_CUTOFF_HOURS
from ebbline.features.lifetime import lifetime_features
from ebbline.features.sequences import (
    SEQUENCE_LENGTH,
    event_sequences,
    pad_sequences,
    build_page_vocabulary,
)
from ebbline.features.window import WINDOW_DAYS
from ebbline.functions.formulas import summarize
from ebbline.operators.joins import union_tagged
from ebbline.plans.steps import read_cohorts
from ebbline.runtime import run_concurrently, materialize, create_local_dataframe
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_log
from ebbline.transforms.columns import feature_columns
from ebbline.transforms.design import Design


def lifetime_feature_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    cancel_cutoff_hours: float = CANCEL_CUTOFF_HOURS,
) -> DataFrame:
    """Build the 43 lifetime features for both logs, with churn labels for the training users.

    Writes ``train_features`` and ``test_features`` only after both pass validation, and returns
    their union with a ``split`` column.
    """
    logs = {"train": read_log(spark, train_log), "test": read_log(spark, test_log)}
    out = JobOutput(spark, output)

    def build_features(split: str) -> DataFrame:
        if split == "train":
            features = lifetime_features(
                logs[split], cancel_cutoff_hours, extra=["churn"]
            )
        else:
            features = lifetime_features(logs[split], cancel_cutoff_hours=None)
        return require_no_nulls(materialize(features))

    tables = dict(zip(logs, run_concurrently(spark, build_features, logs), strict=True))
    if feature_columns(tables["train"]) != feature_columns(tables["test"]):
        raise ValueError("the training and test tables have different features")

    written = run_concurrently(
        spark, lambda split: out.table(f"{split}_features", tables[split]), logs
    )
    stored = union_tagged(dict(zip(logs, written, strict=True)))
    user_aggs = {
        "users": "count(*)",
        "churners": "sum(churn)",
        "churn_rate": "avg(churn)",
    }
    out.report("users", summarize(stored, ["split"], user_aggs))
    return stored


def require_no_nulls(features: DataFrame) -> DataFrame:
    """Return the input unchanged, or raise ``ValueError`` naming a user and their null features."""
    any_null = " OR ".join(f"{name} IS NULL" for name in feature_columns(features))
    invalid_row = features.filter(any_null).first()
    if invalid_row is not None:
        null_cols = [
            name for name, value in invalid_row.asDict().items() if value is None
        ]
        raise ValueError(f"user {invalid_row.user_id} has no {', '.join(null_cols)}")
    return features


def event_sequence_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    length: int = SEQUENCE_LENGTH,
    window_days: float = WINDOW_DAYS,
) -> DataFrame:
    """Write each user's first events as a padded sequence encoded with the training vocabulary."""
    logs = {"train": read_log(spark, train_log), "test": read_log(spark, test_log)}
    out = JobOutput(spark, output)
    vocabulary = out.table("vocabulary", build_page_vocabulary(logs["train"]))
    sequences = {
        split: event_sequences(events, vocabulary, length, window_days)
        for split, events in logs.items()
    }
    stored = out.table("sequences", pad_sequences(union_tagged(sequences), length))
    # seq_length has at most `length` distinct values, so the exact median's buffer is bounded.
    length_aggs = {name: f"{name}(seq_length)" for name in ("mean", "median", "max")}
    out.report(
        "sequence_lengths", summarize(stored.filter("split = 'train'"), (), length_aggs)
    )
    return stored


def design_matrix_job(
    spark: SparkSession, train_features: str, test_features: str, output: str
) -> DataFrame:
    """Write a null-free design matrix with one-hot encoded categories, and its feature names."""
    out = JobOutput(spark, output)
    cohorts = read_cohorts(spark, train_features, test_features, out)
    design = Design.fit(cohorts.train)
    report_schema = {"position": "int", "feature": "string"}
    out.report(
        "feature_names",
        create_local_dataframe(spark, enumerate(design.names()), report_schema),
    )
    design_matrix = design.arrays(union_tagged(cohorts._asdict()))
    return out.table(
        "design_matrix", design_matrix.select("split", "user_id", "features", "churn")
    )
