"""Test job options and guarantees using the edge-case tables and minimal models."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from ebbline.models.base import SingleClassError
from ebbline.models.boosting import Boosting
from ebbline.models.recipes import FULL_CONFIG
from ebbline.models.trees import Forest
from ebbline.plans import feature_store, log_scoring, reporting, stored_scores
from ebbline.queries.windows import OBSERVATION_WINDOW_SQL
from tests import made_up
from tests.comparing import assert_same_table, read_csv, run_sql

SMALL_FOREST = Forest(trees=5, depth=3)


def input_paths(data_dir, *names):
    return [str(data_dir / f"{name}.parquet") for name in names]


def reports(output_dir):
    return {path.name: read_csv(path) for path in (output_dir / "reports").iterdir()}


def test_writes_all_fractions_and_validation_report_when_requested(
    spark, odd_dir, tmp_path
):
    flagged = log_scoring.top_fraction_job(
        spark,
        *input_paths(odd_dir, "train_log", "test_log"),
        str(tmp_path),
        fraction=0.1,
        window_days=3,
        all_fractions=True,
        cross_validate=True,
        name="spring",
        recipes=replace(
            FULL_CONFIG, blend_booster=Boosting(2, 2), blend_forest=SMALL_FOREST
        ),
    )
    num_users = flagged.count()
    assert read_csv(tmp_path / "spring").target.sum() == num_users // 10
    for percent in (22, 30, 35, 40, 46, 50):
        predictions = read_csv(tmp_path / "spring_by_percent" / f"percent={percent}")
        assert (len(predictions), predictions.target.sum()) == (
            num_users,
            num_users * percent // 100,
        )
    assert sorted(reports(tmp_path)["fraction_accuracy"].percent) == [
        10,
        22,
        30,
        35,
        40,
        46,
        50,
    ]


def test_enhanced_scores_ignore_events_after_observation_window(
    spark, odd_dir, tmp_path
):
    first_week = run_sql(
        OBSERVATION_WINDOW_SQL.replace("train_log", "test_log"), odd_dir
    )
    made_up.write_tables(tmp_path, {"test_log": first_week})

    def compute_scores(test_dir):
        paths = [
            *input_paths(odd_dir, "train_log"),
            *input_paths(test_dir, "test_log"),
            str(tmp_path / "out"),
        ]
        return log_scoring.fixed_window_job(
            spark, *paths, enhanced=True, forest=SMALL_FOREST
        )

    assert_same_table(compute_scores(tmp_path), compute_scores(odd_dir))


def test_training_without_churners_raises_single_class_error(
    spark, data_root, tmp_path
):
    log_paths = input_paths(data_root / "sf0.001", "test_log", "test_log")
    with pytest.raises(SingleClassError):
        log_scoring.top_fraction_job(spark, *log_paths, str(tmp_path))


def test_feature_missing_from_one_file_is_reported_and_zero_filled(
    spark, odd_dir, tmp_path
):
    test = pq.read_table(odd_dir / "test_cohort.parquet").drop_columns("total_events")
    made_up.write_tables(tmp_path, {"test_cohort": test})
    paths = [
        *input_paths(odd_dir, "train_cohort"),
        *input_paths(tmp_path, "test_cohort"),
    ]
    design_matrix = feature_store.design_matrix_job(
        spark, *paths, str(tmp_path / "out")
    )
    job_reports = reports(tmp_path / "out")
    assert job_reports["one_sided_columns"].values.tolist() == [
        ["total_events", "train"]
    ]
    assert job_reports["feature_names"].feature[0] == "total_events"
    for row in design_matrix.filter("split = 'test'").collect():
        assert (row.features[0], len(row.features)) == (
            0,
            len(job_reports["feature_names"]),
        )


def test_null_feature_fails_validation(spark):
    features = spark.sql("SELECT 1 AS user_id, 2 AS total_events, NULL AS days_active")
    with pytest.raises(ValueError, match="user 1 has no days_active"):
        feature_store.require_no_nulls(features)


def test_report_job_writes_data_for_every_chart(spark, odd_dir, tmp_path):
    cohort_paths = input_paths(odd_dir, "train_cohort")
    reporting.report_data_job(spark, *cohort_paths, str(tmp_path), forest=SMALL_FOREST)
    row_counts = {name: len(table) for name, table in reports(tmp_path).items()}
    assert row_counts == {
        "days_active": 60,
        "classes": 2,
        "importance": 15,
        "correlations": 144,
    }


def test_predictions_are_partitioned_by_model_and_feature_set(spark, odd_dir, tmp_path):
    stored_scores.threshold_job(
        spark, *input_paths(odd_dir, "model_scores"), str(tmp_path)
    )
    partitions = [
        read_csv(path) for path in tmp_path.glob("predictions/model=*/feature_set=*")
    ]
    summary = reports(tmp_path)["predictions_summary"]
    assert len(partitions) == 8 and all(
        list(df) == ["id", "target"] for df in partitions
    )
    assert sorted(df.target.sum() for df in partitions) == sorted(summary.flagged)
