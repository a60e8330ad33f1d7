"""Test comparison job outputs, using small models since the reporting logic is size-independent."""

from dataclasses import replace

import pandas as pd
import pytest

from ebbline.models.base import SingleClassError
from ebbline.models.boosting import Boosting
from ebbline.models.recipes import FULL_CONFIG
from ebbline.models.trees import Forest
from ebbline.plans import experiments
from ebbline.queries.histories import CHURN_LABELS_SQL, LIFETIME_FEATURE_JOB_SQL
from tests import made_up
from tests.comparing import read_csv, run_sql, to_pandas

pytestmark = pytest.mark.slow

SMALL_FOREST = Forest(trees=15, depth=3)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def log(folder) -> str:
    return str(folder / "train_log.parquet")


@pytest.fixture(scope="module")
def users(folder) -> pd.DataFrame:
    return run_sql(CHURN_LABELS_SQL, folder).to_pandas().set_index("user_id")


def test_baselines(spark, folder, tmp_path):
    cohort_path = str(folder / "train_cohort.parquet")
    result = experiments.baseline_models_job(
        spark, cohort_path, str(tmp_path), forest=SMALL_FOREST
    )
    metrics = to_pandas(result, "model")
    class_counts = pd.read_parquet(cohort_path).churn.value_counts()
    assert set(metrics.fit_users + metrics.valid_users) == {class_counts.sum()}
    assert set(metrics.tn + metrics.fp) == {round(class_counts[0] / 5)}
    assert set(metrics.fn + metrics.tp) == {round(class_counts[1] / 5)}
    assert list(metrics.valid_accuracy) == list(
        (metrics.tn + metrics.tp) / metrics.valid_users
    )
    assert metrics.cv_mean.min() > 0.68 and list(metrics.index[metrics.best]) == [
        metrics.cv_mean.idxmax()
    ]

    ranking = read_csv(tmp_path / "reports" / "combined_importance").set_index(
        "feature"
    )
    assert sorted(ranking["rank"]) == list(range(1, 44))
    assert ranking.importance.sum() == pytest.approx(1)
    assert (
        ranking.coefficient["days_active"] < 0 and ranking["rank"]["days_active"] <= 5
    )
    assert not ranking.loc["page_add_friend"].drop("rank").any()


def test_comparison_raises_on_single_class_fold(spark, folder, tmp_path):
    single_churner_sql = "FROM train_cohort QUALIFY row_number() OVER (PARTITION BY churn) <= 99 - 98 * churn"
    cohort_path = (
        made_up.write_tables(tmp_path, {"cohort": run_sql(single_churner_sql, folder)})
        / "cohort.parquet"
    )
    with pytest.raises(SingleClassError):
        experiments.baseline_models_job(
            spark, str(cohort_path), f"{tmp_path}/out", forest=SMALL_FOREST
        )


def test_comparison_raises_on_invalid_hyperparameter(spark, log, tmp_path):
    with pytest.raises(Exception, match="maxDepth"):
        experiments.leakage_ablation_job(
            spark, log, str(tmp_path), forest=Forest(depth=-1)
        )


def test_feature_set_comparison_with_precomputed_features(spark, folder, log, tmp_path):
    lifetime = run_sql(
        f"FROM ({LIFETIME_FEATURE_JOB_SQL}) WHERE split = 'train'", folder
    )
    features_path = (
        made_up.write_tables(tmp_path, {"features": lifetime}) / "features.parquet"
    )
    result = experiments.feature_set_comparison_job(
        spark,
        log,
        str(tmp_path / "out"),
        stored_features=str(features_path),
        forest=SMALL_FOREST,
    )
    metrics = to_pandas(result, "feature_set")
    feature_sets = ["base_12h", "base_48h", "domain", "auto", "all_12h", "all_48h"]
    assert list(metrics.n_features[feature_sets]) == [43, 43, 53, 58, 78, 78]
    assert metrics[["lr_mean", "rf_mean"]].min(axis=None) > 0.7
    assert list(metrics.gain) == list(metrics.rf_mean - metrics.rf_mean["base_12h"])
    assert list(metrics.rf_mean[metrics.best]) == pytest.approx([metrics.rf_mean.max()])
    row_counts = {
        report.name: len(read_csv(report)) for report in tmp_path.glob("out/reports/*")
    }
    assert (
        row_counts["chosen"],
        row_counts["added_features"],
        row_counts["cancel_visits"],
    ) == (20, 35, 2)


def test_sliced_training(spark, log, users, tmp_path):
    result = experiments.sliced_training_job(
        spark, log, str(tmp_path), forest=SMALL_FOREST
    )
    metrics = to_pandas(result, "dataset")
    num_churners = users.churn.sum()
    assert set(metrics.negatives) == {len(users) - num_churners}
    assert (
        num_churners
        == metrics.positives["whole"]
        < metrics.positives["sliced"]
        <= 3 * num_churners
    )
    assert list(metrics.examples) == list(metrics.negatives + metrics.positives)
    assert metrics.roc_auc.min() > 0.7


def test_window_sweep(spark, log, users, tmp_path):
    config = replace(FULL_CONFIG, booster=Boosting(rounds=2, depth=2))
    result = experiments.window_sweep_job(
        spark, log, str(tmp_path), lengths=[7, 14], forest=SMALL_FOREST, recipes=config
    )
    events = pd.read_parquet(log).join(users, on="user_id", how="inner")
    elapsed_days = (events.ts - events.first_ts) / pd.Timedelta(days=1)
    metrics = to_pandas(result)
    assert (
        len(metrics) == 4
        and set(metrics.users) == {len(users)}
        and metrics.roc_auc_mean.min() > 0.6
    )
    assert list(metrics.window_events) == [
        (elapsed_days <= days).sum() for days in metrics.window_days
    ]


def test_window_sweep_on_retained_users(spark, log, users, tmp_path):
    result = experiments.window_sweep_job(
        spark, log, str(tmp_path), lengths=[3], survivors_only=True, forest=SMALL_FOREST
    )
    tenure = users.churn_ts.fillna(pd.read_parquet(log).ts.max()) - users.first_ts
    assert (
        set(to_pandas(result).users)
        == {(tenure > pd.Timedelta(days=3)).sum()}
        != {len(users)}
    )


def test_leakage_ablation(spark, log, users, tmp_path):
    result = experiments.leakage_ablation_job(
        spark, log, str(tmp_path), forest=SMALL_FOREST
    )
    metrics = to_pandas(result).set_index("variant")
    num_early_churners = (users.churn_ts - users.first_ts <= pd.Timedelta(days=7)).sum()
    assert list(metrics.n_features) == [43, 42, 29, 29]
    assert list(len(users) - metrics.users) == [0, 0, 0, num_early_churners]
    assert list(users.churn.sum() - metrics.churners) == [0, 0, 0, num_early_churners]
    assert metrics.roc_auc_mean["lifetime"] > metrics.roc_auc_mean["first_week"] > 0.65
