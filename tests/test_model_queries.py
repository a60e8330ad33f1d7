"""Test the single-model queries on the sample tables, evaluating on held-out users."""

import pandas as pd
import pytest

from ebbline.queries import models
from tests.comparing import roc_auc, to_pandas

pytestmark = pytest.mark.slow

HOLDOUT_QUERIES = (
    "logistic_model",
    "forest_model",
    "randomized_trees_model",
    "balanced_forest_model",
    "adaboost_model",
    "network_model",
    "boosted_model",
    "weighted_boosted_model",
    "voting_model",
    "stacked_model",
    "early_stopped_boosting",
)
OUT_OF_FOLD = {"sequence_model": 0.65, "daily_series_model": 0.57}


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def run_case(spark, folder):
    return lambda name: to_pandas(getattr(models, name)(spark, str(folder)), "user_id")


@pytest.mark.parametrize("case", HOLDOUT_QUERIES)
def test_holdout_is_stratified_twenty_percent_and_meets_min_auc(outcome, folder):
    churn = (
        pd.read_parquet(folder / "train_cohort.parquet")
        .set_index("user_id")
        .churn.sort_index()
    )
    valid = outcome[outcome.part == "valid"]
    assert outcome.churn.equals(churn) and outcome.score.between(0, 1).all()
    assert list(valid.churn.value_counts()) == list((churn.value_counts() / 5).round())
    assert roc_auc(valid.churn, valid.score) >= 0.7


@pytest.mark.parametrize("case", ["early_stopped_boosting"])
def test_early_stopping_reports_number_of_retained_rounds(outcome):
    [num_rounds] = outcome["rounds"].unique()
    assert 1 <= num_rounds <= 500


@pytest.mark.parametrize("case", ["weighted_boosted_model"])
def test_weighted_booster_trains_all_rounds_and_balances_classes(outcome):
    train = outcome[outcome.part == "train"]
    assert set(outcome["rounds"]) == {100} and roc_auc(train.churn, train.score) >= 0.9
    assert 0.9 <= train.groupby("churn").score.mean().sum() <= 1.1


@pytest.mark.parametrize("case", OUT_OF_FOLD)
def test_out_of_fold_scores_cover_all_users_and_meet_min_auc(case, outcome, folder):
    users = pd.read_parquet(folder / "train_log.parquet").user_id.dropna()
    assert (
        list(outcome.index) == sorted(set(users)) and outcome.score.between(0, 1).all()
    )
    aucs = [roc_auc(fold.churn, fold.score) for _, fold in outcome.groupby("fold")]
    assert len(aucs) == 5 and sum(aucs) / 5 >= OUT_OF_FOLD[case]


@pytest.mark.parametrize("case", ["daily_series_model"])
def test_daily_series_counts_events_in_first_fourteen_days(outcome, folder):
    events = pd.read_parquet(folder / "train_log.parquet")
    day = (events.ts - events.groupby("user_id").ts.transform("min")).dt.days
    counts = pd.crosstab(events.user_id, day).reindex(columns=range(14), fill_value=0)
    assert [list(series) for series in outcome.series] == counts.values.tolist()
