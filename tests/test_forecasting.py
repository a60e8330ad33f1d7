"""Test the point-in-time forecasting jobs against pandas on the same logs."""

import threading
from unittest import mock

import numpy as np
import pandas as pd
import pytest

from ebbline import schema
from ebbline.models import forest_passes, trees
from ebbline.models.trees import Forest
from ebbline.plans import forecasting, log_scoring
from ebbline.queries.windows import COMPACT_WINDOW_FEATURES_SQL
from tests import made_up
from tests.comparing import read_csv, roc_auc, run_sql, to_pandas

pytestmark = pytest.mark.slow

SMALL_FOREST = Forest(trees=20, depth=4)
DAY = pd.Timedelta(days=1)


def logs(data_dir) -> list[str]:
    return [str(data_dir / f"{split}_log.parquet") for split in ("train", "test")]


def build_user_histories(log_path: str) -> pd.DataFrame:
    events = pd.read_parquet(log_path)
    users = events.groupby("user_id").ts.min().to_frame("first_ts")
    confirmations = events[events.page == "Cancellation Confirmation"]
    users["churn_ts"] = confirmations.groupby("user_id").ts.min()
    return users.assign(
        followed=(users.churn_ts.fillna(events.ts.max()) - users.first_ts) / DAY
    )


def test_forecast_is_backtested_on_active_users_at_each_cutoff(
    spark, data_root, tmp_path
):
    train, test = logs(data_root / "sf0.1")
    table = to_pandas(forecasting.forecast_job(spark, train, test, str(tmp_path)))
    events = pd.read_parquet(train)
    users = build_user_histories(train)
    aucs = []
    for days in (40, 30, 20, 10):
        cutoff = events.ts.max() - days * DAY
        rows = table[table.cutoff == cutoff].set_index("user_id").sort_index()
        active_users = users[(users.first_ts <= cutoff) & ~(users.churn_ts <= cutoff)]
        assert list(rows.index) == list(active_users.index)
        assert list(rows.churn_10d) == list(active_users.churn_ts <= cutoff + 10 * DAY)
        observed_ts = events[events.ts <= cutoff].groupby("user_id").ts
        assert list(rows.total_events) == list(observed_ts.size()[rows.index])
        idle_time = cutoff - observed_ts.max()[rows.index]
        assert list(rows.days_since_last_activity) == list(idle_time.dt.days)
        assert set(rows.score.isna()) == set(rows.target.isna()) == {days == 40}
        aucs.append(roc_auc(rows.churn_10d, rows.score))

    assert np.mean(aucs[1:]) >= 0.65
    report = read_csv(tmp_path / "reports" / "backtest").sort_values("cutoff")
    assert list(report.roc_auc) == pytest.approx(aucs[1:])
    forecast = table[table.split == "test"].set_index("user_id")
    assert (
        sorted(forecast.index) == list(build_user_histories(test).index)
        and forecast.churn_10d.isna().all()
    )
    assert dict(read_csv(tmp_path / "predictions").values) == forecast.target.to_dict()


def test_each_design_trains_on_labelled_users_observed_beyond_its_window(
    spark, data_root, tmp_path
):
    train, test = logs(data_root / "sf0.1")
    events = pd.read_parquet(train)
    users = build_user_histories(train).iloc[100:]
    labels = {
        "user_id": users.index.astype(int),
        "churn": users.churn_ts.notna().astype("int32"),
    }
    pd.DataFrame(labels).to_parquet(tmp_path / "labels.parquet", index=False)
    options = {"label_file": str(tmp_path / "labels.parquet"), "forest": SMALL_FOREST}
    result = forecasting.survivor_window_job(
        spark,
        train,
        test,
        str(tmp_path / "out"),
        designs=["days_3", "week_change"],
        **options,
    )
    table = to_pandas(result, "design", "split", "user_id")
    elapsed_days = (events.ts - events.groupby("user_id").ts.transform("min")) / DAY
    users_report = read_csv(tmp_path / "out" / "reports" / "users").set_index("design")
    for design, days in (("days_3", 3), ("week_change", 14)):
        rows = table.loc[design, "train"]
        assert list(rows.index) == list(users.index[users.followed > days])
        assert users_report.left_out[design] == (users.followed <= days).sum() > 0
        window_counts = events.user_id[elapsed_days <= days].value_counts()
        assert list(rows.window_events) == list(window_counts[rows.index])
        assert (
            np.mean([roc_auc(f.churn, f.score) for _, f in rows.groupby("fold")])
            >= 0.62
        )
        predictions = read_csv(tmp_path / "out" / f"predictions_{design}")
        assert dict(predictions.values) == table.loc[design, "test"].target.to_dict()


def test_survival_uses_cumulative_baseline_hazard_at_each_users_horizon(
    spark, odd_dir, tmp_path
):
    train, test = logs(odd_dir)
    result = log_scoring.survival_decision_job(
        spark, train, test, str(tmp_path), threshold=0.7
    )
    table = to_pandas(result, "id")
    coefficients = read_csv(tmp_path / "reports" / "coefficients")

    def compute_partial_hazards(split: str) -> pd.Series:
        query = COMPACT_WINDOW_FEATURES_SQL.replace("train_log", f"{split}_log")
        features = run_sql(query, odd_dir).to_pandas().set_index("user_id").sort_index()
        return np.exp(
            features[coefficients.covariate] @ coefficients.coefficient.to_numpy()
        )

    users = (
        build_user_histories(train)
        .assign(hazard=compute_partial_hazards("train"))
        .query("followed > 7")
    )
    churn_times = users.followed[users.churn_ts.notna()]
    baseline_hazard = churn_times.map(
        lambda time: 1 / users.hazard[users.followed >= time].sum()
    )
    horizons = (
        pd.read_parquet(test).ts.max() - build_user_histories(test).first_ts
    ) / DAY
    survival = np.exp(
        -horizons.map(lambda end: baseline_hazard[churn_times <= end].sum())
        * compute_partial_hazards("test")
    )
    assert list(table.horizon_days) == pytest.approx(list(horizons))
    assert list(table.survival) == pytest.approx(list(survival))
    assert list(table.target) == list(survival < 0.7) and table.target.nunique() == 2
    assert dict(read_csv(tmp_path / "predictions").values) == table.target.to_dict()


def test_forecast_and_backtests_are_fitted_concurrently(spark, tmp_path):
    log = made_up.make_arrow_table(made_up.make_edge_case_events(), schema.LOG)
    made_up.write_tables(tmp_path, {"train_log": log, "test_log": log})
    barrier = threading.Barrier(2)

    def fit(examples):
        barrier.wait(120)
        return mock.Mock(score=lambda df: df.selectExpr("*", "0.5D AS score"))

    options = {"horizon_days": 7, "backtests": 2, "forest": mock.Mock(fit=fit)}
    table = forecasting.forecast_job(
        spark, *logs(tmp_path), str(tmp_path / "out"), **options
    )
    assert set(to_pandas(table.where("score = 0.5")).split) == {"train", "test"}


def test_final_forest_shares_training_passes_with_fold_models(
    spark, data_root, tmp_path, monkeypatch
):
    grow_level_spy = mock.Mock(wraps=forest_passes._grow_level)
    monkeypatch.setattr(forest_passes, "_grow_level", grow_level_spy)
    monkeypatch.setattr(trees, "_MLLIB_ROWS", 0)
    paths = (*logs(data_root / "sf0.01"), str(tmp_path))
    forest = Forest(trees=4, depth=2)
    result = forecasting.survivor_window_job(
        spark, *paths, designs=["days_3"], forest=forest
    )
    assert grow_level_spy.call_count == forest.depth
    assert len(grow_level_spy.call_args_list[0].args[2]) == 6 * forest.trees
    table = to_pandas(result)
    assert set(table.split) == {"train", "test"} and table.score.between(0, 1).all()
