"""Check results against hand-computed values on small synthetic datasets."""

import math
from datetime import date, datetime

import pandas as pd
import pytest

from ebbline import schema
from ebbline.analysis import churners, journeys, matching, profiling
from ebbline.features import disengagement, labels, outcomes, sessions, smoothed
from ebbline.functions.formulas import derive_columns
from ebbline.operators import metrics
from ebbline.operators.joins import union_tagged
from ebbline.transforms import scaling
from tests.comparing import to_pandas
from tests.made_up import make_df, from_pandas

# Fields: user_id, session_id, (day, hour) in January 2024, page, level, song. January 1 is a Monday.
LOG = [
    (1, 10, (1, 0), "NextSong", "free", "A"),
    (1, 10, (1, 1), "Upgrade", "free", None),
    (1, 10, (1, 2), "Thumbs Up", "paid", None),
    (1, 11, (6, 0), "NextSong", "paid", "A"),
    (1, 11, (6, 1), "Logout", "paid", None),
    (1, 12, (16, 0), "Downgrade", "free", None),
    (1, 12, (16, 0), "Cancel", None, None),
    (1, 12, (16, 0), "Cancellation Confirmation", None, None),
    (2, 20, (2, 0), "Downgrade", "paid", None),
    (2, 21, (10, 0), "Upgrade", "paid", None),
    (2, 22, (17, 0), "Error", "paid", None),
]


@pytest.fixture(scope="module")
def events(spark):
    fields = ("event_id", "user_id", "session_id", "ts", "page", "level", "song")
    rows = [
        (i, uid, sid, datetime(2024, 1, *day_hour), *rest)
        for i, (uid, sid, day_hour, *rest) in enumerate(LOG)
    ]
    return make_df(
        spark, [dict(zip(fields, row, strict=True)) for row in rows], schema.LOG
    )


@pytest.fixture(scope="module")
def scored(spark):
    columns = {"churn": [1, 0, 1, 0, 0, 0], "score": [0.9, 0.6, 0.4, 0.5, 0.2, 0.1]}
    return table(spark, **columns, user_id=range(6), fold=[0, 0, 1, 1, 1, 1], model="m")


def table(spark, **columns):
    return from_pandas(spark, pd.DataFrame(columns))


def assert_values(result_df, *keys, **expected):
    actual = to_pandas(result_df, *keys)
    for name, values in expected.items():
        assert list(actual[name]) == pytest.approx(values, nan_ok=True), name


def test_modal_profile_and_smoothed_features(events):
    profile_df = smoothed.modal_profile(events)
    assert_values(
        profile_df,
        "user_id",
        level=["free", "paid"],
        sessions=[3, 3],
        days_active=[15, 15],
    )
    assert_values(
        smoothed.build_smoothed_features(profile_df),
        "user_id",
        events_per_session=[2, 0.75],
        song_diversity=[1 / 3, 0],
        engagement=[1 / 9, 0],
        negative=[0, 0.25],
        log_days=[math.log(16)] * 2,
    )


def test_session_trends(events):
    expected = {
        "first3_minutes": [60, 0],
        "slope": [-60, 0],
        "logout_share": [1 / 3, 0],
    }
    assert_values(
        sessions.session_trends(events), "user_id", **expected, weekend_ratio=[2 / 7, 0]
    )


def test_tenure_comparison(events):
    comparison_df = churners.compare_activity_by_tenure(events)
    expected = {"avg_events": [1, 5, 2, 5], "avg_sessions": [1, 2, 2, 2]}
    assert_values(
        comparison_df,
        "tenure_days",
        "churn",
        **expected,
        start_week=[date(2024, 1, 1)] * 4,
    )


def test_post_window_outcomes(events):
    outcomes_df = outcomes.build_post_window_outcomes(
        events, labels.build_labels_with_event_counts(events)
    )
    assert_values(outcomes_df, "user_id", **dict.fromkeys(outcomes.OUTCOMES, [1, 0]))


def test_early_late_change(events):
    assert_values(
        disengagement.compute_early_late_change(events),
        "user_id",
        period_events=[3, 1],
        late_sessions_per_week=[70, 70],
        thumbs_ratio_change=[-0.5, 0],
        songs_per_day_pct_change=[-10 / 11, 0],
    )


def test_journey_funnel(events):
    assert_values(
        journeys.build_journey_funnel(events),
        *("churn", "step"),
        users=[1, 0, 0, 1, 1, 1],
        conversion=[math.nan, 0, math.nan, math.nan, 1, 1],
        median_hours=[*[math.nan] * 4, 359, 0],
    )


def test_log_profiles(events):
    logs_df = union_tagged({"train": events, "test": events.where("user_id = 2")})
    expected = {"sessions": [3, 6], "churn_rate": [0, 0.5], "window_events": [1, 6]}
    assert_values(
        profiling.summarize_logs(logs_df), "split", **expected, shared_share=[1, 0.5]
    )
    null_stats_df = profiling.profile_nulls(logs_df).where(
        "grouped_by = 'all' AND column_name = 'level'"
    )
    assert_values(null_stats_df, "split", null_share=[0, 2 / 11])
    level_counts_df = profiling.count_categories(logs_df, ["level"])
    assert_values(
        level_counts_df,
        "value",
        train_rows=[3, 6],
        presence=["train_only", "both"],
        rank=[2, 1],
    )


def test_match_churners_with_many_subscription_plans(spark):
    users_df = table(
        spark,
        user_id=range(1203),
        churn=[1, 1] + [0] * 1201,
        days_since_registration=[10, 500, 12] + [11] * 1200,
        is_paid=[1, 700, 1, *range(1200)],
        gender=["F", "M", "F"] + ["M"] * 1200,
        **dict.fromkeys(matching.BEHAVIOUR_FEATURES, [0.5, 0.5] + [0.25] * 1201),
    )
    expected = {
        "match_id": [4, 703],
        "distance": [2, 489**2],
        "ad_ratio_diff": [0.25, 0.25],
    }
    assert_values(matching.match_churners(users_df), "user_id", **expected)


def test_normality_transform_robust_scaling_and_outlier_capping(spark):
    values = [0.0, 1.0, 2.0, 3.0, 100.0]
    users_df = table(
        spark,
        user_id=range(5),
        total_events=values,
        activity_trend=values,
        ad_ratio=0.2,
    )
    assert_values(
        derive_columns(
            users_df,
            scaling.normality_transform(users_df, {"trend": ["activity_trend"]}),
        ),
        "user_id",
        activity_trend=[*map(math.log, [12, 13, 14, 15, 22])],
    )
    logit_formulas = scaling.normality_transform(users_df, {"proportion": ["ad_ratio"]})
    assert_values(
        derive_columns(users_df, logit_formulas), ad_ratio=[math.log(0.25)] * 5
    )
    scaled_df = derive_columns(
        users_df, scaling.robust_scaling(users_df, ["total_events"])
    )
    assert_values(scaled_df, "user_id", total_events=[-1, -0.5, 0, 0.5, 49])
    capped_df = derive_columns(
        users_df, scaling.outlier_capping(users_df, ["total_events"], quantile=0.5)
    )
    assert_values(
        capped_df, "user_id", total_events=[0, 1, 2, 3, 3], capped=[False] * 4 + [True]
    )


def test_classification_report(scored):
    assert_values(
        metrics.classification_report(metrics.confusion_matrix(scored)),
        "label",
        precision=[2 / 3, 1 / 3, 1 / 2, 5 / 9],
        f1=[4 / 7, 2 / 5, 17 / 35, 18 / 35],
        accuracy=[0.5] * 4,
    )


def test_thresholds_top_fractions_and_log_loss(scored):
    assert_values(metrics.best_thresholds(scored), threshold=[0.9], accuracy=[5 / 6])
    accuracy_df = metrics.top_fraction_accuracy(scored, [25, 50])
    assert_values(
        accuracy_df, "percent", accuracy_mean=[0.5, 0.875], accuracy_std=[0, 0.125]
    )
    expected_losses = [
        -math.log(0.9**3 * 0.4) / 2,
        -math.log(0.4 * 0.5 * 0.8 * 0.9) / 4,
    ]
    assert_values(
        metrics.auc_and_log_loss(scored, ["model"]), "fold", log_loss=expected_losses
    )
