from datetime import datetime, timedelta

import pandas as pd
import pytest

from ebbline import schema
from ebbline.features import labels, lifetime, rhythm, sequences, window
from ebbline.operators.joins import find_hot_keys
from ebbline.runtime import materialize
from ebbline.sources.tables import read_log
from tests import made_up
from tests.comparing import assert_same_table, to_pandas

# Synthetic events whose expected features can be computed by hand. User 1 has events exactly at
# the window midpoint, at the window end and 12 hours before churn; user 2 has a single event;
# user 3 has two events with the same timestamp.
FIELDS = ("user_id", "session_id", "ts", "page", "level", "song", "length")
SAMPLE_EVENTS = [
    (1, 10, datetime(2024, 1, 1), "NextSong", "free", "A", 200.0),
    (1, 10, datetime(2024, 1, 1, 0, 30), "Thumbs Up", "free", None, None),
    (1, 11, datetime(2024, 1, 2), "NextSong", "paid", "A", 3000.0),
    (1, 12, datetime(2024, 1, 4, 12), "Roll Advert", "paid", None, None),
    (1, 13, datetime(2024, 1, 8), "Cancel", "paid", None, None),
    (1, 14, datetime(2024, 1, 10, 12), "Cancel", "free", None, None),
    (1, 14, datetime(2024, 1, 11), "Cancellation Confirmation", "free", None, None),
    (2, 20, datetime(2024, 1, 3, 9), "Thumbs Up", "free", None, None),
    (3, 10, datetime(2024, 1, 5, 8), "NextSong", "free", "B", None),
    (3, 10, datetime(2024, 1, 5, 8), "Error", "paid", None, None),
]


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        dict(zip(FIELDS, row, strict=True), event_id=n)
        for n, row in enumerate(SAMPLE_EVENTS)
    ]
    return made_up.make_df(spark, reversed(rows), schema.LOG)


@pytest.fixture(scope="module")
def odd_log(spark, odd_dir):
    return read_log(spark, str(odd_dir / "train_log.parquet"))


def assert_columns(df, **expected):
    actual = to_pandas(df, "user_id")
    for name, values in expected.items():
        assert list(actual[name]) == pytest.approx(values), name


def test_lifetime_features_match_expected_values(events):
    features = lifetime.lifetime_features(events, extra=["churn"])
    assert features.dtypes[1:-1] == list(schema.LIFETIME_FEATURES.items())
    assert len(schema.LIFETIME_FEATURES) == 43
    assert_columns(
        features,
        churn=[1, 0, 0],
        total_sessions=[5, 1, 1],
        total_listen_time=[1400, 0, 0],
        level_changes=[2, 0, 1],
        paid_ratio=[3 / 7, 0, 1 / 2],
        activity_trend=[-1 / 4, 0, -1],
        cancel_page_visits=[1, 0, 0],
        days_active=[11, 1, 1],
        is_paid=[0, 0, 1],
        thumbs_up_ratio=[1 / 2, 0, 0],
        state=["Unknown"] * 3,
    )


def test_window_features_match_expected_values(events):
    features = rhythm.enhanced_features(window.filter_observation_window(events))
    assert len(features.columns) == 1 + 52
    assert_columns(
        features,
        events_in_window=[5, 1, 2],
        actual_days=[7, 0.1, 0.1],
        thumbs_up_ratio=[1 / 2, 1 / 2, 0],
        events_trajectory=[2 / 5, 1 / 2, 1 / 3],
        avg_session_duration=[7.5, 0, 0],
        avg_gap_hours=[56, 0, 0],
        days_with_activity=[4, 1, 1],
    )


def test_offset_period_excludes_start_and_derives_duration_from_its_events(events):
    periods = window.explode_observation_periods(
        events, {"second": window.Period(14, after=7)}
    )
    assert_columns(
        window.window_features(periods), events_in_window=[2], actual_days=[0.5]
    )


def test_daily_series_zero_fills_inactive_days(events):
    series = window.build_daily_series(
        window.filter_observation_window(events, None), length=5
    )
    assert dict(series.collect()) == {
        1: [2, 1, 0, 1, 0],
        2: [1, 0, 0, 0, 0],
        3: [2, 0, 0, 0, 0],
    }


def test_sequences_mask_unknown_pages_and_padding(events):
    vocabulary = sequences.build_page_vocabulary(
        labels.filter_pages(events, ["Cancel"], exclude=True)
    )
    padded = sequences.pad_sequences(
        sequences.event_sequences(events, vocabulary, 6), 6
    )
    row = padded.where("user_id = 1").first()
    assert (row.seq_length, row.tokens) == (5, [1, 2, 1, 3, 0, 0])
    assert (row.gap_hours, row.mask) == ([0, 0, 23, 60, 84, 0], [1, 1, 1, 1, 0, 0])


def test_sequences_are_independent_of_window_group_limit_threshold(spark, odd_dir):
    def build_sequences(threshold: int):
        session = spark.newSession()
        session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
        log = read_log(session, str(odd_dir / "train_log.parquet"))
        return sequences.event_sequences(
            log, materialize(sequences.build_page_vocabulary(log)), 8, None
        )

    assert_same_table(build_sequences(threshold=2), build_sequences(threshold=1000))


def test_unlabelled_users_are_dropped_or_labelled_as_retained(events):
    users = window.get_first_event_times(events)
    labels_df = labels.build_churn_labels(events).where("user_id < 3")
    assert_columns(labels.attach_labels(users, labels_df), churn=[1, 0])
    assert_columns(
        labels.attach_labels(users, labels_df, keep_unlabelled=True), churn=[1, 0, 0]
    )


def test_user_churning_exactly_at_cutoff_is_not_retained(events):
    labels_df = labels.build_churn_labels(events)
    assert (
        labels.filter_retained_users(labels_df, 10).count(),
        labels.filter_retained_users(labels_df, 9.9).count(),
    ) == (2, 3)


def test_splitting_hot_keys_preserves_order_dependent_features(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 40)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    log = read_log(session, str(odd_dir / "train_log.parquet"))
    totals = materialize(lifetime.activity_totals(log))
    assert (
        dict(find_hot_keys(totals, schema.USER_KEY, "total_events").collect())[
            made_up.SHARED_ACCOUNT_ID
        ]
        > 9
    )
    chunked_features = lifetime.build_order_dependent_features(
        log, totals, always_whole=0
    )
    assert_same_table(
        chunked_features, lifetime.build_order_dependent_features(log, totals)
    )


def test_active_days_are_counted_in_windows_of_any_length(spark):
    days = [0, 31, 32, 63, 63, 64, 127, 128]
    rows = [{"user_id": 1, "ts": made_up.START + timedelta(days=day)} for day in days]
    window_events = window.filter_observation_window(
        made_up.make_df(spark, rows, schema.LOG), 128
    )
    active_days = rhythm.count_active_days(
        rhythm.aggregate_window_sessions(window_events, 128), 128
    )
    assert_columns(active_days, days_with_activity=[7], days_inactive=[121])
