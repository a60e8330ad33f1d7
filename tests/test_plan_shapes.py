"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from ebbline.features import lifetime, sequences, sessions, smoothed, window
from ebbline.queries.folder import Tables
from ebbline.runtime import materialize
from tests.comparing import physical_plan

FORBIDDEN_PLAN_PATTERN = r"Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|collect_|percentile|\bmode\("


@pytest.fixture(scope="module")
def events(spark_at_scale, odd_dir):
    return Tables(spark_at_scale, str(odd_dir)).log()


def columns_read(df) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: (.*)", physical_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def test_feature_groups_prune_columns_and_push_down_filters(events):
    variety = lifetime.listening_variety(events)
    assert columns_read(variety) == [{"user_id", "page", "song", "artist"}]
    assert "EqualTo(page,NextSong)" in physical_plan(variety)
    assert columns_read(lifetime.session_sizes(events)) == [{"user_id", "session_id"}]


@pytest.mark.parametrize(
    "build",
    [
        lifetime.lifetime_features,
        smoothed.modal_profile,
        sessions.session_trends,
        lambda events: window.window_features(window.filter_observation_window(events)),
    ],
)
def test_feature_plans_avoid_python_udfs_and_unbounded_aggregates(events, build):
    assert not re.findall(FORBIDDEN_PLAN_PATTERN, physical_plan(build(events)))


@pytest.mark.parametrize("build", [lifetime.activity_totals, sessions.session_table])
def test_totals_use_hash_aggregation_with_one_shuffle(events, build):
    plan = physical_plan(build(events))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "Sort" not in plan


def test_sequences_are_truncated_before_shuffle(events):
    sequences_df = sequences.event_sequences(
        events, materialize(sequences.build_page_vocabulary(events))
    )
    assert "row_number(), 200, Partial" in physical_plan(sequences_df)


@pytest.fixture
def log_scans(events, monkeypatch) -> list[int]:
    """Record the number of Parquet scans in each plan executed while building a result."""
    scan_counts = []

    def track_scans(action):
        def wrapper(df):
            scan_counts.append(len(columns_read(df)))
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            type(events), name, track_scans(getattr(type(events), name))
        )
    return scan_counts


def test_lifetime_features_scan_the_log_four_times(events, log_scans):
    features = lifetime.lifetime_features(events)
    assert sum(log_scans) + len(columns_read(features)) == 4


def test_split_accounts_use_one_scan_and_reuse_join_shuffle(events):
    totals = materialize(lifetime.activity_totals(events))
    features = lifetime.build_order_dependent_features(events, totals, always_whole=0)
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", physical_plan(features))
    assert (
        len(columns_read(features))
        == sum("event_id" in columns for columns in shuffle_inputs)
        == 1
    )


def test_salted_observation_window_needs_no_extra_scan_to_count_keys(events, log_scans):
    window_events = window.filter_observation_window(events)
    assert sum(log_scans) + len(
        columns_read(window_events)
    ) == 2 and "_lane" in physical_plan(window_events)
