"""Feature and event sequence queries over each user's first seven days."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.features import rhythm, sequences, sessions, window
from ebbline.operators.joins import union_tagged
from ebbline.plans import feature_store
from ebbline.plans.steps import labelled_window_features
from ebbline.queries.folder import BOTH_LOGS_SQL, Tables
from ebbline.queries.histories import CHURN_LABELS_SQL
from ebbline.runtime import materialize


def first_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each training user's observation window."""
    return window.get_first_event_times(Tables(spark, data_dir).log())


FIRST_EVENT_TIMES_SQL = f"SELECT user_id, first_ts FROM ({CHURN_LABELS_SQL})"


def observation_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events from each training user's first seven days."""
    return window.filter_observation_window(Tables(spark, data_dir).log())


_WEEK_SQL = """
SELECT *, (epoch_us(ts) - epoch_us(min(ts) OVER (PARTITION BY user_id))) / 86400e6
              AS days_since_start
FROM {log} WHERE user_id IS NOT NULL QUALIFY days_since_start <= 7
"""
OBSERVATION_WINDOW_SQL = _WEEK_SQL.format(log="train_log")


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 29 base features from each training user's first week."""
    return window.window_features(observation_window(spark, data_dir))


_BASE_SQL = f"""
SELECT *, events_in_window / actual_days AS events_per_day,
       songs_in_window / actual_days AS songs_per_day,
       sessions_in_window / actual_days AS sessions_per_day,
       thumbs_up / (thumbs_up + thumbs_down + 1) AS thumbs_up_ratio,
       thumbs_down / (thumbs_up + thumbs_down + 1) AS thumbs_down_ratio,
       errors / (events_in_window + 1) AS error_rate, ads / (events_in_window + 1) AS ad_rate,
       help_visits / (events_in_window + 1) AS help_rate,
       songs_in_window / (sessions_in_window + 1) AS songs_per_session,
       ads / (songs_in_window + 1) AS ads_per_song,
       unique_songs / (songs_in_window + 1) AS song_variety,
       unique_artists / (songs_in_window + 1) AS artist_variety
FROM (
    SELECT user_id, count(*) AS events_in_window, count(DISTINCT session_id) AS sessions_in_window,
           count(song) AS songs_in_window, count(DISTINCT song) AS unique_songs,
           count(DISTINCT artist) AS unique_artists,
           count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
           count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (page = 'Add to Playlist') AS add_to_playlist,
           count(*) FILTER (page = 'Add Friend') AS add_friend,
           count(*) FILTER (page = 'Error') AS errors,
           count(*) FILTER (page = 'Help') AS help_visits,
           count(*) FILTER (page = 'Roll Advert') AS ads,
           count(*) FILTER (page = 'Home') AS home_visits,
           count(*) FILTER (page = 'Settings') AS settings_visits,
           count(*) FILTER (page = 'Downgrade') AS downgrades,
           count(*) FILTER (page = 'Upgrade') AS upgrades,
           greatest(max(days_since_start), 0.1) AS actual_days
    FROM ({_WEEK_SQL}) GROUP BY user_id
)
"""
WINDOW_FEATURES_SQL = _BASE_SQL.format(log="train_log")


def network_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the neural network's training table: 25 first-week features and the churn label."""
    events = Tables(spark, data_dir).log()
    labelled = labelled_window_features(
        events, window.window_features, window.WINDOW_DAYS
    )
    return labelled.select("user_id", *window.NETWORK_FEATURES, "churn")


NETWORK_TRAINING_TABLE_SQL = f"""
SELECT * EXCLUDE (help_rate, songs_per_session, song_variety, artist_variety)
FROM ({WINDOW_FEATURES_SQL}) JOIN (SELECT user_id, churn FROM ({CHURN_LABELS_SQL})) USING (user_id)
"""


def compact_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 18 compact features from each training user's first week."""
    return window.compact_features(observation_window(spark, data_dir))


COMPACT_WINDOW_FEATURES_SQL = f"""
SELECT user_id, events_in_window AS events, sessions_in_window AS sessions,
       songs_in_window AS songs, thumbs_up, thumbs_down, ads, downgrades, errors, actual_days,
       ln(1 + events) AS log_events, ln(1 + sessions) AS log_sessions, ln(1 + songs) AS log_songs,
       events_per_day, songs_per_day, ad_rate, thumbs_down_ratio AS thumbs_down_rate,
       ads_per_song, error_rate
FROM ({WINDOW_FEATURES_SQL})
"""


def trajectory_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity in the second half of each training user's first week to the first half."""
    return rhythm.build_trajectory_features(
        rhythm.aggregate_window_sessions(observation_window(spark, data_dir))
    )


_TRAJECTORY_SQL = f"""
SELECT user_id, (count(*) FILTER (late) + 1) / (count(*) FILTER (early) + 1) AS events_trajectory,
       (count(song) FILTER (late) + 1) / (count(song) FILTER (early) + 1) AS songs_trajectory,
       (count(DISTINCT session_id) FILTER (late) + 1)
           / (count(DISTINCT session_id) FILTER (early) + 1) AS sessions_trajectory,
       count(*) FILTER (late) - count(*) FILTER (early) AS events_change,
       count(song) FILTER (late) - count(song) FILTER (early) AS songs_change,
       (count(*) FILTER (late AND page = 'Thumbs Down') + 1)
           / (count(*) FILTER (early AND page = 'Thumbs Down') + 1) AS thumbs_down_trajectory,
       bool_or(late)::INT AS has_late_activity
FROM (SELECT *, days_since_start <= 3.5 AS early, NOT early AS late FROM ({_WEEK_SQL}))
GROUP BY user_id
"""
TRAJECTORY_FEATURES_SQL = _TRAJECTORY_SQL.format(log="train_log")


def session_quality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first-week session length, variability, errors and dislikes per training user."""
    return sessions.session_quality(
        rhythm.aggregate_window_sessions(observation_window(spark, data_dir))
    )


_QUALITY_SQL = f"""
SELECT user_id, coalesce(avg(duration), 0) AS avg_session_duration,
       coalesce(stddev_samp(duration), 0) AS std_session_duration,
       coalesce(max(duration), 0) AS max_session_duration,
       coalesce(min(duration), 0) AS min_session_duration,
       coalesce(avg(songs), 0) AS avg_songs_per_session,
       coalesce(stddev_samp(songs), 0) AS std_songs_per_session,
       coalesce(avg(failed::INT), 0) AS pct_sessions_with_errors,
       coalesce(avg(disliked::INT), 0) AS pct_sessions_with_thumbs_down,
       std_session_duration / (avg_session_duration + 0.1) AS session_duration_cv
FROM (SELECT DISTINCT user_id FROM ({_WEEK_SQL})) LEFT JOIN (
    SELECT user_id, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60e6 AS duration,
           count(song) AS songs, bool_or(page = 'Error') AS failed,
           bool_or(page = 'Thumbs Down') AS disliked
    FROM ({_WEEK_SQL}) WHERE session_id IS NOT NULL GROUP BY user_id, session_id
) USING (user_id) GROUP BY user_id
"""
SESSION_QUALITY_FEATURES_SQL = _QUALITY_SQL.format(log="train_log")


def session_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours between sessions and active and inactive days in each user's first week."""
    first_week_sessions = rhythm.aggregate_window_sessions(
        observation_window(spark, data_dir)
    )
    return rhythm.build_gap_features(materialize(first_week_sessions))


_GAPS_SQL = f"""
SELECT user_id, coalesce(avg(gap), 0) AS avg_gap_hours, coalesce(max(gap), 0) AS max_gap_hours,
       coalesce(stddev_samp(gap), 0) AS std_gap_hours, count(gap) AS num_gaps, days_with_activity,
       7 - days_with_activity AS days_inactive, days_with_activity / 7 AS pct_days_active
FROM (
    SELECT user_id, count(DISTINCT floor(days_since_start)) AS days_with_activity
    FROM ({_WEEK_SQL}) GROUP BY user_id
) LEFT JOIN (
    SELECT user_id,
           (opened - lag(opened) OVER (PARTITION BY user_id ORDER BY opened)) / 3600e6 AS gap
    FROM (SELECT user_id, epoch_us(min(ts)) AS opened FROM ({_WEEK_SQL})
          WHERE session_id IS NOT NULL GROUP BY user_id, session_id)
) USING (user_id) GROUP BY user_id, days_with_activity
"""
SESSION_GAP_FEATURES_SQL = _GAPS_SQL.format(log="train_log")


def enhanced_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 52 first-week features for both splits, with churn labels for training users."""
    tables = Tables(spark, data_dir)
    train = labelled_window_features(
        tables.log(), rhythm.enhanced_features, window.WINDOW_DAYS
    )
    test = rhythm.enhanced_features(
        window.filter_observation_window(tables.log("test"))
    )
    return union_tagged({"train": train, "test": test})


_ENHANCED_SQL = f"""
SELECT * FROM ({_BASE_SQL}) JOIN ({_TRAJECTORY_SQL}) USING (user_id)
JOIN ({_QUALITY_SQL}) USING (user_id) JOIN ({_GAPS_SQL}) USING (user_id)
"""
ENHANCED_WINDOW_FEATURES_SQL = f"""
SELECT 'train' AS split, * FROM ({_ENHANCED_SQL.format(log="train_log")})
JOIN (SELECT user_id, churn FROM ({CHURN_LABELS_SQL})) USING (user_id)
UNION ALL BY NAME SELECT 'test' AS split, * FROM ({_ENHANCED_SQL.format(log="test_log")})
"""


def page_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a token ID to each page in the training log, in order of first appearance."""
    return sequences.build_page_vocabulary(Tables(spark, data_dir).log())


PAGE_VOCABULARY_SQL = """
SELECT page, (row_number() OVER (ORDER BY min(arrival)))::INT AS token, min(ts) AS first_ts
FROM (SELECT *, row_number() OVER (ORDER BY ts, event_id) AS arrival FROM train_log) GROUP BY page
"""


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the first 200 events of each user's first week as padded tokens and gaps in hours."""
    return Tables(spark, data_dir).run(
        feature_store.event_sequence_job, "train_log", "test_log"
    )


EVENT_SEQUENCES_SQL = f"""
SELECT split, user_id, count(*)::INT AS seq_length,
       list_resize(list(coalesce(token, 0) ORDER BY step), 200, 0) AS tokens,
       list_resize(list(least(coalesce(gap, 0), 168)::INT ORDER BY step), 200, 0) AS gap_hours,
       list_resize(list((token IS NOT NULL)::INT ORDER BY step), 200, 0) AS mask
FROM (
    SELECT *, row_number() OVER timeline AS step,
           floor((epoch_us(ts) - epoch_us(lag(ts) OVER timeline)) / 3600e6) AS gap
    FROM ({BOTH_LOGS_SQL}) WHERE user_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY split, user_id ORDER BY ts, event_id)
    QUALIFY step <= 200 AND ts <= min(ts) OVER timeline + INTERVAL 7 DAY
) LEFT JOIN ({PAGE_VOCABULARY_SQL}) USING (page) GROUP BY split, user_id
"""
