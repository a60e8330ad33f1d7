"""Label and feature queries over full user histories and point-in-time snapshots."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.features import labels, lifetime, smoothed, snapshots
from ebbline.operators.joins import join_feature_tables
from ebbline.plans import feature_store
from ebbline.queries.folder import Tables
from ebbline.runtime import materialize
from ebbline.schema import (
    CANCEL_PAGE,
    CHURN_PAGE,
    LIFETIME_FEATURES,
    PAGE_COLUMNS,
    USER_KEY,
)


def cancellation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Cancel and Cancellation Confirmation page events."""
    return labels.filter_pages(Tables(spark, data_dir).log(), [CANCEL_PAGE, CHURN_PAGE])


CANCELLATION_EVENTS_SQL = """
SELECT * FROM train_log WHERE page IN ('Cancel', 'Cancellation Confirmation')
"""


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training user's churn label, churn time, and first and last event times."""
    return labels.build_churn_labels(Tables(spark, data_dir).log())


_LABELS_SQL = """
SELECT user_id, max((page = 'Cancellation Confirmation')::INT) AS churn,
       min(ts) FILTER (page = 'Cancellation Confirmation') AS churn_ts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {log} WHERE user_id IS NOT NULL GROUP BY user_id
"""
CHURN_LABELS_SQL = _LABELS_SQL.format(log="train_log")


def leak_safe_cancel_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Cancel page visits per user: in total, and more than 12 and 48 hours before churn."""
    return labels.count_leak_safe_visits(
        Tables(spark, data_dir).log(), cutoffs_hours=(12, 48)
    )


_VISITS_SQL = f"""
SELECT user_id, churn, count(*) FILTER (page = 'Cancel') AS all_visits,
       count(*) FILTER (page = 'Cancel' AND (churn = 0 OR ts < churn_ts - INTERVAL 12 HOUR))
           AS visits_12h,
       count(*) FILTER (page = 'Cancel' AND (churn = 0 OR ts < churn_ts - INTERVAL 48 HOUR))
           AS visits_48h
FROM {{log}} JOIN ({_LABELS_SQL}) USING (user_id) GROUP BY user_id, churn
"""
LEAK_SAFE_CANCEL_VISITS_SQL = _VISITS_SQL.format(log="train_log")


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's event and session counts, view counts for 13 pages, gender and state."""
    events = Tables(spark, data_dir).log()
    builders = (lifetime.totals_and_details, lifetime.session_sizes)
    return join_feature_tables(
        USER_KEY, *(builder(events) for builder in builders)
    ).select(
        "user_id", "total_events", "total_sessions", *PAGE_COLUMNS, "gender", "state"
    )


_PAGE_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (page = '{page}') AS {column}"
    for column, page in PAGE_COLUMNS.items()
)
_PROFILE_SQL = rf"""
SELECT * EXCLUDE (home),
       CASE WHEN contains(home, ',')
            THEN left(regexp_replace(split_part(home, ',', -1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 2)
            ELSE 'Unknown' END AS state
FROM (
    SELECT user_id, count(*) AS total_events, count(DISTINCT session_id) AS total_sessions,
           {_PAGE_COUNTS_SQL},
           coalesce(first(gender ORDER BY ts, event_id) FILTER (gender IS NOT NULL), 'Unknown')
               AS gender,
           first(location ORDER BY ts, event_id) FILTER (location IS NOT NULL) AS home
    FROM {{log}} WHERE user_id IS NOT NULL GROUP BY user_id
)
"""
USER_PROFILE_SQL = _PROFILE_SQL.format(log="train_log")


def session_and_listening_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session length, listening volume and listening diversity statistics per user."""
    events = Tables(spark, data_dir).log()
    builders = (
        lifetime.activity_totals,
        lifetime.session_sizes,
        lifetime.listening_variety,
    )
    return join_feature_tables(
        USER_KEY, *(builder(events) for builder in builders)
    ).select(
        "user_id",
        "avg_session_length",
        "max_session_length",
        "std_session_length",
        "total_songs",
        "unique_songs",
        "unique_artists",
        "avg_song_length",
        "total_listen_time",
        "std_song_length",
    )


_LISTENING_SQL = """
SELECT user_id, coalesce(avg_size, 0) AS avg_session_length,
       coalesce(max_size, 0) AS max_session_length, coalesce(std_size, 0) AS std_session_length,
       plays.* EXCLUDE (user_id)
FROM (
    SELECT user_id, count(*) FILTER (played) AS total_songs,
           count(DISTINCT song) FILTER (played) AS unique_songs,
           count(DISTINCT artist) FILTER (played) AS unique_artists,
           coalesce(avg(capped) FILTER (played), 0) AS avg_song_length,
           coalesce(sum(capped) FILTER (played), 0) AS total_listen_time,
           coalesce(stddev_samp(capped) FILTER (played), 0) AS std_song_length
    FROM (SELECT *, page = 'NextSong' AS played, if(length > 1200, 1200, length) AS capped
          FROM {log})
    WHERE user_id IS NOT NULL GROUP BY user_id
) plays LEFT JOIN (
    SELECT user_id, avg(size) AS avg_size, max(size) AS max_size, stddev_samp(size) AS std_size
    FROM (SELECT user_id, count(*) AS size FROM {log}
          WHERE session_id IS NOT NULL GROUP BY user_id, session_id)
    GROUP BY user_id
) USING (user_id)
"""
SESSION_AND_LISTENING_STATS_SQL = _LISTENING_SQL.format(log="train_log")


def level_and_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's subscription changes, paid ratio, current level and activity trend."""
    events = Tables(spark, data_dir).log()
    totals = materialize(lifetime.activity_totals(events))
    return join_feature_tables(
        USER_KEY, totals, lifetime.build_order_dependent_features(events, totals)
    ).select("user_id", "level_changes", "paid_ratio", "is_paid", "activity_trend")


_TREND_SQL = """
SELECT user_id, count(*) FILTER (step > 1 AND level IS DISTINCT FROM previous) AS level_changes,
       count(*) FILTER (level = 'paid') / count(*) AS paid_ratio,
       coalesce(last(level ORDER BY step) FILTER (level IS NOT NULL) = 'paid', false)::INT
           AS is_paid,
       if(count(*) = 1, 0,
          (count(*) FILTER (NOT early) - count(*) FILTER (early)) / count(*) FILTER (early))
           AS activity_trend
FROM (
    SELECT user_id, level, row_number() OVER timeline AS step, lag(level) OVER timeline AS previous,
           2 * epoch_us(ts) <= epoch_us(min(ts) OVER whole) + epoch_us(max(ts) OVER whole) AS early
    FROM {log} WHERE user_id IS NOT NULL
    WINDOW whole AS (PARTITION BY user_id), timeline AS (PARTITION BY user_id ORDER BY ts, event_id)
) GROUP BY user_id
"""
LEVEL_AND_TREND_SQL = _TREND_SQL.format(log="train_log")


def lifetime_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's tenure, daily rates, upgrade and downgrade flags, and per-song ratios."""
    return lifetime.compute_lifetime_ratios(Tables(spark, data_dir).log())


_RATIOS_SQL = f"""
SELECT user_id, days_active, days_since_registration,
       events / days_active AS events_per_day, songs / days_active AS songs_per_day,
       (page_downgrade > 0)::INT AS has_downgrade, (page_upgrade > 0)::INT AS has_upgrade,
       page_error / events AS error_rate,
       if(songs = 0, 0, page_thumbs_up / songs) AS thumbs_up_ratio,
       if(songs = 0, 0, page_thumbs_down / songs) AS thumbs_down_ratio,
       if(songs = 0, 0, page_add_to_playlist / songs) AS playlist_add_ratio,
       if(songs = 0, 0, page_roll_advert / songs) AS ad_ratio,
       songs / greatest(titles, 1) AS song_repeat_ratio
FROM (
    SELECT user_id, count(*) AS events, count(*) FILTER (page = 'NextSong') AS songs,
           {_PAGE_COUNTS_SQL},
           count(DISTINCT song) FILTER (page = 'NextSong') AS titles,
           1 + floor((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6)::BIGINT AS days_active,
           coalesce(floor((epoch_us(max(ts)) - epoch_us(
               first(registration ORDER BY ts, event_id) FILTER (registration IS NOT NULL)
           )) / 86400e6), 0)::BIGINT AS days_since_registration
    FROM {{log}} WHERE user_id IS NOT NULL GROUP BY user_id
)
"""
LIFETIME_RATIOS_SQL = _RATIOS_SQL.format(log="train_log")

# Selects the 43 lifetime features, churn label and last event timestamp per user in `{log}`.
LIFETIME_TEMPLATE = f"""
SELECT user_id, {", ".join(LIFETIME_FEATURES)}, churn, last_ts
FROM ({_LABELS_SQL})
JOIN (SELECT user_id, {{visits}} AS cancel_page_visits FROM ({_VISITS_SQL})) USING (user_id)
JOIN ({_PROFILE_SQL}) USING (user_id) JOIN ({_LISTENING_SQL}) USING (user_id)
JOIN ({_TREND_SQL}) USING (user_id) JOIN ({_RATIOS_SQL}) USING (user_id)
"""


def lifetime_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 43 lifetime features for the train and test logs."""
    return Tables(spark, data_dir).run(
        feature_store.lifetime_feature_job, "train_log", "test_log"
    )


LIFETIME_FEATURE_JOB_SQL = f"""
SELECT 'train' AS split, * EXCLUDE (last_ts)
FROM ({LIFETIME_TEMPLATE.format(log="train_log", visits="visits_12h")})
UNION ALL BY NAME
SELECT 'test' AS split, * EXCLUDE (last_ts, churn)
FROM ({LIFETIME_TEMPLATE.format(log="test_log", visits="all_visits")})
"""


def features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime features and recency as of ten days before the end of the log."""
    events = Tables(spark, data_dir).log()
    return snapshots.features_as_of(events, snapshots.days_before_end(events, 10))


FEATURES_AS_OF_SQL = f"""
WITH past AS (SELECT * FROM train_log WHERE ts <= (SELECT max(ts) - INTERVAL 10 DAY FROM train_log))
SELECT user_id, (SELECT max(ts) - INTERVAL 10 DAY FROM train_log) AS cutoff,
       * EXCLUDE (user_id, churn, last_ts),
       floor(((SELECT epoch_us(max(ts)) FROM train_log) - epoch_us(last_ts)) / 86400e6)::BIGINT - 10
           AS days_since_last_activity
FROM ({LIFETIME_TEMPLATE.format(log="past", visits="visits_12h")})
"""


def temporal_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build three snapshots per churner (1 to 10 days before churn) and one per retained user."""
    return snapshots.temporal_slices(Tables(spark, data_dir).log())


def modal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's lifetime counts, fractional tenure, and most frequent gender and level."""
    return smoothed.modal_profile(Tables(spark, data_dir).log())


MODAL_PROFILE_SQL = """
SELECT user_id, count(*) AS total_events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT song) AS unique_songs, count(DISTINCT artist) AS unique_artists,
       count(*) FILTER (page = 'NextSong') AS songs,
       count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Error') AS errors,
       count(*) FILTER (page = 'Downgrade') AS downgrades,
       count(*) FILTER (page = 'Add to Playlist') AS add_playlist,
       count(*) FILTER (page = 'Home') AS home,
       coalesce(first(gender ORDER BY gender_rows DESC, gender), 'Unknown') AS gender,
       coalesce(first(level ORDER BY level_rows DESC, level), 'Unknown') AS level,
       greatest((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6, 0.1) AS days_active,
       (epoch_us(max(ts)) - epoch_us(
           first(registration ORDER BY ts, event_id) FILTER (registration IS NOT NULL)
       )) / 86400e6 AS account_age
FROM (
    SELECT *, count(gender) OVER (PARTITION BY user_id, gender) AS gender_rows,
           count(level) OVER (PARTITION BY user_id, level) AS level_rows
    FROM train_log WHERE user_id IS NOT NULL
) GROUP BY user_id
"""


def smoothed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 22 lifetime features per user, with smoothed ratio denominators."""
    features = smoothed.build_smoothed_features(modal_profile(spark, data_dir))
    return features.drop(*smoothed.MODAL_ATTRIBUTES)


SMOOTHED_FEATURES_SQL = f"""
SELECT user_id, ln(1 + total_events) AS log_events, ln(1 + days_active) AS log_days,
       ln(1 + sessions) AS log_sessions, ln(1 + songs) AS log_songs,
       total_events / days_active AS events_per_day, sessions / days_active AS sessions_per_day,
       total_events / (sessions + 1) AS events_per_session,
       songs / (total_events + 1) AS music_ratio, thumbs_up / (total_events + 1) AS thumbs_up_rate,
       thumbs_down / (total_events + 1) AS thumbs_down_rate,
       errors / (total_events + 1) AS error_rate, add_playlist / (songs + 1) AS playlist_rate,
       home / (total_events + 1) AS home_rate, unique_songs / (songs + 1) AS song_diversity,
       unique_artists / (songs + 1) AS artist_diversity,
       thumbs_up / (thumbs_down + 1) AS thumbs_ratio,
       thumbs_up_rate - thumbs_down_rate + playlist_rate AS engagement,
       error_rate + thumbs_down_rate AS negative, (downgrades > 0)::INT AS has_downgrade,
       thumbs_up, thumbs_down, downgrades
FROM ({MODAL_PROFILE_SQL})
"""
