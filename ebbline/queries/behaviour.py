"""Queries that analyse user behaviour and compare churners with non-churners."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis import change_points, churners, journeys, matching
from ebbline.features import disengagement, labels, outcomes, sessions
from ebbline.queries.folder import Tables
from ebbline.queries.histories import (
    CHURN_LABELS_SQL,
    LIFETIME_RATIOS_SQL,
    USER_PROFILE_SQL,
)
from ebbline.runtime import materialize


def activity_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise class sizes, weights, activity and Upgrade/Downgrade visitors by churn label."""
    return churners.activity_by_label(Tables(spark, data_dir).log())


ACTIVITY_BY_LABEL_SQL = f"""
WITH people AS (SELECT * FROM ({CHURN_LABELS_SQL}) JOIN ({USER_PROFILE_SQL}) USING (user_id))
SELECT churn, count(*) AS users, count(*) / (SELECT count(*) FROM people) AS share,
       (SELECT count(*) FROM people) / (2 * count(*)) AS balanced_weight,
       (SELECT count(*) FROM people WHERE churn = 0) / count(*) AS relative_weight,
       avg(total_events) AS mean_events, median(total_events) AS median_events,
       count(*) FILTER (page_downgrade > 0) AS downgrade_users,
       count(*) FILTER (page_upgrade > 0) AS upgrade_users,
       downgrade_users / users AS downgrade_share, upgrade_users / users AS upgrade_share
FROM people GROUP BY churn
"""


def cancel_to_churn_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all users who visit Cancel also confirm, and measure the time to confirm."""
    return churners.cancel_to_churn_lag(Tables(spark, data_dir).log())


CANCEL_TO_CHURN_LAG_SQL = """
SELECT count(opened) AS cancel_users, count(confirmed) AS confirm_users, count(wait) AS both_users,
       cancel_users = both_users AND confirm_users = both_users AS same_users,
       median(wait) AS median_seconds, avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM (
    SELECT min(ts) FILTER (page = 'Cancel') AS opened,
           min(ts) FILTER (page = 'Cancellation Confirmation') AS confirmed,
           (epoch_us(confirmed) - epoch_us(opened)) / 1e6 AS wait
    FROM train_log WHERE user_id IS NOT NULL GROUP BY user_id
)
"""


def churner_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count churners by latest subscription plan and by gender."""
    return churners.churner_breakdown(Tables(spark, data_dir).log())


CHURNER_BREAKDOWN_SQL = """
SELECT attribute, coalesce(known, 'Unknown') AS value, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
    SELECT unnest(['level', 'gender']) AS attribute,
           unnest([last(level ORDER BY ts, event_id) FILTER (level IS NOT NULL),
                   first(gender ORDER BY ts, event_id) FILTER (gender IS NOT NULL)]) AS known
    FROM train_log WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING bool_or(page = 'Cancellation Confirmation')
) GROUP BY attribute, value
"""


def churn_rate_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate by days-active bucket, exposing target leakage in lifetime features."""
    return churners.churn_rate_by_days_active(Tables(spark, data_dir).log())


CHURN_RATE_BY_BUCKET_SQL = f"""
SELECT bucket, lower_edge, upper_edge, count(user_id) AS users,
       count(*) FILTER (churn = 1) AS churners, avg(churn) AS churn_rate
FROM (VALUES (1, 0, 16), (2, 16, 32), (3, 32, 41), (4, 41, 46), (5, 46, 50))
     bands(bucket, lower_edge, upper_edge)
LEFT JOIN (SELECT * FROM ({CHURN_LABELS_SQL}) JOIN ({LIFETIME_RATIOS_SQL}) USING (user_id))
     ON days_active > lower_edge AND days_active <= upper_edge
GROUP BY bucket, lower_edge, upper_edge
"""


def tenure_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare eventual churners with non-churners at 7 and 14 days of tenure, by start week."""
    return churners.compare_activity_by_tenure(Tables(spark, data_dir).log())


TENURE_COMPARISON_SQL = f"""
WITH milestones AS (
    SELECT *, date_trunc('week', first_ts)::DATE AS start_week,
           first_ts + to_days(tenure_days) AS milestone
    FROM (SELECT *, unnest([7, 14]) AS tenure_days FROM ({CHURN_LABELS_SQL}))
)
SELECT start_week, tenure_days, churn, count(*) AS users, avg(events) AS avg_events,
       avg(sessions) AS avg_sessions, avg(songs) AS avg_songs, avg(thumbs_down) AS avg_thumbs_down,
       avg(ads) AS avg_ads, avg(downgrades) AS avg_downgrades
FROM (
    SELECT start_week, tenure_days, churn, count(*) AS events,
           count(DISTINCT session_id) AS sessions, count(song) AS songs,
           count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
           count(*) FILTER (page = 'Roll Advert') AS ads,
           count(*) FILTER (page = 'Downgrade') AS downgrades
    FROM milestones JOIN train_log USING (user_id)
    WHERE ts <= milestone AND milestone <= (SELECT max(ts) FROM train_log)
      AND (churn = 0 OR churn_ts > milestone)
    GROUP BY user_id, start_week, tenure_days, churn
) GROUP BY start_week, tenure_days, churn
"""


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training log session with its duration and song, vote, error and ad counts."""
    return sessions.session_table(Tables(spark, data_dir).log())


SESSION_STATS_SQL = """
SELECT user_id, session_id, min(ts) AS start_ts, max(ts) AS end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 60e6 AS duration_minutes,
       count(*) AS events, count(song) AS songs, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
       count(*) FILTER (page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (page = 'Error') AS errors, count(*) FILTER (page = 'Roll Advert') AS ads,
       last(page ORDER BY ts, event_id) = 'Logout' AS ended_with_logout
FROM train_log WHERE user_id IS NOT NULL AND session_id IS NOT NULL GROUP BY user_id, session_id
"""


def session_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's session duration trend and error, thumbs-down and logout rates."""
    return sessions.session_trends(Tables(spark, data_dir).log())


SESSION_TRENDS_SQL = f"""
SELECT user_id, count(*) AS sessions, avg(duration_minutes) FILTER (number <= 3) AS first3_minutes,
       avg(duration_minutes) FILTER (number > total - 3) AS last3_minutes,
       if(count(*) = 1, 0, regr_slope(duration_minutes, number)) AS slope,
       sum(errors) / count(*) AS errors_per_session,
       sum(thumbs_down) / count(*) AS thumbs_down_per_session,
       avg(ended_with_logout::INT) AS logout_share, weekend_ratio
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_ts, session_id) AS number,
           count(*) OVER (PARTITION BY user_id) AS total
    FROM ({SESSION_STATS_SQL})
) JOIN (
    SELECT user_id, count(*) FILTER (isodow(ts) >= 6) / (1 + count(*) FILTER (isodow(ts) < 6))
                        AS weekend_ratio
    FROM train_log WHERE session_id IS NOT NULL GROUP BY user_id
) USING (user_id) GROUP BY user_id, weekend_ratio
"""


def later_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label churn, downgrade, halved engagement and long absence after each user's first week."""
    events = Tables(spark, data_dir).log()
    return outcomes.build_post_window_outcomes(
        events, materialize(labels.build_churn_labels(events))
    )


LATER_OUTCOMES_SQL = f"""
WITH aged AS (
    SELECT user_id, churn, page, (epoch_us(ts) - epoch_us(first_ts)) / 86400e6 AS age,
           (epoch_us(coalesce(churn_ts, (SELECT max(ts) FROM train_log))) - epoch_us(first_ts))
               / 86400e6 AS final_age
    FROM train_log JOIN ({CHURN_LABELS_SQL}) USING (user_id)
    WHERE first_ts + INTERVAL 14 DAY <= (SELECT max(ts) FROM train_log)
)
SELECT user_id, churn, bool_or(age > 7 AND page = 'Downgrade')::INT AS downgrade,
       (count(*) FILTER (age > 7 AND age <= 14) < count(*) FILTER (age <= 7) / 2)::INT
           AS halved_engagement,
       bool_or(next_age - greatest(age, 7) > 7)::INT AS long_absence
FROM (
    SELECT *, coalesce(lead(age) OVER (PARTITION BY user_id ORDER BY age), final_age) AS next_age
    FROM aged WHERE final_age > 7 AND age <= final_age
) GROUP BY user_id, churn
"""


def churner_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each churner with the nearest non-churner by account age, plan and gender."""
    return matching.match_churners(Tables(spark, data_dir).cohort())


CHURNER_MATCHING_SQL = """
WITH people AS (
    SELECT *, days_since_registration AS age, coalesce(gender, 'Unknown') AS sex FROM train_cohort
    WHERE days_since_registration IS NOT NULL AND is_paid IS NOT NULL
)
SELECT c.user_id, s.user_id AS match_id,
       (c.age - s.age) * (c.age - s.age) + (c.is_paid - s.is_paid) * (c.is_paid - s.is_paid)
           + (c.sex != s.sex)::INT AS distance,
       c.thumbs_down_ratio - s.thumbs_down_ratio AS thumbs_down_ratio_diff,
       c.ad_ratio - s.ad_ratio AS ad_ratio_diff, c.error_rate - s.error_rate AS error_rate_diff,
       c.events_per_day - s.events_per_day AS events_per_day_diff
FROM people c LEFT JOIN people s ON s.churn = 0 WHERE c.churn = 1
QUALIFY row_number() OVER (PARTITION BY c.user_id ORDER BY distance, s.user_id) = 1
"""


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each user's daily activity."""
    return change_points.detect_activity_change_points(Tables(spark, data_dir).log())


def early_late_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare song, session and thumbs-up rates in the first and last 40% of each user's events."""
    return disengagement.compute_early_late_change(Tables(spark, data_dir).log())


EARLY_LATE_CHANGE_SQL = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS place,
           count(*) OVER (PARTITION BY user_id) AS n
    FROM train_log WHERE user_id IS NOT NULL
), periods AS (
    SELECT user_id, place <= 2 * n // 5 AS early, count(*) AS events,
           greatest((epoch_us(max(ts)) - epoch_us(min(ts))) / 86400e6, 0.1) AS spanned,
           count(song) / spanned AS songs, 7 * count(DISTINCT session_id) / spanned AS visits,
           count_if(page = 'Thumbs Up') / (count_if(page IN ('Thumbs Up', 'Thumbs Down')) + 1) AS up
    FROM ranked WHERE place <= 2 * n // 5 OR place > n - 2 * n // 5 GROUP BY 1, 2
), sides AS (
    SELECT u.user_id, coalesce(e.events, 0) AS period_events,
           coalesce(e.songs, 0) AS early_songs_per_day, coalesce(l.songs, 0) AS late_songs_per_day,
           coalesce(e.visits, 0) AS early_sessions_per_week,
           coalesce(l.visits, 0) AS late_sessions_per_week,
           coalesce(e.up, 0) AS early_thumbs_up_ratio, coalesce(l.up, 0) AS late_thumbs_up_ratio
    FROM (SELECT DISTINCT user_id FROM ranked) u
    LEFT JOIN periods e ON e.user_id = u.user_id AND e.early
    LEFT JOIN periods l ON l.user_id = u.user_id AND NOT l.early
)
SELECT *, late_songs_per_day - early_songs_per_day AS songs_per_day_change,
       late_sessions_per_week - early_sessions_per_week AS session_frequency_change,
       late_thumbs_up_ratio - early_thumbs_up_ratio AS thumbs_ratio_change,
       songs_per_day_change / (early_songs_per_day + 1) AS songs_per_day_pct_change
FROM sides
"""


def churn_journey_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion and step times for the Upgrade -> Downgrade -> Cancel funnel by label."""
    return journeys.build_journey_funnel(Tables(spark, data_dir).log())


_FIRST_SQL = (
    "QUALIFY row_number() OVER (PARTITION BY v.user_id ORDER BY v.ts, v.event_id) = 1"
)
_NEXT_STEP_SQL = f"""
SELECT v.*, (epoch_us(v.ts) - epoch_us(b.ts)) / 3600e6 AS hours
FROM seen v JOIN {{before}} b ON v.user_id = b.user_id
WHERE v.page = '{{page}}' AND (v.ts, v.event_id) > (b.ts, b.event_id) {_FIRST_SQL}
"""
CHURN_JOURNEY_FUNNEL_SQL = f"""
WITH people AS ({CHURN_LABELS_SQL}),
seen AS (FROM train_log JOIN people USING (user_id) WHERE churn = 0 OR ts <= churn_ts),
one AS (SELECT v.*, NULL::DOUBLE AS hours FROM seen v WHERE page = 'Upgrade' {_FIRST_SQL}),
two AS ({_NEXT_STEP_SQL.format(before="one", page="Downgrade")}),
three AS ({_NEXT_STEP_SQL.format(before="two", page="Cancel")}),
counted AS (
    SELECT churn, step, page, count(user_id) AS users, median(hours) AS median_hours
    FROM (VALUES (0, 1, 'Upgrade'), (0, 2, 'Downgrade'), (0, 3, 'Cancel'),
                 (1, 1, 'Upgrade'), (1, 2, 'Downgrade'), (1, 3, 'Cancel')) steps(churn, step, page)
    LEFT JOIN (FROM one UNION ALL FROM two UNION ALL FROM three) USING (churn, page) GROUP BY ALL
)
SELECT churn, step, page, users,
       users / nullif((SELECT count(*) FROM people WHERE people.churn = counted.churn), 0) AS share,
       users / nullif(lag(users) OVER (PARTITION BY churn ORDER BY step), 0) AS conversion,
       median_hours
FROM counted
"""
