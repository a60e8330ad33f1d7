"""Queries that ingest a feed of new events."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.plans import ingestion
from ebbline.queries.folder import Tables
from ebbline.queries.histories import LIFETIME_TEMPLATE


def ingest_log_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed events into the log schema, with a status of ``ok`` or the rejection reason."""
    return Tables(spark, data_dir).run(ingestion.ingest_feed_job, "log_feed")


INGEST_LOG_FEED_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user' WHEN ts IS NULL THEN 'bad_time'
               WHEN page IS NULL THEN 'no_page' ELSE 'ok' END AS status
FROM (
    SELECT DISTINCT event_id,
           try_cast(regexp_extract(user_id, '^ *([0-9]+) *$', 1) AS BIGINT) AS user_id, session_id,
           epoch_ms(if(time_ms BETWEEN 0 AND 253402300799999, time_ms, NULL)) AS ts,
           epoch_ms(if(registration_ms BETWEEN 0 AND 253402300799999, registration_ms, NULL))
               AS registration,
           page, level, song, artist, length, gender, location, auth
    FROM log_feed
)
"""


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored training log after inserting valid feed events not already in it."""
    return Tables(spark, data_dir).run(
        ingestion.merge_feed_job, "train_log", "log_feed"
    )


MERGE_FEED_INTO_LOG_SQL = f"""
SELECT *, 'log' AS origin FROM train_log
UNION ALL
SELECT * EXCLUDE (status), 'feed' FROM ({INGEST_LOG_FEED_SQL})
WHERE status = 'ok' AND event_id NOT IN (SELECT event_id FROM train_log)
"""


def refresh_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored lifetime features refreshed from the feed, with each user's change type."""
    return Tables(spark, data_dir).run(
        ingestion.refresh_features_job, "train_log", "log_feed"
    )


REFRESH_FEATURE_STORE_SQL = f"""
WITH merged AS ({MERGE_FEED_INTO_LOG_SQL})
SELECT * EXCLUDE (last_ts) FROM ({LIFETIME_TEMPLATE.format(log="merged", visits="visits_12h")})
JOIN (
    SELECT user_id, CASE WHEN bool_and(origin = 'feed') THEN 'inserted'
                         WHEN bool_or(origin = 'feed') THEN 'updated' ELSE 'unchanged' END AS change
    FROM merged GROUP BY user_id
) USING (user_id)
"""
