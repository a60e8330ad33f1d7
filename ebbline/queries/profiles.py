"""Data profiling queries for the train and test event logs."""

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis import profiling
from ebbline.plans import reporting
from ebbline.queries.folder import BOTH_LOGS_SQL, Tables
from ebbline.schema import LOG


def user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users in each log and the users present in both."""
    return profiling.count_user_overlap(Tables(spark, data_dir).logs())


USER_OVERLAP_SQL = f"""
SELECT *, shared_users / nullif(users, 0) AS shared_share FROM (
    SELECT split, count(DISTINCT user_id) AS users,
           (SELECT count(user_id)
            FROM (SELECT user_id FROM train_log INTERSECT SELECT user_id FROM test_log))
               AS shared_users
    FROM (VALUES ('train'), ('test')) splits(split) LEFT JOIN ({BOTH_LOGS_SQL}) USING (split)
    GROUP BY split
)
"""


def log_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both logs and return their sizes, time ranges, churn rates and user overlap."""
    return Tables(spark, data_dir).run(
        reporting.log_exploration_job, "train_log", "test_log"
    )


LOG_EXPLORATION_JOB_SQL = f"""
SELECT split, count(event_id) AS events, users, count(DISTINCT session_id) AS sessions,
       count(DISTINCT song) AS songs, count(DISTINCT artist) AS artists,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT user_id) FILTER (page = 'Cancellation Confirmation') AS churners,
       churners / nullif(users, 0) AS churn_rate,
       count(user_id) FILTER (ts <= started + INTERVAL 7 DAY) AS window_events,
       window_events / nullif(events, 0) AS window_share, shared_users, shared_share
FROM ({USER_OVERLAP_SQL}) LEFT JOIN (
    SELECT *, min(ts) OVER (PARTITION BY split, user_id) AS started FROM ({BOTH_LOGS_SQL})
) USING (split) GROUP BY split, users, shared_users, shared_share
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per log column: overall, by page type and by authentication status."""
    return profiling.profile_nulls(Tables(spark, data_dir).logs())


NULL_PROFILE_SQL = f"""
SELECT split, grouped_by, group_value, column_name, count(*) AS events,
       count(*) FILTER (missing) AS nulls, avg(missing::INT) AS null_share
FROM (
    SELECT *, unnest({list(LOG)}) AS column_name,
           unnest([{", ".join(f"{name} IS NULL" for name in LOG)}]) AS missing
    FROM (
        SELECT *, unnest(['all', 'page_kind', 'auth']) AS grouped_by,
               unnest(['all', if(page = 'NextSong', 'song', 'other'), coalesce(auth, 'Unknown')])
                   AS group_value
        FROM ({BOTH_LOGS_SQL})
    )
) GROUP BY split, grouped_by, group_value, column_name
"""


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each page, level and gender value in both logs."""
    return profiling.count_categories(Tables(spark, data_dir).logs())


CATEGORY_COUNTS_SQL = f"""
SELECT *, CASE WHEN train_rows = 0 THEN 'test_only' WHEN test_rows = 0 THEN 'train_only'
               ELSE 'both' END AS presence,
       (row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, value))::INT AS rank
FROM (
    SELECT column_name, value, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows
    FROM (SELECT split, unnest(['page', 'level', 'gender']) AS column_name,
                 unnest([page, level, gender]) AS value FROM ({BOTH_LOGS_SQL}))
    WHERE value IS NOT NULL GROUP BY column_name, value
)
"""


def one_sided_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that occur in only one of the two logs."""
    pages = profiling.find_unshared_categories(Tables(spark, data_dir).logs(), ["page"])
    return pages.withColumnRenamed("value", "page").drop("column_name")


ONE_SIDED_PAGES_SQL = f"""
SELECT value AS page, train_rows, test_rows, presence FROM ({CATEGORY_COUNTS_SQL})
WHERE column_name = 'page' AND presence != 'both'
"""


def approx_log_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, sessions, songs, artists and locations in both logs."""
    return profiling.approximate_cardinalities(Tables(spark, data_dir).logs())


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song length summary statistics for both logs, with approximate quartiles."""
    return profiling.summarize_song_lengths(Tables(spark, data_dir).logs())
