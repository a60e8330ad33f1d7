"""Session aggregates and per-user session duration, gap and trend features.

A session is identified by ``user_id`` and ``session_id``; it is never inferred from idle time.
A shared account can have millions of sessions, so like events they are never sorted in one task.
"""

from pyspark.sql import DataFrame

from ebbline.functions.clock import HOUR, MINUTE, elapsed, is_weekend
from ebbline.functions.events import EVENT_SORT_KEY, count_views
from ebbline.functions.formulas import derive_columns, summarize
from ebbline.operators.ordering import assign_range_buckets, with_rank
from ebbline.runtime import materialize
from ebbline.schema import USER_KEY

SESSION_KEYS = ("user_id", "session_id")

SESSION_AGGREGATES = {
    "start_ts": "min(ts)",
    "end_ts": "max(ts)",
    "duration_minutes": elapsed("min(ts)", "max(ts)", MINUTE),
    "events": "count(*)",
    "songs": "count(song)",
    "thumbs_up": count_views("Thumbs Up"),
    "thumbs_down": count_views("Thumbs Down"),
    "errors": count_views("Error"),
    "ads": count_views("Roll Advert"),
    "ended_with_logout": (
        f"max({EVENT_SORT_KEY}) <=> max(IF(page = 'Logout', {EVENT_SORT_KEY}, NULL))"
    ),
}
# Merge partial SESSION_AGGREGATES results. Each partial must include its ``last_position``.
SESSION_MERGE_AGGREGATES = {
    **{name: f"sum({name})" for name in SESSION_AGGREGATES},
    "start_ts": "min(start_ts)",
    "end_ts": "max(end_ts)",
    "duration_minutes": elapsed("min(start_ts)", "max(end_ts)", MINUTE),
    "ended_with_logout": "max_by(ended_with_logout, last_position)",
    "last_position": "max(last_position)",
}
_DURATION_STDDEV_EXPR = "coalesce(stddev_samp(duration_minutes), 0)"
_QUALITY_AGGREGATES = {
    "avg_session_duration": "avg(duration_minutes)",
    "std_session_duration": _DURATION_STDDEV_EXPR,
    "max_session_duration": "max(duration_minutes)",
    "min_session_duration": "min(duration_minutes)",
    "avg_songs_per_session": "avg(songs)",
    "std_songs_per_session": "coalesce(stddev_samp(songs), 0)",
    "pct_sessions_with_errors": "avg(int(errors > 0))",
    "pct_sessions_with_thumbs_down": "avg(int(thumbs_down > 0))",
    "session_duration_cv": f"{_DURATION_STDDEV_EXPR} / (avg(duration_minutes) + 0.1D)",
}
_GAP_AGGREGATES = {
    "avg_gap_hours": "avg(hours)",
    "max_gap_hours": "max(hours)",
    "std_gap_hours": "coalesce(stddev_samp(hours), 0)",
    "num_gaps": "count(*)",
}
_TREND_AGGREGATES = {
    "sessions": "count(*)",
    "first3_minutes": "avg(IF(rank <= 3, duration_minutes, NULL))",
    "last3_minutes": "avg(IF(rank > group_size - 3, duration_minutes, NULL))",
    "slope": "coalesce(regr_slope(duration_minutes, rank), 0)",
    "errors_per_session": "avg(errors)",
    "thumbs_down_per_session": "avg(thumbs_down)",
    "logout_share": "avg(int(ended_with_logout))",
    "weekend_ratio": "sum(weekend_events) / (1 + sum(events - weekend_events))",
}


def _filter_session_events(events: DataFrame) -> DataFrame:
    return events.filter("user_id IS NOT NULL AND session_id IS NOT NULL")


def session_table(events: DataFrame) -> DataFrame:
    """Aggregate time span, songs, ratings, errors and ads per session. Also supports streaming."""
    return summarize(_filter_session_events(events), SESSION_KEYS, SESSION_AGGREGATES)


def session_quality(sessions: DataFrame) -> DataFrame:
    """Compute per-user session duration, song, error and thumbs-down stats; 0 if no sessions."""
    metrics = ("duration_minutes", "songs", "errors", "thumbs_down")
    masked_sessions = derive_columns(
        sessions, {name: f"nvl2(session_id, {name}, NULL)" for name in metrics}
    )
    return summarize(masked_sessions, USER_KEY, _QUALITY_AGGREGATES).fillna(0)


def compute_session_gaps(sessions: DataFrame) -> DataFrame:
    """Summarize the hours between consecutive session starts for each user with multiple sessions.

    Start times are split into range buckets. Gaps within a bucket and gaps across bucket
    boundaries are computed separately.
    """
    sort_keys = ["user_id", "start_ts", "session_id"]
    starts = materialize(
        assign_range_buckets(
            _filter_session_events(sessions).select(*sort_keys), sort_keys, "piece"
        )
    )
    previous_start = (
        "lag(start_ts) OVER (PARTITION BY user_id, piece ORDER BY start_ts)"
    )
    within_bucket_gaps = starts.selectExpr(
        "user_id", f"{elapsed(previous_start, 'start_ts', HOUR)} AS hours"
    )

    boundary_aggs = {"opening": "min(start_ts)", "closing": "max(start_ts)"}
    previous_start = "lag(closing) OVER (PARTITION BY user_id ORDER BY piece)"
    boundary_gaps = summarize(starts, [*USER_KEY, "piece"], boundary_aggs).selectExpr(
        "user_id", f"{elapsed(previous_start, 'opening', HOUR)} AS hours"
    )
    return summarize(
        within_bucket_gaps.unionByName(boundary_gaps).filter("hours IS NOT NULL"),
        USER_KEY,
        _GAP_AGGREGATES,
    )


def session_trends(events: DataFrame) -> DataFrame:
    """Compute per-user session duration trends and error, thumbs-down, logout and weekend ratios.

    Users without a session are omitted.
    """
    session_aggs = {
        **SESSION_AGGREGATES,
        "weekend_events": f"count_if({is_weekend('ts')})",
    }
    sessions = summarize(_filter_session_events(events), SESSION_KEYS, session_aggs)
    return summarize(
        with_rank(sessions, ["start_ts", "session_id"], USER_KEY),
        USER_KEY,
        _TREND_AGGREGATES,
    )
