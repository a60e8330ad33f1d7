"""Activity trajectory, session quality and inactivity features for an observation window.

All are derived from one session-level table, so the events are scanned only once.
"""

from pyspark.sql import DataFrame

from ebbline.features.sessions import (
    SESSION_KEYS,
    SESSION_AGGREGATES,
    compute_session_gaps,
    session_quality,
)
from ebbline.features.window import WINDOW_DAYS, window_features
from ebbline.functions.formulas import derive_columns, flag, number, summarize
from ebbline.operators.joins import join_feature_tables
from ebbline.runtime import materialize
from ebbline.schema import USER_KEY

_DAYS_PER_MASK = 64


def _late_early_ratio(metric: str) -> str:
    return f"(sum(late_{metric}) + 1) / (sum({metric} - late_{metric}) + 1)"


_TRAJECTORY_AGGREGATES = {
    "events_trajectory": _late_early_ratio("events"),
    "songs_trajectory": _late_early_ratio("songs"),
    "sessions_trajectory": (
        "(count(session_id) FILTER (WHERE late_events > 0) + 1)"
        " / (count(session_id) FILTER (WHERE late_events < events) + 1)"
    ),
    "events_change": "sum(2 * late_events - events)",
    "songs_change": "sum(2 * late_songs - songs)",
    "thumbs_down_trajectory": _late_early_ratio("thumbs_down"),
    "has_late_activity": flag("sum(late_events) > 0"),
}


def _day_mask_columns(days: int) -> list[str]:
    return [f"day_mask_{index}" for index in range(days // _DAYS_PER_MASK + 1)]


def aggregate_window_sessions(window: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Aggregate each session's totals, counts in the window's second half and active-day bitmasks.

    Each user's events with a null ``session_id`` are grouped into one separate row.
    """
    late_half_filter = f"FILTER (WHERE days_since_start > {number(days / 2)})"
    late_aggs = {
        f"late_{metric}": f"{SESSION_AGGREGATES[metric]} {late_half_filter}"
        for metric in ("events", "songs", "thumbs_down")
    }
    day_bit = f"shiftleft(1L, day % {_DAYS_PER_MASK})"
    mask_aggs = {
        column: f"bit_or(IF(day DIV {_DAYS_PER_MASK} = {index}, {day_bit}, 0))"
        for index, column in enumerate(_day_mask_columns(days))
    }
    with_day = derive_columns(window, {"day": "int(floor(days_since_start))"})
    sessions = summarize(
        with_day, SESSION_KEYS, {**SESSION_AGGREGATES, **late_aggs, **mask_aggs}
    )
    return sessions.drop("thumbs_up", "ads", "ended_with_logout")


def build_trajectory_features(sessions: DataFrame) -> DataFrame:
    """Compare the window's second half with its first; ratios below 1 mean declining activity."""
    return summarize(sessions, USER_KEY, _TRAJECTORY_AGGREGATES)


def count_active_days(sessions: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Count active and inactive days. An event exactly at the window end counts as an extra day."""
    active_days = f"bigint({' + '.join(f'bit_count(bit_or({column}))' for column in _day_mask_columns(days))})"
    coverage_aggs = {
        "days_with_activity": active_days,
        "days_inactive": f"{days} - {active_days}",
        "pct_days_active": f"{active_days} / {number(days)}",
    }
    return summarize(sessions, USER_KEY, coverage_aggs)


def build_gap_features(sessions: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Compute session gap hours and active-day counts for every user, using 0 where undefined."""
    gaps = compute_session_gaps(sessions)
    coverage = count_active_days(sessions, days)
    return join_feature_tables(USER_KEY, coverage, gaps).select(
        *gaps.columns, *coverage.columns[1:]
    )


def enhanced_features(window: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Build the 52 enhanced features: base, trajectory, session quality and gap features."""
    sessions = materialize(aggregate_window_sessions(window, days))
    feature_tables = (
        build_trajectory_features(sessions),
        session_quality(sessions),
        build_gap_features(sessions, days),
    )
    return join_feature_tables(USER_KEY, window_features(window), *feature_tables)
