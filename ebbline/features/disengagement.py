"""Disengagement features that compare each user's early and late activity."""

from pyspark.sql import DataFrame

from ebbline.features.labels import filter_user_events
from ebbline.functions.clock import DAY, elapsed
from ebbline.functions.formulas import derive_columns, summarize
from ebbline.operators.ordering import with_rank
from ebbline.schema import USER_KEY

PERIOD_PERCENT = 40

_CHANGE_EXPRS = {
    "songs_per_day_change": "late_songs_per_day - early_songs_per_day",
    "session_frequency_change": "late_sessions_per_week - early_sessions_per_week",
    "thumbs_ratio_change": "late_thumbs_up_ratio - early_thumbs_up_ratio",
    "songs_per_day_pct_change": (
        "(late_songs_per_day - early_songs_per_day) / (early_songs_per_day + 1)"
    ),
}
_SESSION_AGGREGATES = {
    "events": "count(*)",
    "songs": "count_if(played)",
    "up": "count_if(up)",
    "down": "count_if(down)",
    "first_ts": "min(ts)",
    "last_ts": "max(ts)",
}
_PERIOD_DAYS_EXPR = f"greatest({elapsed('min(first_ts)', 'max(last_ts)', DAY)}, 0.1D)"
_RATE_AGGREGATES = {
    "songs_per_day": f"sum(songs) / {_PERIOD_DAYS_EXPR}",
    "sessions_per_week": f"7 * count(session_id) / {_PERIOD_DAYS_EXPR}",
    "thumbs_up_ratio": "sum(up) / (sum(up + down) + 1)",
}


def compute_early_late_change(
    events: DataFrame, percent: int = PERIOD_PERCENT
) -> DataFrame:
    """Compare each user's early and late play rate, session frequency and thumbs-up ratio.

    Each period holds ``percent`` of the user's events, rounded down; if that is zero, all features
    are 0. Events are ranked by range partition and then aggregated by session, so no single task
    processes all of a large account.
    """
    if not 0 < percent <= 50:
        raise ValueError("the periods must hold some events and must not overlap")
    projected = filter_user_events(events).selectExpr(
        *("user_id", "session_id", "ts", "event_id", "song IS NOT NULL AS played"),
        *("page = 'Thumbs Up' AS up", "page = 'Thumbs Down' AS down"),
    )
    period_size = f"(group_size * {percent} DIV 100)"
    period_expr = f"IF(rank <= {period_size}, 'early', IF(rank > group_size - {period_size}, 'late', 'middle'))"
    with_period = derive_columns(
        with_rank(projected, ["ts", "event_id"], USER_KEY), {"period": period_expr}
    )
    sessions = summarize(
        with_period, [*USER_KEY, "period", "session_id"], _SESSION_AGGREGATES
    )
    periods = summarize(
        sessions, [*USER_KEY, "period"], {"events": "sum(events)", **_RATE_AGGREGATES}
    )
    pivot_aggs = {
        "period_events": "max(IF(period = 'early', events, 0))",
        **{
            f"{period}_{rate}": f"max(IF(period = '{period}', {rate}, 0))"
            for rate in _RATE_AGGREGATES
            for period in ("early", "late")
        },
    }
    return derive_columns(summarize(periods, USER_KEY, pivot_aggs), _CHANGE_EXPRS)
