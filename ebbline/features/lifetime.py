"""The 43 lifetime features, computed over each user's full history.

They require four scans: totals, sessions, listening variety and order-dependent features. Each
reads only the columns it needs, all but the last aggregate before the shuffle, and none sends all
of a large account's events to one task. ``keys`` identify a history: either a user, or a user and
a snapshot.

A churned user's history ends early, so these features leak the label; see ``window`` for features
that avoid this leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.features.labels import (
    CANCEL_CUTOFF_HOURS,
    LABEL_AGGREGATES,
    LABEL_MERGE_AGGREGATES,
    filter_pages,
    is_safe_cancel_visit,
    filter_user_events,
)
from ebbline.functions.clock import (
    DAY,
    EPOCH,
    MINUTE,
    micros_between,
    add_micros,
    whole_elapsed,
)
from ebbline.functions.events import (
    EVENT_SORT_KEY,
    extract_state,
    first_non_null,
    last_non_null,
    coalesce_unknown,
    count_views,
)
from ebbline.functions.formulas import (
    clip,
    derive_columns,
    flag,
    to_aliased_columns,
    ratio_or_zero,
    summarize,
)
from ebbline.operators.joins import find_hot_keys, join_feature_tables, salted_join
from ebbline.runtime import materialize
from ebbline.schema import LIFETIME_FEATURES, PAGE_COLUMNS, SONG_PAGE, USER_KEY

# In seconds. Longer plays are mostly streams left running.
SONG_LENGTH_CAP = 1200
# Histories with at most this many events are not worth salting, regardless of their share of rows.
SHORT_HISTORY_THRESHOLD = 50_000

DAYS_ACTIVE_EXPR = f"(1 + {whole_elapsed('first_ts', 'last_ts', DAY)})"

_PLAY_LENGTH_EXPR = (
    f"IF(page = {SONG_PAGE!r}, {clip('length', high=SONG_LENGTH_CAP)}, NULL)"
)
_TOTAL_AGGREGATES = {
    "total_events": "count(*)",
    **{column: count_views(page) for column, page in PAGE_COLUMNS.items()},
    "total_songs": count_views(SONG_PAGE),
    "avg_song_length": f"coalesce(avg({_PLAY_LENGTH_EXPR}), 0)",
    "total_listen_time": f"coalesce(sum({_PLAY_LENGTH_EXPR}), 0)",
    "std_song_length": f"coalesce(stddev_samp({_PLAY_LENGTH_EXPR}), 0)",
    "paid_ratio": "count_if(level = 'paid') / count(*)",
    **LABEL_AGGREGATES,
}
_SUM_SQUARES_WITHIN = "sum(pow(std_song_length, 2) * (plays - 1))"
# Use covariances for numerical stability: a difference of squared sums would lose small deviations.
_SUM_SQUARES_BETWEEN = """regr_sxy(total_listen_time, IF(plays > 0, avg_song_length, NULL))
    - regr_sxy(plays, IF(plays > 0, avg_song_length, NULL))
    * try_divide(sum(total_listen_time), sum(plays))"""
_TOTAL_MERGE_AGGREGATES = {
    **{name: f"sum({name})" for name in _TOTAL_AGGREGATES},
    "avg_song_length": ratio_or_zero("sum(total_listen_time)", "sum(plays)"),
    "std_song_length": (
        f"sqrt(greatest({_SUM_SQUARES_WITHIN} + {_SUM_SQUARES_BETWEEN}, 0) / greatest(sum(plays) - 1, 1))"
    ),
    "paid_ratio": "sum(paid_events) / sum(total_events)",
    **LABEL_MERGE_AGGREGATES,
}
_ACCOUNT_AGGREGATES = {
    "gender": coalesce_unknown(first_non_null("gender", "debut")),
    "state": extract_state(first_non_null("location", "debut")),
    "registration": first_non_null("registration", "debut"),
}
_RATIO_EXPRS = {
    "days_active": DAYS_ACTIVE_EXPR,
    "days_since_registration": f"coalesce({whole_elapsed('registration', 'last_ts', DAY)}, 0)",
    "events_per_day": f"total_events / {DAYS_ACTIVE_EXPR}",
    "songs_per_day": f"total_songs / {DAYS_ACTIVE_EXPR}",
    "has_downgrade": flag("page_downgrade > 0"),
    "has_upgrade": flag("page_upgrade > 0"),
    "error_rate": "page_error / total_events",
    "thumbs_up_ratio": ratio_or_zero("page_thumbs_up", "total_songs"),
    "thumbs_down_ratio": ratio_or_zero("page_thumbs_down", "total_songs"),
    "playlist_add_ratio": ratio_or_zero("page_add_to_playlist", "total_songs"),
    "ad_ratio": ratio_or_zero("page_roll_advert", "total_songs"),
    "song_repeat_ratio": "total_songs / greatest(unique_songs, 1)",
}


def lifetime_features(
    events: DataFrame,
    cancel_cutoff_hours: float | None = CANCEL_CUTOFF_HOURS,
    keys: Sequence[str] = USER_KEY,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return one row per history with the 43 lifetime features, all non-null.

    Args:
        cancel_cutoff_hours: Exclude Cancel views within this many hours of the cancellation. Pass
            ``None`` when building features for scoring.
        extra: Additional columns to return, at no extra cost: any of ``churn``, ``churn_ts``,
            ``first_ts`` and ``last_ts``.
    """
    totals = materialize(totals_and_details(events, keys))
    features = join_feature_tables(
        keys,
        totals,
        session_sizes(events, keys),
        listening_variety(events, keys),
        build_order_dependent_features(events, totals, cancel_cutoff_hours, keys),
    )
    return derive_columns(features, _RATIO_EXPRS).select(
        *keys, *LIFETIME_FEATURES, *extra
    )


def compute_lifetime_ratios(events: DataFrame) -> DataFrame:
    """Compute each user's tenure, daily rates, plan flags and per-song ratios."""
    features = join_feature_tables(
        USER_KEY, totals_and_details(events), listening_variety(events)
    )
    return features.select("user_id", *to_aliased_columns(_RATIO_EXPRS))


def activity_totals(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Aggregate page counts, listening time, paid ratio, churn label and time span per history."""
    return summarize(filter_user_events(events), keys, _TOTAL_AGGREGATES)


def totals_and_details(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Return ``activity_totals`` plus the first known ``gender``, ``state`` and ``registration``.

    Both are rolled up from one hash aggregate grouped by ``keys`` and the account attributes.
    """
    partial_aggs = {
        **_TOTAL_AGGREGATES,
        "plays": f"count({_PLAY_LENGTH_EXPR})",
        "paid_events": "count_if(level = 'paid')",
        "debut": f"min({EVENT_SORT_KEY})",
    }
    partials = summarize(
        filter_user_events(events),
        [*keys, "gender", "location", "registration"],
        partial_aggs,
    )
    return summarize(partials, keys, _TOTAL_MERGE_AGGREGATES | _ACCOUNT_AGGREGATES)


def get_account_details(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Return the first known ``gender``, ``state`` and ``registration`` per history."""
    return totals_and_details(events, keys).select(*keys, *_ACCOUNT_AGGREGATES)


def session_sizes(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Compute the session count and the mean, max and standard deviation of events per session."""
    session_events = filter_user_events(events).filter("session_id IS NOT NULL")
    sessions = summarize(session_events, [*keys, "session_id"], {"events": "count(*)"})
    size_aggs = {
        "total_sessions": "count(*)",
        "avg_session_length": "avg(events)",
        "max_session_length": "max(events)",
        "std_session_length": "coalesce(stddev_samp(events), 0)",
    }
    return summarize(sessions, keys, size_aggs)


def listening_variety(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Count distinct songs and artists played. Shuffling by title avoids large-account skew."""
    distinct_aggs = {
        "unique_songs": "count(DISTINCT song)",
        "unique_artists": "count(DISTINCT artist)",
    }
    return summarize(
        filter_pages(filter_user_events(events), [SONG_PAGE]), keys, distinct_aggs
    )


def build_order_dependent_features(
    events: DataFrame,
    totals: DataFrame,
    cancel_cutoff_hours: float | None = CANCEL_CUTOFF_HOURS,
    keys: Sequence[str] = USER_KEY,
    always_whole: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Compute the features that depend on event order, with a single shuffle of the events.

    ``level_changes`` counts plan changes between consecutive events, and ``is_paid`` reflects the
    last known plan. ``activity_trend`` is the relative change in event count from the first half
    of the history's time span to the second. ``cancel_page_visits`` counts the Cancel views that
    do not leak the label.

    Each history is split into buckets (``piece``) at its midpoint, with odd bucket IDs after it.
    Hot keys are also split by minute. Buckets are aggregated independently and then merged,
    accounting for plan changes at bucket boundaries.
    """
    epoch_minute = f"({micros_between(EPOCH, 'ts')} DIV {MINUTE})"
    midpoint = add_micros("first_ts", f"{micros_between('first_ts', 'last_ts')} DIV 2")
    reference_times = totals.selectExpr(*keys, "churn_ts", f"{midpoint} AS midpoint")
    hot_keys = find_hot_keys(totals, keys, "total_events", always_whole)
    bucketed = salted_join(
        filter_user_events(events), reference_times, hot_keys, epoch_minute
    ).selectExpr(
        *(*keys, "_lane", "ts", "event_id", "level"),
        f"IF(_lane = 0, 0, 2 * {epoch_minute}) + int(ts > midpoint) AS piece",
        f"{is_safe_cancel_visit(cancel_cutoff_hours)} AS safe_cancel",
    )

    # Spark sorts on a prefix of the first sort key and compares full rows only on ties. Leading
    # with a hash prevents all of an account's buckets from sharing the same prefix.
    bucketed = derive_columns(
        bucketed, {"piece_hash": f"xxhash64({', '.join(keys)}, piece)"}
    )
    bucket_keys = ["piece_hash", *keys, "_lane", "piece"]
    bucket_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY ts, event_id"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    is_first_in_bucket = f"lag(ts) OVER ({bucket_window}) IS NULL"
    window_exprs = {
        "events": f"count(*) OVER ({bucket_window} {unbounded_frame})",
        "starts_run": f"{is_first_in_bucket} OR NOT level <=> lag(level) OVER ({bucket_window})",
    }
    bucket_stats = summarize(
        derive_columns(bucketed, window_exprs).filter("starts_run OR safe_cancel"),
        bucket_keys,
        {
            "events": "max(events)",
            "safe_cancels": "count_if(safe_cancel)",
            "changes": "count_if(starts_run) - 1",
            "opening": f"min_by(level, {EVENT_SORT_KEY})",
            "closing": f"max_by(level, {EVENT_SORT_KEY})",
            "last_level": last_non_null("level", EVENT_SORT_KEY),
        },
    )

    history_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY piece)"
    has_boundary_change = f"lag(piece) {history_window} IS NOT NULL AND NOT opening <=> lag(closing) {history_window}"
    early_count = "sum(IF(piece % 2 = 0, events, 0))"
    feature_aggs = {
        "level_changes": "sum(changes) + count_if(changes_at_seam)",
        "is_paid": flag(f"{last_non_null('last_level', 'piece')} = 'paid'"),
        "activity_trend": f"IF(sum(events) = 1, 0, (sum(events) - 2 * {early_count}) / {early_count})",
        "cancel_page_visits": "sum(safe_cancels)",
    }
    return summarize(
        derive_columns(bucket_stats, {"changes_at_seam": has_boundary_change}),
        keys,
        feature_aggs,
    )
