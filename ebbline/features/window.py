"""Features computed over a fixed observation window starting at each user's first event.

Using the same window length for every user prevents history length from leaking the churn label
into the features.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ebbline.features.labels import HISTORY_EVENTS, filter_user_events
from ebbline.functions.clock import DAY, elapsed, add_micros
from ebbline.functions.events import count_views
from ebbline.functions.formulas import (
    derive_columns,
    to_aliased_columns,
    number,
    summarize,
)
from ebbline.operators.joins import join_lookup
from ebbline.runtime import materialize
from ebbline.schema import USER_KEY

WINDOW_DAYS = 7

# Maps each count column to the page it counts.
_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "add_to_playlist": "Add to Playlist",
    "add_friend": "Add Friend",
    "errors": "Error",
    "help_visits": "Help",
    "ads": "Roll Advert",
    "home_visits": "Home",
    "settings_visits": "Settings",
    "downgrades": "Downgrade",
    "upgrades": "Upgrade",
}


def _days_spanned(start_column: str, end_column: str) -> str:
    """Return a SQL aggregate for the span in days, at least 0.1 to keep daily rates finite."""
    return (
        f"greatest({elapsed(f'min({start_column})', f'max({end_column})', DAY)}, 0.1D)"
    )


_GROUPING_COLUMNS = ("page", "session_id", "song", "artist")
_BASE_COUNTS = {
    "events_in_window": "sum(IF(page IS NULL, 0, events))",
    "sessions_in_window": "count(session_id)",
    "songs_in_window": "sum(IF(song IS NULL, 0, events))",
    "unique_songs": "count(song)",
    "unique_artists": "count(artist)",
    **{
        column: f"sum(IF(page = {page!r}, events, 0))"
        for column, page in _PAGES.items()
    },
    "actual_days": _days_spanned("first_ts", "last_ts"),
}
_BASE_RATES = {
    "events_per_day": "events_in_window / actual_days",
    "songs_per_day": "songs_in_window / actual_days",
    "sessions_per_day": "sessions_in_window / actual_days",
    "thumbs_up_ratio": "thumbs_up / (thumbs_up + thumbs_down + 1)",
    "thumbs_down_ratio": "thumbs_down / (thumbs_up + thumbs_down + 1)",
    "error_rate": "errors / (events_in_window + 1)",
    "ad_rate": "ads / (events_in_window + 1)",
    "help_rate": "help_visits / (events_in_window + 1)",
    "songs_per_session": "songs_in_window / (sessions_in_window + 1)",
    "ads_per_song": "ads / (songs_in_window + 1)",
    "song_variety": "unique_songs / (songs_in_window + 1)",
    "artist_variety": "unique_artists / (songs_in_window + 1)",
}
_COMPACT_COUNTS = {
    "events": "count(*)",
    "sessions": "count(DISTINCT session_id)",
    "songs": "count(song)",
    **{
        column: count_views(_PAGES[column])
        for column in ("thumbs_up", "thumbs_down", "ads", "downgrades", "errors")
    },
    "actual_days": _days_spanned("ts", "ts"),
}
_COMPACT_RATES = {
    "log_events": "log1p(events)",
    "log_sessions": "log1p(sessions)",
    "log_songs": "log1p(songs)",
    "events_per_day": "events / actual_days",
    "songs_per_day": "songs / actual_days",
    "ad_rate": "ads / (events + 1)",
    "thumbs_down_rate": "thumbs_down / (thumbs_up + thumbs_down + 1)",
    "ads_per_song": "ads / (songs + 1)",
    "error_rate": "errors / (events + 1)",
}

WINDOW_FEATURES = (*_BASE_COUNTS, *_BASE_RATES)
COMPACT_FEATURES = (*_COMPACT_COUNTS, *_COMPACT_RATES)
NETWORK_FEATURES = tuple(
    name
    for name in WINDOW_FEATURES
    if name not in ("help_rate", "songs_per_session", "song_variety", "artist_variety")
)


class Period(NamedTuple):
    """The interval ``(after, until]``, in days since a user's first event."""

    until: float
    after: float | None = None

    def condition(self) -> str:
        """Return a SQL predicate that matches events in the period."""
        upper_bound = f"days_since_start <= {number(self.until)}"
        if self.after is None:
            return upper_bound
        return f"{upper_bound} AND days_since_start > {number(self.after)}"


def get_first_event_times(events: DataFrame) -> DataFrame:
    """Return each user's earliest event time as ``first_ts``, which anchors their window."""
    return summarize(filter_user_events(events), USER_KEY, {"first_ts": "min(ts)"})


def filter_observation_window(
    events: DataFrame,
    days: float | None = WINDOW_DAYS,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Keep events within ``days`` of each user's first event and add ``days_since_start``.

    Args:
        days: Window length, with an inclusive end. ``None`` keeps full histories.
        anchors: A materialized table with ``first_ts`` per user, ideally from
            ``build_labels_with_event_counts``. It saves a scan; users missing from it are dropped.
    """
    if anchors is None:
        anchor_aggs = {"first_ts": "min(ts)", HISTORY_EVENTS: "count(*)"}
        anchors = materialize(
            summarize(filter_user_events(events), USER_KEY, anchor_aggs)
        )
    count_columns = [HISTORY_EVENTS] if HISTORY_EVENTS in anchors.columns else []
    bounds = anchors.select("user_id", "first_ts", *count_columns)
    if days is not None:
        bounds = derive_columns(
            bounds, {"window_end": add_micros("first_ts", round(days * DAY))}
        )
    joined = join_lookup(
        filter_user_events(events), bounds, USER_KEY, "inner", *count_columns
    )
    window_events = joined if days is None else joined.filter("ts <= window_end")
    with_elapsed_days = derive_columns(
        window_events, {"days_since_start": elapsed("first_ts", "ts", DAY)}
    )
    return with_elapsed_days.select(*events.columns, "days_since_start")


def explode_observation_periods(
    events: DataFrame,
    periods: Mapping[str | int, Period],
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Emit one row per event and matching ``period``, so one pass covers multiple windows."""
    window = filter_observation_window(
        events, max(period.until for period in periods.values()), anchors
    )
    period_exprs = [
        f"IF({period.condition()}, {name!r}, NULL)" for name, period in periods.items()
    ]
    exploded = derive_columns(
        window, {"period": f"explode(array({', '.join(period_exprs)}))"}
    )
    return exploded.filter("period IS NOT NULL")


def compute_window_counts(
    window: DataFrame, keys: Sequence[str] = USER_KEY
) -> DataFrame:
    """Count the window's events, sessions, songs, artists, page views and days spanned.

    One grouping-sets pass counts events by page, session, song and artist. Its rows give the
    distinct counts and its counts sum to the totals. Shuffling by value avoids large-account skew.
    """
    value_counts = window.groupingSets(
        [[*keys, column] for column in _GROUPING_COLUMNS], *keys, *_GROUPING_COLUMNS
    ).agg(
        *to_aliased_columns(
            {"events": "count(*)", "first_ts": "min(ts)", "last_ts": "max(ts)"}
        )
    )
    return summarize(value_counts, keys, _BASE_COUNTS)


def window_features(window: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Compute the 29 base features: window counts and their smoothed rates."""
    return derive_columns(compute_window_counts(window, keys), _BASE_RATES)


def compact_features(window: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Compute the 18 features that generalize best to unseen users."""
    return compute_compact_partials(window, keys).drop("first_ts", "last_ts")


def compute_compact_partials(
    events: DataFrame, keys: Sequence[str] = USER_KEY
) -> DataFrame:
    """Compute compact features, ``first_ts`` and ``last_ts`` for a subset of a window's events."""
    span_aggs = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
    return derive_columns(
        summarize(events, keys, _COMPACT_COUNTS | span_aggs), _COMPACT_RATES
    )


def merge_compact_partials(partials: DataFrame) -> DataFrame:
    """Merge ``compute_compact_partials`` results per user.

    Each session must be counted in only one partial.
    """
    merge_aggs = {
        **{name: f"sum({name})" for name in _COMPACT_COUNTS},
        "actual_days": _days_spanned("first_ts", "last_ts"),
        "first_ts": "min(first_ts)",
        "last_ts": "max(last_ts)",
    }
    return derive_columns(summarize(partials, USER_KEY, merge_aggs), _COMPACT_RATES)


def count_daily_events(window: DataFrame) -> DataFrame:
    """Return each user's ``counts``: a sorted array with a ``(day, events)`` struct per active day.

    ``day`` is the offset from the user's first event. Events are aggregated before
    ``collect_list``, so the array stays small even for large accounts.
    """
    with_day = derive_columns(window, {"day": "int(floor(days_since_start))"})
    daily_counts = summarize(with_day, [*USER_KEY, "day"], {"events": "count(*)"})
    return summarize(
        daily_counts,
        USER_KEY,
        {"counts": "sort_array(collect_list(struct(day, events)))"},
    )


def build_daily_series(window: DataFrame, length: int) -> DataFrame:
    """Return a zero-filled ``series`` of event counts for each user's first ``length`` days."""
    counts_by_day = derive_columns(
        count_daily_events(window), {"counts": "map_from_entries(counts)"}
    )
    series_expr = (
        f"transform(sequence(0, {length - 1}), day -> coalesce(counts[day], 0))"
    )
    return counts_by_day.selectExpr("user_id", f"{series_expr} AS series")
