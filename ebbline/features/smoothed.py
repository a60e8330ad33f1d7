"""Lifetime rates with smoothed denominators, which keep them stable for low-activity users."""

from pyspark.sql import DataFrame

from ebbline.features.labels import filter_user_events
from ebbline.features.lifetime import get_account_details
from ebbline.functions.clock import DAY, elapsed
from ebbline.functions.events import coalesce_unknown, count_views
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.operators.joins import join_feature_tables
from ebbline.schema import USER_KEY

# Maps each count column to the page it counts.
_PAGES = {
    "songs": "NextSong",
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "errors": "Error",
    "downgrades": "Downgrade",
    "add_playlist": "Add to Playlist",
    "home": "Home",
}
_DISTINCT_AGGREGATES = {
    "sessions": "count(DISTINCT session_id)",
    "unique_songs": "count(DISTINCT song)",
    "unique_artists": "count(DISTINCT artist)",
}
_RATE_EXPRS = {
    "log_events": "log1p(total_events)",
    "log_days": "log1p(days_active)",
    "log_sessions": "log1p(sessions)",
    "log_songs": "log1p(songs)",
    "events_per_day": "total_events / days_active",
    "sessions_per_day": "sessions / days_active",
    "events_per_session": "total_events / (sessions + 1)",
    "music_ratio": "songs / (total_events + 1)",
    "thumbs_up_rate": "thumbs_up / (total_events + 1)",
    "thumbs_down_rate": "thumbs_down / (total_events + 1)",
    "error_rate": "errors / (total_events + 1)",
    "playlist_rate": "add_playlist / (songs + 1)",
    "home_rate": "home / (total_events + 1)",
    "song_diversity": "unique_songs / (songs + 1)",
    "artist_diversity": "unique_artists / (songs + 1)",
    "thumbs_ratio": "thumbs_up / (thumbs_down + 1)",
}
_SENTIMENT_EXPRS = {
    "engagement": "thumbs_up_rate - thumbs_down_rate + playlist_rate",
    "negative": "error_rate + thumbs_down_rate",
    "has_downgrade": flag("downgrades > 0"),
}

MODAL_ATTRIBUTES = ("gender", "level")
SMOOTHED_FEATURES = (
    *_RATE_EXPRS,
    *_SENTIMENT_EXPRS,
    "thumbs_up",
    "thumbs_down",
    "downgrades",
)


def modal_profile(events: DataFrame) -> DataFrame:
    """Compute each user's lifetime counts, modal gender and plan, and tenure in fractional days."""
    events = filter_user_events(events)
    total_aggs = {
        "total_events": "count(*)",
        **{column: count_views(page) for column, page in _PAGES.items()},
        "days_active": f"greatest({elapsed('min(ts)', 'max(ts)', DAY)}, 0.1D)",
        "last_ts": "max(ts)",
    }
    profile = join_feature_tables(
        USER_KEY,
        summarize(events, USER_KEY, total_aggs),
        summarize(events, USER_KEY, _DISTINCT_AGGREGATES),
        _compute_modes(events),
        get_account_details(events).select("user_id", "registration"),
    )
    columns = [
        "total_events",
        *_DISTINCT_AGGREGATES,
        *_PAGES,
        *MODAL_ATTRIBUTES,
        "days_active",
        "account_age",
    ]
    with_account_age = derive_columns(
        profile, {"account_age": elapsed("registration", "last_ts", DAY)}
    )
    return with_account_age.select("user_id", *columns)


def build_smoothed_features(profile: DataFrame) -> DataFrame:
    """Return the 22 smoothed features of a ``modal_profile``, followed by its gender and level."""
    features = derive_columns(derive_columns(profile, _RATE_EXPRS), _SENTIMENT_EXPRS)
    return features.select("user_id", *SMOOTHED_FEATURES, *MODAL_ATTRIBUTES)


def _compute_modes(events: DataFrame) -> DataFrame:
    """Return the mode of each attribute per user, breaking ties by the smallest value.

    Grouped counts can spill to disk, whereas ``mode`` would keep an in-memory map for each user.
    """
    combination_counts = summarize(
        events, [*USER_KEY, *MODAL_ATTRIBUTES], {"events": "count(*)"}
    )
    unpivoted = combination_counts.unpivot(
        [*USER_KEY, "events"], list(MODAL_ATTRIBUTES), "attribute", "value"
    )
    value_counts = summarize(
        unpivoted, [*USER_KEY, "attribute", "value"], {"events": "sum(events)"}
    )
    mode_aggs = {
        name: coalesce_unknown(
            "min_by(value, struct(-events, value)) "
            f"FILTER (WHERE attribute = '{name}' AND value IS NOT NULL)"
        )
        for name in MODAL_ATTRIBUTES
    }
    return summarize(value_counts, USER_KEY, mode_aggs)
