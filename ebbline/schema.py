"""Table schemas and page name constants."""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

USER_KEY = ("user_id",)
UNKNOWN = "Unknown"

SONG_PAGE = "NextSong"
CANCEL_PAGE = "Cancel"
CHURN_PAGE = "Cancellation Confirmation"

# Pages whose lifetime view counts are used as features.
COUNTED_PAGES = (
    "NextSong",
    "Thumbs Up",
    "Thumbs Down",
    "Add to Playlist",
    "Add Friend",
    "Downgrade",
    "Upgrade",
    "Error",
    "Help",
    "Home",
    "Settings",
    "Roll Advert",
    "Logout",
)
PAGE_COLUMNS = {
    "page_" + page.lower().replace(" ", "_"): page for page in COUNTED_PAGES
}

EVENT_DETAILS: ColumnTypes = {
    "page": "string",
    "level": "string",
    "song": "string",
    "artist": "string",
    "length": "double",
    "gender": "string",
    "location": "string",
    "auth": "string",
}

# One row per page view. All columns except event_id, ts and page are nullable.
LOG: ColumnTypes = {
    "event_id": "bigint",
    "user_id": "bigint",
    "session_id": "bigint",
    "ts": "timestamp_ntz",
    "registration": "timestamp_ntz",
    **EVENT_DETAILS,
}

# Raw page views, before validation.
FEED: ColumnTypes = {
    "event_id": "bigint",
    "user_id": "string",
    "session_id": "bigint",
    "time_ms": "bigint",
    "registration_ms": "bigint",
    **EVENT_DETAILS,
}

LIFETIME_FEATURES: ColumnTypes = {
    "total_events": "bigint",
    "total_sessions": "bigint",
    **dict.fromkeys(PAGE_COLUMNS, "bigint"),
    "avg_session_length": "double",
    "max_session_length": "bigint",
    "std_session_length": "double",
    "total_songs": "bigint",
    "unique_songs": "bigint",
    "unique_artists": "bigint",
    "avg_song_length": "double",
    "total_listen_time": "double",
    "std_song_length": "double",
    "level_changes": "bigint",
    "paid_ratio": "double",
    "activity_trend": "double",
    "cancel_page_visits": "bigint",
    "days_active": "bigint",
    "days_since_registration": "bigint",
    "events_per_day": "double",
    "songs_per_day": "double",
    "is_paid": "int",
    "has_downgrade": "int",
    "has_upgrade": "int",
    "thumbs_up_ratio": "double",
    "thumbs_down_ratio": "double",
    "playlist_add_ratio": "double",
    "error_rate": "double",
    "ad_ratio": "double",
    "song_repeat_ratio": "double",
    "gender": "string",
    "state": "string",
}
NUMERIC_FEATURES = tuple(
    name for name, dtype in LIFETIME_FEATURES.items() if dtype != "string"
)

# Stored out-of-fold predictions from model runs, and the labels used to evaluate them.
SCORES: ColumnTypes = {
    "user_id": "bigint",
    "model": "string",
    "feature_set": "string",
    "fold": "int",
    "score": "double",
}
LABELS: ColumnTypes = {"user_id": "bigint", "churn": "int"}
RUN_KEY = ("model", "feature_set")


def to_ddl(column_types: ColumnTypes) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
