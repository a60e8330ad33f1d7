"""Streaming window features and risk scores, with support for late events that shift a window.

While a window's start is unchanged, each micro-batch's aggregates are merged into the stored ones.
Shifting a window earlier excludes previously counted events, so it is recomputed from retained
events. These are stored in a table because a large account would not fit in per-user state. A
window never shifts later, so events past its end are discarded immediately.
"""

from pyspark.sql import DataFrame

from ebbline.features.labels import filter_user_events
from ebbline.features.window import (
    COMPACT_FEATURES,
    WINDOW_DAYS,
    compute_compact_partials,
    get_first_event_times,
    merge_compact_partials,
)
from ebbline.functions.clock import DAY, add_micros
from ebbline.functions.formulas import summarize
from ebbline.models.base import Scorer
from ebbline.operators.decisions import THRESHOLD, flag_threshold
from ebbline.operators.joins import join_feature_tables, join_lookup, union_all
from ebbline.runtime import cached, materialize
from ebbline.schema import USER_KEY
from ebbline.sources.outputs import JobOutput
from ebbline.sources.versioned import KeyedTable
from ebbline.streaming.live import LiveTable, start_updates
from ebbline.streaming.retention import RetainedEvents
from ebbline.transforms.design import Design

_REQUIRED_COLUMNS = ("user_id", "session_id", "ts", "page", "song")
_ANCHOR_EXPRS = (
    "user_id",
    "least(first_ts, known_ts) AS anchor",
    "(first_ts < known_ts) IS TRUE AS moved",
)
# The key includes the anchor (window start) so that a session is recounted if its window shifts.
_SESSION_ANCHOR_KEYS = ["user_id", "session_id", "anchor"]


class WindowTracker:
    """Stores per-user compact features, their time range, and the state needed to update them."""

    def __init__(self, out: JobOutput, name: str, days: float = WINDOW_DAYS):
        self.features = KeyedTable(out.spark, out.path(name), USER_KEY)
        self._sessions = KeyedTable(
            out.spark, out.path(f"{name}_sessions"), _SESSION_ANCHOR_KEYS
        )
        self._events = RetainedEvents(out.spark, out.path(f"{name}_events"))
        self._days = days

    def update(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Process a micro-batch and return the feature rows of users whose windows it affected."""
        with cached(
            filter_user_events(batch_df).select(*_REQUIRED_COLUMNS)
        ) as batch_events:
            batch_starts = materialize(get_first_event_times(batch_events))
            if version == 0:
                stored_features = compute_compact_partials(batch_events.limit(0))
            else:
                stored_features = materialize(
                    self.features.read(version - 1, only=batch_starts)
                )
            stored_starts = stored_features.selectExpr(
                "user_id", "first_ts AS known_ts"
            )
            anchors = materialize(
                batch_starts.join(stored_starts, "user_id", "left").selectExpr(
                    *_ANCHOR_EXPRS
                )
            )
            window_events = materialize(self._inside(batch_events, anchors))
        self._events.add(version, window_events.select(*_REQUIRED_COLUMNS))

        moved_anchors = anchors.filter("moved")
        incremental_events = window_events.filter("NOT moved")
        replayed_events = materialize(
            self._inside(self._events.near(moved_anchors, version), moved_anchors)
        )
        new_sessions = materialize(
            incremental_events.select(*_SESSION_ANCHOR_KEYS).distinct()
        )
        if version > 0:
            stored_sessions = self._sessions.read(version - 1, only=new_sessions)
            new_sessions = materialize(
                new_sessions.join(stored_sessions, _SESSION_ANCHOR_KEYS, "left_anti")
            )
        self._sessions.upsert(
            version,
            new_sessions.union(
                replayed_events[_SESSION_ANCHOR_KEYS].distinct()
            ).dropna(),
        )

        increments = join_feature_tables(
            USER_KEY,
            compute_compact_partials(incremental_events).drop("sessions"),
            summarize(new_sessions, USER_KEY, {"sessions": "count(session_id)"}),
        )
        partials = [
            increments,
            stored_features.join(increments, "user_id", "left_semi"),
            compute_compact_partials(replayed_events),
        ]
        return self.features.upsert(
            version, merge_compact_partials(union_all(partials))
        )

    def _inside(self, events: DataFrame, anchors: DataFrame) -> DataFrame:
        window_end = add_micros("anchor", round(self._days * DAY))
        return join_lookup(events, anchors, USER_KEY).filter(f"ts <= {window_end}")


def maintain_window_features(
    events: DataFrame,
    output_dir: str,
    days: float = WINDOW_DAYS,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``window_features``: each user's 18 compact features and their time range."""
    out = JobOutput(events.sparkSession, output_dir)
    tracker = WindowTracker(out, "window_features", days)
    checkpoint_path = out.path("checkpoints", "window_features")
    return LiveTable(
        tracker.features,
        start_updates(events, tracker.update, checkpoint_path, interval),
    )


def maintain_risk_scores(
    events: DataFrame,
    model: Scorer,
    output_dir: str,
    days: float = WINDOW_DAYS,
    threshold: float = THRESHOLD,
    interval: str | None = None,
) -> LiveTable:
    """Maintain ``risk_scores``: each user's score and flag, predicted from the compact features."""
    out = JobOutput(events.sparkSession, output_dir)
    tracker = WindowTracker(out, "risk_features", days)
    scores_table = KeyedTable(out.spark, out.path("risk_scores"), ["id"])

    def score_batch(batch_df: DataFrame, version: int) -> None:
        updated_features = tracker.update(batch_df, version)
        users = updated_features.selectExpr(
            "user_id AS id", "events AS window_events", *COMPACT_FEATURES
        )
        scored_df = model.score(Design(COMPACT_FEATURES).vectors(users)).drop(
            "features"
        )
        scores_table.upsert(version, flag_threshold(scored_df, threshold))

    checkpoint_path = out.path("checkpoints", "risk_scores")
    return LiveTable(
        scores_table, start_updates(events, score_batch, checkpoint_path, interval)
    )
