"""Churn labels and Cancel page features that avoid label leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ebbline.functions.clock import DAY, HOUR, elapsed, add_micros
from ebbline.functions.events import first_view_ts
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.operators.joins import join_feature_tables, join_lookup
from ebbline.runtime import materialize
from ebbline.schema import CANCEL_PAGE, CHURN_PAGE, USER_KEY

CANCEL_CUTOFF_HOURS = 12
HISTORY_EVENTS = "history_events"

LABEL_AGGREGATES = {
    "churn": flag(f"{first_view_ts(CHURN_PAGE)} IS NOT NULL"),
    "churn_ts": first_view_ts(CHURN_PAGE),
    "first_ts": "min(ts)",
    "last_ts": "max(ts)",
}
# Merge partial LABEL_AGGREGATES results computed over subsets of a user's history.
LABEL_MERGE_AGGREGATES = {
    "churn": "max(churn)",
    "churn_ts": "min(churn_ts)",
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
}


def filter_user_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id``."""
    return events.filter("user_id IS NOT NULL")


def filter_pages(
    events: DataFrame, pages: Sequence[str], exclude: bool = False
) -> DataFrame:
    """Keep views of the given pages, or drop them if ``exclude`` is set."""
    in_pages = col("page").isin(*pages)
    return events.filter(~in_pages if exclude else in_pages)


def log_end(events: DataFrame) -> Column:
    """Return the latest event timestamp as a scalar subquery."""
    return events.agg(F.max("ts")).scalar()


def build_churn_labels(events: DataFrame) -> DataFrame:
    """Return each user's ``churn`` label and first and last event timestamps.

    ``churn_ts`` is the time of the first confirmed cancellation.
    """
    return summarize(filter_user_events(events), USER_KEY, LABEL_AGGREGATES)


def build_labels_with_event_counts(events: DataFrame) -> DataFrame:
    """Return materialized churn labels with each user's row count in ``history_events``.

    A single scan provides the labels, the window anchors and the hot keys for joins to the log.
    """
    aggregates = {**LABEL_AGGREGATES, HISTORY_EVENTS: "count(*)"}
    return materialize(summarize(filter_user_events(events), USER_KEY, aggregates))


def attach_labels(
    features: DataFrame, labels: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Join the ``churn`` label, dropping unlabelled users or optionally labelling them 0."""
    join_type = "left" if keep_unlabelled else "inner"
    return features.join(
        labels.select("user_id", "churn"), "user_id", join_type
    ).fillna(0, ["churn"])


def filter_retained_users(labels: DataFrame, days: float) -> DataFrame:
    """Return users who did not churn within ``days`` of their first event."""
    return labels.filter(
        f"churn = 0 OR churn_ts > {add_micros('first_ts', round(days * DAY))}"
    )


def with_durations(labels: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``duration``: days from the first event to churn, or to the log's end if censored."""
    with_end_ts = labels.withColumn("_end", coalesce("churn_ts", log_end(events)))
    return derive_columns(
        with_end_ts, {"duration": elapsed("first_ts", "_end", DAY)}
    ).drop("_end")


def is_safe_cancel_visit(cutoff_hours: float | None) -> str:
    """Return a SQL predicate for Cancel views more than ``cutoff_hours`` before ``churn_ts``.

    Nearly every cancellation follows a Cancel page view by minutes, so those final views leak the
    label. All Cancel views match if the cutoff is ``None`` or the user did not churn.
    """
    is_cancel_view = f"page = {CANCEL_PAGE!r}"
    if cutoff_hours is None:
        return is_cancel_view
    cutoff_ts = add_micros("churn_ts", -round(cutoff_hours * HOUR))
    return f"{is_cancel_view} AND (churn_ts IS NULL OR ts < {cutoff_ts})"


def count_leak_safe_visits(
    events: DataFrame, cutoffs_hours: Sequence[int] = (12, 48)
) -> DataFrame:
    """Count each user's Cancel page views, in total and before each cutoff.

    The result has ``churn``, ``all_visits`` and one ``visits_<n>h`` column per cutoff.
    """
    labels = materialize(
        build_churn_labels(events).select("user_id", "churn", "churn_ts")
    )
    cancel_views = filter_pages(filter_user_events(events), [CANCEL_PAGE])
    cutoffs = {
        "all_visits": None,
        **{f"visits_{hours}h": hours for hours in cutoffs_hours},
    }
    count_aggs = {
        name: f"count_if({is_safe_cancel_visit(hours)})"
        for name, hours in cutoffs.items()
    }
    with_churn_ts = join_lookup(
        cancel_views, labels.filter("churn = 1"), USER_KEY, "left"
    )
    return join_feature_tables(
        USER_KEY,
        labels.drop("churn_ts"),
        summarize(with_churn_ts, USER_KEY, count_aggs),
    )
