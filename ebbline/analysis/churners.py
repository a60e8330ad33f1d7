"""Comparisons of churned and retained users, computed directly from the event log."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ebbline.analysis.statistics import compute_class_balance
from ebbline.features.labels import (
    LABEL_AGGREGATES,
    build_churn_labels,
    build_labels_with_event_counts,
    filter_pages,
    log_end,
    filter_user_events,
)
from ebbline.features.lifetime import DAYS_ACTIVE_EXPR
from ebbline.features.window import (
    Period,
    compact_features,
    explode_observation_periods,
)
from ebbline.functions.clock import DAY, SECOND, elapsed, add_micros, week_start
from ebbline.functions.events import (
    EVENT_SORT_KEY,
    first_non_null,
    first_view_ts,
    last_non_null,
    coalesce_unknown,
    count_views,
)
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.operators.joins import join_feature_tables
from ebbline.operators.ordering import exact_quantiles
from ebbline.runtime import materialize, create_local_dataframe
from ebbline.schema import CANCEL_PAGE, CHURN_PAGE, USER_KEY

DAYS_ACTIVE_EDGES = (0, 16, 32, 41, 46, 50)
TENURES = (7, 14)

_PLAN_PAGES = {"downgrade": "Downgrade", "upgrade": "Upgrade"}


def activity_by_label(events: DataFrame) -> DataFrame:
    """Summarize size, class weights, events per user and plan page reach for each churn class."""
    user_aggs = {
        "churn": LABEL_AGGREGATES["churn"],
        "events": "count(*)",
        **{
            name: flag(f"{count_views(page)} > 0") for name, page in _PLAN_PAGES.items()
        },
    }
    users = materialize(summarize(filter_user_events(events), USER_KEY, user_aggs))
    reach_aggs = {
        **{f"{name}_users": f"sum({name})" for name in _PLAN_PAGES},
        **{f"{name}_share": f"avg({name})" for name in _PLAN_PAGES},
    }
    class_balance = compute_class_balance(users)
    class_stats = join_feature_tables(
        ["churn"],
        class_balance,
        summarize(users, ["churn"], {"mean_events": "avg(events)", **reach_aggs}),
        exact_quantiles(users, "events", {"median_events": 0.5}, ["churn"]),
    )
    return class_stats.select(
        *class_balance.columns, "mean_events", "median_events", *reach_aggs
    )


def cancel_to_churn_lag(events: DataFrame) -> DataFrame:
    """Return one row with the user overlap and time lag between viewing Cancel and confirming."""
    first_view_aggs = {
        "cancelled": first_view_ts(CANCEL_PAGE),
        "confirmed": first_view_ts(CHURN_PAGE),
    }
    first_views = summarize(
        filter_pages(filter_user_events(events), [CANCEL_PAGE, CHURN_PAGE]),
        USER_KEY,
        first_view_aggs,
    )
    users = materialize(
        derive_columns(
            first_views, {"seconds": elapsed("cancelled", "confirmed", SECOND)}
        )
    )
    overlap_aggs = {
        "cancel_users": "count(cancelled)",
        "confirm_users": "count(confirmed)",
        "both_users": "count(seconds)",
        "same_users": "count(seconds) = count(*)",
    }
    lag_aggs = {"mean_seconds": "avg(seconds)", "max_seconds": "max(seconds)"}
    median = (
        exact_quantiles(users, "seconds", {"median": 0.5})
        .scalar()
        .alias("median_seconds")
    )
    return summarize(users, (), overlap_aggs | lag_aggs).select(
        *overlap_aggs, median, *lag_aggs
    )


def churner_breakdown(events: DataFrame) -> DataFrame:
    """Return the count and share of churners by latest plan and by gender."""
    event_aggs = {
        "churn": LABEL_AGGREGATES["churn"],
        "earliest": f"min({EVENT_SORT_KEY})",
        "latest": f"max({EVENT_SORT_KEY})",
    }
    attributes = {
        "level": coalesce_unknown(last_non_null("level", "latest")),
        "gender": coalesce_unknown(first_non_null("gender", "earliest")),
    }
    attribute_history = summarize(
        filter_user_events(events), [*USER_KEY, *attributes], event_aggs
    )
    users = summarize(
        attribute_history, USER_KEY, {"churn": "max(churn)", **attributes}
    )
    segments = materialize(
        summarize(users.filter("churn = 1"), attributes, {"users": "count(*)"})
    )
    long_df = segments.unpivot("users", None, "attribute", "value")
    counts = summarize(long_df, ["attribute", "value"], {"users": "sum(users)"})
    return counts.withColumn(
        "share", col("users") / segments.agg(F.sum("users")).scalar()
    )


def churn_rate_by_bucket(
    users: DataFrame, value: str, edges: Sequence[float]
) -> DataFrame:
    """Compute churn rate per bucket ``lower_edge < value <= upper_edge``, keeping empty buckets."""
    edge_type = "int" if all(isinstance(edge, int) for edge in edges) else "double"
    buckets = [
        (n, low, high)
        for n, (low, high) in enumerate(itertools.pairwise(edges), start=1)
    ]
    schema = {"bucket": "int", "lower_edge": edge_type, "upper_edge": edge_type}
    bucketed = derive_columns(
        users, {"bucket": " + ".join(flag(f"{value} > {edge}") for edge in edges)}
    )
    counts = summarize(
        bucketed, ["bucket"], {"users": "count(*)", "churners": "sum(churn)"}
    )
    bucket_stats = join_feature_tables(
        ["bucket"], create_local_dataframe(users.sparkSession, buckets, schema), counts
    )
    return derive_columns(bucket_stats, {"churn_rate": "try_divide(churners, users)"})


def churn_rate_by_days_active(
    events: DataFrame, edges: Sequence[int] = DAYS_ACTIVE_EDGES
) -> DataFrame:
    """Compute churn rate by days-active bucket.

    Exposes target leakage in lifetime features: most users with short histories are churners.
    """
    users = derive_columns(
        build_churn_labels(events), {"days_active": DAYS_ACTIVE_EXPR}
    )
    return churn_rate_by_bucket(users, "days_active", edges)


def compare_activity_by_tenure(
    events: DataFrame, tenures: Sequence[int] = TENURES
) -> DataFrame:
    """Compare mean activity of eventual churners and retained users by tenure and weekly cohort.

    A user is included at a tenure only if the log covers it and they had not yet churned.
    """
    labels = build_labels_with_event_counts(events)
    periods = explode_observation_periods(
        events, {days: Period(days) for days in tenures}, labels
    )
    activity = compact_features(periods, [*USER_KEY, "period"]).join(labels, "user_id")
    cohort_activity = derive_columns(
        activity.withColumnRenamed("period", "tenure_days"),
        {
            "milestone": add_micros("first_ts", f"tenure_days * {DAY}"),
            "start_week": week_start("first_ts"),
        },
    )
    fully_observed = cohort_activity.filter(col("milestone") <= log_end(events))
    count_columns = ("events", "sessions", "songs", "thumbs_down", "ads", "downgrades")
    return summarize(
        fully_observed.filter("churn = 0 OR churn_ts > milestone"),
        ["start_week", "tenure_days", "churn"],
        {
            "users": "count(*)",
            **{f"avg_{name}": f"avg({name})" for name in count_columns},
        },
    )
