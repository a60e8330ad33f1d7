"""Funnel analysis of the presumed path to churn for churned and retained users."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ebbline.features.labels import build_churn_labels, filter_pages, filter_user_events
from ebbline.functions.clock import HOUR, elapsed
from ebbline.functions.events import EVENT_SORT_KEY
from ebbline.functions.formulas import summarize
from ebbline.operators.joins import join_feature_tables, join_lookup, union_all
from ebbline.operators.ordering import exact_quantiles
from ebbline.runtime import materialize, create_local_dataframe
from ebbline.schema import CANCEL_PAGE, USER_KEY

FUNNEL_PAGES = ("Upgrade", "Downgrade", CANCEL_PAGE)

_CLASS_STEP_KEYS = ["churn", "step"]


def build_journey_funnel(
    events: DataFrame, pages: Sequence[str] = FUNNEL_PAGES
) -> DataFrame:
    """Compute user count, share and median hours to convert per churn class and funnel step.

    A user reaches a step on the first view of its page after the previous step; other events may
    occur in between. Views after churn are ignored. ``conversion`` is relative to the prior step.
    """
    labels = materialize(
        build_churn_labels(events).select("user_id", "churn", "churn_ts")
    )
    views = materialize(
        join_lookup(filter_pages(filter_user_events(events), pages), labels, USER_KEY)
        .filter("churn = 0 OR ts <= churn_ts")
        .selectExpr("user_id", "churn", "page", "ts", f"{EVENT_SORT_KEY} AS position")
    )
    step_dfs = []
    eligible_views = views
    hours_expr = "double(NULL)"
    for step, page in enumerate(pages, 1):
        first_view_aggs = {
            "reached": "min(position)",
            "reached_ts": "min(ts)",
            "hours": f"min({hours_expr})",
        }
        first_views = materialize(
            summarize(
                filter_pages(eligible_views, [page]),
                [*USER_KEY, "churn"],
                first_view_aggs,
            )
        )
        step_dfs.append(first_views.selectExpr("churn", f"{step} AS step", "hours"))
        eligible_views = join_lookup(views, first_views.drop("churn"), USER_KEY).filter(
            "position > reached"
        )
        hours_expr = elapsed("reached_ts", "ts", HOUR)

    rows = [
        (churn, *step) for churn, step in itertools.product((0, 1), enumerate(pages, 1))
    ]
    schema = {"churn": "int", "step": "int", "page": "string"}
    completed_steps = union_all(step_dfs)
    user_counts = summarize(completed_steps, _CLASS_STEP_KEYS, {"users": "count(*)"})
    funnel_counts = join_feature_tables(
        _CLASS_STEP_KEYS,
        create_local_dataframe(events.sparkSession, rows, schema),
        user_counts,
    )
    medians = exact_quantiles(
        completed_steps, "hours", {"median_hours": 0.5}, _CLASS_STEP_KEYS
    )
    class_totals = summarize(labels, ["churn"], {"everyone": "count(*)"})
    return (
        funnel_counts.join(medians, _CLASS_STEP_KEYS, "left")
        .join(class_totals, "churn", "left")
        .selectExpr(
            *funnel_counts.columns,
            "try_divide(users, everyone) AS share",
            "try_divide(users, lag(users) OVER (PARTITION BY churn ORDER BY step)) AS conversion",
            "median_hours",
        )
    )
