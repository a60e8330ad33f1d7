"""Outcome labels after the observation window: churn and its leading indicators."""

from pyspark.sql import DataFrame

from ebbline.features.labels import log_end, filter_retained_users, filter_user_events
from ebbline.features.window import WINDOW_DAYS
from ebbline.functions.clock import DAY, elapsed
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.operators.joins import join_lookup
from ebbline.runtime import materialize
from ebbline.schema import USER_KEY

ABSENCE_DAYS = 7
OUTCOMES = ("churn", "downgrade", "halved_engagement", "long_absence")


def build_post_window_outcomes(
    events: DataFrame, labels: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build 0/1 outcome labels for users retained past the window with an equally long follow-up.

    ``downgrade`` flags a Downgrade page view after the window. ``halved_engagement`` flags fewer
    than half as many events in the next ``days`` as in the first. ``long_absence`` flags more than
    seven days of inactivity after the window. A history ends at churn or at the end of the log.
    """
    eligible_users = (
        filter_retained_users(labels, days)
        .withColumn("log_end", log_end(events))
        .filter(f"{elapsed('first_ts', 'log_end', DAY)} >= {2 * days}")
        .selectExpr(
            "user_id", "churn", "first_ts", "coalesce(churn_ts, log_end) AS end_ts"
        )
    )
    history = join_lookup(
        filter_user_events(events), materialize(eligible_users), USER_KEY
    ).filter("ts <= end_ts")

    elapsed_days = elapsed("first_ts", "ts", DAY)
    daily_aggs = {
        "opening": f"min({elapsed_days})",
        "closing": f"max({elapsed_days})",
        "final_age": f"max({elapsed('first_ts', 'end_ts', DAY)})",
        "inside": f"count_if({elapsed_days} <= {days})",
        "following": f"count_if({elapsed_days} > {days} AND {elapsed_days} <= {2 * days})",
        "downgrades": f"count_if({elapsed_days} > {days} AND page = 'Downgrade')",
    }
    daily_stats = summarize(
        derive_columns(history, {"day": f"floor({elapsed_days})"}),
        [*USER_KEY, "churn", "day"],
        daily_aggs,
    )
    gap_end = (
        "coalesce(lead(opening) OVER (PARTITION BY user_id ORDER BY day), final_age)"
    )
    outcome_aggs = {
        "downgrade": flag("sum(downgrades) > 0"),
        "halved_engagement": flag("2 * sum(following) < sum(inside)"),
        "long_absence": flag(f"max(silence) > {ABSENCE_DAYS}"),
    }
    inactivity_gaps = derive_columns(
        daily_stats, {"silence": f"{gap_end} - greatest(closing, {days})"}
    )
    return summarize(inactivity_gaps, [*USER_KEY, "churn"], outcome_aggs)
