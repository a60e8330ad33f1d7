"""Convert churn scores to decisions using blending, thresholds and top-fraction selection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbline.functions.formulas import (
    derive_columns,
    flag,
    number,
    quote_identifier,
    summarize,
)
from ebbline.operators.joins import join_lookup
from ebbline.operators.ordering import with_rank
from ebbline.runtime import materialize

THRESHOLD = 0.5
TOP_FRACTION = 0.30
# The percentages of users that a campaign may target.
CAMPAIGN_PERCENTS = (22, 30, 35, 40, 46, 50)
BLEND_WEIGHTS = {"boosted": 0.65, "forest": 0.35}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def pivot_scores_by_model(
    scores: DataFrame, feature_set: str, models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per user, with a score column per model and the first model's fold.

    Users who were not scored by every model are dropped.
    """
    model = col("model")
    filtered_df = scores.filter(
        (col("feature_set") == feature_set) & model.isin(*models)
    )
    score_cols = [
        F.max(when(model == name, col("score"))).alias(name) for name in models
    ]
    fold = F.max(when(model == models[0], col("fold"))).alias("fold")
    return filtered_df.groupBy("user_id").agg(fold, *score_cols).dropna()


def blend(weights: Mapping[str, float]) -> str:
    """Return the SQL expression for a weighted sum of score columns."""
    return " + ".join(
        f"{number(weight)} * {quote_identifier(name)}"
        for name, weight in weights.items()
    )


def flag_threshold(scores: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``target``: 1 for a score at or above the threshold."""
    return derive_columns(scores, {"target": flag(f"score >= {number(threshold)}")})


def flag_top_fraction(scores: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Add ``target``: 1 for the top ``floor(N * fraction)`` users by score, breaking ties by ID."""
    return _flag_top(scores, {"target": fraction}, ()).drop("rank")


def flag_top_percents(
    scores: DataFrame,
    percents: Sequence[int] = CAMPAIGN_PERCENTS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Rank each group's users once, and add ``rank`` and a ``target_<percent>`` per percent."""
    return _flag_top(
        scores, {f"target_{pct}": pct / 100 for pct in percents}, group_cols
    )


def unpivot_percent_targets(flagged_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the ``target_<percent>`` columns into rows of ``percent`` and ``target``."""
    target_cols = [name for name in flagged_df.columns if name.startswith("target_")]
    unpivoted_df = flagged_df.unpivot(list(id_cols), target_cols, "percent", "target")
    return derive_columns(
        unpivoted_df, {"percent": "int(substring_index(percent, '_', -1))"}
    )


def _flag_top(
    scores: DataFrame, fractions: Mapping[str, float], group_cols: Sequence[str]
) -> DataFrame:
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("a fraction of the users must lie between 0 and 1")
    targets = {
        name: flag(f"rank <= floor(group_size * {number(fraction)})")
        for name, fraction in fractions.items()
    }
    sort_keys = ["coalesce(-score, double('infinity'))", "user_id"]
    return derive_columns(with_rank(scores, sort_keys, group_cols), targets).drop(
        "group_size"
    )


def approximate_cutoffs(
    scores: DataFrame, group_cols: Sequence[str], fraction: float = TOP_FRACTION
) -> DataFrame:
    """Estimate each group's score cutoff for the top ``fraction`` of users, without sorting.

    ``above`` and ``flagged`` are exact counts of the users above, and at or above, that cutoff.
    """
    cutoff_expr = f"percentile_approx(score, {number(1 - fraction)}, {SKETCH_ACCURACY})"
    cutoffs = materialize(summarize(scores, group_cols, {"cutoff": cutoff_expr}))
    agg_exprs = {
        "users": "count(score)",
        "cutoff": "max(cutoff)",
        "above": "count_if(score > cutoff)",
        "flagged": "count_if(score >= cutoff)",
    }
    return summarize(join_lookup(scores, cutoffs, group_cols), group_cols, agg_exprs)


def prediction_summary(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the user count, flagged count and share, and score range for each group."""
    agg_exprs = {
        "users": "count(*)",
        "flagged": "count_if(target = 1)",
        "flagged_share": "avg(target)",
        "lowest_score": "min(score)",
        "highest_score": "max(score)",
    }
    return summarize(predictions, group_cols, agg_exprs)
