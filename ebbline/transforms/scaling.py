"""Numeric scaling, capping, imputation and normalisation. Nulls are preserved unless imputed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ebbline.analysis.statistics import (
    collect_by_feature,
    compute_feature_quantiles,
    summarize_features,
    compute_medians,
)
from ebbline.functions.formulas import (
    Formulas,
    clip,
    derive_columns,
    number,
    quote_identifier,
)
from ebbline.operators.ordering import QUARTILES
from ebbline.schema import PAGE_COLUMNS
from ebbline.transforms.columns import category_columns

CAPPED_FEATURES = ("total_events", "total_sessions", "total_songs")

# Lifetime features grouped by distribution type, which determines how each is normalised.
FEATURES_BY_DISTRIBUTION: Mapping[str, Sequence[str]] = {
    "long_tailed": (
        *PAGE_COLUMNS,
        "total_events",
        "total_sessions",
        "total_songs",
        "unique_songs",
        "unique_artists",
        "total_listen_time",
        "level_changes",
        "cancel_page_visits",
        "events_per_day",
        "songs_per_day",
    ),
    "proportion": (
        "thumbs_up_ratio",
        "thumbs_down_ratio",
        "ad_ratio",
        "error_rate",
        "paid_ratio",
        "playlist_add_ratio",
        "song_repeat_ratio",
    ),
    "trend": ("activity_trend",),
    "even": (
        "avg_session_length",
        "max_session_length",
        "std_session_length",
        "avg_song_length",
        "std_song_length",
        "days_active",
        "days_since_registration",
    ),
    "flag": ("is_paid", "has_downgrade", "has_upgrade"),
}

_CLIPPED_PROPORTION = clip("coalesce({x}, 0.5D)", 0.000001, 0.999999)
_DISTRIBUTION_TRANSFORMS = {
    "long_tailed": "log1p(greatest({x}, 0))",
    "proportion": f"ln({_CLIPPED_PROPORTION} / (1 - {_CLIPPED_PROPORTION}))",
    "trend": f"ln({clip('coalesce({x}, 0)', -10, 10)} + 12)",
    "flag": "coalesce({x}, 0D)",
}


def standard_scaling(train_df: DataFrame, columns: Sequence[str]) -> Formulas:
    """Centre on the training mean and divide by the population stddev, or by 1 if constant."""
    stats_df = summarize_features(train_df, columns).selectExpr(
        "feature",
        "IF(is_constant, min_value, mean) AS centre",
        "IF(is_constant, 1, population_std) AS spread",
    )
    return _build_scaling_formulas(columns, stats_df)


def robust_scaling(train_df: DataFrame, columns: Sequence[str]) -> Formulas:
    """Centre on the training median and divide by the interquartile range, or by 1 if it is 0."""
    stats_df = compute_feature_quantiles(train_df, columns, QUARTILES).selectExpr(
        "feature", "median AS centre", "IF(q75 = q25, 1, q75 - q25) AS spread"
    )
    return _build_scaling_formulas(columns, stats_df)


def _build_scaling_formulas(columns: Sequence[str], stats_df: DataFrame) -> Formulas:
    formulas = {
        name: f"({quote_identifier(name)} - {number(row.centre)}) / {number(row.spread)}"
        for name, row in collect_by_feature(stats_df).items()
    }
    return {name: formulas.get(name, number(None)) for name in columns}


def outlier_capping(
    train_df: DataFrame,
    columns: Sequence[str] = CAPPED_FEATURES,
    quantile: float = 0.98,
    multiplier: float = 1.5,
) -> Formulas:
    """Cap values at ``multiplier`` times a training quantile; ``capped`` flags affected rows."""
    quantiles = collect_by_feature(
        compute_feature_quantiles(train_df, columns, {"level": quantile})
    )
    caps = {name: multiplier * row.level for name, row in quantiles.items()}
    exceeds_cap_exprs = [
        f"{quote_identifier(name)} > {number(cap)}" for name, cap in caps.items()
    ]
    return {
        **{name: clip(quote_identifier(name), high=caps.get(name)) for name in columns},
        "capped": f"({' OR '.join(['false', *exceeds_cap_exprs])}) IS TRUE",
    }


def median_imputation(frame: DataFrame, columns: Sequence[str]) -> Formulas:
    """Impute nulls with the column's exact median, or with 0 if it has no non-null values."""
    medians = compute_medians(frame, columns)
    return {
        name: f"coalesce({quote_identifier(name)}, {number(medians.get(name, 0))})"
        for name in columns
    }


def normality_transform(
    frame: DataFrame,
    features_by_distribution: Mapping[str, Sequence[str]] = FEATURES_BY_DISTRIBUTION,
) -> Formulas:
    """Build expressions that bring features closer to a normal distribution and impute nulls.

    Uses a log transform for long-tailed features, a logit for proportions and a shifted log for
    the trend. Features in the ``even`` group only need median imputation.
    """
    formulas = {}
    for distribution, names in features_by_distribution.items():
        present_columns = [name for name in names if name in frame.columns]
        if distribution == "even":
            formulas |= median_imputation(frame, present_columns)
        else:
            formulas |= {
                name: _DISTRIBUTION_TRANSFORMS[distribution].format(
                    x=quote_identifier(name)
                )
                for name in present_columns
            }
    return formulas


def gaussianize(frame: DataFrame) -> DataFrame:
    """Apply ``normality_transform`` using the input's own medians and drop categorical features."""
    return derive_columns(frame, normality_transform(frame)).drop(
        *category_columns(frame)
    )
