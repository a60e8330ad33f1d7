"""Univariate feature statistics: summaries, quantiles, skewness, drift and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from ebbline.functions.formulas import (
    derive_columns,
    to_aliased_columns,
    quote_identifier,
    summarize,
)
from ebbline.operators.joins import join_lookup, union_tagged
from ebbline.operators.ordering import QUARTILES, exact_quantiles
from ebbline.runtime import materialize

_SUMMARY_AGGREGATES = {
    "filled": "count(value)",
    "nulls": "count_if(value IS NULL) - 1",
    "mean": "avg(value)",
    "std": "stddev_samp(value)",
    "population_std": "stddev_pop(value)",
    "skewness": "IF(min(value) < max(value), skewness(value), NULL)",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "is_constant": "min(value) <=> max(value)",
}


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into ``feature`` and ``value`` rows so one aggregation covers them all.

    Adds one null row per feature so every feature appears in the result, even for empty input.
    """
    numeric_df = df.select(
        *id_columns,
        *to_aliased_columns(
            {name: f"double({quote_identifier(name)})" for name in columns}
        ),
    )
    padding_row = df.sparkSession.range(1, numPartitions=1).select()
    padded = numeric_df.unionByName(padding_row, allowMissingColumns=True)
    return padded.unpivot(list(id_columns), None, "feature", "value")


def collect_by_feature(statistics: DataFrame) -> dict[str, Row]:
    """Collect a DataFrame with one row per feature into a dict keyed by feature name."""
    return {row.feature: row for row in statistics.collect()}


def summarize_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's counts and the moments, range and constancy of its non-null values."""
    return summarize(unpivot_features(df, columns), ["feature"], _SUMMARY_AGGREGATES)


def compute_feature_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles for each feature, omitting all-null features."""
    return exact_quantiles(
        unpivot_features(df, columns), "value", quantiles, ["feature"]
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Compute the exact median of each feature, omitting all-null features."""
    if not columns:
        return {}
    median_rows = collect_by_feature(
        compute_feature_quantiles(df, columns, {"median": 0.5})
    )
    return {name: row.median for name, row in median_rows.items()}


def describe_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, stddev, range, exact quartiles and ``is_constant`` for each feature."""
    quartiles = compute_feature_quantiles(df, columns, QUARTILES)
    quantile_columns = ["min_value", *QUARTILES, "max_value"]
    return (
        summarize_features(df, columns)
        .join(quartiles, "feature", "left")
        .select(
            "feature",
            "filled",
            "nulls",
            "mean",
            "std",
            *quantile_columns,
            "is_constant",
        )
    )


def find_constant_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return features with fewer than two distinct non-null values and their constant ``value``."""
    constants = summarize_features(df, columns).filter("is_constant")
    return constants.selectExpr("feature", "min_value AS value")


def find_most_skewed_features(
    df: DataFrame, columns: Sequence[str], top_n: int = 5, threshold: float = 1.0
) -> DataFrame:
    """Return the most right-skewed features, highest first, as candidates for a log transform."""
    skewness_df = summarize_features(df, columns).selectExpr(
        "feature", "round(skewness, 9) AS skewness"
    )
    skewed = skewness_df.filter(skewness_df.skewness > threshold)
    return skewed.orderBy(skewness_df.skewness.desc(), "feature").limit(top_n)


def compare_skewness(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Rank features by how much a transform reduced their absolute skewness."""

    def compute_skewness(df: DataFrame, alias: str) -> DataFrame:
        return summarize_features(df, columns).selectExpr(
            "feature", f"skewness AS {alias}"
        )

    comparison = derive_columns(
        compute_skewness(before, "skew_before").join(
            compute_skewness(after, "skew_after"), "feature"
        ),
        {"reduction": "round(abs(skew_before) - abs(skew_after), 9)"},
    )
    window_exprs = {
        "rank": "row_number() OVER (ORDER BY reduction DESC NULLS LAST, feature)",
        "mean_abs_before": "avg(nvl2(reduction, abs(skew_before), NULL)) OVER ()",
        "mean_abs_after": "avg(nvl2(reduction, abs(skew_after), NULL)) OVER ()",
    }
    return derive_columns(comparison, window_exprs)


def compute_distribution_shift(
    train: DataFrame, test: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each feature's train and test means and the test-to-train ratio."""
    long_df = unpivot_features(
        union_tagged({"train": train, "test": test}), columns, ["split"]
    )
    split_aggs = {
        f"{split}_{name}": f"{agg_func}(value) FILTER (WHERE split = '{split}')"
        for name, agg_func in (("filled", "count"), ("mean", "avg"))
        for split in ("train", "test")
    }
    means = summarize(long_df, ["feature"], split_aggs)
    return derive_columns(means, {"ratio": "try_divide(test_mean, train_mean)"})


def compute_class_balance(users: DataFrame) -> DataFrame:
    """Compute the user count, share and balancing weights for each churn class."""
    total_users_expr = "sum(users) OVER ()"
    weight_exprs = {
        "share": f"users / {total_users_expr}",
        "balanced_weight": f"{total_users_expr} / (2 * users)",
        "relative_weight": "sum(IF(churn = 0, users, 0)) OVER () / users",
    }
    return derive_columns(
        summarize(users, ["churn"], {"users": "count(*)"}), weight_exprs
    )


def histogram_by_label(users: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Build an equal-width histogram over each churn class's own range, including empty bins."""
    values = users.selectExpr(
        "churn", f"double({quote_identifier(column)}) AS value"
    ).dropna()
    padding_expr = "IF(min(value) = max(value), 0.5D, 0)"
    class_aggs = {
        "low": f"min(value) - {padding_expr}",
        "span": f"max(value) - min(value) + 2 * {padding_expr}",
        "class_users": "count(*)",
        "class_mean": "avg(value)",
    }
    class_stats = materialize(summarize(values, ["churn"], class_aggs))

    bin_index_expr = f"int(least(floor({bins} * (value - low) / span), {bins - 1}))"
    binned = derive_columns(
        join_lookup(values, class_stats, ["churn"]), {"bin": bin_index_expr}
    )
    counts = summarize(binned, ["churn", "bin"], {"users": "count(*)"})
    all_bins = derive_columns(class_stats, {"bin": f"explode(sequence(0, {bins - 1}))"})
    histogram_exprs = {
        "bin_start": f"low + bin * span / {bins}",
        "bin_end": f"low + (bin + 1) * span / {bins}",
        "users": "coalesce(users, 0)",
    }
    return all_bins.join(counts, ["churn", "bin"], "left").select(
        "churn",
        "bin",
        *to_aliased_columns(histogram_exprs),
        "class_users",
        "class_mean",
    )
