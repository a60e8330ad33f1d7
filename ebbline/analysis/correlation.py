"""Correlation of features with each other and with the churn label.

Spark aggregates the user rows per feature or feature pair. Only those aggregates, whose size
depends on the schema alone, are collected to the driver for the final calculations.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from ebbline.analysis.statistics import (
    collect_by_feature,
    summarize_features,
    unpivot_features,
)
from ebbline.functions.distributions import student_t_two_sided_p_value
from ebbline.functions.formulas import derive_columns, summarize
from ebbline.operators.matrices import as_matrix, to_double_array
from ebbline.runtime import create_local_dataframe

SIGNIFICANCE_LEVEL = 0.05
CLUSTER_DISTANCE = 0.5

# A feature is collinear when the others leave less than this share of its variance unexplained.
_MIN_UNEXPLAINED_VARIANCE = 1e-9
_PAIR_SUMS_SCHEMA = (
    "feature_a string, feature_b string, users double, sum_a double, sum_b double, "
    "squares_a double, squares_b double, products double, "
    "min_a double, min_b double, max_a double, max_b double"
)


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlation for every ordered column pair, using pairwise-complete rows.

    The result is null if either column is constant over those rows. Each task computes partial
    sums per pair with matrix products, which avoids shuffling user rows.
    """
    means = collect_by_feature(
        summarize_features(df, columns).select("feature", "mean")
    )
    mean_vector = np.array([means[name].mean or 0.0 for name in columns])
    names = np.array(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _compute_pair_sums(
            (as_matrix(batch.column(0)) for batch in batches), names, mean_vector
        )

    def build_comoment_expr(products: str, left: str, right: str) -> str:
        return f"(sum({products}) - try_divide(sum({left}) * sum({right}), sum(users)))"

    sum_squares_a, sum_squares_b = (
        build_comoment_expr(f"squares_{s}", f"sum_{s}", f"sum_{s}") for s in "ab"
    )
    has_variance = "min(min_a) < max(max_a) AND min(min_b) < max(max_b)"
    pearson_expr = _pearson(
        build_comoment_expr("products", "sum_a", "sum_b"), sum_squares_a, sum_squares_b
    )
    return summarize(
        df.select(to_double_array(columns)).mapInArrow(
            aggregate_partition, _PAIR_SUMS_SCHEMA
        ),
        ["feature_a", "feature_b"],
        {
            "users": "bigint(sum(users))",
            "correlation": f"IF({has_variance}, {pearson_expr}, NULL)",
        },
    )


def _pearson(covariance: str, variance_a: str, variance_b: str) -> str:
    """Build a SQL expression for Pearson's r, snapped to 1 or -1 within floating-point error."""
    coefficient = f"try_divide({covariance}, sqrt({variance_a} * {variance_b}))"
    return f"IF(abs({coefficient}) > 1 - 1e-14, signum({coefficient}), {coefficient})"


def _compute_pair_sums(
    matrices: Iterator[np.ndarray], names: np.ndarray, mean_vector: np.ndarray
) -> pa.RecordBatch:
    """Compute partial aggregates for every column pair.

    Entry (a, b) of each accumulator aggregates column a over rows where both a and b are non-null.
    """
    num_features = len(names)
    counts, sums, squares, products = np.zeros((4, num_features, num_features))
    mins = np.full((num_features, num_features), np.inf)
    maxs = np.full((num_features, num_features), -np.inf)
    for matrix in matrices:
        not_null = ~np.isnan(matrix)
        indicators = not_null.astype(float)
        centred = np.where(not_null, matrix - mean_vector, 0.0)
        counts += indicators.T @ indicators
        sums += centred.T @ indicators
        squares += (centred * centred).T @ indicators
        products += centred.T @ centred

        is_complete = not_null.all(axis=1)
        incomplete_rows = matrix[~is_complete]
        subsets = [(slice(None), matrix[is_complete])]
        subsets += [
            ([b], incomplete_rows[~np.isnan(incomplete_rows[:, b])])
            for b in range(num_features)
        ]
        for b, rows in subsets:
            mins[:, b] = np.fmin(
                mins[:, b], np.fmin.reduce(rows, initial=np.inf)[:, None]
            )
            maxs[:, b] = np.fmax(
                maxs[:, b], np.fmax.reduce(rows, initial=-np.inf)[:, None]
            )

    pair_stats = {
        "feature_a": np.repeat(names, num_features),
        "feature_b": np.tile(names, num_features),
        "users": counts,
        "sum_a": sums,
        "sum_b": sums.T,
        "squares_a": squares,
        "squares_b": squares.T,
        "products": products,
        "min_a": mins,
        "min_b": mins.T,
        "max_a": maxs,
        "max_b": maxs.T,
    }
    return pa.record_batch(
        {name: values.ravel() for name, values in pair_stats.items()}
    )


def label_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rank features by absolute point-biserial correlation with churn, with a t-test for each."""
    has_variance = "min(value) < max(value) AND min(churn) < max(churn)"
    pearson_expr = _pearson(
        "covar_pop(value, churn)", "var_pop(value)", "var_pop(churn)"
    )
    correlations = summarize(
        derive_columns(
            unpivot_features(df, columns, ["churn"]),
            {"churn": "nvl2(value, churn, NULL)"},
        ),
        ["feature"],
        {
            "users": "count(value)",
            "correlation": f"IF({has_variance}, {pearson_expr}, NULL)",
        },
    )
    schema = dict(correlations.dtypes) | {"t_value": "double", "p_value": "double"}
    test_results = [
        (*row, *_t_test(row)) for row in collect_by_feature(correlations).values()
    ]
    result_exprs = {
        "significant": f"coalesce(p_value < {SIGNIFICANCE_LEVEL}, false)",
        "rank": "row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)",
    }
    return derive_columns(
        create_local_dataframe(df.sparkSession, test_results, schema), result_exprs
    )


def _t_test(row: Row) -> tuple[float | None, float | None]:
    if row.correlation is None or row.users < 3:
        return None, None
    if abs(row.correlation) == 1:
        return None, 0.0
    t_value = row.correlation * math.sqrt((row.users - 2) / (1 - row.correlation**2))
    return t_value, student_t_two_sided_p_value(t_value, row.users - 2)


def variance_inflation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF) over rows with no missing features."""
    correlations = _to_square_matrix(
        compute_correlation_matrix(df.dropna(subset=columns), columns), columns
    )
    non_constant = np.flatnonzero(~np.isnan(correlations.diagonal()))

    def compute_vif(target: int) -> tuple[float | None, str]:
        if target not in non_constant:
            return None, "constant"
        predictors = non_constant[non_constant != target]
        target_correlations = correlations[predictors, target]
        weights = np.linalg.lstsq(
            correlations[np.ix_(predictors, predictors)], target_correlations, 1e-13
        )[0]
        unexplained_variance = 1 - float(target_correlations @ weights)
        if unexplained_variance < _MIN_UNEXPLAINED_VARIANCE:
            return None, "collinear"
        vif = max(1 / unexplained_variance, 1.0)
        return vif, "high" if vif > 10 else "moderate" if vif > 5 else "low"

    rows = [(name, *compute_vif(i)) for i, name in enumerate(columns)]
    schema = {"feature": "string", "vif": "double", "band": "string"}
    return create_local_dataframe(df.sparkSession, rows, schema)


def feature_clusters(
    df: DataFrame, columns: Sequence[str], max_distance: float = CLUSTER_DISTANCE
) -> DataFrame:
    """Cluster redundant features using average linkage on the distance ``1 - |r|``.

    Each cluster is named after its first feature in sort order. Features with an undefined
    correlation are left unassigned.
    """
    names = sorted(columns)
    distances = 1 - np.abs(
        _to_square_matrix(compute_correlation_matrix(df, names), names)
    )
    non_constant = np.flatnonzero(~np.isnan(distances.diagonal()))
    clusters = {
        int(i): [int(i)]
        for i in non_constant
        if not np.isnan(distances[i, non_constant]).any()
    }

    while len(clusters) > 1:
        linkage_distance, target_id, source_id = min(
            (round(distances[np.ix_(clusters[a], clusters[b])].mean(), 12), a, b)
            for a, b in itertools.combinations(clusters, 2)
        )
        if linkage_distance > max_distance:
            break
        clusters[target_id] += clusters.pop(source_id)

    assignments = {
        i: (names[cluster_id], len(members))
        for cluster_id, members in clusters.items()
        for i in members
    }
    rows = [(name, *assignments.get(i, (None, 0))) for i, name in enumerate(names)]
    schema = {"feature": "string", "cluster": "string", "cluster_size": "int"}
    return create_local_dataframe(df.sparkSession, rows, schema)


def _to_square_matrix(correlations: DataFrame, columns: Sequence[str]) -> np.ndarray:
    correlation_by_pair = {
        (row.feature_a, row.feature_b): row.correlation
        for row in correlations.collect()
    }
    return np.array(
        [[correlation_by_pair.get((a, b)) for b in columns] for a in columns],
        dtype=float,
    )
