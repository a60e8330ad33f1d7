"""Test statistics that SQL cannot express against reference computations on the same rows."""

import itertools
import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from ebbline import schema
from ebbline.analysis import change_points, correlation, matching, profiling, statistics
from ebbline.queries import profiles
from ebbline.queries import statistics as cohort_queries
from ebbline.queries.folder import Tables
from tests import made_up
from tests.comparing import to_pandas


def read_encoded_features(data_dir) -> pd.DataFrame:
    users = pd.read_parquet(data_dir / "train_cohort.parquet")
    for column in ("gender", "state"):
        users[column] = users[column].fillna("Unknown").rank(method="dense") - 1
    return users.drop(columns="user_id")


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else data_root / "sf0.01"


def test_label_correlation_matches_pandas(spark, folder):
    users = read_encoded_features(folder)
    actual = to_pandas(cohort_queries.label_correlation(spark, str(folder)), "feature")
    r = users.corr().churn[actual.index]
    n = users.count()[actual.index]
    np.testing.assert_array_equal(actual.users, n)
    np.testing.assert_allclose(actual.correlation, r, atol=1e-12)
    np.testing.assert_allclose(
        actual.t_value, r * np.sqrt((n - 2) / (1 - r * r)), atol=1e-9
    )
    assert list(actual.significant) == list(actual.p_value < 0.05)
    sorted_abs_corr = r.abs().round(9).sort_values(ascending=False, kind="stable")
    assert list(actual["rank"].sort_values().index) == list(sorted_abs_corr.index)


def test_label_correlation_returns_one_row_per_feature_for_empty_input(
    spark, empty_dir
):
    actual = to_pandas(cohort_queries.label_correlation(spark, str(empty_dir)))
    assert list(actual.users) == [0] * 43 and not actual.significant.any()


def test_t_value_is_null_for_perfect_correlation_or_too_few_samples(spark):
    users = spark.range(9).selectExpr(
        "int(id % 2) AS churn",
        "id % 2 * -0.3D AS perfect",
        "IF(id < 2, id, NULL) AS tiny",
    )
    rows = statistics.collect_by_feature(
        correlation.label_correlation(users, ["perfect", "tiny"])
    )
    assert rows["perfect"][2:6] == (-1, None, 0, True)
    assert rows["tiny"][2:6] == (1, None, None, False)


def test_correlation_is_null_when_column_is_constant_on_pairwise_complete_rows(spark):
    users = spark.range(0, 9, 1, 3).selectExpr(
        "IF(id < 6, 0.1D, id) a", "IF(id < 6, id, NULL) b"
    )
    rows = correlation.compute_correlation_matrix(users, ["a", "b"]).collect()
    assert {row[:2]: row[2:] for row in rows} == {
        ("a", "a"): (9, 1),
        ("a", "b"): (6, None),
        ("b", "a"): (6, None),
        ("b", "b"): (6, 1),
    }


def test_variance_inflation_matches_one_regression_per_feature(spark, data_root):
    features = (
        read_encoded_features(data_root / "sf0.01").drop(columns="churn").dropna()
    )
    actual = to_pandas(
        cohort_queries.variance_inflation(spark, str(data_root / "sf0.01")), "feature"
    )
    scaled = ((features - features.mean()) / features.std(ddof=0)).dropna(axis=1)
    assert set(actual.index[actual.band == "constant"]) == set(features) - set(scaled)
    for name in scaled:
        predictors = scaled.drop(columns=name).to_numpy()
        residual = (
            scaled[name] - predictors @ np.linalg.lstsq(predictors, scaled[name])[0]
        )
        residual_var = (residual**2).mean()
        if residual_var < 1e-9:
            assert actual.band[name] == "collinear" and np.isnan(actual.vif[name])
        else:
            assert actual.vif[name] == pytest.approx(1 / residual_var, rel=1e-7)
            band = (
                "high"
                if residual_var < 0.1
                else "moderate" if residual_var < 0.2 else "low"
            )
            assert actual.band[name] == band


def test_clusters_match_naive_average_linkage(spark, folder):
    features = read_encoded_features(folder).drop(columns="churn")
    distance = 1 - features.loc[:, features.nunique() > 1].corr().abs()
    distance_by_pair = distance.stack().to_dict()
    clusters = {(name,) for name in distance}
    while True:
        min_distance, a, b = min(
            (
                np.mean([distance_by_pair[pair] for pair in itertools.product(a, b)]),
                a,
                b,
            )
            for a, b in itertools.combinations(sorted(clusters), 2)
        )
        if min_distance > 0.5:
            break
        clusters = clusters - {a, b} | {tuple(sorted(a + b))}
    expected = dict.fromkeys(features, (None, 0))
    expected |= {
        name: (cluster[0], len(cluster)) for cluster in clusters for name in cluster
    }
    rows = cohort_queries.feature_clusters(spark, str(folder)).collect()
    assert {row.feature: row[1:] for row in rows} == expected


def test_histogram_of_constant_column_is_centred_on_its_value(spark):
    users = spark.range(3).selectExpr("1 AS churn", "4 AS x")
    bins = to_pandas(statistics.histogram_by_label(users, "x"), "bin")
    assert (bins.bin_start[0], bins.bin_end[29], bins.users[15]) == (3.5, 4.5, 3)


def test_churners_without_any_candidate_stay_unmatched(spark, odd_dir):
    churners = Tables(spark, str(odd_dir)).cohort().where("churn = 1")
    matches = to_pandas(matching.match_churners(churners), "user_id")
    assert len(matches) and matches.isna().all(axis=None)


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    rows = profiles.approx_log_cardinalities(spark, str(folder)).collect()
    assert len(rows) == 10
    for row in rows:
        values = pd.read_parquet(folder / f"{row.split}_log.parquet")[row.column_name]
        assert row.filled == values.count()
        assert row.estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    log = spark.range(0, 300_000, 1, 1).selectExpr(
        "'train' AS split", "string(id) AS song"
    )
    baseline, with_duplicates = (
        to_pandas(profiling.approximate_cardinalities(df, ["song"]), "split").estimate
        for df in (log, log.unionByName(log).repartition(5))
    )
    assert (
        list(baseline) == list(with_duplicates) == pytest.approx([0, 300_000], rel=0.02)
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, folder):
    rows = profiles.approx_length_quantiles(spark, str(folder)).collect()
    assert len(rows) == 2
    for row in rows:
        lengths = pd.read_parquet(folder / f"{row.split}_log.parquet").length.dropna()
        assert (row.filled, row.over_cap) == (len(lengths), (lengths > 1200).sum())
        expected = list(lengths.agg(["mean", "std", "min", "max"]))
        assert [row.mean, row.std, row.min_length, row.max_length] == pytest.approx(
            expected
        )
        rank_tol = 0.001 + 1 / len(lengths)
        for q, value in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            assert (
                (lengths < value).mean() - rank_tol
                <= q
                <= (lengths <= value).mean() + rank_tol
            )


def brute_force_changepoints(
    series: list[int], penalty: float
) -> tuple[list[int], float]:
    """Return the optimal change points and their cost by evaluating every segmentation."""
    sq_dists = np.subtract.outer(series, series) ** 2.0
    upper_triangle = sq_dists[np.triu_indices(len(series), 1)]
    kernel = np.exp(
        -sq_dists / ((np.median(upper_triangle) if len(upper_triangle) else 0) or 1)
    )
    candidates = []
    for num_breakpoints in range(len(series) // 2 + 1):
        for breakpoints in itertools.combinations(
            range(2, len(series) - 1), num_breakpoints
        ):
            segments = list(itertools.pairwise([0, *breakpoints, len(series)]))
            if not breakpoints or all(end - start >= 2 for start, end in segments):
                cost = sum(
                    b - a - kernel[a:b, a:b].sum() / (b - a) for a, b in segments
                )
                candidates.append((list(breakpoints), cost + penalty * num_breakpoints))
    min_cost = min(cost for _, cost in candidates)
    return next(
        candidate for candidate in candidates if candidate[1] <= min_cost + 1e-9
    )


def make_log_from_series(spark, all_series):
    rows = [
        {
            "event_id": 0,
            "user_id": user,
            "ts": made_up.START + timedelta(days=day),
            "page": "Home",
        }
        for user, series in enumerate(all_series)
        for day, count in enumerate(series)
        for _ in range(count)
    ]
    return made_up.make_df(spark, rows, schema.LOG)


@pytest.mark.parametrize("penalty", [0.0, 0.6])
def test_change_points_match_brute_force(spark, penalty):
    rng = np.random.default_rng(2)
    all_series = [[3], [1, 1], [2] * 8, [1, 1, 1, 5, 9, 9, 9]]
    all_series += [
        [1, *rng.choice([0, 0, 1, 6], size).tolist(), 1] for size in [*range(11)] * 4
    ]
    rows = change_points.detect_activity_change_points(
        make_log_from_series(spark, all_series), penalty
    ).collect()
    assert len(rows) == len(all_series)
    for row in rows:
        breakpoints, cost = brute_force_changepoints(all_series[row.user_id], penalty)
        assert (row.days, row.change_days) == (
            len(all_series[row.user_id]),
            breakpoints,
        )
        assert math.isclose(row.cost, cost, abs_tol=1e-9)


def test_detects_sustained_drop_with_default_penalty(spark):
    actual = change_points.detect_activity_change_points(
        make_log_from_series(spark, [[9] * 24 + [1] * 26])
    ).first()
    assert (actual.change_days, actual.cost) == ([24], pytest.approx(10))


@pytest.mark.parametrize("penalty", [0.0, 0.4])
def test_change_points_match_brute_force_with_long_inactive_periods(spark, penalty):
    all_series = [
        [4, *[0] * 12, 1],
        [1, 1, *[0] * 9, 2, 2, 2],
        [3, *[0] * 6, 3, *[0] * 6, 5],
    ]
    for row in change_points.detect_activity_change_points(
        make_log_from_series(spark, all_series), penalty
    ).collect():
        breakpoints, cost = brute_force_changepoints(all_series[row.user_id], penalty)
        assert (row.change_days, row.cost) == (
            breakpoints,
            pytest.approx(cost, abs=1e-9),
        )


def test_far_future_outlier_event_is_included_at_low_cost(spark):
    series = [9] * 24 + [0] * 2_900_000 + [9]
    actual = change_points.detect_activity_change_points(
        make_log_from_series(spark, [series])
    ).first()
    segment_cost = 2 * (1 - math.exp(-81)) * 2_900_000 / 2_900_001
    assert actual[1:] == (len(series), [24], pytest.approx(10 + segment_cost, abs=1e-9))
