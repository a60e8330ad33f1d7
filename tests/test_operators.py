import numpy as np
import pandas as pd
import pytest

from ebbline.functions.formulas import derive_columns
from ebbline.operators import decisions, metrics
from ebbline.operators.joins import join_lookup
from ebbline.operators.matrices import map_rows, to_double_array, sum_over_rows
from ebbline.operators.ordering import exact_quantiles, running_totals
from ebbline.operators.sampling import stratified_folds, stratified_split
from tests.comparing import assert_same_table, physical_plan, roc_auc, to_pandas
from tests.made_up import from_pandas


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Return a DataFrame with a third of its rows on key 0, and a lookup missing some keys."""
    df = spark_at_scale.range(0, 24_000, 1, 24).selectExpr(
        "IF(id % 3 = 0, 0, id % 997) AS key"
    )
    return df, spark_at_scale.range(900).selectExpr("id AS key", "string(-id) AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    df, lookup = skewed
    assert_same_table(
        join_lookup(df, lookup, ["key"], how), df.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    joined = join_lookup(*skewed, ["key"], "left")
    with_partition_ids = to_pandas(
        derive_columns(joined, {"task": "spark_partition_id()"})
    )
    assert with_partition_ids.task.value_counts(normalize=True).max() < 0.25


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.ebbline.broadcastBytes", "10000")
    df = session.range(100)

    def is_salted(width: int) -> bool:
        lookup = session.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
        return "_lane" in physical_plan(join_lookup(df, lookup, ["id"]))

    assert not is_salted(width=10)
    assert is_salted(width=5000)


@pytest.fixture(scope="module")
def values():
    """Return values with frequent ties, in one large group and many small groups."""
    rng = np.random.default_rng(0)
    value = np.where(rng.random(3000) < 0.4, 0.5, rng.normal(size=3000))
    group = np.where(rng.random(3000) < 0.5, 0, rng.integers(1, 400, 3000))
    return pd.DataFrame({"id": range(3000), "g": group, "value": value})


@pytest.mark.parametrize("block", [None, "floor(-value * 3)"])
def test_running_totals_match_cumulative_sum(spark_at_scale, values, block):
    df = from_pandas(spark_at_scale, values)
    actual = to_pandas(
        running_totals(df, ["-value", "id"], {"sum": "id"}, ["g"], block), "id"
    )
    groups = (
        values.sort_values(["value", "id"], ascending=[False, True]).groupby("g").id
    )
    assert list(actual["sum"]) == list(groups.cumsum().sort_index())
    assert list(actual.sum_total) == list(groups.transform("sum").sort_index())


def test_quantiles_are_exact(spark_at_scale, values):
    levels = {"low": 0.0, "third": 1 / 3, "middle": 0.5, "high": 0.98, "top": 1.0}
    df = derive_columns(
        from_pandas(spark_at_scale, values), {"value": "IF(id % 7 = 0, NULL, value)"}
    )
    expected = (
        values[values.id % 7 != 0]
        .groupby("g")
        .value.quantile(list(levels.values()))
        .unstack()
    )
    actual = to_pandas(exact_quantiles(df, "value", levels, ["g"]), "g")
    np.testing.assert_allclose(actual, expected, atol=1e-12)


def test_matrix_helpers_handle_multiple_batches_and_empty_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(0, 200, 1, 4).where("id < 90").selectExpr("id", "id % 5 AS rest")
    matrix = np.array(df.collect(), dtype=float)
    gram = sum_over_rows(
        df.select(to_double_array(df.columns)), lambda m: m.T @ m, (2, 2)
    )
    flipped = df.select(
        map_rows(to_double_array(df.columns), lambda m: m[:, ::-1])
    ).collect()
    np.testing.assert_array_equal(gram, matrix.T @ matrix)
    np.testing.assert_array_equal([row[0] for row in flipped], matrix[:, ::-1])


def make_labelled_users(spark, num_retained: int, num_churned: int):
    ids = spark.range(num_retained + num_churned)
    return ids.selectExpr("id AS user_id", f"int(id >= {num_retained}) AS churn")


def test_split_and_sample_have_exact_class_sizes(spark_at_scale):
    users = to_pandas(
        stratified_split(make_labelled_users(spark_at_scale, 783, 222), sample_size=300)
    )
    assert list(users[users.part == "valid"].groupby("churn").size()) == [157, 44]
    assert list(users[users.in_sample].groupby("churn").size()) == [234, 66]
    assert set(users[users.in_sample].part) == {"train"}


def test_oversized_sample_selects_entire_training_set(spark):
    users = to_pandas(
        stratified_split(make_labelled_users(spark, 12, 0), sample_size=300)
    )
    assert list(users.in_sample) == list(users.part == "train")


@pytest.mark.parametrize(
    ("stayers", "churners"), [(101, 31), (104, 33), (7, 2), (0, 9)]
)
def test_fold_sizes_are_balanced_per_class_and_overall(spark, stayers, churners):
    users = to_pandas(stratified_folds(make_labelled_users(spark, stayers, churners)))
    for subset in (users, users[users.churn == 0], users[users.churn == 1]):
        assert np.ptp(np.bincount(subset.fold, minlength=5)) <= 1


@pytest.mark.parametrize("draw", [stratified_split, stratified_folds])
def test_sampling_depends_on_seed_not_partitioning_or_id_order(spark, draw):
    users = make_labelled_users(spark, 3000, 1000)
    baseline = to_pandas(draw(users), "user_id")
    assert baseline.equals(to_pandas(draw(users.repartition(5)), "user_id"))
    assert not baseline.equals(to_pandas(draw(users, seed=7), "user_id"))
    assert (
        abs(np.corrcoef(baseline.index, pd.factorize(baseline.iloc[:, -1])[0])[0, 1])
        < 0.05
    )


def test_top_percents_flag_exact_nested_subsets_despite_ties(spark_at_scale):
    scores = spark_at_scale.range(2904).selectExpr(
        "id AS user_id", "id % 3 / 2 AS score"
    )
    percents = [0, *decisions.CAMPAIGN_PERCENTS]
    flagged = to_pandas(decisions.flag_top_percents(scores, percents), "rank")
    targets = flagged.filter(like="target_")
    assert list(targets.sum()) == [0, 638, 871, 1016, 1161, 1335, 1452]
    assert (targets.diff().fillna(0) <= 0).all(axis=None)
    assert list(flagged.user_id) == sorted(
        range(2904), key=lambda user: (-(user % 3), user)
    )


def test_flag_top_fraction_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        decisions.flag_top_fraction(
            spark.range(1).selectExpr("id user_id", "1D score"), 30
        )


def test_approximate_cutoffs_are_within_tolerance_with_exact_counts(spark_at_scale):
    rng = np.random.default_rng(1)
    scores = pd.DataFrame(
        {"run": rng.integers(0, 2, 60_000), "score": rng.random(60_000)}
    )
    scores.loc[scores.run == 1, "score"] = scores.score.round(1)
    cutoffs = decisions.approximate_cutoffs(
        from_pandas(spark_at_scale, scores), ["run"]
    ).collect()
    assert len(cutoffs) == 2
    for row in cutoffs:
        run_scores = scores.score[scores.run == row.run]
        assert (row.above, row.flagged) == (
            (run_scores > row.cutoff).sum(),
            (run_scores >= row.cutoff).sum(),
        )
        assert row.above <= 0.301 * len(run_scores) and row.flagged >= 0.299 * len(
            run_scores
        )


def test_auc_is_exact_and_null_for_single_class(spark_at_scale, values):
    scored = values.assign(
        score=values.value, churn=(values.id % 3 == 0) | (values.g % 3 == 2)
    )
    scored = scored.assign(fold=scored.g % 3, churn=scored.churn.astype(int))
    actual = to_pandas(
        metrics.score_metrics(from_pandas(spark_at_scale, scored), ["fold"]), "fold"
    )
    for fold in (0, 1):
        fold_rows = scored[scored.fold == fold]
        assert actual.roc_auc[fold] == pytest.approx(
            roc_auc(fold_rows.churn, fold_rows.score)
        )
    assert np.isnan(actual.roc_auc[2])
