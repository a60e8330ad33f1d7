"""Test deterministic models against their textbook formulas on the same rows."""

import numpy as np
import pandas as pd
import pytest
from ebbline.models.base import SingleClassError
from ebbline.models.discriminant import LinearDiscriminant, discriminant_log_odds
from ebbline.models.linear import Logistic
from ebbline.models.newton import TaylorExpansion, minimize
from ebbline.models.survival import ProportionalHazards
from ebbline.models.validation import compare_discriminants
from ebbline.operators.sampling import stratified_folds
from ebbline.plans.log_scoring import HAZARD_COVARIATES
from ebbline.plans.steps import as_vectors
from ebbline.plans.stored_scores import STACKED_MODELS, stacked_scores
from ebbline.queries import histories, jobs, models, preparation, scores, windows
from ebbline.queries.folder import Tables
from tests.comparing import roc_auc, run_sql, to_pandas
from tests.made_up import from_pandas, make_users_with_signal


def expit(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_gradient(inputs, churn, coefficients):
    """Return the gradient of the class-balanced log loss with an L2 penalty of 0.5 * ||w||^2.

    The first coefficient is the intercept, which is not penalised.
    """
    design = np.column_stack([np.ones(len(inputs)), inputs])
    weights = len(churn) / (2 * np.bincount(churn)[churn])
    return (weights * (expit(design @ coefficients) - churn)) @ design + [
        0,
        *coefficients[1:],
    ]


def test_newton_halves_steps_that_overshoot():
    def evaluate_objective(point):
        offset = point[0] - 5
        loss = np.hypot(1, offset)
        return TaylorExpansion(loss, np.array([offset / loss]), np.array([[loss**-3]]))

    assert minimize(evaluate_objective, np.zeros(1)) == pytest.approx([5])


def test_logistic_regression_converges_to_optimum(spark):
    users = make_users_with_signal()
    examples = as_vectors(from_pandas(spark, users))
    model = Logistic().fit(examples)
    features = users.drop(columns=["user_id", "churn", "constant"])
    inputs = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert model.coefficients[-1] == 0
    optimum = np.array([model.intercept, *model.coefficients[:-1]])
    assert logistic_gradient(inputs, users.churn.values, optimum) == pytest.approx(
        0, abs=1e-6
    )
    scored = to_pandas(model.score(examples).drop("features"), "user_id")
    np.testing.assert_allclose(scored.score, expit(optimum[0] + inputs @ optimum[1:]))


def test_stacked_scores_match_optimal_fit_on_labelled_users(spark, odd_dir):
    actual = to_pandas(scores.stack_stored_scores(spark, str(odd_dir)), "user_id")
    base_scores = pd.read_parquet(odd_dir / "model_scores.parquet").query(
        "feature_set == 'base'"
    )
    inputs = base_scores.pivot_table("score", "user_id", "model")[
        list(STACKED_MODELS)
    ].dropna()
    assert list(actual.index) == list(inputs.index) and actual.churn.isna().any()
    design = np.column_stack([np.ones(len(inputs)), inputs])
    optimum = np.linalg.lstsq(design, np.log(actual.score / (1 - actual.score)))[0]
    np.testing.assert_allclose(actual.score, expit(design @ optimum))
    has_label = actual.churn.notna()
    gradient = logistic_gradient(
        inputs[has_label], actual.churn[has_label].astype(int).values, optimum
    )
    assert gradient == pytest.approx(0, abs=1e-6)


def test_stacked_scores_are_null_when_a_class_is_missing(spark, odd_dir):
    tables = Tables(spark, str(odd_dir))
    actual = to_pandas(
        stacked_scores(tables.scores(), tables.outcomes().where("churn = 0"))
    )
    assert len(actual) and actual.score.isna().all()


def reference_adaboost(
    features: np.ndarray, churn: np.ndarray, num_stumps: int, learning_rate: float
):
    weights, churn_votes, total_alpha = np.ones(len(churn)), 0, 0
    for _ in range(num_stumps):
        candidates = []
        for left in (
            column <= value for column in features.T for value in np.unique(column)[:-1]
        ):
            leaves = [
                np.bincount(churn[mask], weights[mask], 2) for mask in (left, ~left)
            ]
            predicted = np.where(left, leaves[0].argmax(), leaves[1].argmax())
            candidates.append(
                (sum(leaf.prod() / leaf.sum() for leaf in leaves), predicted)
            )
        predicted = min(candidates, key=lambda candidate: candidate[0])[1]
        error = np.average(predicted != churn, weights=weights)
        alpha = learning_rate * np.log((1 - error) / error)
        weights = weights * np.exp(alpha * (predicted != churn))
        churn_votes = churn_votes + alpha * predicted
        total_alpha = total_alpha + alpha
    return churn_votes / total_alpha


@pytest.fixture(scope="module", params=["sample", "odd"])
def gaussian(request, data_root, odd_dir):
    """Return the data directory and the standardised training (by class) and test features."""
    data_dir = odd_dir if request.param == "odd" else data_root / "sf0.01"
    features = run_sql(preparation.GAUSSIANIZE_FEATURES_SQL, data_dir).to_pandas()
    features = features.set_index(["split", "user_id"]).sort_index()
    features = features.loc[:, features.loc["train"].nunique() > 1]
    scaled = (features - features.loc["train"].mean()) / features.loc["train"].std(
        ddof=0
    )
    churn = (
        pd.read_parquet(data_dir / "train_cohort.parquet").set_index("user_id").churn
    )
    classes = [members.to_numpy() for _, members in scaled.loc["train"].groupby(churn)]
    return str(data_dir), classes, scaled.loc["test"].to_numpy()


def linear_log_odds(classes, covariance, rows):
    neg_mean, pos_mean = (members.mean(axis=0) for members in classes)
    weights = np.linalg.pinv(covariance, rcond=1e-10, hermitian=True) @ (
        pos_mean - neg_mean
    )
    return (rows - (neg_mean + pos_mean) / 2) @ weights + np.log(
        len(classes[1]) / len(classes[0])
    )


def pooled_covariance(classes):
    scatter = sum((len(members) - 1) * np.cov(members.T) for members in classes)
    return scatter / (sum(map(len, classes)) - 2)


def ledoit_wolf(members):
    stds = np.where(np.ptp(members, axis=0) > 0, members.std(axis=0), 1)
    scaled = (members - members.mean(axis=0)) / stds
    cov = scaled.T @ scaled / len(scaled)
    target = np.trace(cov) / len(cov) * np.eye(len(cov))
    cov_error = (
        sum(((np.outer(row, row) - cov) ** 2).sum() for row in scaled)
        / len(scaled) ** 2
    )
    shrinkage = min(cov_error / ((cov - target) ** 2).sum(), 1)
    return ((1 - shrinkage) * cov + shrinkage * target) * np.outer(stds, stds)


def test_discriminant_job_matches_unregularised_lda(spark, gaussian):
    data_dir, classes, test = gaussian
    actual = to_pandas(jobs.discriminant_job(spark, data_dir), "id")
    expected = expit(linear_log_odds(classes, pooled_covariance(classes), test))
    np.testing.assert_allclose(actual.score, expected, rtol=1e-7)
    assert list(actual.target) == list(expected >= 0.5)


def test_shrinkage_lda(spark, gaussian):
    data_dir, classes, test = gaussian
    shrunk_cov = np.average(
        [*map(ledoit_wolf, classes)], axis=0, weights=[*map(len, classes)]
    )
    actual = to_pandas(models.shrunk_lda_model(spark, data_dir), "user_id")
    np.testing.assert_allclose(
        actual.log_odds, linear_log_odds(classes, shrunk_cov, test), atol=1e-8
    )
    np.testing.assert_allclose(actual.score, expit(actual.log_odds))


def test_regularised_qda(spark, gaussian):
    data_dir, classes, test = gaussian

    def log_joint(members, reg_param):
        covariance = (1 - reg_param) * np.cov(members.T) + reg_param * np.eye(
            test.shape[1]
        )
        offsets = test - members.mean(axis=0)
        distances = (offsets * np.linalg.solve(covariance, offsets.T).T).sum(axis=1)
        return np.log(len(members)) - (np.linalg.slogdet(covariance)[1] + distances) / 2

    actual = to_pandas(models.qda_model(spark, data_dir), "user_id")
    for percent in (10, 30, 50):
        expected = log_joint(classes[1], percent / 100) - log_joint(
            classes[0], percent / 100
        )
        np.testing.assert_allclose(actual[f"log_odds_r{percent}"], expected, atol=1e-8)


class FailingLearner:
    def fit(self, stats):
        raise np.linalg.LinAlgError("singular on purpose")


def test_discriminants_are_validated_out_of_fold_and_failures_are_skipped(spark):
    users = from_pandas(
        spark, make_users_with_signal()[["user_id", "churn", "x0", "x1", "x2"]]
    )
    learners = {"broken": FailingLearner(), "lda": LinearDiscriminant()}
    actual = to_pandas(compare_discriminants(learners, users), "model")
    assert "singular on purpose" in actual.error["broken"] and np.isnan(
        actual.f1_mean["broken"]
    )

    users_with_folds = to_pandas(stratified_folds(users))
    aucs = []
    for fold, held_out in users_with_folds.groupby("fold"):
        train = users_with_folds[users_with_folds.fold != fold]
        classes = [
            members.filter(like="x").to_numpy() for _, members in train.groupby("churn")
        ]
        log_odds = linear_log_odds(
            classes, pooled_covariance(classes), held_out.filter(like="x")
        )
        aucs.append(roc_auc(held_out.churn, log_odds))
    assert actual.roc_auc_mean["lda"] == pytest.approx(np.mean(aucs))
    assert actual.roc_auc_std["lda"] == pytest.approx(np.std(aucs))


def test_discriminant_raises_on_single_class(spark):
    users = from_pandas(spark, make_users_with_signal(20).assign(churn=1))
    with pytest.raises(SingleClassError):
        discriminant_log_odds(users, users, {"odds": LinearDiscriminant()})


def test_survival_scores_match_maximum_partial_likelihood_fit(spark, odd_dir):
    def load_covariates(log_table: str) -> pd.DataFrame:
        query = windows.COMPACT_WINDOW_FEATURES_SQL.replace("train_log", log_table)
        features = run_sql(query, odd_dir).to_pandas().set_index("user_id").sort_index()
        return features[list(HAZARD_COVARIATES)]

    users = (
        run_sql(histories.CHURN_LABELS_SQL, odd_dir).to_pandas().set_index("user_id")
    )
    days = (users.churn_ts.fillna(users.last_ts.max()) - users.first_ts) / pd.Timedelta(
        days=1
    )
    days = days[days > 7]
    train = load_covariates("train_log").loc[days.index]
    train, test = train - train.mean(), load_covariates("test_log") - train.mean()

    actual = to_pandas(jobs.survival_model(spark, str(odd_dir)), "user_id")
    coefficients = np.linalg.lstsq(test, np.log(actual.relative_hazard))[0]
    hazards = np.exp(train @ coefficients)
    gradient, baseline = -0.01 * coefficients, 0.0
    for user in days.index[users.churn[days.index] == 1]:
        at_risk = hazards * (days >= days[user])
        gradient = (
            gradient + (train.loc[user] - at_risk @ train / at_risk.sum()).to_numpy()
        )
        baseline += (days[user] <= 30) / at_risk.sum()
    assert baseline > 0 and gradient == pytest.approx(0, abs=1e-7)
    np.testing.assert_allclose(
        actual.survival_30, np.exp(-baseline * np.exp(test @ coefficients))
    )


def test_risk_set_includes_ties_and_horizon_is_inclusive(spark):
    users = pd.DataFrame(
        {"duration": [9, 9, 9, 30, 31], "churn": [1, 1, 0, 1, 1], "x": 2.0}
    )
    model = ProportionalHazards.fit(from_pandas(spark, users), ["x"])
    assert model.baseline_hazard(30) == pytest.approx(2 / 5 + 1 / 2)


def test_survival_probability_is_one_without_churners(spark):
    users = spark.range(4).selectExpr(
        "id AS user_id", "id + 8 AS duration", "0 AS churn", "id x"
    )
    predictions = ProportionalHazards.fit(users, ["x"]).predict(users, 30)
    assert {row[1:] for row in predictions.collect()} == {(1, 1)}
