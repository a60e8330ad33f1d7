"""Jobs that train on one event log and score the users in another."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.features.labels import (
    attach_labels,
    build_churn_labels,
    build_labels_with_event_counts,
    log_end,
)
from ebbline.features.outcomes import OUTCOMES, build_post_window_outcomes
from ebbline.features.rhythm import enhanced_features
from ebbline.features.smoothed import modal_profile, build_smoothed_features
from ebbline.features.window import (
    NETWORK_FEATURES,
    WINDOW_DAYS,
    WINDOW_FEATURES,
    Period,
    compact_features,
    explode_observation_periods,
    filter_observation_window,
    window_features,
)
from ebbline.functions.clock import DAY, elapsed
from ebbline.functions.formulas import derive_columns, flag, number, summarize
from ebbline.models.base import Learner, build_training_table, with_folds
from ebbline.models.importance import top_features, tree_importance
from ebbline.models.networks import JointOutcomes, Network
from ebbline.models.recipes import FULL_CONFIG, WINDOW_FOREST, EnsembleConfig
from ebbline.models.sequences import SparseLogistic
from ebbline.models.survival import ProportionalHazards
from ebbline.models.trees import Forest
from ebbline.models.validation import Trial, compare_models, out_of_fold_scores
from ebbline.operators.decisions import (
    CAMPAIGN_PERCENTS,
    THRESHOLD,
    TOP_FRACTION,
    flag_threshold,
    flag_top_fraction,
    flag_top_percents,
    prediction_summary,
)
from ebbline.operators.joins import join_feature_tables, union_tagged
from ebbline.operators.metrics import top_fraction_accuracy
from ebbline.plans.steps import (
    PREDICTIONS,
    as_vectors,
    labelled_lifetime_features,
    labelled_window_features,
    filter_survivor_labels,
    publish_predictions,
    publish_percent_predictions,
    sequence_vectors,
)
from ebbline.runtime import run_concurrently, materialize, create_local_dataframe
from ebbline.schema import USER_KEY
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_log
from ebbline.transforms.design import Design

HAZARD_COVARIATES = ("log_events", "thumbs_down_rate", "ad_rate", "error_rate")
ENSEMBLE_PERIODS = {
    "week1": Period(7),
    "weeks12": Period(14),
    "week2": Period(14, after=7),
}


def top_fraction_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    fraction: float = TOP_FRACTION,
    window_days: float = WINDOW_DAYS,
    all_fractions: bool = False,
    cross_validate: bool = False,
    label_file: str | None = None,
    survivors_only: bool = False,
    name: str = PREDICTIONS,
    recipes: EnsembleConfig = FULL_CONFIG,
) -> DataFrame:
    """Flag the top fraction of test users by churn score, using observation-window features.

    A fixed fraction depends only on the score ranking, so it is robust to distribution shift
    between the logs that would affect a probability threshold. ``label_file`` is a feature file to
    read labels from, and ``survivors_only`` trains only on users retained beyond the window.
    """
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    learner = recipes.blend()
    train = labelled_window_features(
        train_events, compact_features, window_days, label_file, survivors_only
    )
    test = compact_features(filter_observation_window(test_events, window_days))
    design = Design.fit(train)
    examples = build_training_table(design.vectors(train))
    scores = materialize(
        learner.fit(examples).score(design.vectors(test)).drop("features")
    )

    if all_fractions:
        publish_percent_predictions(
            job_output, f"{name}_by_percent", flag_top_percents(scores)
        )
    if cross_validate:
        oof_scores = out_of_fold_scores(learner, with_folds(examples))
        percents = sorted({*CAMPAIGN_PERCENTS, round(100 * fraction)})
        job_output.report(
            "fraction_accuracy", top_fraction_accuracy(oof_scores, percents)
        )
    return publish_predictions(job_output, name, flag_top_fraction(scores, fraction))


def fixed_window_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    window_days: int = WINDOW_DAYS,
    threshold: float = THRESHOLD,
    enhanced: bool = False,
    label_file: str | None = None,
    survivors_only: bool = False,
    name: str = PREDICTIONS,
    forest: Forest = WINDOW_FOREST,
) -> DataFrame:
    """Validate and fit a forest on the 29 (or 52 enhanced) window features, and flag test users.

    ``label_file`` is a feature file to read labels from, and ``survivors_only`` trains only on
    users retained beyond the observation window.
    """
    logs = {"train": read_log(spark, train_log), "test": read_log(spark, test_log)}
    job_output = JobOutput(spark, output)
    feature_fn = (
        partial(enhanced_features, days=window_days) if enhanced else window_features
    )
    train = materialize(
        labelled_window_features(
            logs["train"], feature_fn, window_days, label_file, survivors_only
        )
    )
    test = materialize(feature_fn(filter_observation_window(logs["test"], window_days)))
    design = Design.fit(train)
    examples = with_folds(design.vectors(train))
    model = forest.fit(examples)

    trials = {("forest",): Trial(forest, examples)}
    job_output.reports(
        {
            "coverage": lambda: _window_coverage(logs, {"train": train, "test": test}),
            "validation": lambda: compare_models(trials, {"model": "string"}),
            "importance": lambda: top_features(
                tree_importance(spark, model, design.names())
            ),
        }
    )
    return publish_predictions(
        job_output, name, flag_threshold(model.score(design.vectors(test)), threshold)
    )


def _window_coverage(
    logs: dict[str, DataFrame], features: dict[str, DataFrame]
) -> DataFrame:
    event_counts = summarize(union_tagged(logs), ["split"], {"events": "count(*)"})
    window_aggs = {"users": "count(*)", "window_events": "sum(events_in_window)"}
    coverage = join_feature_tables(
        ["split"],
        event_counts,
        summarize(union_tagged(features), ["split"], window_aggs),
    )
    return derive_columns(coverage, {"window_share": "window_events / events"})


def smoothed_blend_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    fraction: float = 0.46,
    name: str = PREDICTIONS,
    recipes: EnsembleConfig = FULL_CONFIG,
) -> DataFrame:
    """Flag the top fraction of test users with a GBT/random forest blend on smoothed features."""
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    features = build_smoothed_features(modal_profile(train_events))
    train = materialize(attach_labels(features, build_churn_labels(train_events)))
    design = Design.fit(train)
    model = recipes.blend().fit(build_training_table(design.vectors(train)))
    test = design.vectors(build_smoothed_features(modal_profile(test_events)))
    scores = materialize(model.score(test).drop("features"))
    return publish_predictions(job_output, name, flag_top_fraction(scores, fraction))


def neural_scoring_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    threshold: float = THRESHOLD,
    name: str = PREDICTIONS,
    network: Network = Network(),
) -> DataFrame:
    """Compare networks and a sequence model, then flag test users with the first-week network.

    The lifetime network validates best only due to target leakage, so it is not used for scoring.
    """
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    design = Design(NETWORK_FEATURES)
    train = labelled_window_features(train_events, window_features, WINDOW_DAYS)
    first_week_examples = with_folds(design.vectors(train))
    lifetime_examples = with_folds(as_vectors(labelled_lifetime_features(train_events)))
    trials = {
        ("first_week_network",): Trial(network, first_week_examples),
        ("lifetime_network",): Trial(network, lifetime_examples),
        ("sequence",): Trial(
            SparseLogistic(), with_folds(sequence_vectors(train_events))
        ),
    }
    job_output.report("comparison", compare_models(trials, {"model": "string"}))

    test = design.vectors(window_features(filter_observation_window(test_events)))
    scores = network.fit(first_week_examples).score(test).select("user_id", "score")
    return publish_predictions(job_output, name, flag_threshold(scores, threshold))


def window_ensemble_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    threshold: float = THRESHOLD,
    name: str = PREDICTIONS,
    learner: Learner = WINDOW_FOREST,
) -> DataFrame:
    """Flag test users by the mean score of models trained on week 1, weeks 1-2 and week 2."""
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    design = Design(WINDOW_FEATURES)
    labels = build_labels_with_event_counts(train_events)
    windows = (
        explode_observation_periods(train_events, ENSEMBLE_PERIODS, labels),
        explode_observation_periods(test_events, ENSEMBLE_PERIODS),
    )
    train, test = (
        materialize(window_features(events, [*USER_KEY, "period"]))
        for events in windows
    )

    def build_period_vectors(features: DataFrame, period: str) -> DataFrame:
        period_features = features.filter(f"period = '{period}'").drop("period")
        return design.vectors(
            join_feature_tables(
                USER_KEY, features.select("user_id").distinct(), period_features
            )
        )

    def fit_and_score(period: str) -> DataFrame:
        model = learner.fit(
            build_training_table(
                attach_labels(build_period_vectors(train, period), labels)
            )
        )
        return materialize(
            model.score(build_period_vectors(test, period), f"score_{period}").drop(
                "features"
            )
        )

    period_scores = join_feature_tables(
        USER_KEY, *run_concurrently(spark, fit_and_score, ENSEMBLE_PERIODS)
    )
    mean_expr = f"({' + '.join(period_scores.columns[1:])}) / {len(ENSEMBLE_PERIODS)}"
    return publish_predictions(
        job_output,
        name,
        flag_threshold(derive_columns(period_scores, {"score": mean_expr}), threshold),
    )


def survival_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    window_days: float = WINDOW_DAYS,
    horizon_days: int = 30,
) -> DataFrame:
    """Write each test user's relative churn hazard and survival probability at the horizon.

    The covariates span the observation window, so the model is fit only on users who survive it.
    """
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    model = _fit_hazards(train_events, window_days, job_output)
    test = compact_features(filter_observation_window(test_events, window_days))
    return job_output.table("survival", model.predict(test, horizon_days))


def survival_decision_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    window_days: float = WINDOW_DAYS,
    threshold: float = THRESHOLD,
    name: str = PREDICTIONS,
) -> DataFrame:
    """Flag test users whose survival probability at the end of the log is below the threshold."""
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    model = _fit_hazards(train_events, window_days, job_output)
    anchors = build_labels_with_event_counts(test_events)
    horizons = anchors.withColumn("log_end", log_end(test_events)).selectExpr(
        "user_id", f"{elapsed('first_ts', 'log_end', DAY)} AS horizon_days"
    )
    test = compact_features(
        filter_observation_window(test_events, window_days, anchors)
    )
    survival_probs = model.predict_each(test.join(horizons, "user_id"))
    predictions = materialize(
        derive_columns(
            survival_probs, {"target": flag(f"survival < {number(threshold)}")}
        )
    )

    job_output.predictions(name, predictions)
    summary = prediction_summary(predictions.withColumnRenamed("survival", "score"))
    column_renames = {
        f"{bound}_score": f"{bound}_survival" for bound in ("lowest", "highest")
    }
    job_output.report(f"{name}_summary", summary.withColumnsRenamed(column_renames))
    return predictions.withColumnRenamed("user_id", "id")


def _fit_hazards(
    events: DataFrame, window_days: float, job_output: JobOutput
) -> ProportionalHazards:
    labels = build_labels_with_event_counts(events)
    features = compact_features(filter_observation_window(events, window_days, labels))
    train = features.join(
        filter_survivor_labels(labels, events, window_days), "user_id"
    )
    model = ProportionalHazards.fit(train, HAZARD_COVARIATES)
    coefficients = zip(HAZARD_COVARIATES, model.coefficients.tolist(), strict=True)
    report_schema = {"covariate": "string", "coefficient": "double"}
    job_output.report(
        "coefficients",
        create_local_dataframe(job_output.spark, coefficients, report_schema),
    )
    return model


def multi_outcome_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    window_days: int = WINDOW_DAYS,
    network: Network = Network(hidden=(16,), passes=30),
) -> DataFrame:
    """Write test users' risk scores for churn, downgrade, halved engagement and long absence."""
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    job_output = JobOutput(spark, output)
    examples = build_training_table(outcome_vectors(train_events, window_days))
    rate_aggs = {
        "users": "count(*)",
        **{outcome: f"avg({outcome})" for outcome in OUTCOMES},
    }
    job_output.report("outcome_rates", summarize(examples, (), rate_aggs))
    model = JointOutcomes.fit(network, examples, OUTCOMES)
    test = _log_scaled_vectors(filter_observation_window(test_events, window_days))
    return job_output.table("outcome_scores", model.score(test).drop("features"))


def outcome_vectors(events: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Join window feature vectors to post-window outcomes, keeping users with known outcomes."""
    labels = build_labels_with_event_counts(events)
    vectors = _log_scaled_vectors(
        filter_observation_window(events, window_days, labels)
    )
    return vectors.join(
        build_post_window_outcomes(events, labels, window_days), "user_id"
    )


def _log_scaled_vectors(window_events: DataFrame) -> DataFrame:
    """Vectorize log1p-transformed features so an outlier cannot compress other users' values."""
    log_exprs = {name: f"log1p({name})" for name in WINDOW_FEATURES}
    return Design(WINDOW_FEATURES).vectors(
        derive_columns(window_features(window_events), log_exprs)
    )
