"""Jobs that predict churn after a cutoff, training only on data available as of that cutoff."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ebbline.features.labels import attach_labels, build_churn_labels
from ebbline.features.snapshots import SNAPSHOT_FEATURES, customers_at, days_before_end
from ebbline.features.window import (
    WINDOW_FEATURES,
    Period,
    explode_observation_periods,
    window_features,
)
from ebbline.functions.clock import DAY, timestamp_literal, add_micros
from ebbline.functions.formulas import derive_columns, flag, summarize
from ebbline.models.base import SingleClassError, build_training_table, with_folds
from ebbline.models.recipes import FOREST, WINDOW_FOREST
from ebbline.models.trees import Forest
from ebbline.models.validation import validated_fit
from ebbline.operators.decisions import THRESHOLD, flag_threshold
from ebbline.operators.joins import union_all, union_tagged
from ebbline.operators.metrics import fold_summary, score_metrics
from ebbline.plans.steps import (
    PREDICTIONS,
    filter_survivor_labels,
    publish_predictions,
    get_training_labels,
)
from ebbline.runtime import run_concurrently, materialize
from ebbline.schema import USER_KEY
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_log
from ebbline.transforms.categories import encode_categories
from ebbline.transforms.design import Design

# Each design is a signed sum of per-period features. Its periods cover the window without overlap.
DESIGNS = {
    "days_3": {Period(3): 1},
    "days_7": {Period(7): 1},
    "days_14": {Period(14): 1},
    "week_change": {Period(14, after=7): 1, Period(7): -1},
}


def forecast_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    horizon_days: int = 10,
    backtests: int = 4,
    threshold: float = THRESHOLD,
    name: str = PREDICTIONS,
    forest: Forest = FOREST,
) -> DataFrame:
    """Predict churn within ``horizon_days`` and backtest the forecast at historical cutoffs.

    Cutoffs step back from the end of the training log one horizon at a time. Each is scored by a
    forest trained on earlier cutoffs, whose labels were known by then. Its scores are null if that
    training data is missing a class. The test log is scored as of its end by a forest trained on
    all cutoffs.
    """
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    out = JobOutput(spark, output)
    log_end = days_before_end(train_events, 0)
    cutoffs = [
        log_end and log_end - timedelta(horizon_days * step)
        for step in range(1, backtests + 1)
    ]
    churn_times = build_churn_labels(train_events).select("user_id", "churn_ts")
    label_exprs = {
        "churn": flag(f"churn_ts <= {add_micros('cutoff', horizon_days * DAY)}")
    }
    historical = derive_columns(
        customers_at(train_events, cutoffs).join(churn_times, "user_id"), label_exprs
    )
    current = customers_at(test_events, [days_before_end(test_events, 0)])
    historical, current = run_concurrently(
        spark,
        materialize,
        [historical.drop("churn_ts"), derive_columns(current, {"churn": "int(NULL)"})],
    )

    def fit_and_predict(train: DataFrame, test: DataFrame) -> DataFrame:
        encoded = encode_categories(train, test, fit_on=[train])
        train_vectors, test_vectors = map(Design(SNAPSHOT_FEATURES).vectors, encoded)
        model = forest.fit(build_training_table(train_vectors))
        flagged = flag_threshold(model.score(test_vectors), threshold)
        return materialize(flagged.drop("features", "churn"))

    def backtest(cutoff: str) -> list[DataFrame]:
        try:
            return [
                fit_and_predict(
                    historical.filter(f"cutoff < {cutoff}"),
                    historical.filter(f"cutoff = {cutoff}"),
                )
            ]
        except SingleClassError:
            return []

    tasks = [
        partial(fit_and_predict, historical, current),
        *(partial(backtest, timestamp_literal(cutoff)) for cutoff in cutoffs),
    ]
    predictions, *backtest_results = run_concurrently(spark, lambda task: task(), tasks)
    publish_predictions(out, name, predictions)
    join_keys = ["cutoff", "user_id"]
    backtested = historical.join(
        materialize(union_all(sum(backtest_results, [predictions.limit(0)]))),
        join_keys,
        "left",
    )
    out.report(
        "backtest", score_metrics(backtested.filter("score IS NOT NULL"), ["cutoff"])
    )
    return union_tagged(
        {"train": backtested, "test": current.join(predictions, join_keys)}
    ).selectExpr(
        *("split", *join_keys, "total_events", "days_since_last_activity"),
        *(f"churn AS churn_{horizon_days}d", "score", "target"),
    )


def survivor_window_job(
    spark: SparkSession,
    train_log: str,
    test_log: str,
    output: str,
    *,
    designs: Sequence[str] = tuple(DESIGNS),
    threshold: float = THRESHOLD,
    name: str = PREDICTIONS,
    label_file: str | None = None,
    forest: Forest = WINDOW_FOREST,
) -> DataFrame:
    """Predict churn after an initial observation window, training only on users retained beyond it.

    Users who churn during the window have a truncated history, which leaks the label. Each design
    (``days_3``, ``days_7``, ``days_14``, ``week_change``) is cross-validated and writes its own
    predictions. ``label_file`` is an optional feature file to read the labels from.
    """
    if unknown := set(designs) - set(DESIGNS):
        raise ValueError(f"there is no design {', '.join(sorted(unknown))}")
    train_events = read_log(spark, train_log)
    test_events = read_log(spark, test_log)
    out = JobOutput(spark, output)
    labels = get_training_labels(train_events, label_file)
    periods = list(
        dict.fromkeys(period for design in designs for period in DESIGNS[design])
    )
    period_events = [
        explode_observation_periods(train_events, dict(enumerate(periods)), labels),
        explode_observation_periods(test_events, dict(enumerate(periods))),
    ]
    train, test = (
        materialize(window_features(events, [*USER_KEY, "period"]))
        for events in period_events
    )

    def run_design(design: str) -> DataFrame:
        signs = {
            periods.index(period): sign for period, sign in DESIGNS[design].items()
        }
        survivor_labels = filter_survivor_labels(
            labels, train_events, max(period.until for period in DESIGNS[design])
        )
        examples = with_folds(
            attach_labels(_signed_period_sums(train, signs), survivor_labels)
        )
        model, oof_scores = validated_fit(forest, examples)
        test_scores = materialize(
            model.score(_signed_period_sums(test, signs)).drop("features")
        )
        publish_predictions(
            out, f"{name}_{design}", flag_threshold(test_scores, threshold)
        )
        return union_tagged({"train": oof_scores, "test": test_scores})

    results = dict(
        zip(designs, run_concurrently(spark, run_design, designs), strict=True)
    )
    scored = flag_threshold(union_tagged(results, "design"), threshold)
    cv_scores = scored.filter("split = 'train'")
    count_aggs = {"kept": "count(*)", "left_out": f"{labels.count()} - count(*)"}
    out.report(
        "users",
        summarize(cv_scores, ["design"], count_aggs | {"churn_rate": "avg(churn)"}),
    )
    out.report("validation", fold_summary(cv_scores, ["design"]))
    return scored


def _signed_period_sums(features: DataFrame, signs: dict[int, int]) -> DataFrame:
    """Return ``window_events`` and a vector of signed feature sums for each user.

    Periods with no events contribute nothing.
    """
    sign_expr = f"CASE period {' '.join(f'WHEN {period} THEN {signs[period]}' for period in signs)} END"
    sum_aggs = {
        "window_events": "sum(abs(sign) * events_in_window)",
        **{feature: f"sum(sign * {feature})" for feature in WINDOW_FEATURES},
    }
    return Design(WINDOW_FEATURES).vectors(
        summarize(derive_columns(features, {"sign": sign_expr}), USER_KEY, sum_aggs)
    )
