"""Jobs that compare models, feature sets and dataset construction strategies on training users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.analysis.correlation import (
    compute_correlation_matrix,
    feature_clusters,
    label_correlation,
    variance_inflation,
)
from ebbline.features.labels import (
    attach_labels,
    build_labels_with_event_counts,
    count_leak_safe_visits,
    filter_retained_users,
    with_durations,
)
from ebbline.features.snapshots import SNAPSHOT_FEATURES, temporal_slices
from ebbline.features.window import (
    WINDOW_DAYS,
    Period,
    explode_observation_periods,
    filter_observation_window,
    window_features,
)
from ebbline.functions.formulas import derive_columns, summarize
from ebbline.models.base import ClassSizes, Learner, build_training_table, with_folds
from ebbline.models.importance import (
    coefficient_table,
    combined_importance,
    top_features,
    tree_importance,
)
from ebbline.models.linear import Logistic
from ebbline.models.recipes import FOREST, FULL_CONFIG, WINDOW_FOREST, EnsembleConfig
from ebbline.models.trees import UNLIMITED_DEPTH, Forest
from ebbline.models.validation import Trial, compare_models, deep_forest_scores
from ebbline.operators.joins import join_feature_tables, union_tagged
from ebbline.operators.metrics import (
    METRIC_COLUMNS,
    classification_report,
    confusion_matrix,
    is_best,
    score_metrics,
    with_gain,
)
from ebbline.operators.sampling import stratified_split
from ebbline.plans.steps import as_vectors, labelled_lifetime_features
from ebbline.runtime import run_concurrently, materialize, create_local_dataframe
from ebbline.schema import USER_KEY
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_features, read_log
from ebbline.transforms.categories import fit_and_encode_categories
from ebbline.transforms.columns import feature_columns
from ebbline.transforms.enrichment import engagement_enrichment

WINDOW_LENGTHS = (7, 10, 14)


def baseline_models_job(
    spark: SparkSession, train_features: str, output: str, *, forest: Forest = FOREST
) -> DataFrame:
    """Compare logistic regression and random forest on a holdout set and with 5-fold CV."""
    users = read_features(spark, train_features)
    out = JobOutput(spark, output)
    examples = with_folds(stratified_split(materialize(as_vectors(users))))
    learners = {"logistic": Logistic(), "forest": forest}
    train = examples.filter("part = 'train'")
    logistic_model, forest_model = run_concurrently(
        spark, lambda learner: learner.fit(train), learners.values()
    )

    valid = examples.filter("part = 'valid'")
    scores = {
        "logistic": logistic_model.score(valid),
        "forest": forest_model.score(valid),
    }
    confusion = materialize(confusion_matrix(union_tagged(scores, "model"), ["model"]))
    coefficients = coefficient_table(spark, logistic_model, feature_columns(users))
    importances = tree_importance(spark, forest_model, feature_columns(users))

    trials = {(name,): Trial(learner, examples) for name, learner in learners.items()}
    cv_metrics = compare_models(trials, {"model": "string"})
    comparison = join_feature_tables(["model"], cv_metrics, confusion).selectExpr(
        "model",
        f"{train.count()}L AS fit_users",
        *("tn + fp + fn + tp AS valid_users", "tn", "fp", "fn", "tp"),
        "try_divide(tn + tp, tn + fp + fn + tp) AS valid_accuracy",
        *("accuracy_mean AS cv_mean", "accuracy_std AS cv_std"),
        is_best("accuracy_mean", ["model != 'logistic'"]) + " AS best",
    )
    out.reports(
        {
            "comparison": lambda: comparison,
            "classes": lambda: classification_report(confusion, ["model"]),
            "logistic_features": lambda: top_features(coefficients),
            "forest_features": lambda: top_features(importances),
            "combined_importance": lambda: combined_importance(
                coefficients, importances
            ),
        }
    )
    return comparison


def feature_set_comparison_job(
    spark: SparkSession,
    train_log: str,
    output: str,
    *,
    stored_features: str | None = None,
    forest: Forest = FOREST,
) -> DataFrame:
    """Run diagnostics on the lifetime features and compare six feature sets by cross-validation.

    Set ``stored_features`` to a table built with the 12-hour cancel cutoff to avoid recomputing it.
    """
    events = read_log(spark, train_log)
    out = JobOutput(spark, output)
    if stored_features:
        lifetime = read_features(spark, stored_features)
    else:
        lifetime = labelled_lifetime_features(events)
    enrichments = engagement_enrichment(lifetime)
    all_enrichments = {
        name: expr for group in enrichments.values() for name, expr in group.items()
    }

    base_12h = fit_and_encode_categories(lifetime)
    visits = count_leak_safe_visits(events, [48]).select("user_id", "visits_48h")
    base_48h = derive_columns(
        join_feature_tables(USER_KEY, base_12h, visits),
        {"cancel_page_visits": "visits_48h"},
    )
    base_48h = materialize(base_48h.drop("visits_48h"))
    feature_sets = {
        "base_12h": base_12h,
        "base_48h": base_48h,
        "domain": derive_columns(base_12h, enrichments["domain"]),
        "auto": derive_columns(base_12h, enrichments["auto"]),
        "all_12h": derive_columns(base_12h, all_enrichments),
        "all_48h": derive_columns(base_48h, all_enrichments),
    }

    feature_names = feature_columns(base_12h)
    features_by_cutoff = union_tagged({"12h": base_12h, "48h": base_48h}, "cutoff")
    visit_aggs = {name: f"{name}(cancel_page_visits)" for name in ("mean", "max")}
    selected_features = [
        (group, name) for group in ("auto", "logs") for name in enrichments[group]
    ]
    out.reports(
        {
            "cancel_visits": lambda: summarize(
                features_by_cutoff, ["cutoff"], visit_aggs
            ),
            "correlations": lambda: compute_correlation_matrix(
                base_12h, [*feature_names, "churn"]
            ),
            "label_correlation": lambda: label_correlation(base_12h, feature_names),
            "variance_inflation": lambda: variance_inflation(base_12h, feature_names),
            "feature_clusters": lambda: feature_clusters(base_12h, feature_names),
            "chosen": lambda: create_local_dataframe(
                spark, selected_features, {"block": "string", "feature": "string"}
            ),
            "added_features": lambda: label_correlation(
                feature_sets["all_12h"], [*all_enrichments]
            ),
        }
    )
    comparison = _compare_feature_sets(
        spark, feature_sets, {"lr": Logistic(), "rf": forest}
    )
    out.report("comparison", comparison)
    return comparison


def _compare_feature_sets(
    spark: SparkSession,
    feature_sets: dict[str, DataFrame],
    learners: dict[str, Learner],
) -> DataFrame:
    cv_tables = _build_cv_tables(spark, feature_sets)
    trials = {
        (index, name, len(feature_columns(features)), model): Trial(
            learner, cv_tables[name]
        )
        for index, (name, features) in enumerate(feature_sets.items())
        for model, learner in learners.items()
    }
    key_schema = {"place": "int", "feature_set": "string", "n_features": "int"}
    accuracy_aggs = {
        f"{model}_{statistic}": f"max(IF(model = '{model}', accuracy_{statistic}, NULL))"
        for model in learners
        for statistic in ("mean", "std")
    }
    summary = summarize(
        compare_models(trials, {**key_schema, "model": "string"}),
        key_schema,
        accuracy_aggs,
    )
    gains = with_gain(summary, "rf_mean", "place = 0")
    return derive_columns(gains, {"best": is_best("rf_mean", ["place"])}).drop("place")


def _build_cv_tables[Key](
    spark: SparkSession, tables: dict[Key, DataFrame]
) -> dict[Key, DataFrame]:
    """Build a training table with fold assignments from each labelled feature table."""
    cv_tables = run_concurrently(
        spark, lambda table: with_folds(as_vectors(table)), tables.values()
    )
    return dict(zip(tables, cv_tables, strict=True))


def sliced_training_job(
    spark: SparkSession,
    train_log: str,
    output: str,
    *,
    forest: Forest = Forest(trees=100, depth=UNLIMITED_DEPTH),
) -> DataFrame:
    """Compare training on snapshots taken days before churn with training on full histories.

    The holdout split is by user, so no user has snapshots in both the training and validation sets.
    """
    events = read_log(spark, train_log)
    out = JobOutput(spark, output)
    lifetime = labelled_lifetime_features(events)
    eligible_slices = temporal_slices(events).filter("kept")
    snapshots = materialize(
        eligible_slices.select("user_id", "slice", "churn", *SNAPSHOT_FEATURES)
    )
    user_splits = materialize(
        stratified_split(lifetime.select("user_id", "churn")).drop("churn")
    )

    def fit_and_score(features: DataFrame) -> DataFrame:
        examples = build_training_table(
            as_vectors(features).join(user_splits, "user_id")
        )
        return materialize(
            deep_forest_scores(forest, examples).select("churn", "part", "score")
        )

    datasets = {"whole": lifetime, "sliced": snapshots}
    results = run_concurrently(spark, fit_and_score, datasets.values())
    scored = union_tagged(dict(zip(datasets, results, strict=True)), "dataset")
    count_aggs = {
        "examples": "count(*)",
        "negatives": "count_if(churn = 0)",
        "positives": "count_if(churn = 1)",
        "valid_examples": "count_if(part = 'valid')",
    }
    metrics = score_metrics(scored.filter("part = 'valid'"), ["dataset"])
    comparison = summarize(scored, ["dataset"], count_aggs).join(
        metrics.select("dataset", "accuracy", "roc_auc"), "dataset", "left"
    )
    out.report("comparison", comparison)
    return comparison


def window_sweep_job(
    spark: SparkSession,
    train_log: str,
    output: str,
    *,
    lengths: Sequence[int] = WINDOW_LENGTHS,
    survivors_only: bool = False,
    forest: Forest = WINDOW_FOREST,
    recipes: EnsembleConfig = FULL_CONFIG,
) -> DataFrame:
    """Compare observation window lengths using a random forest and boosted trees.

    With ``survivors_only``, each length is validated only on users retained beyond that window.
    """
    events = read_log(spark, train_log)
    out = JobOutput(spark, output)
    labels = build_labels_with_event_counts(events)
    period_events = explode_observation_periods(
        events, {days: Period(days) for days in lengths}, labels
    )
    features = attach_labels(
        window_features(period_events, [*USER_KEY, "period"]), labels
    )
    if survivors_only:
        durations = with_durations(labels, events).select("user_id", "duration")
        features = (
            features.join(durations, "user_id")
            .filter("duration > period")
            .drop("duration")
        )
    features = materialize(features)
    tables = {
        days: features.filter(f"period = {days}").drop("period") for days in lengths
    }
    trials = {
        (days, model): Trial(learner, examples)
        for days, examples in _build_cv_tables(spark, tables).items()
        for model, learner in (("forest", forest), ("boosted", recipes.booster))
    }
    count_aggs = {"users": "count(*)", "window_events": "sum(events_in_window)"}
    window_counts = summarize(
        features.withColumnRenamed("period", "window_days"), ["window_days"], count_aggs
    )
    comparison = (
        compare_models(trials, {"window_days": "int", "model": "string"})
        .join(window_counts, "window_days")
        .select("window_days", "model", *count_aggs, *METRIC_COLUMNS)
    )
    out.report("comparison", comparison)
    return comparison


def leakage_ablation_job(
    spark: SparkSession, train_log: str, output: str, *, forest: Forest = FOREST
) -> DataFrame:
    """Measure how target leakage affects forest accuracy by removing one source at a time."""
    events = read_log(spark, train_log)
    out = JobOutput(spark, output)
    labels = build_labels_with_event_counts(events)
    lifetime = labelled_lifetime_features(events)
    first_week = materialize(
        window_features(filter_observation_window(events, WINDOW_DAYS, labels))
    )
    variants = {
        "lifetime": lifetime,
        "without_days_active": lifetime.drop("days_active"),
        "first_week": attach_labels(first_week, labels),
        "first_week_survivors": attach_labels(
            first_week, filter_retained_users(labels, WINDOW_DAYS)
        ),
    }
    trials = {}
    for variant, examples in _build_cv_tables(spark, variants).items():
        class_sizes = ClassSizes.of(examples)
        n_features = len(feature_columns(variants[variant]))
        trials[variant, n_features, sum(class_sizes), class_sizes.churners] = Trial(
            forest, examples
        )
    key_schema = {
        "variant": "string",
        "n_features": "int",
        "users": "bigint",
        "churners": "bigint",
    }
    comparison = compare_models(trials, key_schema)
    out.report("comparison", comparison)
    return comparison
