"""Exact classification metrics, computed across multiple runs and folds at once.

The input must have a non-null ``score`` and a ``churn`` label of 0 or 1 per user and run.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from ebbline.functions.formulas import (
    clip,
    derive_columns,
    to_aliased_columns,
    number,
    ratio_or_zero,
    summarize,
)
from ebbline.operators.decisions import (
    CAMPAIGN_PERCENTS,
    THRESHOLD,
    flag_top_percents,
    unpivot_percent_targets,
)
from ebbline.operators.ordering import running_totals

_PROBABILITY_EPSILON = 1e-7
_FOLD_AGGREGATES = {
    f"{metric}_{statistic}": f"{function}({metric})"
    for metric in ("accuracy", "f1", "roc_auc")
    for statistic, function in (("mean", "avg"), ("std", "stddev_pop"))
}
METRIC_COLUMNS = tuple(_FOLD_AGGREGATES)


def confusion_matrix(
    scored: DataFrame, run_cols: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Count users by label and prediction as ``tn``, ``fp``, ``fn`` and ``tp``."""
    is_flagged = f"score >= {number(threshold)}"
    count_aggs = {
        "tn": f"count_if(churn = 0 AND NOT {is_flagged})",
        "fp": f"count_if(churn = 0 AND {is_flagged})",
        "fn": f"count_if(churn = 1 AND NOT {is_flagged})",
        "tp": f"count_if(churn = 1 AND {is_flagged})",
    }
    return summarize(scored, run_cols, count_aggs)


def classification_report(
    confusion: DataFrame, run_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall and F1, with ``macro`` and ``weighted`` averages."""
    negative = _class_rates("tn", "fn", "fp")
    positive = _class_rates("tp", "fp", "fn")
    total = "(tn + fp + fn + tp)"
    macro = {
        metric: f"({negative[metric]} + {positive[metric]}) / 2" for metric in negative
    }
    weighted = {
        metric: ratio_or_zero(
            f"{negative[metric]} * (tn + fp) + {positive[metric]} * (fn + tp)", total
        )
        for metric in negative
    }
    rows = [
        _report_row_sql("0", "tn", "fp", negative),
        _report_row_sql("1", "fn", "tp", positive),
        _report_row_sql("macro", "tn + fn", "fp + tp", macro),
        _report_row_sql("weighted", "tn + fn", "fp + tp", weighted),
    ]
    return confusion.selectExpr(
        *run_cols,
        f"inline(array({', '.join(rows)}))",
        f"try_divide(tn + tp, {total}) AS accuracy",
    )


def _class_rates(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": ratio_or_zero(tp, f"{tp} + {fp}"),
        "recall": ratio_or_zero(tp, f"{tp} + {fn}"),
        "f1": ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    }


def _report_row_sql(
    label: str, predicted_0: str, predicted_1: str, metrics: Mapping[str, str]
) -> str:
    fields = {
        "label": f"'{label}'",
        "support": f"{predicted_0} + {predicted_1}",
        "predicted_0": predicted_0,
        "predicted_1": predicted_1,
        **metrics,
    }
    return (
        "struct("
        + ", ".join(f"{value} AS {name}" for name, value in fields.items())
        + ")"
    )


def roc_points(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct score, with the ``tp`` and ``fp`` counts at that threshold."""
    class_aggs = {"churners": "count_if(churn = 1)", "stayers": "count_if(churn = 0)"}
    score_counts = summarize(scored, [*group_cols, "score"], class_aggs)
    return running_totals(
        score_counts, ["-score"], {"tp": "churners", "fp": "stayers"}, group_cols
    )


def score_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute class counts, accuracy, churn F1, ROC AUC and per-class total log loss by group.

    The AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counted as
    half. It is null if either class is missing.
    """
    is_flagged = f"score >= {number(threshold)}"
    probability = clip("score", _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON)
    metrics = {
        "positives": "sum(churners)",
        "negatives": "sum(stayers)",
        "accuracy": f"sum(IF({is_flagged}, churners, stayers)) / sum(churners + stayers)",
        "f1": ratio_or_zero(
            f"2 * sum(IF({is_flagged}, churners, 0))",
            f"sum(churners + IF({is_flagged}, churners + stayers, 0))",
        ),
        "roc_auc": (
            "try_divide(sum(stayers * (tp - churners / 2)), double(sum(churners)) * sum(stayers))"
        ),
        "positive_loss": f"-sum(churners * ln({probability}))",
        "negative_loss": f"-sum(stayers * ln(1 - {probability}))",
    }
    return summarize(roc_points(scored, group_cols), group_cols, metrics)


def auc_and_log_loss(scored: DataFrame, run_cols: Sequence[str]) -> DataFrame:
    """Compute ROC AUC and class-weighted log loss per run and fold.

    Each fold's model is trained on the other folds, so their negative-to-positive ratio is used as
    the positive class weight to match training.
    """

    def sum_other_folds(count_col: str) -> str:
        return (
            f"sum({count_col}) OVER (PARTITION BY {', '.join(run_cols)}) - {count_col}"
        )

    pos_weight = (
        f"try_divide({sum_other_folds('negatives')}, {sum_other_folds('positives')})"
    )
    weighted = derive_columns(
        score_metrics(scored, [*run_cols, "fold"]), {"pos_weight": pos_weight}
    )
    loss = {
        "log_loss": "(pos_weight * positive_loss + negative_loss) / (positives + negatives)"
    }
    return weighted.select(
        *run_cols,
        "fold",
        "positives",
        "negatives",
        "roc_auc",
        "pos_weight",
        *to_aliased_columns(loss),
    )


def fold_summary(scored: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Compute each run's mean and population stddev of accuracy, F1 and ROC AUC across folds."""
    per_fold = score_metrics(scored, [*run_cols, "fold"])
    return summarize(per_fold, run_cols, {"folds": "int(count(*))", **_FOLD_AGGREGATES})


def best_thresholds(scored: DataFrame, run_cols: Sequence[str] = ()) -> DataFrame:
    """Find the score threshold that maximizes accuracy per run. Ties go to the highest score."""
    threshold_aggs = {
        "users": "sum(churners + stayers)",
        "best": "max(struct(tp + fp_total - fp AS correct, score, tp + fp AS flagged))",
        "default_correct": f"sum(IF(score >= {number(THRESHOLD)}, churners, stayers))",
    }
    output_exprs = {
        "threshold": "best.score",
        "accuracy": "best.correct / users",
        "flagged": "best.flagged",
        "flagged_share": "best.flagged / users",
        "default_accuracy": "default_correct / users",
    }
    return summarize(roc_points(scored, run_cols), run_cols, threshold_aggs).select(
        *run_cols, "users", *to_aliased_columns(output_exprs)
    )


def top_fraction_accuracy(
    scored: DataFrame, percents: Sequence[int] = CAMPAIGN_PERCENTS
) -> DataFrame:
    """Compute the accuracy of flagging the top N percent of each fold, and mark the best N."""
    targets = unpivot_percent_targets(
        flag_top_percents(scored, percents, ["fold"]), ["fold", "churn"]
    )
    per_fold = summarize(
        targets,
        ["percent", "fold"],
        {"flagged": "sum(target)", "accuracy": "avg(int(target = churn))"},
    )
    summary_aggs = {
        "flagged": "sum(flagged)",
        "accuracy_mean": "avg(accuracy)",
        "accuracy_std": "stddev_pop(accuracy)",
    }
    summary = summarize(per_fold, ["percent"], summary_aggs)
    return derive_columns(summary, {"best": is_best("accuracy_mean", ["percent"])})


def is_best(metric: str, tie_breakers: Sequence[str], within: str | None = None) -> str:
    """Build a SQL expression that flags the single best row of a table with one row per run.

    Metrics are rounded to nine decimals so that summation order cannot affect the ranking.
    """
    partition = f"PARTITION BY {within}" if within else ""
    order_by = f"round({metric}, 9) DESC NULLS LAST, {', '.join(tie_breakers)}"
    return f"{metric} IS NOT NULL AND row_number() OVER ({partition} ORDER BY {order_by}) = 1"


def flag_best_runs(comparison: DataFrame) -> DataFrame:
    """Add ``best_in_set`` and ``best_overall`` flags based on mean accuracy."""
    tie_breakers = ["feature_set", "model"]
    flag_exprs = {
        "best_in_set": is_best("accuracy_mean", tie_breakers, within="feature_set"),
        "best_overall": is_best("accuracy_mean", tie_breakers),
    }
    return derive_columns(comparison, flag_exprs)


def with_gain(comparison: DataFrame, metric: str, baseline: str) -> DataFrame:
    """Add ``gain``: the metric minus its value for the run matching the ``baseline`` predicate."""
    baseline_metric = F.max(when(expr(baseline), col(metric))).over(
        Window.partitionBy()
    )
    return comparison.withColumn("gain", col(metric) - baseline_metric)


def accuracy_table(comparison: DataFrame) -> DataFrame:
    """Pivot mean accuracy (four decimals) to one row per model and one column per feature set."""
    pivoted = comparison.groupBy("model").pivot("feature_set")
    return pivoted.agg(F.round(F.max("accuracy_mean"), 4)).orderBy("model")
