"""Command-line interface with one subcommand per job, generated from the job's signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from ebbline.plans import (
    cohort_scoring,
    experiments,
    feature_store,
    forecasting,
    ingestion,
    log_scoring,
    reporting,
    stored_scores,
    streams,
)
from ebbline.runtime import build_session

COMMANDS: dict[str, Callable] = {
    "import-export": ingestion.import_export_job,
    "ingest-feed": ingestion.ingest_feed_job,
    "merge-feed": ingestion.merge_feed_job,
    "refresh-features": ingestion.refresh_features_job,
    "lifetime-features": feature_store.lifetime_feature_job,
    "event-sequences": feature_store.event_sequence_job,
    "design-matrix": feature_store.design_matrix_job,
    "explore-logs": reporting.log_exploration_job,
    "report-data": reporting.report_data_job,
    "top-fraction": log_scoring.top_fraction_job,
    "fixed-window": log_scoring.fixed_window_job,
    "smoothed-blend": log_scoring.smoothed_blend_job,
    "neural-scoring": log_scoring.neural_scoring_job,
    "window-ensemble": log_scoring.window_ensemble_job,
    "survival": log_scoring.survival_job,
    "survival-decision": log_scoring.survival_decision_job,
    "forecast": forecasting.forecast_job,
    "survivor-window": forecasting.survivor_window_job,
    "multi-outcome": log_scoring.multi_outcome_job,
    "lifetime-forest": cohort_scoring.lifetime_forest_job,
    "discriminant": cohort_scoring.discriminant_job,
    "model-selection": cohort_scoring.model_selection_job,
    "tuned-boosting": cohort_scoring.tuned_boosting_job,
    "baseline-models": experiments.baseline_models_job,
    "compare-feature-sets": experiments.feature_set_comparison_job,
    "sliced-training": experiments.sliced_training_job,
    "window-sweep": experiments.window_sweep_job,
    "leakage-ablation": experiments.leakage_ablation_job,
    "blend-fractions": stored_scores.blend_fractions_job,
    "threshold": stored_scores.threshold_job,
    "leaderboard": stored_scores.leaderboard_job,
    "stream-labels": streams.stream_labels_job,
    "stream-sessions": streams.stream_sessions_job,
    "stream-window-features": streams.stream_window_features_job,
    "stream-risk": streams.stream_risk_job,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser: paths are positional, and primitive keyword-only parameters are options."""
    parser = argparse.ArgumentParser(
        prog="ebbline", description="Churn analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name)
    elif arg_type is bool:
        subparser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif arg_type in (int, float, str):
        nargs = "+" if isinstance(default, tuple) else None
        help_text = "default: %(default)s"
        subparser.add_argument(
            option, type=arg_type, nargs=nargs, default=default, help=help_text
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and log the first rows of its reports."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ebbline").setLevel(logging.INFO)
    options.pop("job")(build_session(), **options)
