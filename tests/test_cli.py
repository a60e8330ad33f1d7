import inspect
import logging

import pytest

from ebbline import cli
from tests.comparing import read_csv


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_parsed_arguments_match_job_signature(command):
    signature = inspect.signature(cli.COMMANDS[command])
    paths = [
        p.name for p in signature.parameters.values() if p.kind is not p.KEYWORD_ONLY
    ][1:]
    options = vars(cli.build_parser().parse_args([command, *paths]))
    assert options.pop("job") is cli.COMMANDS[command] and "recipes" not in options
    signature.bind("spark", **options)


def test_options_are_cast_to_job_parameter_types():
    parse = cli.build_parser().parse_args
    options = parse(
        "top-fraction a b c --fraction 0.4 --all-fractions --label-file d".split()
    )
    assert (options.fraction, options.all_fractions, options.label_file) == (
        0.4,
        True,
        "d",
    )
    assert parse("window-sweep a b --lengths 3 5".split()).lengths == [3, 5]
    assert parse("survivor-window a b c --designs days_3".split()).designs == ["days_3"]
    assert parse("stream-labels a b --files-per-batch 2".split()).files_per_batch == 2


def test_command_runs_job_and_logs_reports(spark, odd_dir, tmp_path, caplog):
    input_paths = [
        str(odd_dir / f"{name}.parquet") for name in ("model_scores", "score_labels")
    ]
    with caplog.at_level(logging.INFO, "ebbline"):
        cli.main(["leaderboard", *input_paths, str(tmp_path)])
    assert "accuracy_mean" in caplog.text
    assert read_csv(tmp_path / "reports" / "comparison").best_overall.sum() == 1
