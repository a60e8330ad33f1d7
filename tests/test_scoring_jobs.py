"""Test the scoring jobs on a 20% holdout of the labelled users."""

import math
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import pytest

from ebbline.plans import log_scoring
from ebbline.queries.behaviour import LATER_OUTCOMES_SQL
from ebbline.queries.histories import CHURN_LABELS_SQL
from tests import made_up
from tests.comparing import read_csv, roc_auc, run_sql, to_pandas

pytestmark = pytest.mark.slow

HOLDOUT_PREDICATE = "md5_number(user_id::VARCHAR) % 5::UHUGEINT = 0"


class Case(NamedTuple):
    job: Callable
    source: str
    lowest_auc: float
    reports: dict[str, int] = {}
    fraction: float | None = None
    options: dict = {}


@pytest.fixture(scope="module")
def held_out(data_root, tmp_path_factory) -> Path:
    """Write train/holdout splits. The holdout log omits cancellation events, like real scoring input."""
    log_dir = data_root / "sf0.1"
    cohort_dir = data_root / "sf0.01"
    tables = {
        "train_log": run_sql(f"FROM train_log WHERE NOT {HOLDOUT_PREDICATE}", log_dir),
        "test_log": run_sql(
            f"FROM train_log WHERE {HOLDOUT_PREDICATE} AND page NOT LIKE 'Cancel%'",
            log_dir,
        ),
        "log_truth": run_sql(
            f"FROM ({CHURN_LABELS_SQL}) WHERE {HOLDOUT_PREDICATE}", log_dir
        ),
        "outcomes": run_sql(
            f"FROM ({LATER_OUTCOMES_SQL}) WHERE {HOLDOUT_PREDICATE}", log_dir
        ),
        "train_cohort": run_sql(
            f"FROM train_cohort WHERE NOT {HOLDOUT_PREDICATE}", cohort_dir
        ),
        "cohort_truth": run_sql(
            f"FROM train_cohort WHERE {HOLDOUT_PREDICATE}", cohort_dir
        ),
    }
    tables["test_cohort"] = tables["cohort_truth"].drop_columns("churn")
    return made_up.write_tables(tmp_path_factory.mktemp("held_out"), tables)


def run_job(spark, job, data_dir: Path, source: str, **options):
    input_paths = (
        str(data_dir / f"{split}_{source}.parquet") for split in ("train", "test")
    )
    return job(spark, *input_paths, str(data_dir / job.__name__), **options)


def read_ground_truth(data_dir: Path, name: str) -> pd.DataFrame:
    return (
        pd.read_parquet(data_dir / f"{name}.parquet").set_index("user_id").sort_index()
    )


def test_multi_outcome_job_exceeds_min_auc_for_each_outcome(spark, held_out):
    scores = to_pandas(
        run_job(spark, log_scoring.multi_outcome_job, held_out, "log"), "user_id"
    )
    outcomes = read_ground_truth(held_out, "outcomes")
    assert list(scores.index) == list(read_ground_truth(held_out, "log_truth").index)
    for name, labels in outcomes.items():
        assert roc_auc(labels, scores.loc[outcomes.index, f"{name}_score"]) > 0.58, name
