"""Access to a data directory that stores each table as ``<name>.parquet``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbline import schema
from ebbline.operators.joins import union_tagged
from ebbline.plans.steps import Cohorts
from ebbline.runtime import new_run_folder
from ebbline.sources.tables import read_features, read_log, read_table

TABLE_NAMES = (
    "train_log",
    "test_log",
    "log_feed",
    "train_cohort",
    "test_cohort",
    "model_scores",
    "score_labels",
)

BOTH_LOGS_SQL = (
    "SELECT 'train' AS split, * FROM train_log UNION ALL SELECT 'test', * FROM test_log"
)
BOTH_COHORTS_SQL = """
SELECT 'train' AS split, * FROM train_cohort
UNION ALL BY NAME SELECT 'test' AS split, * FROM test_cohort
"""


@dataclass(frozen=True)
class Tables:
    """Reads the tables in a data directory and runs jobs on them."""

    spark: SparkSession
    data_dir: str

    def path(self, table_name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.data_dir}/{table_name}.parquet"

    def log(self, split: str = "train") -> DataFrame:
        """Read the training or test event log."""
        return read_log(self.spark, self.path(f"{split}_log"))

    def logs(self) -> DataFrame:
        """Union the training and test logs, tagged with a ``split`` column."""
        return union_tagged({split: self.log(split) for split in ("train", "test")})

    def cohort(self, split: str = "train") -> DataFrame:
        """Read the training or test feature file."""
        return read_features(
            self.spark, self.path(f"{split}_cohort"), labelled=split == "train"
        )

    def cohorts(self) -> Cohorts:
        """Read both the training and test feature files."""
        return Cohorts(self.cohort("train"), self.cohort("test"))

    def scores(self) -> DataFrame:
        """Read the stored out-of-fold scores."""
        return read_table(self.spark, self.path("model_scores"), schema.SCORES)

    def outcomes(self) -> DataFrame:
        """Read the labels for the users in the stored scores."""
        return read_table(self.spark, self.path("score_labels"), schema.LABELS)

    def run(
        self, job: Callable[..., DataFrame], *table_names: str, **options
    ) -> DataFrame:
        """Run a job on the named tables, writing to a new run folder in the shared directory."""
        return job(
            self.spark,
            *map(self.path, table_names),
            new_run_folder(self.spark),
            **options,
        )
