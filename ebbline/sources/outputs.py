"""Writers for a job's output tables, prediction files and reports."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ebbline.runtime import run_concurrently
from ebbline.sources import folders

logger = logging.getLogger(__name__)

_OWNERSHIP_MARKER = "_EBBLINE"
_MAX_LOGGED_ROWS = 50
# Preserve whitespace: in a report, " Home" and "Home" are different pages.
_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class JobOutput:
    """Writes each job result to its own subfolder, replacing the output of any earlier run.

    The folder must be new, empty or the output of an earlier job, so a mistyped path cannot
    overwrite unrelated files. Nothing is deleted: replaced results are archived under
    ``_superseded``, so they can be recovered if a rerun fails.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        entries = folders.list_names(spark, self.folder)
        if entries and _OWNERSHIP_MARKER not in entries:
            raise FileExistsError(f"{self.folder} holds files that no job wrote")
        folders.touch(spark, f"{self.folder}/{_OWNERSHIP_MARKER}")

    def path(self, *names: str) -> str:
        """Validate the path components and join them under the output folder."""
        for name in names:
            if not re.fullmatch(r"[^\W_][\w.-]*", name):
                raise ValueError(f"{name!r} is not a plain file name")
        return "/".join([self.folder, *names])

    def _vacated(self, *names: str) -> str:
        return folders.prepare_output_path(self.spark, self.path(*names))

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        df.write.parquet(self._vacated(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def predictions(
        self, name: str, predictions_df: DataFrame, per: Sequence[str] = ()
    ) -> None:
        """Write ``id,target`` as CSV with a header, partitioned by the ``per`` columns."""
        output_df = predictions_df.selectExpr("user_id AS id", "target", *per)
        output_df.write.partitionBy(*per).csv(self._vacated(name), header=True)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a report as CSV with a header under ``reports``, and log its first rows."""
        path = self._vacated("reports", name)
        df.write.csv(path, **_CSV_OPTIONS)
        if logger.isEnabledFor(logging.INFO):
            report_df = self.spark.read.csv(
                path, df.schema, multiLine=True, **_CSV_OPTIONS
            )
            preview = (
                report_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False)
            )
            logger.info("%s\n%s\n", path, preview)

    def reports(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Build and write independent reports concurrently."""
        run_concurrently(
            self.spark, lambda name: self.report(name, builders[name]()), builders
        )
