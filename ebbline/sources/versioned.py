"""Versioned Parquet tables with idempotent writes.

Each version is a subfolder, committed by writing a marker after its data. Readers ignore the
partial output of a failed job, and a retry archives it. Each table supports a single writer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from ebbline.operators.joins import join_lookup
from ebbline.sources import folders


@dataclass(frozen=True)
class AppendTable:
    """An append-only table in which each version adds rows."""

    spark: SparkSession
    path: str

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [*filter(self.holds, self._begun())]

    def latest(self) -> int | None:
        """Return the latest committed version without checking older ones."""
        return next(filter(self.holds, reversed(self._begun())), None)

    def holds(self, version: int) -> bool:
        """Return whether a version is committed."""
        return folders.is_complete(self.spark, self._folder(version))

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write and commit the DataFrame as a version, then read it back."""
        folder = folders.prepare_output_path(self.spark, self._folder(version))
        df.write.parquet(folder)
        folders.mark_complete(self.spark, folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (default: all committed) with a ``version`` column."""
        versions = self.versions() if versions is None else versions
        if not versions:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, versions)
        )

    def _begun(self) -> list[int]:
        names = folders.list_names(self.spark, self.path)
        return sorted(
            int(name.partition("=")[2]) for name in names if name.startswith("version=")
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key, in which each version upserts rows.

    An upsert writes only the changed rows. Every ``snapshot_every`` upserts, a full snapshot is
    written in key order, which limits the number of versions a reader must check and merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        snapshot_every: int = 16,
    ):
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes = AppendTable(spark, f"{path}/changes")
        self._snapshots = AppendTable(spark, f"{path}/snapshots")

    def latest(self) -> int | None:
        """Return the latest committed version."""
        return self._changes.latest()

    def upsert(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Write the inserted or updated rows as a version and read them back."""
        written_df = self._changes.write(version, changes_df)
        if len(self._sources(version)[-1]) >= self._snapshot_every:
            self._snapshots.write(version, self.read(version).orderBy(*self._keys))
        return written_df

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key, optionally as of a given version.

        Pass a materialized DataFrame of keys as ``only`` to filter to them before any shuffle.
        """
        table, base_version, change_versions = self._sources(
            (self.latest() or 0) if as_of is None else as_of
        )
        base_df = table.read([base_version])
        changes_df = (
            self._changes.read(change_versions) if change_versions else base_df.limit(0)
        )
        if only is not None:
            combined_df = base_df.unionByName(changes_df)
            keys_df = only.select(*self._keys)
            return self._newest(
                join_lookup(combined_df, keys_df, self._keys, "left_semi")
            )
        unchanged_df = base_df.join(changes_df, self._keys, "left_anti").drop("version")
        return self._newest(changes_df).unionByName(unchanged_df)

    def _newest(self, df: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("version"))
        )
        return df.withColumn("_age", row_num).filter("_age = 1").drop("_age", "version")

    def _sources(self, as_of: int) -> tuple[AppendTable, int, list[int]]:
        """Return the table and version of the last full state, and subsequent change versions."""
        change_versions = []
        for version in range(as_of, -1, -1):
            if self._snapshots.holds(version):
                return self._snapshots, version, change_versions
            if self._changes.holds(version):
                change_versions.append(version)
        if not change_versions:
            raise FileNotFoundError(f"nothing has been stored in {self._changes.path}")
        return self._changes, change_versions.pop(), change_versions
