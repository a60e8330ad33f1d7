"""Event retention for stream reprocessing, optimised for lookups of a small set of users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ebbline.sources.versioned import AppendTable

_BUCKET_EXPR = "int(pmod(xxhash64(user_id), 4096))"


class RetainedEvents:
    """Stores event batches sorted by user hash bucket, with binary-counter (LSM-style) compaction.

    After ``n`` batches, all events are held in at most ``log2(n) + 1`` versions, and each has been
    rewritten at most that many times. Reads use Parquet statistics to skip unrelated buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path)

    def add(self, version: int, events: DataFrame) -> None:
        """Write a batch. Versions must be consecutive from 0, and the latest may be retried."""
        bucketed_df = events.withColumn("bucket", expr(_BUCKET_EXPR))
        if versions_to_compact := sorted(
            set(_covering_versions(version - 1)) - set(_covering_versions(version))
        ):
            bucketed_df = bucketed_df.unionByName(
                self._table.read(versions_to_compact).drop("version")
            )
        sort_keys = ("bucket", "user_id", "ts")
        self._table.write(
            version,
            bucketed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        )

    def near(self, users: DataFrame, version: int) -> DataFrame:
        """Return all events in these users' buckets as of ``version``, including other users'."""
        buckets = [
            bucket for (bucket,) in users.selectExpr(_BUCKET_EXPR).distinct().collect()
        ]
        events = self._table.read(_covering_versions(version)).filter(
            col("bucket").isin(buckets)
        )
        return events.drop("bucket", "version")


def _covering_versions(version: int) -> list[int]:
    """Return the versions that together contain every batch up to ``version`` exactly once."""
    num_batches = version + 1
    return [
        (num_batches >> bit << bit) - 1
        for bit in range(num_batches.bit_length())
        if num_batches >> bit & 1
    ]
