"""Helpers for streaming the event log and running queries that maintain stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbline import schema
from ebbline.sources.versioned import KeyedTable


def read_log_stream(
    spark: SparkSession, input_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read Parquet files arriving in a directory as an event stream."""
    reader = spark.readStream.schema(schema.to_ddl(schema.LOG))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class LiveTable:
    """A stored table and the streaming query that updates it."""

    table: KeyedTable
    query: StreamingQuery

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.table.read()


def start_updates(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch.

    The query triggers every ``interval`` or, if unset, processes all available data and stops.
    After a restart, Spark replays a batch with the same batch ID. Using that ID as the table
    version makes writes idempotent: the replay overwrites the first attempt, so nothing is lost or
    double-counted.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
