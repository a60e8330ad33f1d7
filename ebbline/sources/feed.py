"""Validation and deduplication of raw events before ingestion into the log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ebbline import schema
from ebbline.functions.clock import from_epoch_millis
from ebbline.functions.events import parse_account_id
from ebbline.functions.formulas import derive_columns
from ebbline.operators.joins import join_lookup

_STATUS_SQL = """
    CASE WHEN user_id IS NULL THEN 'bad_user'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN page IS NULL THEN 'no_page'
         ELSE 'ok' END
"""


def validate_feed(feed: DataFrame) -> DataFrame:
    """Return one row per event with the log columns, raw values and a validation ``status``.

    Rows that share an ``event_id`` are assumed identical and are deduplicated. Values that cannot
    be parsed become null, so malformed input does not fail the job.
    """
    conversions = {
        "user_id": parse_account_id("raw_user_id"),
        "ts": from_epoch_millis("time_ms"),
        "registration": from_epoch_millis("registration_ms"),
    }
    parsed = derive_columns(
        feed.distinct().withColumnRenamed("user_id", "raw_user_id"), conversions
    )
    return derive_columns(parsed, {"status": _STATUS_SQL})


def get_valid_events(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, in the log schema."""
    return validated_df.filter("status = 'ok'").select(*schema.LOG)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return invalid rows in their raw form with the rejection reason, for repair and replay."""
    raw_df = validated_df.drop("user_id").withColumnRenamed("raw_user_id", "user_id")
    return raw_df.filter("status != 'ok'").select(*schema.FEED, "status")


def find_new_events(incoming_df: DataFrame, log: DataFrame) -> DataFrame:
    """Return incoming events whose IDs are not in the log. ``incoming_df`` must be materialized.

    Existing IDs are found with a range filter and a semi join on the log. This skips log files
    outside the incoming ID range and avoids shuffling the log when the batch is small.
    """
    ids = incoming_df.select("event_id")
    min_id, max_id = ids.selectExpr("min(event_id)", "max(event_id)").first()
    candidate_ids = log.select("event_id").filter(
        col("event_id").between(min_id, max_id)
    )
    existing_ids = join_lookup(candidate_ids, ids, ["event_id"], "left_semi").distinct()
    return incoming_df.join(existing_ids, "event_id", "left_anti")
