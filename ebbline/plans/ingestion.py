"""Jobs that ingest new event batches and incrementally update the stored log and features."""

from pyspark.sql import DataFrame, SparkSession

from ebbline import schema
from ebbline.features.labels import filter_user_events
from ebbline.features.lifetime import lifetime_features
from ebbline.functions.formulas import derive_columns, summarize
from ebbline.operators.joins import join_lookup
from ebbline.runtime import materialize, create_local_dataframe, stored
from ebbline.sources.feed import (
    validate_feed,
    get_rejected_rows,
    find_new_events,
    get_valid_events,
)
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import read_export, read_log, read_table
from ebbline.sources.versioned import AppendTable, KeyedTable


def import_export_job(spark: SparkSession, export: str, output: str) -> DataFrame:
    """Import a clickstream export (``userId``, ``sessionId``, ``time``) as a typed ``log``."""
    events = read_export(spark, export)
    return JobOutput(spark, output).table("log", events)


def ingest_feed_job(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write a feed batch's valid events to a typed ``log`` and rejected rows to ``quarantine``."""
    validated_feed = _read_validated_feed(spark, feed)
    out = JobOutput(spark, output)
    out.table("log", get_valid_events(validated_feed))
    out.table("quarantine", get_rejected_rows(validated_feed))
    out.report(
        "statuses", summarize(validated_feed, ["status"], {"events": "count(*)"})
    )
    return validated_feed.select(*schema.LOG, "status")


def merge_feed_job(spark: SparkSession, log: str, feed: str, output: str) -> DataFrame:
    """Merge a feed batch into the stored log, accepting late events and skipping duplicates.

    The table is initialized from ``log``. Each merge atomically appends one version, so existing
    events are never rewritten and an interrupted merge leaves no partial data. Returns the stored
    log, with ``origin`` indicating whether each event came from the initial log or a feed. Invalid
    rows go to ``rejected``, which is also deduplicated.
    """
    merged = _merge_feed(spark, log, feed, JobOutput(spark, output)).read()
    return merged.selectExpr(*schema.LOG, "IF(version = 0, 'log', 'feed') AS origin")


def refresh_features_job(
    spark: SparkSession, log: str, feed: str, output: str
) -> DataFrame:
    """Merge a feed batch, then recompute and upsert lifetime features for affected users only.

    Each feature table version has the same number as the log version it was built from, so a run
    also catches up on any merge whose refresh was interrupted. Returns the feature table, with
    ``change`` marking each user as inserted, updated or unchanged by this run.
    """
    out = JobOutput(spark, output)
    event_table = _merge_feed(spark, log, feed, out)
    feature_table = KeyedTable(spark, out.path("features"), schema.USER_KEY)
    if feature_table.latest() is None:
        initial_features = lifetime_features(event_table.read([0]), extra=["churn"])
        feature_table.upsert(
            0,
            derive_columns(
                initial_features, {"first_version": "0", "last_version": "0"}
            ),
        )

    feature_version = feature_table.latest()
    log_version = event_table.latest()
    user_events = filter_user_events(event_table.read())
    affected_users = materialize(
        user_events.filter(f"version > {feature_version}").select("user_id").distinct()
    )
    affected_events = stored(
        join_lookup(user_events, affected_users, schema.USER_KEY, "left_semi")
    )
    version_aggs = {"first_version": "min(version)", "last_version": "max(version)"}
    features = lifetime_features(affected_events, extra=["churn"])
    feature_table.upsert(
        log_version,
        features.join(
            summarize(affected_events, schema.USER_KEY, version_aggs), "user_id"
        ),
    )

    change_expr = f"""
        CASE WHEN first_version > {feature_version} THEN 'inserted'
             WHEN last_version > {feature_version} THEN 'updated'
             ELSE 'unchanged' END
    """
    refreshed = derive_columns(feature_table.read(), {"change": change_expr}).drop(
        *version_aggs
    )
    count_aggs = {
        kind: f"count_if(change = '{kind}')"
        for kind in ("inserted", "updated", "unchanged")
    }
    out.report("refresh", summarize(refreshed, (), count_aggs))
    return refreshed


def _read_validated_feed(spark: SparkSession, feed: str) -> DataFrame:
    return materialize(validate_feed(read_table(spark, feed, schema.FEED)))


def _merge_feed(
    spark: SparkSession, log: str, feed: str, out: JobOutput
) -> AppendTable:
    validated_feed = _read_validated_feed(spark, feed)
    event_table = AppendTable(spark, out.path("events"))
    if event_table.latest() is None:
        event_table.write(0, read_log(spark, log))
    valid_events = get_valid_events(validated_feed)
    rejected_rows = get_rejected_rows(validated_feed)
    _append_new_events(AppendTable(spark, out.path("rejected")), rejected_rows)
    added_count = _append_new_events(event_table, valid_events).count()

    counts = {
        "added": added_count,
        "skipped": valid_events.count() - added_count,
        "rejected": rejected_rows.count(),
    }
    out.report(
        "merge",
        create_local_dataframe(
            spark, [[*counts.values()]], dict.fromkeys(counts, "bigint")
        ),
    )
    return event_table


def _append_new_events(table: AppendTable, events: DataFrame) -> DataFrame:
    """Append the rows whose ``event_id`` is not already in the table as its next version."""
    if (latest_version := table.latest()) is None:
        return table.write(0, events)
    return table.write(latest_version + 1, find_new_events(events, table.read()))
