from collections import Counter

import pyarrow.parquet as pq
import pytest

from ebbline import schema
from ebbline.plans import ingestion
from ebbline.queries import deliveries
from ebbline.sources.tables import read_log
from ebbline.sources.versioned import AppendTable
from tests import made_up
from tests.comparing import assert_same_table, read_csv, run_sql
from tests.stopping import stopped_before_completing


@pytest.fixture
def paths(odd_dir, tmp_path):
    """Return paths to the log, the feed and a new output directory."""
    inputs = (odd_dir / "train_log.parquet", odd_dir / "log_feed.parquet")
    return [str(path) for path in (*inputs, tmp_path / "out")]


@pytest.fixture(scope="module")
def statuses(odd_dir):
    return Counter(
        run_sql(deliveries.INGEST_LOG_FEED_SQL, odd_dir)["status"].to_pylist()
    )


def report(tmp_path, name):
    return read_csv(tmp_path / "out" / "reports" / name)


def assert_rejected_once(spark, output_dir, statuses):
    rejected = Counter(
        AppendTable(spark, f"{output_dir}/rejected").read().select("event_id").collect()
    )
    assert len(rejected) == rejected.total() == statuses.total() - statuses["ok"]


def test_ingestion_quarantines_invalid_rows_unchanged(spark, paths, statuses, tmp_path):
    _, feed_path, output_dir = paths
    for _ in range(2):
        ingestion.ingest_feed_job(spark, feed_path, output_dir)
    quarantine = spark.read.parquet(f"{output_dir}/quarantine")
    assert set(statuses) == {"ok", "bad_user", "bad_time", "no_page"}
    assert dict(report(tmp_path, "statuses").values) == statuses
    assert read_log(spark, f"{output_dir}/log").count() == statuses["ok"]
    assert quarantine.count() == statuses.total() - statuses["ok"]
    assert (
        quarantine.select(*schema.FEED)
        .subtract(spark.read.parquet(feed_path))
        .isEmpty()
    )


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, odd_dir, paths, statuses, tmp_path
):
    expected = run_sql(deliveries.MERGE_FEED_INTO_LOG_SQL, odd_dir)
    with stopped_before_completing("events/version=1"):
        ingestion.merge_feed_job(spark, *paths)
    for added in (expected["origin"].to_pylist().count("feed"), 0):
        assert_same_table(ingestion.merge_feed_job(spark, *paths), expected)
        assert report(tmp_path, "merge").iloc[0].to_dict() == {
            "added": added,
            "skipped": statuses["ok"] - added,
            "rejected": statuses.total() - statuses["ok"],
        }
        assert_rejected_once(spark, paths[-1], statuses)


def test_merge_deduplicates_overlapping_feed_batches(
    spark, odd_dir, paths, statuses, tmp_path
):
    log_path, feed_path, output_dir = paths
    batches = {
        "late": pq.read_table(feed_path).slice(150),
        "early": pq.read_table(feed_path).slice(0, 200),
    }
    made_up.write_tables(tmp_path, batches)
    for name in batches:
        merged = ingestion.merge_feed_job(
            spark, log_path, str(tmp_path / f"{name}.parquet"), output_dir
        )
    assert_same_table(merged, run_sql(deliveries.MERGE_FEED_INTO_LOG_SQL, odd_dir))
    assert_rejected_once(spark, output_dir, statuses)


def test_refresh_recovers_from_interruption_and_writes_only_affected_users(
    spark, odd_dir, paths, tmp_path
):
    expected = run_sql(deliveries.REFRESH_FEATURE_STORE_SQL, odd_dir)
    changes = Counter(expected["change"].to_pylist())
    with stopped_before_completing("features/changes/version=1"):
        ingestion.refresh_features_job(spark, *paths)

    assert_same_table(ingestion.refresh_features_job(spark, *paths), expected)
    assert (
        len(changes) == 3 and report(tmp_path, "refresh").iloc[0].to_dict() == changes
    )
    upserted = spark.read.parquet(f"{paths[-1]}/features/changes/version=2")
    assert upserted.count() == changes["inserted"] + changes["updated"]

    rerun_result = ingestion.refresh_features_job(spark, *paths)
    assert_same_table(rerun_result.drop("change"), expected.drop_columns("change"))
    assert report(tmp_path, "refresh").unchanged[0] == expected.num_rows
