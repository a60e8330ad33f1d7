from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ebbline import schema
from ebbline.sources.outputs import JobOutput
from ebbline.sources.tables import (
    MissingColumnsError,
    read_export,
    read_features,
    read_log,
)
from ebbline.sources.versioned import AppendTable, KeyedTable
from tests.comparing import read_csv

NOON = datetime(2024, 3, 10, 12, 0, 0, 5000)


def stored(tmp_path, table: pa.Table) -> str:
    pq.write_table(table, tmp_path / "table.parquet")
    return str(tmp_path / "table.parquet")


def test_read_log_rejects_missing_columns(spark, odd_dir, tmp_path):
    log = pq.read_table(odd_dir / "train_log.parquet").drop_columns(["level", "ts"])
    with pytest.raises(MissingColumnsError, match="level, ts"):
        read_log(spark, stored(tmp_path, log))


def test_read_features_allows_missing_features_but_requires_label(spark, tmp_path):
    path = stored(
        tmp_path, pa.table({"other": [0], "days_active": [3], "user_id": [1]})
    )
    assert read_features(spark, path, labelled=False).columns == [
        "user_id",
        "days_active",
    ]
    with pytest.raises(MissingColumnsError, match="churn"):
        read_features(spark, path)


@pytest.mark.parametrize("time", [1710072000005, NOON, NOON.replace(tzinfo=UTC)])
def test_read_export_normalizes_schema_and_timestamps(spark, tmp_path, time):
    details = {
        name: [1.5 if name == "length" else "x"] * 2 for name in schema.EVENT_DETAILS
    }
    ids = {"userId": ["12", ""], "sessionId": [3, 3], "ts": [0, 0]}
    export = pa.table(
        {**ids, "time": [time] * 2, "registration": [time, None], **details}
    )
    log_df = read_export(spark, stored(tmp_path, export))
    first, second = log_df.toArrow().to_pylist()
    assert log_df.dtypes == list(schema.LOG.items())
    assert (first["user_id"], first["ts"], first["registration"]) == (12, NOON, NOON)
    assert second["user_id"] is None and first["event_id"] < second["event_id"]


def test_rerun_overwrites_output_and_reports_preserve_whitespace(spark, tmp_path):
    for row_count in (5, 2):
        output = JobOutput(spark, tmp_path)
        output.predictions(
            "flags", spark.range(row_count).selectExpr("id AS user_id", "1 AS target")
        )
        output.report("pages", spark.sql("SELECT ' Home ' AS page"))
    assert read_csv(tmp_path / "flags").to_dict("list") == {
        "id": [0, 1],
        "target": [1, 1],
    }
    assert list(read_csv(tmp_path / "reports" / "pages").page) == [" Home "]


def test_failed_rerun_keeps_backup_of_previous_output(spark, tmp_path):
    JobOutput(spark, tmp_path).table("users", spark.range(5))
    with pytest.raises(Exception, match="made-up failure"):
        failing_df = spark.range(1).filter(
            "assert_true(id > 0, 'made-up failure') IS NULL"
        )
        JobOutput(spark, tmp_path).table("users", failing_df)
    [backup_path] = tmp_path.glob("_superseded/*/users")
    assert sorted(pq.read_table(backup_path)["id"].to_pylist()) == [0, 1, 2, 3, 4]


def test_job_output_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "predictions").write_text("someone else's")
    with pytest.raises(FileExistsError):
        JobOutput(spark, tmp_path)


@pytest.mark.parametrize("name", ["", ".", "..", "../x", "a/b", "_EBBLINE"])
def test_job_output_rejects_path_traversal_and_invalid_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="plain file name"):
        JobOutput(spark, tmp_path).path(name)


def test_uncommitted_version_is_ignored_and_can_be_overwritten(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.write(0, spark.range(2))
    spark.range(50, 60).write.parquet(str(tmp_path / "version=1"))
    assert (table.versions(), table.read().count()) == ([0], 2)
    table.write(1, spark.range(2, 3))
    assert dict(table.read().collect()) == {0: 0, 1: 0, 2: 1}


def test_upserts_are_idempotent_and_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], snapshot_every=2)
    expected = [{}]
    for version in range(6):
        table.upsert(
            version,
            spark.range(version, version + 2).selectExpr("id", f"{version} AS v"),
        )
        expected.append(expected[-1] | {version: version, version + 1: version})
    table.upsert(5, spark.range(5, 7).selectExpr("id", "5 AS v"))
    assert [
        dict(table.read(as_of=version).collect()) for version in range(6)
    ] == expected[1:]
    scanned_dirs = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert scanned_dirs == {("snapshots", "version=4"), ("changes", "version=5")}
